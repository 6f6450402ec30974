"""Directory operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

# Directories owned by this process. Deletion is limited to these and their direct children.
_own: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent`` and register it as owned by this process."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    _own.add(path)
    return path


def create_temporary(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    path = make_unique_path(parent, "footfall-")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """List entry names in ``path`` that start with ``prefix``; empty if ``path`` doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in entry_names if name.startswith(prefix)]


def numbered(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the values of the ``<column>=<number>`` partitions in ``path``, in ascending order."""
    prefix = f"{column}="
    return sorted(int(name.removeprefix(prefix)) for name in names(spark, path, prefix))


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Rename a staged directory to ``target`` so that it becomes visible to readers atomically."""
    fs, source_path = _resolve_hadoop_path(spark, staged)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {staged} to {target}")
    if staged in _own:
        _own.remove(staged)
        _own.add(target)


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory if this process owns it or its parent; return whether it was deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    parent, _, name = path.rpartition("/")
    if _own.isdisjoint([path, parent]) or name != hadoop_path.getName():
        return False
    _own.discard(path)
    return fs.delete(hadoop_path, True)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
