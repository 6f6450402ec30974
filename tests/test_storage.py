"""Tests for scratch storage and tables with idempotent batch writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.storage import folders
from footfall.storage.scratch import (
    distilled,
    materialize,
    materialize_bucketed,
    materialize_with_count,
    get_checkpoint_dir,
)
from footfall.storage.tables import BatchTable, KeyedTable
from tests.compare import collect_rows

SCHEMA = "key string, value int"


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    df, count = materialize_with_count(session.range(5))
    assert count == df.count() == 5
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_bucketed_table_preserves_edge_case_rows_and_joins_without_shuffle(
    spark, frame
):
    df = frame(SCHEMA, [("a", 1), ("a", 1), ("b", None), ("", 2), (None, 3)])
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(df, "key")
    assert collect_rows(bucketed_df) == collect_rows(df)
    assert spark.catalog.listTables() == tables_before

    joined_df = bucketed_df.join(bucketed_df.hint("merge"), "key")
    assert len(joined_df.collect()) == 6
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert materialize_bucketed(frame(SCHEMA, []), "key").count() == 0


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_batch_append_is_idempotent(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    assert table.read().count() == 0
    table.append(2, frame(SCHEMA, [("a", 1), (None, 2)]))
    table.append(2, frame(SCHEMA, [("again", 3)]))
    table.append(3, frame(SCHEMA, []))
    table.append(10, frame(SCHEMA, [("b", 4)]))
    assert set(collect_rows(table.read())) == {("a", 1), (None, 2), ("b", 4)}
    assert collect_rows(table.read_latest()) == {("b", 4): 1}
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_failed_write_commits_no_data(spark, frame, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    failing_col = F.when(F.col("id") == 7, F.raise_error("made-up failure")).otherwise(
        1
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(
            0, spark.range(8).withColumns({"key": F.lit("a"), "value": failing_col})
        )
    assert table.batches() == []
    table.append(0, frame(SCHEMA, [("a", 1)]))
    assert collect_rows(table.read()) == {("a", 1): 1}


@pytest.mark.parametrize("snapshot_every", [2, 16])
def test_keyed_table_applies_upserts_and_deletes(
    spark, frame, tmp_path, snapshot_every
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every)
    steps = [
        ([("a", 1, False), ("b", 1, False)], {"a": 1, "b": 1}),
        ([("a", None, False), ("c", 2, False)], {"a": None, "b": 1, "c": 2}),
        ([("b", 0, True), ("c", 0, True)], {"a": None}),
        ([("b", 4, False)], {"a": None, "b": 4}),
    ]
    for batch_id, (changes, expected) in enumerate(steps, start=1):
        table.apply(batch_id, frame(f"{SCHEMA}, deleted boolean", changes))
        table.apply(1, frame(SCHEMA, [("offered again", 0)]))
        assert collect_rows(table.read()) == dict.fromkeys(expected.items(), 1)
    with pytest.raises(ValueError, match="older"):
        table.apply(0, frame(SCHEMA, []))


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=4)
    table.apply(
        0, spark.range(20_000).selectExpr("string(id) as key", "int(id) as value")
    )
    file_counts = []
    for batch_id in range(1, 24):
        changes = [("0", batch_id, False), (str(batch_id), None, True)]
        table.apply(batch_id, frame(f"{SCHEMA}, deleted boolean", changes))
        file_counts.append(len(list(tmp_path.rglob("*.parquet"))))
    assert (
        max(file_counts[16:]) <= max(file_counts[:16]) + 1
        and table.snapshots.read().count() < 100
    )
    assert dict(table.read().collect()) == {
        "0": 23,
        **{str(key): key for key in range(24, 20_000)},
    }
    assert all(map(table.holds, range(24)))


def test_batches_from_previous_run_are_never_deleted(
    spark, frame, tmp_path, begin_new_run
):
    BatchTable(spark, str(tmp_path), SCHEMA).append(0, frame(SCHEMA, [("a", 1)]))
    begin_new_run()
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1):
        table.append(batch_id, frame(SCHEMA, [("b", 2)]))
    assert table.retire([0, 1]) == [1]
    assert collect_rows(table.read()) == {("a", 1): 1}


def test_distilled_deletes_intermediate_tables_and_keeps_result(spark):
    input_df = materialize(spark.range(3))
    intermediate_dfs = []

    @distilled
    def double_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("id * 2 as id")))
        return materialize(intermediate_dfs[-1])

    result_df = distilled(lambda: double_ids(double_ids(input_df)))()
    assert sorted(row.id for row in result_df.union(input_df).collect()) == [
        0,
        0,
        1,
        2,
        4,
        8,
    ]
    assert not any(
        folders.exists(spark, file)
        for df in intermediate_dfs
        for file in df.inputFiles()
    )
    with pytest.raises(ValueError, match="materialized"):
        distilled(lambda: materialize(input_df).distinct())()


def test_rename_and_path_traversal_do_not_bypass_ownership_check(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folders.publish(spark, str(tmp_path / "theirs"), str(tmp_path / "renamed"))
    owned_dir = folders.create_temporary(spark, str(tmp_path))
    for path in (
        tmp_path,
        tmp_path / "renamed",
        f"{owned_dir}/..",
        f"{owned_dir}/../renamed",
    ):
        assert not folders.remove_if_owned(spark, str(path))
    assert folders.remove_if_owned(spark, owned_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["renamed"]
