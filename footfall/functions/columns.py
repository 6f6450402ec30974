"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row, however often it is referenced downstream.

    Predicate pushdown through a projection duplicates the projected expression, which doubles the
    parsing cost. A generator acts as a pushdown barrier, even if it emits only one row.
    """
    return F.explode(F.array(value))


def bucket(value: ColumnOrName, width: int) -> Column:
    """Return the index of the fixed-width bucket containing ``value``; negatives round down."""
    return F.floor(as_column(value) / width)


def round_down(value: ColumnOrName, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return bucket(value, width) * width


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
