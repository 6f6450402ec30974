"""Fixed-size sketches that summarize any number of values and can be merged across tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import ColumnOrName, as_column


def hll_sketch(value: ColumnOrName, precision: int = 12) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch with ``2 ** precision`` registers.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, 1.6% by default. Values are hashed
    first because the sketch would otherwise ignore empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def set_fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate a set of rows into an order-independent 128-bit hash. Rows must be distinct."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), *columns)).alias(salt)
        for salt in ("high", "low")
    ]
    return F.struct(*hashes)
