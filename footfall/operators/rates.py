"""Load over time: trailing request rates, concurrent sessions and event throttling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket, round_down
from footfall.functions.times import DAY, MINUTE
from footfall.operators.windows import with_lookback
from footfall.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Maximum events selected per time block. Blocks are also capped at a day, or one spacing if longer.
_PICKS_PER_BLOCK = 96


def hits_per_second(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``hits`` per key and second (``epoch_ts``), omitting seconds without hits."""
    return hits.groupBy(*keys, "epoch_ts").agg(F.count("*").alias("hits"))


def with_trailing_rate(
    hit_counts: DataFrame, keys: Sequence[str], window_seconds: int = MINUTE
) -> DataFrame:
    """Add ``rate`` to per-second counts: the key's hits over the trailing ``window_seconds``."""
    return with_lookback(
        hit_counts,
        lambda window: {
            "rate": F.sum("hits").over(window.rangeBetween(1 - window_seconds, 0))
        },
        keys=keys,
        position="epoch_ts",
        reach=window_seconds - 1,
    )


def open_sessions(sessions: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Count open sessions per key and tumbling window of ``period`` seconds.

    A session is open from ``beg_time`` through ``end_time``. The result has ``period_start``,
    ``open_sessions`` (open at any point), ``started``, ``ended``, and the peak concurrency in one
    second, ``peak_open``, first reached at ``peak_time``.

    Sessions are clipped to each period they overlap, so the sweep line runs per period.
    """
    period_start = F.col("period_start")
    beg_time = F.col("beg_time")
    end_time = F.col("end_time")
    periods = F.sequence(
        round_down(beg_time, period), round_down(end_time, period), F.lit(period)
    )

    def make_event(second: Column, delta: int, is_unclipped: Column) -> Column:
        return F.struct(
            second.alias("second"),
            F.lit(delta).alias("step"),
            is_unclipped.alias("is_real"),
        )

    open_event = make_event(
        F.greatest(beg_time, period_start), 1, beg_time >= period_start
    )
    close_event = make_event(
        F.least(end_time + 1, period_start + period),
        -1,
        end_time < period_start + period,
    )
    is_open_event = F.col("step") == 1
    is_unclipped = F.col("is_real")
    sweep_window = Window.partitionBy(*keys, "period_start").orderBy("second")
    peak = F.max(F.struct("open", (-F.col("second")).alias("earliness")))
    return (
        sessions.select(
            *keys, beg_time, end_time, F.explode(periods).alias("period_start")
        )
        .select(*keys, period_start, F.inline(F.array(open_event, close_event)))
        .groupBy(*keys, period_start, "second")
        .agg(
            F.sum("step").alias("net"),
            F.count_if(is_open_event).alias("open_sessions"),
            F.count_if(is_open_event & is_unclipped).alias("started"),
            F.count_if(~is_open_event & is_unclipped).alias("ended"),
        )
        .withColumn("open", F.sum("net").over(sweep_window))
        .groupBy(*keys, period_start)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("open_sessions", "started", "ended")
            ],
            peak["open"].alias("peak_open"),
            (-peak["earliness"]).alias("peak_time"),
        )
    )


def throttle_events(df: DataFrame, keys: Sequence[str], spacing: int) -> DataFrame:
    """Select each key's first ``epoch_ts``, then repeatedly the next at least ``spacing`` later.

    Each selection depends on the previous one, but a key is never processed in a single task. Time
    blocks are processed in parallel, building one chain of selections per candidate first event.
    Pointer jumping then finds the reachable chains, in ten passes for two years without a gap.
    """
    if spacing < 1:
        raise ValueError(f"spacing must be at least one second, not {spacing}")
    chains, jump_count = materialize_with_metric(
        _throttle_within_blocks(df, keys, spacing), F.count("onward")
    )
    chain_keys = [*keys, "entry"]
    reachable = chains.filter("is_certain").select(*chain_keys)
    jumps = chains.select(*chain_keys, "onward").dropna()
    while jump_count:
        reachable = materialize(
            reachable.union(jumps.join(reachable, chain_keys).select(*keys, "onward"))
        )
        jump_targets = jumps.selectExpr(*keys, "entry as origin", "onward as entry")
        doubled_jumps = jump_targets.join(jumps, chain_keys).selectExpr(
            *keys, "origin as entry", "onward"
        )
        jumps, jump_count = materialize_with_count(doubled_jumps)
    return chains.join(reachable, chain_keys, "left_semi").select(
        *keys, F.explode("picks").alias("epoch_ts")
    )


def _throttle_within_blocks(
    df: DataFrame, keys: Sequence[str], spacing: int
) -> DataFrame:
    """Compute the selected events (``picks``) for each block and candidate first event (``entry``).

    ``onward`` points to the entry of the next chain. After a gap of at least ``spacing``, a block's
    entry is known to be selected (``is_certain``), and no ``onward`` points to it.
    """
    picks_per_block = max(min(DAY // spacing, _PICKS_PER_BLOCK), 1)
    block_width = spacing * picks_per_block
    strides = F.lit([1 << power for power in reversed(range(block_width.bit_length()))])

    def bisect_left(timestamps: Column, target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            next_index = index + stride
            return F.when(
                F.get(timestamps, next_index - 1) < target, next_index
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    def find_next_event(timestamps: Column, selected: Column) -> Column:
        return F.get(
            timestamps, bisect_left(timestamps, F.element_at(selected, -1) + spacing)
        )

    def build_chain(entry: Column) -> Column:
        def append_next(selected: Column, _: Column) -> Column:
            extended = F.array_append(selected, find_next_event(timestamps, selected))
            return F.when(
                F.element_at(selected, -1) + spacing <= last_ts, extended
            ).otherwise(selected)

        steps = F.array_repeat(F.lit(0), bucket(last_ts - entry, spacing).cast("int"))
        selected = F.aggregate(steps, F.array(entry).cast("array<bigint>"), append_next)
        return F.struct(entry.alias("entry"), selected.alias("picks"))

    timestamps = F.col("seconds")
    last_ts = F.col("last")
    block_window = Window.partitionBy(*keys).orderBy("block")
    ambiguous_count = bisect_left(timestamps, F.col("last_before") + spacing)
    candidate_entries = F.when(~F.col("is_certain"), F.col("entries"))
    # A chain may skip the next block entirely and resume at the first event of the one after it.
    next_entries = F.array_append(
        F.lead(candidate_entries).over(block_window),
        F.lead(candidate_entries[0], 2).over(block_window),
    )
    return (
        df.groupBy(*keys, bucket("epoch_ts", block_width).alias("block"))
        .agg(
            F.sort_array(F.collect_set("epoch_ts")).alias("seconds"),
            F.max("epoch_ts").alias("last"),
        )
        .withColumn("last_before", F.lag(last_ts).over(block_window))
        .withColumns(
            {
                "is_certain": ambiguous_count == 0,
                "entries": F.slice(timestamps, 1, ambiguous_count + 1),
            }
        )
        .withColumn("ahead", next_entries)
        .repartition(*keys, "block")
        .select(
            *keys, "is_certain", "ahead", F.inline(F.transform("entries", build_chain))
        )
        .withColumn("onward", find_next_event(F.col("ahead"), F.col("picks")))
        .drop("ahead")
    )
