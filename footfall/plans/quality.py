"""Data quality checks on the raw log: invalid lines, duplicates, late data and coverage gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.columns import bucket, round_down, sum_or_zero
from footfall.functions.sketches import set_fingerprint
from footfall.functions.times import DAY, MINUTE, utc_date
from footfall.operators.sessions import SESSION_GAP, SLICE, activity_spans, merge_spans
from footfall.operators.shuffles import skew_join
from footfall.operators.windows import with_running_total
from footfall.sources.hits import parse_lines_permissive, is_late, read_raw_hits
from footfall.sources.log_lines import is_well_formed, lacks_backend
from footfall.sources.tables import read_table
from footfall.storage.scratch import materialize, make_scratch_path

NO_REJECT_REASON = "none"

_LINES_PER_BLOCK = 100_000


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or ``NO_REJECT_REASON``."""
    malformed_reason = (
        F.when(F.trim("value") == "", "blank")
        .when(lacks_backend(), "no_backend")
        .otherwise("malformed")
    )
    reason = (
        F.when(~F.col("well_formed"), malformed_reason)
        .when(F.col("epoch_us").isNull(), "bad_time")
        .when(F.col("url").isNull(), "no_url")
        .otherwise(NO_REJECT_REASON)
    )
    return parse_lines_permissive(lines).select(*lines.columns, reason.alias("reason"))


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write lines partitioned by status, reconcile row counts and return the quarantined lines.

    The new directory ``path`` is written in a single pass. It contains the partitions
    ``status=usable`` and ``status=quarantined``, subpartitioned by reason.
    """
    status = (
        F.when(F.col("reason") == NO_REJECT_REASON, "usable")
        .otherwise("quarantined")
        .alias("status")
    )
    validated = with_reject_reason(lines).select(
        "file_name", "line_no", "value", status, "reason"
    )
    validated.write.partitionBy("status", "reason").parquet(path)

    stored = lines.sparkSession.read.schema(validated.schema).parquet(path)
    is_usable = F.col("status") == "usable"
    usable_count, quarantined_count = stored.agg(
        F.count_if(is_usable), F.count_if(~is_usable)
    ).first()
    expected_count = lines.count()
    if usable_count + quarantined_count != expected_count:
        raise RuntimeError(
            f"{path} holds {usable_count} usable and {quarantined_count} quarantined lines of {expected_count}"
        )
    return stored.filter(~is_usable).select("file_name", "line_no", "reason", "value")


def log_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their source and reject reason, so none is silently dropped."""
    lines = read_table(spark, data_dir, "elb_log")
    return quarantine_lines(lines, output or make_scratch_path(spark, "validated-log"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Compute statistics per log file. For duplicates, ``copy_of`` names the original file."""
    file_stats = materialize(
        parse_lines_permissive(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~F.col("well_formed")).alias("malformed"),
            F.count("epoch_ts").alias("hits"),
            F.min("epoch_ts").alias("first_time"),
            F.max("epoch_ts").alias("last_time"),
            F.count_if(is_late()).alias("late_hits"),
            F.min("delivered_at").alias("delivered_at"),
            F.bit_xor(F.xxhash64("value")).alias("checksum"),
        )
    )
    duplicates = _find_duplicate_files(lines, file_stats)
    return file_stats.drop("delivered_at", "checksum").join(
        duplicates, "file_name", "left"
    )


def _find_duplicate_files(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Find duplicate files by order-sensitive fingerprint, prefiltering on a cheap checksum."""
    match_keys = ["line_count", "checksum"]
    duplicate_keys = file_stats.groupBy(*match_keys).count().filter(F.col("count") > 1)
    candidates = file_stats.join(duplicate_keys, match_keys, "left_semi")
    numbered_lines = with_running_total(
        lines.join(candidates, "file_name", "left_semi"),
        "place",
        F.lit(1),
        keys=["file_name"],
        order=["line_no"],
        block=bucket("line_no", _LINES_PER_BLOCK),
    )
    fingerprints = materialize(
        numbered_lines.groupBy("file_name").agg(
            set_fingerprint("place", "value").alias("content"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    originals = fingerprints.groupBy("content").agg(
        F.min(F.struct("delivered_at", "file_name"))["file_name"].alias("copy_of")
    )
    return (
        skew_join(fingerprints, originals, ["content"])
        .filter(F.col("file_name") != F.col("copy_of"))
        .select("file_name", "copy_of")
    )


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's size, malformed lines, time range, late hits and duplicate status."""
    return audit_files(read_table(spark, data_dir, "elb_log"))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each well-formed line, with ``copies`` and ``files`` counts."""
    return (
        lines.filter(is_well_formed())
        .groupBy("value")
        .agg(
            F.min(F.struct("delivered_at", "file_name", "line_no")).alias("first"),
            F.count("*").alias("copies"),
            F.count_distinct("file_name").alias("files"),
        )
        .select("first.file_name", "first.line_no", "value", "copies", "files")
    )


def repeated_line_removal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate lines that were logged or delivered more than once and write the log as text."""
    deduplicated = materialize(
        deduplicate_lines(read_table(spark, data_dir, "elb_log"))
    )
    deduplicated.select("value").write.text(
        output or make_scratch_path(spark, "distinct-lines")
    )
    return deduplicated


def find_restated_sessions(hits: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return the sessions that contain late-arriving hits, and how those hits changed them.

    On-time and late hits are sessionized separately, and the two sets of sessions are then merged.
    """
    keys = ["client_ip", "is_late"]
    spans = activity_spans(hits.withColumn("is_late", is_late()), keys, gap)
    is_late_span = F.col("is_late")
    aggregates = [
        sum_or_zero(F.when(is_late_span, F.col("hits"))).alias("late_hits"),
        F.count_if(~is_late_span).alias("early_sessions"),
        sum_or_zero(F.when(~is_late_span, F.col("ses_len"))).alias("early_seconds"),
    ]
    effect = (
        F.when(F.col("early_sessions") == 0, "new")
        .when(F.col("early_sessions") > 1, "joined")
        .when(F.col("added_seconds") > 0, "extended")
        .otherwise("filled")
    )
    sessions_by_lateness = merge_spans(spans.repartition("client_ip"), keys, gap)
    return (
        merge_spans(sessions_by_lateness, gap=gap, aggregates=aggregates)
        .filter(F.col("late_hits") > 0)
        .withColumn("added_seconds", F.col("ses_len") - F.col("early_seconds"))
        .withColumn("effect", effect)
        .drop("user_session_id", "hits", "early_seconds")
    )


def late_hit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published sessions must be restated for late-arriving data, and by how much."""
    return find_restated_sessions(read_raw_hits(spark, data_dir))


def compute_daily_coverage(
    hits: DataFrame, gap: int = SESSION_GAP, max_idle_days: int = 90
) -> DataFrame:
    """Compute active minutes and idle periods per load balancer and date.

    An idle period is a run of minutes with no hits. Its full length counts on every date it
    overlaps, including dates with no hits. ``holes`` counts idle periods of at least ``gap``
    seconds: if lines were lost there, every open session was split in two.

    A load balancer is considered out of service before its first date, after its last, and between
    hits more than ``max_idle_days`` apart. An outlier timestamp from 1970 therefore adds one row
    rather than decades of rows.
    """
    minute = F.col(SLICE)
    minutes_per_day = DAY // MINUTE
    elb_window = Window.partitionBy("elb").orderBy(minute)
    day_start = round_down(minute, minutes_per_day)

    def null_if_out_of_service(adjacent_minute: Column) -> Column:
        return F.when(
            F.abs(adjacent_minute - minute) <= max_idle_days * minutes_per_day,
            adjacent_minute,
        )

    def build_interval(start: Column, end: Column, hit_count: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), hit_count.alias("hits"))

    leading_idle_start = F.coalesce(
        null_if_out_of_service(F.col("earlier")) + 1, day_start
    )
    trailing_idle_end = F.when(
        null_if_out_of_service(F.col("later")).isNull(), day_start + minutes_per_day
    )
    intervals = F.array(
        build_interval(leading_idle_start, minute, F.lit(0)),
        build_interval(minute, minute + 1, F.col("hits")),
        build_interval(minute + 1, trailing_idle_end, F.lit(0)),
    )
    days = F.sequence(
        bucket("start", minutes_per_day), bucket(F.col("end") - 1, minutes_per_day)
    )
    idle_minutes = F.when(F.col("hits") == 0, F.col("end") - F.col("start")).otherwise(
        0
    )
    return (
        activity_spans(hits, ["elb"], MINUTE)
        .withColumns(
            {
                "earlier": F.lag(minute).over(elb_window),
                "later": F.lead(minute).over(elb_window),
            }
        )
        .select("elb", F.inline(intervals))
        .filter(F.col("start") < F.col("end"))
        .withColumn("day", F.explode(days))
        .groupBy("elb", utc_date(F.col("day") * DAY).alias("log_date"))
        .agg(
            F.sum("hits").alias("hits"),
            F.count_if(F.col("hits") > 0).alias("active_minutes"),
            F.max(idle_minutes).alias("longest_silence"),
            F.count_if(idle_minutes * MINUTE >= gap).alias("holes"),
        )
    )


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each load balancer's log, which would silently shorten sessions."""
    return compute_daily_coverage(read_raw_hits(spark, data_dir))
