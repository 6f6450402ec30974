"""Tests for the executed plan properties that determine whether a query scales to large data."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY
from footfall.models.url_templates import count_session_templates
from footfall.operators import sessions as session_operators
from footfall.operators.sessions import activity_spans, sessions, with_sessions
from footfall.operators.shuffles import skew_join
from footfall.operators.timeline import (
    pauses,
    assign_session_positions,
    with_previous_hit,
)
from footfall.operators.trails import trail_steps
from footfall.plans.engagement import with_time_rank
from footfall.plans.exports import session_json_export, build_session_records
from footfall.plans.identity import aggregate_visitor_engagement
from footfall.plans.incremental import ProfileTable, SessionTable
from footfall.plans.navigation import companion_pages
from footfall.plans.page_graph import build_page_graph
from footfall.plans.traffic import peak_rates
from footfall.storage.scratch import measured
from tests.compare import collect_rows
from tests.queries import QUERIES
from tests.shuffled import get_executed_plan_nodes, collect_job_shuffles, shuffles

NUM_HITS = 60_000
NUM_PARTITIONS = 32


@pytest.fixture
def cluster(spark):
    """Return a SparkSession configured to plan small inputs as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def make_skewed_hits(session, flood):
    """Generate hits, a third from one client: duplicates if `flood` is set, otherwise distinct."""
    id_expr = "if(id % 3 = 0, 0, id)" if flood else "id"
    return session.range(0, NUM_HITS, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) as client_ip",
        f"{id_expr} * 3 as epoch_ts",
        "epoch_ts * 1000000 as epoch_us",
        f"concat('/', md5(string({id_expr}))) as url",
    )


@pytest.mark.parametrize("flood", [False, True])
@pytest.mark.parametrize(
    "operator",
    [
        sessions,
        pauses,
        peak_rates,
        trail_steps,
        lambda hits_df: build_session_records(hits_df, record_size=100),
        lambda hits_df: assign_session_positions(hits_df, details=["url"]),
        lambda hits_df: with_previous_hit(hits_df, details=["url"]),
    ],
)
def test_hot_client_does_not_skew_shuffle_partitions(cluster, operator, flood):
    for partition_sizes in shuffles(operator(make_skewed_hits(cluster, flood))):
        assert max(partition_sizes) < 3 * sum(partition_sizes) / NUM_PARTITIONS


@pytest.mark.parametrize(
    "operator",
    [
        partial(with_previous_hit, bundle_size=100),
        partial(with_sessions, lane_size=100),
    ],
)
def test_duplicate_hits_are_sessionized_across_many_partitions(cluster, operator):
    sessionized_df = operator(make_skewed_hits(cluster, flood=True))
    partition_counts = (
        sessionized_df.groupBy(F.spark_partition_id())
        .agg(F.count("user_session_id"))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == NUM_HITS
    assert max(count for _, count in partition_counts) < NUM_HITS / 8


def test_page_pair_partition_size_stays_bounded_as_input_grows(cluster, monkeypatch):
    monkeypatch.setattr(
        "footfall.operators.shuffles._COUNTED_ROWS", 5000, raising=False
    )
    cluster.conf.set("spark.sql.shuffle.partitions", 2)

    def get_max_partition_size(num_steps):
        steps_df = cluster.range(0, num_steps, 1, 2).selectExpr(
            "string(id div 20) as client_ip",
            "1 as user_session_id",
            "id % 20 + 1 as step_no",
            "md5(string(id)) as url",
        )
        return max(
            max(
                collect_job_shuffles(
                    partial(companion_pages, min_sessions=1), steps_df
                ),
                key=sum,
            )
        )

    assert get_max_partition_size(16_000) < 2 * get_max_partition_size(4000)


def test_skewed_slices_over_broadcast_limit_are_still_sessionized(cluster, monkeypatch):
    hits_df = cluster.range(0, 900, 1, 8).selectExpr(
        "string(id % 3) as client_ip", "id % 5 * 1000 as epoch_ts"
    )
    expected = collect_rows(with_sessions(hits_df))
    monkeypatch.setattr(session_operators, "_MAX_CROWDED_SLICES", 2)
    assert collect_rows(with_sessions(hits_df, lane_size=10)) == expected


def make_daily_hits(session, days, clients):
    """Generate one hit per client at noon on each of the given days."""
    noon_ts = F.explode(
        F.lit([day * DAY + DAY // 2 for day in days]).cast("array<bigint>")
    )
    hits_df = session.range(0, clients, 1, 8).select(
        F.col("id").cast("string").alias("client_ip"), noon_ts.alias("epoch_ts")
    )
    return hits_df.selectExpr("*", "epoch_ts * 1000000 as epoch_us", "'Fox' as ua")


def test_session_merge_prunes_partitions_with_many_outlier_dates(cluster, tmp_path):
    table = SessionTable(cluster, str(tmp_path))
    table.merge(0, make_daily_hits(cluster, range(1000, 1020), clients=200))
    assert len(list(tmp_path.rglob("*.parquet"))) == 20
    batch_df = make_daily_hits(cluster, [*range(0, 300, 3), 1007], clients=1)
    with measured(activity_spans(batch_df)) as spans:
        nearby_sessions_df = table.near(spans)
        scans = [
            node
            for node in get_executed_plan_nodes(nearby_sessions_df)
            if node.nodeName().startswith("Scan parquet")
        ]
        assert [scan.metrics().apply("numFiles").value() for scan in scans] == [1]
        assert nearby_sessions_df.count() == 1


def test_profile_merge_shuffles_only_clients_in_batch(cluster, tmp_path):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    profiles = ProfileTable(cluster, str(tmp_path))
    shuffle_sizes = []
    profiles.merge(0, make_daily_hits(cluster, [0], clients=50_000))
    profiles.merge(1, make_daily_hits(cluster, [1], clients=20_000))
    profiles.table.apply = lambda _, merged_df: shuffle_sizes.extend(
        map(sum, shuffles(merged_df))
    )
    profiles.merge(2, make_daily_hits(cluster, [2], clients=5))
    assert sum(shuffle_sizes) < 5_000


def test_export_writes_one_file_per_small_partition_regardless_of_task_count(
    cluster, small_data, tmp_path
):
    cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    session_json_export(cluster, small_data, str(tmp_path / "export"))
    assert {
        len(list(date_dir.glob("part-*")))
        for date_dir in tmp_path.glob("export/begin_date=*")
    } == {1}


def test_skew_join_splits_hot_key_between_two_aggregations(cluster):
    hits_df = make_skewed_hits(cluster, flood=False)
    counts_df = hits_df.groupBy("client_ip").count()
    result_df = (
        skew_join(hits_df, counts_df, ["client_ip"])
        .groupBy("client_ip", "count")
        .max("epoch_us")
    )
    assert "SortMergeJoin(skew=true)" in [
        node.nodeName() for node in get_executed_plan_nodes(result_df)
    ]


def ranks_of_idle_clients(numbers):
    return with_time_rank(
        numbers.selectExpr("md5(string(id)) as client_ip", "key as total_ses_len")
    )


def engagement_with_a_busy_cookie(numbers):
    columns = [
        "key as cookie_id",
        "bigint(null) as account_id",
        "timestamp_seconds(id) as ts",
    ]
    return aggregate_visitor_engagement(numbers.selectExpr(*columns))


def page_kinds_with_a_common_page(numbers):
    columns = [
        "md5(string(id)) as client_ip",
        "id as epoch_ts",
        "concat('/', key) as url",
    ]
    return count_session_templates(numbers.selectExpr(*columns))


def moves_to_the_home_page(numbers):
    columns = ["md5(string(id)) as url", "md5(string(key)) as next_url"]
    return build_page_graph(numbers.selectExpr(*columns)).moves


@pytest.mark.parametrize(
    "analysis",
    [
        ranks_of_idle_clients,
        engagement_with_a_busy_cookie,
        page_kinds_with_a_common_page,
        moves_to_the_home_page,
    ],
)
def test_lookup_uses_skew_join_for_hot_key(cluster, analysis):
    numbers = cluster.range(0, NUM_HITS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) as key"
    )
    plan_nodes = get_executed_plan_nodes(analysis(numbers))
    assert "SortMergeJoin(skew=true)" in [node.nodeName() for node in plan_nodes]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_clients_by_time", "value"),
        ("top_sessions_by_urls", "value"),
        ("late_hit_restatement", "delivered_at value"),
        ("session_bounds", "time client_ip"),
        ("client_total_time", "time client_ip"),
        ("gap_threshold_sweep", "time client_ip"),
        ("session_length_percentiles", "time client_ip"),
        ("sessionize_requests", "time client_ip request"),
        ("entry_exit_pages", "time client_ip request"),
        ("heavy_hitters", "time client_ip request ua"),
        ("shared_addresses", "hit_id ts received_at cookie_id client_ip"),
        ("cookie_address_spans", "hit_id ts received_at cookie_id client_ip"),
    ],
)
def test_input_is_scanned_once_with_column_pruning(cluster, small_data, name, columns):
    plan_nodes = get_executed_plan_nodes(QUERIES[name](cluster, small_data))
    schemas = [
        node.metadata().apply("ReadSchema")
        for node in plan_nodes
        if node.nodeName().startswith("Scan")
    ]
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [columns.split()]


@pytest.mark.parametrize(
    "name", ["page_click_depth", "visitor_stitching", "session_ids"]
)
def test_result_survives_loss_of_shuffle_outputs_and_cached_blocks(
    spark, small_data, name
):
    result_df = QUERIES[name](spark, small_data)
    expected = sorted(result_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert sorted(result_df.collect()) == expected
