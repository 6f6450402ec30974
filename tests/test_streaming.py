"""Tests for when streaming jobs emit results and how they recover from restarts and failures."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.times import DAY, HOUR
from footfall.sources.streams import read_log_stream, read_table_stream
from footfall.sources.tables import SCHEMAS
from footfall.streaming.intake import BeaconDeduplicator, LogIngest
from footfall.streaming.monitoring import AbandonedCarts, BurstAlerts, TrafficWindows
from footfall.streaming.sessions import Leaderboard, StreamingSessionizer
from tests.compare import assert_same_table, collect_rows, run_sql
from tests.made_up import (
    START_EPOCH_SECONDS,
    SHOP_BASE_URL,
    make_arrow_table,
    line,
    moment,
    request,
)
from tests.queries import SQL_STATEMENTS, run_concurrently

# Jobs whose results could depend on micro-batch boundaries.
BATCHED_JOBS = {
    "stream_sessions": StreamingSessionizer,
    "stream_burst_alerts": BurstAlerts,
    "stream_abandoned_carts": AbandonedCarts,
}


class StreamingJobHarness:
    """Feeds synthetic files to a streaming job, recreating and restarting it for each file."""

    def __init__(self, spark, base_dir, kind):
        self.spark = spark
        self.folder = base_dir
        self.kind = kind

    def job(self):
        stream_df = read_table_stream(
            self.spark, str(self.folder / "inbox"), self.kind.source
        )
        return self.kind(stream_df, str(self.folder / "output"))

    def deliver(self, rows, failing_table=None):
        """Process one file. If ``failing_table`` is set, its commit fails on the first attempt."""
        job = self.job()
        input_path = (
            self.folder / "inbox" / f"{len(list(self.folder.glob('inbox/*')))}.parquet"
        )
        pq.write_table(make_arrow_table(SCHEMAS[self.kind.source], rows), input_path)
        if failing_table:
            table = getattr(job, failing_table)
            getattr(table, "changes", table).commit = made_up_failure
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                job.catch_up()
        self.job().catch_up()
        return sorted(self.job().result().collect())

    def finish(self):
        self.job().finish()
        return sorted(self.job().result().collect())

    def untimely(self):
        return self.spark.read.parquet(str(self.folder / "output" / "untimely"))


def made_up_failure(*_):
    raise OSError("made-up failure")


def make_log_file_rows(delivered_ts, *requests):
    lines = [fields if isinstance(fields, str) else line(fields) for fields in requests]
    return [
        (f"{delivered_ts}.log", line_no, moment(delivered_ts), text)
        for line_no, text in enumerate(lines, 1)
    ]


def make_beacon(hit_id, event_ts, received_ts, cookie=1, path="/"):
    return (
        hit_id,
        moment(event_ts),
        moment(received_ts),
        cookie,
        None,
        None,
        None,
        None,
        SHOP_BASE_URL + path,
    )


def test_lines_are_ingested_exactly_once_after_partial_batch_failure(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LogIngest)
    hits = harness.deliver(
        make_log_file_rows(50, request(1), "junk", request(time="junk")), "rejects"
    )
    assert [(hit.line_no, hit.epoch_ts) for hit in hits] == [(1, 1)]
    assert collect_rows(harness.job().rejects.read(), "line_no") == {(2,): 1, (3,): 1}


def test_resent_beacons_are_deduplicated_regardless_of_delay(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, BeaconDeduplicator)
    harness.deliver([make_beacon(1, 10**10, 20), make_beacon(1, 0, 30, cookie=2)])
    stored_beacons = harness.deliver(
        [make_beacon(1, 5, 10**9, cookie=3), make_beacon(2, 6, 10**9)], "beacons"
    )
    assert [row[:4] for row in stored_beacons] == [(1, 20, 10**10, 1), (2, 10**9, 6, 1)]


def test_session_is_emitted_once_no_on_time_hit_can_change_it(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, StreamingSessionizer)
    assert (
        harness.deliver(
            make_log_file_rows(3000, *[request(ts, "a") for ts in (100, 1898, 2798)])
        )
        == []
    )
    assert harness.deliver(make_log_file_rows(8198, request(8198, "b"))) == []
    bridging_hit = request(999, "a")
    late_hit = request(998, "c")
    future_hit = request(8199, "c")
    assert (
        harness.deliver(make_log_file_rows(8198, bridging_hit, late_hit, future_hit))
        == []
    )
    merged_session = ("a", 100, 1898, 1798, 3)
    assert harness.deliver(make_log_file_rows(10_000, request(10_000, "b"))) == [
        merged_session
    ]
    open_sessions = [
        ("a", 2798, 2798, 0, 1),
        ("b", 8198, 8198, 0, 1),
        ("b", 10_000, 10_000, 0, 1),
    ]
    assert harness.finish() == [merged_session, *open_sessions]
    assert collect_rows(harness.untimely(), "value") == {
        (line(late_hit),): 1,
        (line(future_hit),): 1,
    }


def test_leaderboard_updates_on_late_hit(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, Leaderboard)
    first_batch = make_log_file_rows(
        2000, request(0, "a"), request(1000, "a"), request(0, "b"), request(5, "b")
    )
    assert harness.deliver(first_batch) == [(1, "b", 5, 1), (2, "a", 0, 2)]
    late_batch = make_log_file_rows(10**6, request(500, "a"))
    assert harness.deliver(late_batch, "totals") == [(1, "a", 1000, 1), (2, "b", 5, 1)]


def test_window_counts_are_preserved_after_failure(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, TrafficWindows)
    harness.deliver(make_log_file_rows(1000, request(899, "a")))
    second_batch = make_log_file_rows(
        8000, request(900, "b", elb_status_code="503"), request(800, "late")
    )
    windows = [row[1:] for row in harness.deliver(second_batch, "windows")]
    assert windows == [(0, 1, 0, 1), (300, 2, 1, 2), (600, 2, 1, 2), (900, 1, 1, 1)]
    assert harness.untimely().count() == 1


def test_burst_alert_waits_for_delayed_hits_and_is_emitted_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, BurstAlerts)
    assert (
        harness.deliver(
            make_log_file_rows(200, *[request(100, "a")] * 19, request(130, "a"))
        )
        == []
    )
    delayed_hits = [request(41, "a"), *[request(999, "a")] * 20, request(1000, "a")]
    assert harness.deliver(make_log_file_rows(7240, *delayed_hits)) == []
    assert harness.deliver(make_log_file_rows(7320, request(7320, "b")), "ledger") == [
        ("a", 100, 20)
    ]
    assert harness.finish() == [("a", 100, 20), ("a", 1000, 21)]


def test_cart_is_abandoned_only_when_no_on_time_purchase_can_arrive(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, AbandonedCarts)
    assert (
        harness.deliver([make_beacon(n, 100.5, 101, n, "/cart") for n in (1, 1, 2, 3)])
        == []
    )
    purchase_times = {1: 1000.5, 2: 1000.499999, 3: 100.5}
    purchases = [
        make_beacon(10 + n, ts, 7000, n, "/checkout/done?x")
        for n, ts in purchase_times.items()
    ]
    assert harness.deliver(purchases) == []
    abandoned_carts = [(1, 1, 100), (3, 3, 100)]
    assert (
        harness.deliver([make_beacon(4, 9000, 9000, 4, "/cart")], "ledger")
        == abandoned_carts
    )
    assert harness.finish() == [*abandoned_carts, (4, 4, 9000)]


@pytest.fixture(scope="module")
def after_an_old_file(spark, tmp_path_factory):
    """Run each job to completion on two recent log files, then one modified 30 days earlier."""

    def run_job(case):
        kind, base_dir = case
        job = kind(
            read_log_stream(spark, str(base_dir / "inbox")), str(base_dir / "output")
        )
        for client, epoch_ts in [
            ("a", START_EPOCH_SECONDS),
            ("b", START_EPOCH_SECONDS + 1),
            ("old", START_EPOCH_SECONDS - 30 * DAY),
        ]:
            (base_dir / client).write_text(line(request(epoch_ts, client)))
            os.utime(base_dir / client, (epoch_ts + 60, epoch_ts + 60))
            (base_dir / client).rename(base_dir / "inbox" / client)
            job.catch_up()
        job.finish()
        return job, base_dir / "inbox"

    job_classes = [
        LogIngest,
        Leaderboard,
        StreamingSessionizer,
        TrafficWindows,
        BurstAlerts,
    ]
    yield from run_concurrently(
        run_job, {kind: (kind, tmp_path_factory.mktemp("live")) for kind in job_classes}
    )


@pytest.mark.parametrize("kind", [LogIngest, Leaderboard])
def test_files_are_ingested_regardless_of_age(after_an_old_file, kind):
    job, _ = after_an_old_file[kind].result()
    assert collect_rows(job.result(), "client_ip") == {
        ("a",): 1,
        ("b",): 1,
        ("old",): 1,
    }


@pytest.mark.parametrize(
    ("kind", "counted"),
    [(StreamingSessionizer, 2), (TrafficWindows, 6), (BurstAlerts, 0)],
)
def test_old_file_that_appears_on_time_goes_to_side_output(
    after_an_old_file, kind, counted
):
    job, _ = after_an_old_file[kind].result()
    assert sum(row.hits for row in job.result().collect()) == counted
    assert collect_rows(job.untimely.read(), "file_name") == {("old",): 1}


@pytest.mark.parametrize("kind", [StreamingSessionizer, BurstAlerts])
def test_input_after_finish_raises_error(after_an_old_file, kind):
    job, input_dir = after_an_old_file[kind].result()
    job.finish()
    (input_dir / "more").write_text(line(request()))
    with pytest.raises(StreamingQueryException, match="was finished"):
        job.catch_up()


@pytest.fixture(scope="module")
def long_runs(spark, frame, odd_data, tmp_path_factory):
    carts_job = AbandonedCarts(
        frame(SCHEMAS["cookie_hits"], []), str(tmp_path_factory.mktemp("carts"))
    )

    def run_many_triggers():
        batch_counts = []
        for batch_id in range(50):
            cart_view = make_beacon(
                batch_id, batch_id * HOUR, batch_id * HOUR, path="/cart"
            )
            carts_job.process(frame(SCHEMAS["cookie_hits"], [cart_view]), batch_id)
            batch_counts.append(
                (len(carts_job.admitted.batches()), len(carts_job.ledger.batches()))
            )
        carts_job.publish_rest()
        return batch_counts, collect_rows(carts_job.result(), "hit_id")

    def make_small_batch_replay(job_class):
        return lambda: job_class.replay(spark, odd_data, 7).toArrow()

    replays = {
        name: make_small_batch_replay(job_class)
        for name, job_class in BATCHED_JOBS.items()
    }
    yield from run_concurrently(
        lambda task: task(), {"many triggers": run_many_triggers, **replays}
    )


def test_state_size_stays_bounded_over_many_triggers(long_runs):
    batch_counts, emitted_rows = long_runs["many triggers"].result()
    assert set(batch_counts[4:]) == {(4, 2)}
    assert emitted_rows == {(batch_id,): 1 for batch_id in range(50)}


@pytest.mark.parametrize("name", BATCHED_JOBS)
def test_small_batch_replay_matches_reference_sql(name, long_runs, odd_data):
    assert_same_table(long_runs[name].result(), run_sql(odd_data, SQL_STATEMENTS[name]))
