"""Tests that expiry deletes old hits and preserves sessions, even when interrupted or rerun."""

import datetime

import pyarrow.parquet as pq
import pytest

from footfall.plans.retention import RetainedLog
from footfall.sources.hits import requests_to_hits
from footfall.sources.tables import SCHEMAS
from tests.made_up import START_EPOCH_SECONDS, request

CUTOFF = datetime.date(2024, 3, 11)
NEXT_CUTOFF = datetime.date(2024, 3, 12)

# Hit offsets in seconds from the first cutoff. Client a's second session spans that cutoff.
SECONDS = {"a": [-90_000, -89_999, -1000, -101, 798, 90_000], "b": [-1, 899]}
SESSIONS = [
    ("a", 1, -90_000, -89_999, 2),
    ("a", 2, -1000, 798, 3),
    ("a", 3, 90_000, 90_000, 1),
    ("b", 1, -1, -1, 1),
    ("b", 2, 899, 899, 1),
]


@pytest.fixture
def log(spark, frame, tmp_path):
    requests = [
        request(START_EPOCH_SECONDS + n, client)
        for client, offsets in SECONDS.items()
        for n in offsets
    ]
    retained_log = RetainedLog(spark, str(tmp_path))
    retained_log.store(requests_to_hits(frame(SCHEMAS["access_log"], requests)))
    return retained_log


def stored_hits(log):
    """Assert that the sessions are otherwise unchanged and return each one's stored hit count."""
    rows = sorted(log.sessions().collect())
    actual = [
        (
            *row[:2],
            row.beg_time - START_EPOCH_SECONDS,
            row.end_time - START_EPOCH_SECONDS,
            row.hits,
        )
        for row in rows
    ]
    assert actual == SESSIONS
    return [row.stored_hits for row in rows]


def read_stored_second_offsets(base_dir):
    tables = [
        pq.read_table(file) for file in (base_dir / "hits").rglob("part-*.parquet")
    ]
    return sorted(
        second - START_EPOCH_SECONDS
        for table in tables
        for second in table["epoch_ts"].to_pylist()
    )


def test_expire_deletes_old_hits_except_in_open_sessions(log, spark, tmp_path):
    assert log.expire(CUTOFF) == []
    assert stored_hits(log) == [0, 3, 1, 0, 1]
    assert read_stored_second_offsets(tmp_path) == [-1000, -101, 798, 899, 90_000]

    for cutoff in (NEXT_CUTOFF, NEXT_CUTOFF, CUTOFF):
        log.expire(cutoff)
    assert stored_hits(log) == [0, 0, 1, 0, 0]
    assert read_stored_second_offsets(tmp_path) == [90_000]
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 4


@pytest.mark.parametrize(
    ("table", "after_stop"), [("hits", [2, 3, 1, 1, 1]), ("archive", [0, 3, 1, 0, 1])]
)
def test_interrupted_expiry_completes_on_retry(
    log, spark, tmp_path, monkeypatch, table, after_stop
):
    def interrupt_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(getattr(log, table), "commit", interrupt_commit)
    with pytest.raises(InterruptedError):
        log.expire(CUTOFF)
    restarted_log = RetainedLog(spark, str(tmp_path))
    assert stored_hits(restarted_log) == after_stop

    assert restarted_log.expire(CUTOFF) == []
    assert stored_hits(restarted_log) == [0, 3, 1, 0, 1]
    assert read_stored_second_offsets(tmp_path) == [-1000, -101, 798, 899, 90_000]
    assert restarted_log.archive.read().count() == 2


def test_expire_soft_deletes_and_returns_partitions_from_previous_run(
    log, tmp_path, begin_new_run
):
    begin_new_run()
    assert (
        log.expire(CUTOFF) == sorted(map(str, tmp_path.glob("hits/batch=0/day=*")))[:2]
    )
    assert stored_hits(log) == [0, 3, 1, 0, 1]
