"""Tests for the output files and rerun behavior of the batch jobs."""

import json

import pyarrow.parquet as pq
import pytest

from footfall.plans.exports import client_timeline, session_json_export
from footfall.plans.incremental import LogLoader, ProfileTable, SessionTable
from footfall.plans.ingest import write_typed_log
from footfall.plans.quality import log_quarantine, repeated_line_removal
from footfall.sources.hits import requests_to_hits
from footfall.sources.tables import SCHEMAS
from tests.compare import collect_rows
from tests.made_up import START_EPOCH_SECONDS, line, request


def test_typed_log_is_overwritten_on_rerun_and_preserved_on_failure(
    spark, frame, tmp_path
):
    lines_df = frame(
        "value string", [(line(request()),), (line(request(time="junk")),), ("bad",)]
    )
    write_typed_log(lines_df, str(tmp_path))
    first_run_rows = collect_rows(spark.read.parquet(str(tmp_path)))
    assert write_typed_log(lines_df, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('made-up failure')) as value"
        )
        write_typed_log(failing_df, str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path))) == first_run_rows
    assert (tmp_path / "batch=0" / "log_date=2024-03-11").is_dir()
    assert write_typed_log(lines_df.limit(1), str(tmp_path)).count() == 1


def test_quarantine_partitions_by_reason_and_preserves_all_lines(
    spark, odd_data, tmp_path
):
    output_dir = tmp_path / "lines"
    log_quarantine(spark, odd_data, str(output_dir))
    reasons = {
        path.name[len("reason=") :]
        for path in output_dir.glob("status=quarantined/reason=*")
    }
    assert reasons == {"blank", "no_backend", "malformed", "bad_time", "no_url"}
    columns = ["file_name", "line_no", "value"]
    source_df = spark.read.parquet(f"{odd_data}/elb_log.parquet")
    assert collect_rows(spark.read.parquet(str(output_dir)), *columns) == collect_rows(
        source_df, *columns
    )


@pytest.mark.parametrize("job", [log_quarantine, client_timeline, session_json_export])
def test_job_fails_without_modifying_existing_output_dir(
    spark, odd_data, tmp_path, job
):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        job(spark, odd_data, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_deduplicated_lines_are_written_once(spark, odd_data, tmp_path):
    deduplicated_df = repeated_line_removal(spark, odd_data, str(tmp_path / "kept"))
    output_text = "".join(file.read_text() for file in tmp_path.glob("kept/part-*"))
    assert sorted(output_text.split("\n")[:-1]) == sorted(
        {row.value for row in deduplicated_df.collect()}
    )


def test_timeline_is_globally_sorted_across_part_files(spark, odd_data, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_rows = sorted(
        client_timeline(session, odd_data, str(tmp_path / "timeline")).collect()
    )
    files = sorted(tmp_path.glob("timeline/part-*"))
    stored_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 2
    assert numbered_rows == [
        (row_number, *hit) for row_number, hit in enumerate(stored_rows, start=1)
    ]


def test_export_splits_large_session_into_records_in_begin_date_partition(
    spark, odd_data, tmp_path
):
    session_json_export(spark, odd_data, str(tmp_path / "export"))
    files = tmp_path.glob("export/begin_date=2024-03-11/part-*")
    records = [
        json.loads(text) for file in files for text in file.read_text().splitlines()
    ]
    sizes = {
        r["record_no"]: len(r["hit_list"])
        for r in records
        if r["client_ip"] == "6.6.6.6"
    }
    assert sizes == {1: 1000, 2: 1000, 3: 100}


def test_loader_ingests_each_file_exactly_once_after_interruption(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_loader():
        return LogLoader(
            spark, str(input_dir), str(tmp_path / "hits"), files_per_load=2
        )

    assert make_loader().run() == 0
    file_names = ["a.log", "b [1]+%41.log", "c.log"]
    for name in file_names:
        (input_dir / name).write_text(f"{line(request())}\nnot a log line\n")
    next(make_loader().stage())
    assert make_loader().hits.read().count() == 0
    assert make_loader().run() == 3

    (input_dir / "late.log").write_text(line(request(START_EPOCH_SECONDS - 1)))
    (input_dir / "no hits.log").write_text("junk")
    assert [make_loader().run(), make_loader().run()] == [2, 0]
    stored_df = make_loader().hits.read().selectExpr("file_name", "day(log_date)")
    assert collect_rows(stored_df) == {
        ("late.log", 10): 1,
        **{(name, 11): 1 for name in file_names},
    }


def test_loader_lists_input_dir_once_per_run(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in "abc":
        (tmp_path / "inbox" / name).write_text(line(request()))
    loader = LogLoader(
        spark, str(tmp_path / "inbox"), str(tmp_path / "hits"), files_per_load=1
    )
    staged_loads = loader.stage()
    next(staged_loads)
    (tmp_path / "inbox" / "for the next run").write_text(line(request()))
    assert len(list(staged_loads)) == 2


def merge_batches(frame, table, batches):
    for batch_id, requests in batches:
        table.merge(batch_id, requests_to_hits(frame(SCHEMAS["access_log"], requests)))
    return collect_rows(table.read())


def test_late_hit_merges_stored_sessions_idempotently(spark, frame, tmp_path):
    batches = [
        (1, [request(1000), request(2500), request(9000)]),
        *[(2, [request(1700)])] * 2,
    ]
    assert merge_batches(frame, SessionTable(spark, str(tmp_path)), batches) == {
        ("10.0.0.1", 1000, 2500, 1500, 3): 1,
        ("10.0.0.1", 9000, 9000, 0, 1): 1,
    }


def test_late_hit_does_not_overwrite_latest_user_agent(spark, frame, tmp_path):
    late_requests = [request(5, ua="Zebra"), request(90_000, ua="Zebra")]
    batches = [
        (1, [request(100_000, ua="Fox")]),
        (2, late_requests),
        (2, late_requests),
    ]
    assert merge_batches(frame, ProfileTable(spark, str(tmp_path)), batches) == {
        ("10.0.0.1", 5, 100_000, 3, 2, "Fox"): 1
    }
