"""Tests for the command-line interface, using synthetic log files."""

import os
from pathlib import Path

import pytest

from footfall.cli import main
from tests.compare import collect_rows
from tests.made_up import START_EPOCH_SECONDS, line, request
from tests.queries import QUERIES

LONG_IPV6_ADDRESS = "2001:db8:1234:5678:9abc:def0:1234:5678"


@pytest.fixture
def logs(spark, tmp_path):
    requests = [
        request(START_EPOCH_SECONDS + n, LONG_IPV6_ADDRESS, f"/{n}", client_port=str(n))
        for n in (0, 100)
    ]
    log_file = tmp_path / "logs" / "one.log"
    log_file.parent.mkdir()
    log_file.write_text(
        "\n".join([*map(line, [*requests, request(), request(time="junk")]), "junk"])
    )
    os.utime(log_file, (START_EPOCH_SECONDS + 600, START_EPOCH_SECONDS + 600))
    return str(log_file.parent)


def test_report_prints_six_reports_without_truncation(logs, capsys):
    main(["report", logs, "--top", "1"])
    reports = [
        block.splitlines() for block in capsys.readouterr().out.strip().split("\n\n")
    ]
    assert [[row.split() for row in report[3:]] for report in reports] == [
        [[LONG_IPV6_ADDRESS, "1", "2"]],
        [
            ["10.0.0.1", "1", str(START_EPOCH_SECONDS), str(START_EPOCH_SECONDS), "0"],
            [
                LONG_IPV6_ADDRESS,
                "1",
                str(START_EPOCH_SECONDS + 100),
                str(START_EPOCH_SECONDS),
                "100",
            ],
        ],
        [["50.0"]],
        [["10.0.0.1", "0.0"], [LONG_IPV6_ADDRESS, "100.0"]],
        [
            [
                LONG_IPV6_ADDRESS,
                "1",
                str(START_EPOCH_SECONDS + 100),
                str(START_EPOCH_SECONDS),
                "100",
            ]
        ],
        [[LONG_IPV6_ADDRESS, "100"]],
    ]


@pytest.mark.parametrize(
    ("options", "count"),
    [([], 2), (["--gap", "100"], 3), (["--by", "client_ip", "client_port"], 3)],
)
def test_sessions_accepts_gap_and_key_options(spark, logs, tmp_path, options, count):
    main(["sessions", logs, "--output", f"{tmp_path}/sessions", *options])
    assert spark.read.parquet(f"{tmp_path}/sessions").count() == count


def test_load_skips_already_loaded_files(logs, tmp_path, capsys):
    for _ in range(2):
        main(["load", logs, f"{tmp_path}/hits"])
    assert capsys.readouterr().out == "loaded 1 new files\nloaded 0 new files\n"


def test_stream_sessionizes_incoming_text_files(spark, logs, tmp_path):
    main(["stream", "sessions", logs, f"{tmp_path}/live", "--finish"])
    sessions_df = spark.read.parquet(f"{tmp_path}/live/sessions")
    session_lengths = collect_rows(sessions_df, "client_ip", "ses_len")
    assert session_lengths == {(LONG_IPV6_ADDRESS, 100): 1, ("10.0.0.1", 0): 1}


def test_run_prints_query_result(spark, small_data, capsys):
    main(["run", "avg_session_length", small_data])
    assert "avg_ses_len" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [row.split()[0] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_rejects_invalid_gap(capsys):
    with pytest.raises(SystemExit):
        main(["report", "any.log", "--gap", "0"])
    assert "not a whole number above 0" in capsys.readouterr().err
