"""Tests for reading and parsing log lines, using synthetic and deliberately malformed input."""

import gzip
import random
import time

from footfall.sources.log_lines import FIELDS, parse_lines, read_lines
from tests.compare import collect_rows
from tests.made_up import line, request

VALID_LINE = line(request())


def parsed(frame, lines):
    """Return a mapping from each successfully parsed line to its fields."""
    parsed_df = parse_lines(
        frame("line string, value string", [(text, text) for text in lines])
    )
    return {
        row.line: tuple(row[field] for field in FIELDS) for row in parsed_df.collect()
    }


def parse_expected_fields(text):
    """Parse a line by string splitting and return its fields, or None if it is malformed."""
    *head, rest = text.split(" ", 11)
    quoted_parts = rest.split('"', 4)
    if (
        len(head) < 11
        or len(quoted_parts) < 5
        or quoted_parts[0]
        or quoted_parts[2] != " "
    ):
        return None
    tls_prefix, *tls_fields = quoted_parts[4].split(" ")
    tokens = head + tls_fields
    if (
        tls_prefix
        or len(tls_fields) != 2
        or "" in tokens
        or set("".join(tokens)) & set("\t\n\v\f\r")
    ):
        return None
    endpoints = []
    for host_port in head[2:4]:
        colon_index = host_port.rfind(":", 1, -1)
        if colon_index < 0:
            return None
        endpoints += [host_port[:colon_index], host_port[colon_index + 1 :]]
    return (
        *head[:2],
        *endpoints,
        *head[4:],
        quoted_parts[1],
        quoted_parts[3],
        *tls_fields,
    )


def test_edge_case_fields_round_trip(frame):
    requests = [
        request(),
        request(client_ip="2001:db8::1"),
        request(ua="", request="", ssl_cipher="-", ssl_protocol="-"),
        request(time="junk", request="-", elb='quo"te', ssl_protocol='"'),
        request(ua=" two  spaces\tand a tab ", elb="no\xa0break "),
        request(path="/" + "é" * 50_000),
    ]
    assert parsed(frame, map(line, requests)) == {
        line(fields): fields for fields in requests
    }


def test_malformed_lines_are_dropped(frame):
    lines = [
        "",
        " ",
        "two tokens",
        VALID_LINE + " ",
        VALID_LINE + " extra",
        VALID_LINE + "\n",
        " " + VALID_LINE,
        VALID_LINE[:-8],
    ]
    lines += [
        VALID_LINE.replace("172.16.0.1:80", "-"),
        line(request(ua='a "quoted" word')),
    ]
    assert parsed(frame, lines) == {}


def test_fuzzed_lines_match_reference_parser(frame):
    rng = random.Random(3)
    lines = set()
    for _ in range(4000):
        text = list('t e a:1 b::2 1 2 3 4 5 6 7 "G / H" "u" c p')
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(text))
            text[position : position + rng.randrange(2)] = rng.choice(
                ["", *' ::"x\t\v\x85é\U0001f6d2']
            )
        lines.add("".join(text))
    expected = {
        text: fields for text in lines if (fields := parse_expected_fields(text))
    }
    assert len(expected) > 200
    assert parsed(frame, lines) == expected


def test_line_with_many_colons_is_rejected_without_catastrophic_backtracking(frame):
    start_time = time.monotonic()
    assert (
        parsed(frame, [f"t e {':' * 200_000} {':' * 200_000} and too few items"]) == {}
    )
    assert time.monotonic() - start_time < 30


def test_nested_and_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "a.log").write_bytes(b"one\r\n\ntwo")
    (tmp_path / "2024" / "b.log.gz").write_bytes(gzip.compress(b"one\n"))
    assert collect_rows(read_lines(spark, str(tmp_path))) == {
        ("one",): 2,
        ("",): 1,
        ("two",): 1,
    }
