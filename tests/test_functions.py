"""Tests for column expressions on boundary and invalid values."""

import datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import fields, times, urls
from footfall.functions.columns import round_down
from footfall.functions.sketches import hll_sketch, set_fingerprint

NOON_EPOCH_US = 1_709_294_400_000_000


def log_micros(time):
    return F.unix_micros(times.log_instant(time))


TEXT_CASES = {
    log_micros: {
        "2024-03-01T12:00:00Z": NOON_EPOCH_US,
        "2024-03-01T12:00:00.5Z": NOON_EPOCH_US + 500_000,
        "2024-03-01T12:00:00.999999999Z": NOON_EPOCH_US + 999_999,
        "1969-12-31T23:59:59.5Z": -500_000,
        "2024-03-01T12:00:00.0000000001Z": None,
        "2024-03-01T12:00:00Z\n": None,
        "2024-03-01 12:00:00Z": None,
        "2024-03-01T12:00:00": None,
        "2024-03-01T24:00:00Z": None,
        "2024-03-01T23:59:60Z": None,
        "2023-02-29T12:00:00Z": None,
        "2024": None,
    },
    urls.request_url: {
        "GET https://a.example:443/A/?x=1?y=2 HTTP/1.1": "https://a.example:443/A/",
        "GET /a#top HTTP/1.1": "/a#top",
        "GET /a": "/a",
        "GET  /a": "",
        "GET ?q": "",
        "- - - ": "-",
        "-": None,
        "": None,
    },
    urls.url_path: {
        "https://a.example:443/cart": "/cart",
        "HTTP://a.example": "",
        "/go/http://b.example/x": "/go/http://b.example/x",
        "h2://a.example/x": "h2://a.example/x",
    },
    urls.is_page: {
        "/a.js": False,
        "/a.JPG": True,
        "/a.json": True,
        "": True,
        None: False,
    },
    urls.campaign_of: {
        "/?campaign=Spring%21&x=1": "Spring%21",
        "/?x=1&campaign=a?b&campaign=c": "a?b",
        "/?campaign=&campaign=b": None,
        "/?subcampaign=a": None,
        "/a&campaign=b": None,
    },
    fields.small_number: {
        "080": 80,
        "9" * 9: 999_999_999,
        "9" * 10: None,
        "+1": None,
        "٣": None,
    },
    fields.byte_count: {
        "9" * 18: int("9" * 18),
        "1" + "0" * 18: None,
        " 1": None,
        "-": None,
    },
    fields.duration: {
        "0.25": 0.25,
        "3": 3.0,
        "-1": None,
        "NaN": None,
        "1e3": None,
        ".5": None,
    },
    fields.ipv4_number: {
        "0.0.1.2": 258,
        "255.255.255.255": 2**32 - 1,
        "001.000.000.000": 2**24,
        "1.2.3.256": None,
        "1.2.3": None,
        "::1": None,
    },
    fields.standard_agent: {
        "Fox/1.2b (Ü; rv:9.0)  Owl/": "foxb (ü; rv:9.0)  owl/",
        "": "",
    },
}

NUMBER_CASES = {
    times.epoch_second: {1_999_999: 1, 0: 0, -1: -1},
    times.utc_date: {
        86_399: datetime.date(1970, 1, 1),
        -1: datetime.date(1969, 12, 31),
    },
    lambda epoch_ts: round_down(epoch_ts, 60): {119: 60, 120: 120, -1: -60},
}


@pytest.mark.parametrize("function", [*TEXT_CASES, *NUMBER_CASES])
def test_column_function_returns_expected_values(frame, function):
    data_type, cases = (
        ("string", TEXT_CASES) if function in TEXT_CASES else ("bigint", NUMBER_CASES)
    )
    expected = {None: None, **cases[function]}
    input_df = frame(f"value {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_hll_sketch_counts_empty_string_and_ignores_null(frame):
    values_df = frame("value string", [("",), (None,), ("a",), ("a",)])
    assert values_df.agg(F.hll_sketch_estimate(hll_sketch("value"))).first()[0] == 2


def test_set_fingerprint_depends_on_elements_but_not_order(frame):
    sets = {"one": "abc", "reordered": "cab", "other": "abd"}
    items_df = frame(
        "name string, item string",
        [(name, item) for name in sets for item in sets[name]],
    )
    fingerprints = dict(items_df.groupBy("name").agg(set_fingerprint("item")).collect())
    assert fingerprints["one"] == fingerprints["reordered"] != fingerprints["other"]
