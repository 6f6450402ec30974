"""Tests that the log export pseudonymizes client IPs and URLs while preserving equality.

All secrets in this module are dummy test values.
"""

import hmac

import pytest

from footfall.functions.digests import hmac_sha256
from footfall.plans.shared_sql import AGENT, RAW_HITS_CTE, build_query
from footfall.plans.sharing import pseudonymized_log_export
from tests.compare import assert_same_table, run_sql

SORT_KEYS = [("file_name", "ascending"), ("line_no", "ascending")]
PSEUDONYM_COLUMNS = ["client_key", "url_key"]

# Reference query for the export, with plaintext values in place of pseudonyms.
PLAINTEXT_HITS_SQL = build_query(
    RAW_HITS_CTE,
    select=f"""
    SELECT file_name, line_no, time, client_ip AS client_key, url AS url_key,
        if(count(DISTINCT client_ip) OVER (PARTITION BY url) >= 5, url, NULL) AS url,
        if(count(DISTINCT client_ip) OVER (PARTITION BY {AGENT}) >= 5, {AGENT}, NULL) AS agent,
        elb_status_code
    FROM hits""",
)


@pytest.mark.parametrize("data", ["odd_data", "small_data"])
def test_pseudonyms_map_one_to_one_to_plaintext_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    plaintext_table = run_sql(data_dir, PLAINTEXT_HITS_SQL).sort_by(SORT_KEYS)
    export_a, export_b = (
        pseudonymized_log_export(spark, data_dir, secret=secret)
        .toArrow()
        .sort_by(SORT_KEYS)
        for secret in ("one secret", "another")
    )
    assert export_a.column_names == plaintext_table.column_names
    for export in (export_a, export_b):
        assert_same_table(
            export.drop_columns(PSEUDONYM_COLUMNS),
            plaintext_table.drop_columns(PSEUDONYM_COLUMNS),
        )
    for column in PSEUDONYM_COLUMNS:
        plaintext, pseudonyms_a, pseudonyms_b = (
            table[column].to_pylist() for table in (plaintext_table, export_a, export_b)
        )
        assert (
            len(set(zip(plaintext, pseudonyms_a)))
            == len(set(plaintext))
            == len(set(pseudonyms_a))
        )
        assert export_a[column].is_null().to_pylist() == [
            value is None for value in plaintext
        ]
        assert set(pseudonyms_a) & {*plaintext, *pseudonyms_b} <= {None}


@pytest.mark.parametrize("key", [b"", b"short", b"k" * 64, b"k" * 65])
def test_hmac_sha256_matches_standard_library(frame, key):
    df = frame("value string", [("",), ("é" * 100,), (None,)])
    for value, digest in df.select("value", hmac_sha256(key, "value")).collect():
        assert digest == (
            None if value is None else hmac.digest(key, value.encode(), "sha256").hex()
        )
