"""Tests that hash-based Poisson bootstrap intervals agree with resampling clients with replacement."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.bootstrap import normal, poisson_quantile
from footfall.plans.engagement import (
    bootstrap_mean_length_intervals,
    session_length_confidence,
)
from footfall.plans.shared_sql import ACCESS_SESSIONS_CTE, epoch_to_date, build_query
from tests.compare import collect_rows, run_sql

CLIENT_TOTALS_SQL = build_query(
    ACCESS_SESSIONS_CTE,
    select=f"""
    SELECT log_date, list([total, size]) AS clients FROM (
        SELECT {epoch_to_date("beg_time")} AS log_date, sum(ses_len)::BIGINT AS total, count(*) AS size
        FROM sessions GROUP BY client_ip, ROLLUP (log_date))
    GROUP BY log_date""",
)


def test_confidence_intervals_match_standard_bootstrap(spark, medium_data):
    rows_by_date = {
        row.log_date: row
        for row in session_length_confidence(spark, medium_data).collect()
    }
    periods = run_sql(medium_data, CLIENT_TOTALS_SQL).to_pylist()
    assert len(rows_by_date) == len(periods) > 5
    rng = np.random.default_rng(0)
    for period in periods:
        row, clients = rows_by_date[period["log_date"]], np.array(
            sorted(period["clients"])
        )
        total_length, num_sessions = clients.sum(axis=0)
        assert (row.sessions, row.clients, row.avg_ses_len) == (
            num_sessions,
            len(clients),
            total_length / num_sessions,
        )
        if len(clients) >= 50:
            weights = rng.multinomial(
                len(clients), [1 / len(clients)] * len(clients), 10_000
            )
            bounds = np.quantile(
                np.divide(*(weights @ clients).T), [0.005, 0.06, 0.94, 0.995]
            )
            assert (
                bounds[0] <= row.ci_low <= bounds[1]
                and bounds[2] <= row.ci_high <= bounds[3]
            )


def test_interval_is_null_for_too_few_clients_and_zero_width_for_identical_clients(
    frame,
):
    session_rows = [
        (str(client_id), day * 86_400, 7)
        for day in (0, 1)
        for client_id in range(49 + day)
    ]
    intervals_df = bootstrap_mean_length_intervals(
        frame("client_ip string, beg_time long, ses_len long", session_rows)
    )
    assert collect_rows(intervals_df.drop("log_date")) == {
        (49, 49, 7.0, None, None): 1,
        (50, 50, 7.0, 7.0, 7.0): 1,
        (99, 50, 7.0, 7.0, 7.0): 1,
    }


@pytest.mark.parametrize("mean", [1, 3, 10**9])
def test_sampled_counts_have_poisson_mean_and_variance(spark, mean):
    count_col = poisson_quantile(F.lit(mean), normal(F.xxhash64("id")))
    moments = spark.range(200_000).agg(F.avg(count_col), F.variance(count_col)).first()
    assert list(moments) == pytest.approx([mean, mean], rel=0.03)
