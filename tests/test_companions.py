"""Tests that page co-occurrence counts each session once, even when its trail spans multiple tasks."""

import random
from collections import Counter, defaultdict

from footfall.operators.windows import LOOKBACK_BLOCK_SIZE
from footfall.plans.navigation import companion_pages
from tests.compare import collect_rows
from tests.shuffled import collect_job_shuffles, shuffles

STEP_SCHEMA = "client_ip string, user_session_id bigint, step_no bigint, url string"


def compute_expected_cooccurrences(trails):
    sessions_by_pair = defaultdict(set)
    for session_key, trail in trails.items():
        for i, url in enumerate(trail):
            for other_url in trail[max(i - 5, 0) : i + 6]:
                if None not in (*session_key, url, other_url):
                    sessions_by_pair[url, other_url].add(session_key)
    candidates_by_url = defaultdict(list)
    for (url, other_url), sessions in sessions_by_pair.items():
        if url != other_url and len(sessions) >= 2:
            candidates_by_url[url].append((-len(sessions), other_url))
    return Counter(
        (url, rank, other_url, -neg_count, -neg_count / len(sessions_by_pair[url, url]))
        for url, candidates in candidates_by_url.items()
        for rank, (neg_count, other_url) in enumerate(sorted(candidates)[:5], 1)
    )


def test_counts_each_session_once_for_any_trail_length_and_ignores_nulls(frame):
    # The trails are synthetic. Some end just before or after a block boundary.
    rng = random.Random(2)
    pages = [None, "", *(f"/{page_no}" for page_no in range(25))]
    lengths = [
        *range(1, 30),
        *range(LOOKBACK_BLOCK_SIZE - 6, LOOKBACK_BLOCK_SIZE + 2),
        5 * LOOKBACK_BLOCK_SIZE,
    ]
    trails = {
        (str(n % 3), n): rng.choices(pages, k=length)
        for n, length in enumerate(lengths)
    }
    trails |= {(None, 1): pages, ("a", None): pages}
    steps = [
        (*key, step_no, url)
        for key, trail in trails.items()
        for step_no, url in enumerate(trail, 1)
    ]
    assert collect_rows(
        companion_pages(frame(STEP_SCHEMA, steps))
    ) == compute_expected_cooccurrences(trails)


def test_short_trail_cooccurrences_are_counted_without_extra_shuffle(spark):
    steps_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "md5(string(id div 20)) as client_ip",
        "1 as user_session_id",
        "id % 20 + 1 as step_no",
        "md5(string(pmod(hash(id), 20))) as url",
    )
    (baseline_shuffle_bytes,) = shuffles(steps_df.repartition("client_ip"))
    assert sum(map(sum, collect_job_shuffles(companion_pages, steps_df))) < 2 * sum(
        baseline_shuffle_bytes
    )
