"""Run all corpus queries on edge-case and empty tables, and check the exact ones against SQL."""

import duckdb
import pytest

from footfall import catalog
from footfall.llm import queries, queries_sql
from footfall.llm.__main__ import main
from footfall.llm.tables import SCHEMAS
from tests.compare import assert_same_table
from tests.llm.made_up import make_edge_case_corpus_tables, split_words
from tests.queries import run_concurrently

QUERIES = catalog.discover_queries(queries)
SQL_STATEMENTS = {
    name: sql for name in QUERIES if (sql := getattr(queries_sql, name.upper(), None))
}
CASES = [(name, "small_data") for name in SQL_STATEMENTS] + [
    (name, data) for data in ("odd_corpus", "empty_corpus") for name in QUERIES
]


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def results(request, spark):
    cases = {
        (name, data): (QUERIES[name], request.getfixturevalue(data))
        for name, data in CASES
    }
    yield from run_concurrently(lambda case: case[0](spark, case[1]).toArrow(), cases)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(name, data, results, request):
    table = results[name, data].result()
    assert (table.num_rows == 0) == (data == "empty_corpus")
    if name in SQL_STATEMENTS:
        assert_same_table(
            table, run_corpus_sql(request.getfixturevalue(data), SQL_STATEMENTS[name])
        )


def test_source_mix_targets_sum_to_total_word_count(results):
    mix = results["source_mix", "odd_corpus"].result().to_pandas()
    word_counts = {
        row[0]: len(split_words(row[1]))
        for row in make_edge_case_corpus_tables()["documents"]
    }
    by_source = mix.groupby("source", dropna=False)
    assert dict(zip(mix.doc_id, mix["size"])) == word_counts
    assert (by_source["size"].transform("sum") == mix.source_size).all()
    assert by_source.target.first().sum() == pytest.approx(sum(word_counts.values()))
    assert (mix.taken <= 3 * mix["size"]).all()


def test_cli_writes_full_query_result(spark, results, odd_corpus, tmp_path):
    main(["page_texts", odd_corpus, str(tmp_path / "texts")])
    written = spark.read.parquet(str(tmp_path / "texts")).toArrow()
    assert_same_table(written, results["page_texts", "odd_corpus"].result())
