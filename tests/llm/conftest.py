import pyarrow.parquet as pq
import pytest

from footfall.llm.settings import PSEUDONYM_KEY_CONF
from footfall.llm.tables import SCHEMAS
from tests.llm.made_up import make_edge_case_corpus_tables
from tests.made_up import make_arrow_table


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def spark(spark):
    spark.conf.set(PSEUDONYM_KEY_CONF, "a key that is made up for the tests")
    return spark


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_corpus_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
