"""Run a corpus operator with production settings on the tables in a data directory."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall import catalog
from footfall.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query. Cluster settings come from the Spark configuration."""
    parser = ArgumentParser(prog="footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("footfall").getOrCreate()
    options.query(spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
