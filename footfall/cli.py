"""Sessions, engagement reports and visitor analytics for web access logs."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall import catalog
from footfall.operators.sessions import CLIENT, SESSION_GAP, sessions
from footfall.plans.incremental import LogLoader
from footfall.plans.reports import run_reports
from footfall.sources.hits import lines_to_hits
from footfall.sources.log_lines import FIELDS, read_lines
from footfall.sources.streams import read_log_stream, read_table_stream
from footfall.streaming.intake import BeaconDeduplicator, LogIngest
from footfall.streaming.monitoring import AbandonedCarts, BurstAlerts, TrafficWindows
from footfall.streaming.sessions import Leaderboard, StreamingSessionizer

STREAM_JOBS = {
    "ingest": LogIngest,
    "sessions": StreamingSessionizer,
    "leaderboard": Leaderboard,
    "traffic": TrafficWindows,
    "bursts": BurstAlerts,
    "beacons": BeaconDeduplicator,
    "carts": AbandonedCarts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster settings come from the Spark configuration."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("footfall").getOrCreate()


def _report_command(options: Namespace) -> None:
    """Print the six engagement reports for the given log files."""
    report_lines = run_reports(
        _get_spark_session(), options.logs, top=options.top, gap=options.gap
    )
    if options.output:
        report_lines.write.parquet(options.output)


def _sessions_command(options: Namespace) -> None:
    """Sessionize the given log files and write the result as a table."""
    hits = lines_to_hits(read_lines(_get_spark_session(), options.logs))
    sessions(hits, options.by, options.gap).write.parquet(options.output)


def _load_command(options: Namespace) -> None:
    """Incrementally load new log files into a hit table."""
    print(
        f"loaded {LogLoader(_get_spark_session(), options.inbox, options.table).run()} new files"
    )


def _stream_command(options: Namespace) -> None:
    """Run a streaming job on incoming files: text for logs, Parquet for beacons."""
    spark = _get_spark_session()
    job_class = STREAM_JOBS[options.job]
    if job_class.source == "elb_log":
        job = job_class(read_log_stream(spark, options.inbox), options.output)
    else:
        job = job_class(
            read_table_stream(spark, options.inbox, job_class.source), options.output
        )
    if options.every:
        job.start(processingTime=f"{options.every} seconds")
        spark.streams.awaitAnyTermination()
    elif options.finish:
        job.finish()
    else:
        job.catch_up()


def _run_command(options: Namespace) -> None:
    """Run a built-in query on the tables in a data directory."""
    result = catalog.queries()[options.query](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list_command(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in catalog.queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    logs_parser = ArgumentParser(add_help=False)
    logs_parser.add_argument(
        "logs", nargs="+", metavar="LOG", help="a log file, folder or glob"
    )
    logs_parser.add_argument(
        "--gap",
        type=_positive_int,
        default=SESSION_GAP,
        help="seconds that end a visit",
    )

    report_parser = add_command("report", _report_command, logs_parser)
    report_parser.add_argument(
        "--top", type=_positive_int, default=10, help="length of the top lists"
    )
    report_parser.add_argument(
        "--output", help="a new folder for the report lines, as Parquet"
    )

    sessions_parser = add_command("sessions", _sessions_command, logs_parser)
    sessions_parser.add_argument(
        "--output", required=True, help="a new folder for the sessions, as Parquet"
    )
    sessions_parser.add_argument(
        "--by",
        nargs="+",
        choices=FIELDS,
        default=CLIENT,
        metavar="FIELD",
        help="the session key",
    )

    load_parser = add_command("load", _load_command)
    load_parser.add_argument("inbox", help="the folder in which log files arrive")
    load_parser.add_argument("table", help="the folder of the hit table")

    stream_parser = add_command("stream", _stream_command)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which files arrive")
    stream_parser.add_argument(
        "output", help="the folder of the job's tables and checkpoints"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", type=_positive_int, metavar="SECONDS", help="keep watching"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="publish all; no file may follow"
    )

    run_parser = add_command("run", _run_command)
    run_parser.add_argument(
        "query", choices=catalog.queries(), metavar="QUERY", help="one from the list"
    )
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=_positive_int, default=20, help="rows to print without --output"
    )

    add_command("list", _list_command)
    return parser
