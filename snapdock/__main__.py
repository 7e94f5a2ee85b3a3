"""Command-line interface: ``python -m snapdock --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapdock import plans, streaming
from snapdock.functions.names import sanitize_table_name
from snapdock.plans.ingestion.source import ingest_source
from snapdock.session import build_session
from snapdock.sinks.warehouse import Warehouse
from snapdock.sources.connection import MAX_REQUESTS_PER_HOST
from snapdock.sources.crawler import crawl
from snapdock.sources.projection import query_group
from snapdock.sources.tables import read_table
from snapdock.streaming.source import follow_source

# Read the token from the environment, because CLI arguments are visible in process lists and shell history.
TOKEN_ENV_VAR = "SNAPDOCK_TOKEN"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public job functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="snapdock", description="Snapshot ingestion on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument(
        "--tables", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--warehouse", help="where the job keeps its tables and its progress"
    )

    query_parser = subparsers.add_parser(
        "query",
        help="run SQL on one group without landing it, reading only the columns used",
    )
    ingest_parser = subparsers.add_parser(
        "ingest", help=f"ingest one group; its token is read from ${TOKEN_ENV_VAR}"
    )
    follow_parser = subparsers.add_parser(
        "follow", help="keep one table of a group landed, through changes of its schema"
    )
    for subparser in (query_parser, ingest_parser, follow_parser):
        subparser.add_argument(
            "base_url", help="the URL of a service or of a snapshot folder"
        )
    query_parser.add_argument(
        "sql", help="a query with the name of each table in braces"
    )
    for subparser in (run_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the result, as Parquet; else the first rows are shown",
        )
    for subparser in (ingest_parser, follow_parser):
        subparser.add_argument(
            "--warehouse", required=True, help="where the tables are landed"
        )
        subparser.add_argument(
            "--database", help="the catalog database in which they can be queried"
        )
    ingest_parser.add_argument(
        "--buckets",
        type=int,
        help="land each table that declares a key in so many buckets of it",
    )
    follow_parser.add_argument("table", help="the table's name at the source")

    crawl_parser = subparsers.add_parser(
        "crawl",
        help="fetch the groups of all connections and add the responses to the log",
    )
    crawl_parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds source_connections and the log",
    )
    crawl_parser.add_argument(
        "--warehouse", required=True, help="where large bodies are kept"
    )
    crawl_parser.add_argument(
        "--max-per-host",
        type=int,
        default=MAX_REQUESTS_PER_HOST,
        help="concurrent requests per host",
    )
    for subparser in (query_parser, ingest_parser, follow_parser, crawl_parser):
        subparser.add_argument(
            "--option",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a connection option",
        )
    return parser


def _parse_options(arguments: argparse.Namespace) -> dict[str, str]:
    return dict(option.partition("=")[::2] for option in arguments.option)


def _build_group_options(arguments: argparse.Namespace) -> dict[str, str | None]:
    return _parse_options(arguments) | {
        "base_url": arguments.base_url,
        "token": os.environ.get(TOKEN_ENV_VAR),
    }


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse, arguments.database)
    report_df = ingest_source(
        spark, _build_group_options(arguments), warehouse, n_buckets=arguments.buckets
    )
    report_df.show(report_df.count(), truncate=False)


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = Warehouse(spark, arguments.warehouse, arguments.database).table(
        sanitize_table_name(arguments.table)
    )
    follow_source(spark, _build_group_options(arguments), arguments.table, target)


def _crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    connections_df = read_table(spark, arguments.tables, "source_connections")
    warehouse = Warehouse(spark, arguments.warehouse)
    response_log = crawl(
        connections_df,
        warehouse,
        max_per_host=arguments.max_per_host,
        options=_parse_options(arguments),
    )
    response_log.append_to(arguments.tables)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    if arguments.warehouse and "warehouse" in inspect.signature(job).parameters:
        job = partial(job, warehouse=Warehouse(spark, arguments.warehouse))
    _write_or_show(job(spark, arguments.tables), arguments.output)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        query_group(spark, _build_group_options(arguments), arguments.sql),
        arguments.output,
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("snapdock").setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
    else:
        handlers = {
            "query": _query,
            "ingest": _ingest,
            "follow": _follow,
            "crawl": _crawl,
            "run": _run,
        }
        handlers[arguments.command](build_session(), arguments)


if __name__ == "__main__":
    main()
