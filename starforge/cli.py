"""Starforge CLI. Passwords and the API key are read from the environment, never from arguments."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge import jobs
from starforge.operators.ordering import preview
from starforge.plans import staging, warehouse
from starforge.plans.refresh import RefreshSettings, refresh
from starforge.plans.totals import column_totals, table_totals
from starforge.redaction import describe_failure
from starforge.schemas import STAGED_TABLES
from starforge.session import build_session
from starforge.sources.catalog import CatalogDatabase
from starforge.sources.csv_files import infer_tree_columns
from starforge.sources.databases import Database, Warehouse
from starforge.sources.jdbc import JdbcDatabase
from starforge.sources.rest import SEED_SCHEMA, EndpointConfig, fetch_listings
from starforge.sources.tables import (
    ParquetDatabase,
    read_responses,
    read_tables,
    create_small_df,
)
from starforge.storage.files import join_path
from starforge.storage.scratch import write_and_reload
from starforge.streaming import lines, responses, sessions
from starforge.streaming.runner import read_parquet_stream

SHOWN_ROWS = 60
API_KEY = "STARFORGE_API_KEY"
_SECRET_VARIABLES = (
    API_KEY,
    "STARFORGE_SOURCE_PASSWORD",
    "STARFORGE_WAREHOUSE_PASSWORD",
)

_PARTS = ("brick_parts", "part_categories")

# Streaming job name -> (job builder, streaming source table, static lookup tables).
STREAMS = {
    "part_facts": (lines.part_facts_job, "inventory_parts", (*_PARTS, "colors")),
    "dimension_parts": (
        lines.dimension_parts_job,
        "inventory_parts",
        (*_PARTS, "part_relationships"),
    ),
    "inventory_totals": (lines.inventory_totals_job, "inventory_parts", ()),
    "page_records": (responses.page_records_job, "api_responses", ()),
    "latest_figures": (responses.latest_figures_job, "api_responses", ()),
    "api_health": (responses.api_health_job, "api_responses", ()),
    "fetch_sessions": (sessions.fetch_sessions_job, "api_responses", ()),
}

_FOLDERS = {
    "--source": "a jdbc: URL, or a folder of Parquet tables",
    "--raw": "the folder of staged CSV datasets",
    "--transformed": "the folder of the six transformed CSV datasets",
    "--warehouse": "a jdbc: URL, or a folder for tables in Spark's catalog",
    "--data": "a folder of Parquet tables",
    "--inbox": "the folder in which Parquet files arrive",
    "--out": "the folder for the job's checkpoint and tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    try:
        args.action(build_session(), args).show(SHOWN_ROWS, truncate=60)
    except Exception as error:
        # A traceback could leak a connection string, so print only a redacted summary.
        secrets = [os.environ.get(name, "") for name in _SECRET_VARIABLES]
        print(describe_failure(error, secrets), file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the batch jobs.")

    def add_command(name: str, action, *path_flags: str) -> argparse.ArgumentParser:
        options = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for flag in path_flags:
            options.add_argument(flag, required=True, help=_FOLDERS[flag])
        if {"--source", "--warehouse"} & set(path_flags):
            _add_jdbc_arguments(options)
        if {"--raw", "--transformed"} <= set(path_flags):
            options.add_argument(
                "--single-line",
                nargs="+",
                default=(),
                choices=STAGED_TABLES,
                metavar="TABLE",
                help="tables without line breaks in their fields, whose files many tasks can share",
            )
        return options

    options = add_command(
        "refresh", _refresh, "--source", "--raw", "--transformed", "--warehouse"
    )
    api_group = options.add_mutually_exclusive_group(required=True)
    api_group.add_argument(
        "--api-url", nargs="+", help="the first page of each listing"
    )
    api_group.add_argument(
        "--api-log", help="a folder with api_responses.parquet to replay instead"
    )
    options.add_argument(
        "--force-extract", action="store_true", help="even if staging is complete"
    )
    options.add_argument(
        "--retry-seconds", type=float, default=RefreshSettings.retry_seconds
    )

    add_command("audit", _audit, "--raw")
    add_command("stage", _stage, "--source", "--raw")
    add_command("transform", _transform, "--raw", "--transformed")
    add_command("load", _load, "--transformed", "--warehouse")
    add_command("query", _query, "--warehouse").add_argument("sql")
    add_command("infer", _infer, "--raw")
    add_command("preview", _preview, "--source").add_argument("table")

    options = add_command("run", _run, "--data")
    options.add_argument("job", choices=jobs.get_all_jobs(), metavar="job")
    options.add_argument(
        "--out", help="keep the result, and the job's own tables, in this folder"
    )

    options = add_command("stream", _stream, "--inbox", "--data", "--out")
    options.add_argument("job", choices=STREAMS)
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _add_jdbc_arguments(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--connections",
        type=int,
        default=JdbcDatabase.connections,
        help="how many tasks may read or write one SQL table at a time",
    )
    options.add_argument(
        "--range-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="an evenly spread integer column by which to split a SQL table; may be repeated",
    )


def _list_jobs() -> None:
    for package in jobs.PACKAGES:
        print(package)
        for name, job in jobs.get_package_jobs(package).items():
            print(f"  {name:<26} {inspect.getdoc(job).splitlines()[0]}")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract missing datasets, build the star schema and replace the warehouse tables."""

    def fetch_responses() -> DataFrame:
        if args.api_log:
            return read_responses(spark, args.api_log)
        seeds = create_small_df(spark, enumerate(args.api_url), SEED_SCHEMA)
        log_path = join_path(args.raw, "api_log", "api_responses.parquet")
        return fetch_listings(seeds, EndpointConfig(api_key), log_path)

    api_key = os.environ.get(API_KEY, "")
    if args.api_url and not api_key:
        raise ValueError(f"Set {API_KEY} to fetch from the live endpoint")
    settings = RefreshSettings(
        source=_open_source(spark, args),
        fetch_responses=fetch_responses,
        raw_root=args.raw,
        transformed_root=args.transformed,
        warehouse=_open_warehouse(spark, args),
        force_extract=args.force_extract,
        single_line_tables=args.single_line,
        retry_seconds=args.retry_seconds,
        secrets=[api_key],
    )
    return refresh(spark, settings)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the raw folder against the manifest."""
    return staging.audit_staging(spark, args.raw)


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the source database's tables to the raw folder."""
    results = staging.stage_tables(_open_source(spark, args), args.raw)
    if failed_tables := [result.table for result in results if result.failure]:
        raise RuntimeError(f"Staged all tables except {', '.join(failed_tables)}")
    return staging.staging_report(spark, results)


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the three dimension tables and three fact tables from the raw folder."""
    warehouse.transform(spark, args.raw, args.transformed, args.single_line)
    return table_totals(
        warehouse.read_transformed(spark, args.transformed), label="dataset"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the six warehouse tables from the transformed folder."""
    target = _open_warehouse(spark, args)
    warehouse.load(args.transformed, target)
    return column_totals(warehouse.read_warehouse(target))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL against the six warehouse tables from the last completed load."""
    target = _open_warehouse(spark, args)
    is_catalog = isinstance(target, CatalogDatabase)
    for table, df in (
        target.open() if is_catalog else warehouse.read_warehouse(target)
    ).items():
        df.createOrReplaceTempView(table)
    return spark.sql(args.sql)


def _infer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the column types of every CSV dataset in the raw folder."""
    return infer_tree_columns(spark, args.raw)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first five rows of a source table, which also checks the connection."""
    return preview(_open_source(spark, args).read(args.table))


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a batch job."""
    result = jobs.run_job(spark, args.job, args.data, args.out)
    return (
        write_and_reload(result, join_path(args.out, f"{args.job}.parquet"))
        if args.out
        else result
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files in the inbox folder."""
    build_job, table, lookup_tables = STREAMS[args.job]
    stream = read_parquet_stream(spark, args.inbox, table)
    job = build_job(stream, *read_tables(spark, args.data, *lookup_tables), args.out)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
    return job.read()


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Database:
    if args.source.startswith("jdbc:"):
        return _open_jdbc_database(spark, args.source, "SOURCE", args)
    return ParquetDatabase(spark, args.source)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        return _open_jdbc_database(spark, args.warehouse, "WAREHOUSE", args)
    return CatalogDatabase(spark, "starforge", args.warehouse)


def _open_jdbc_database(
    spark: SparkSession, url: str, role: str, args: argparse.Namespace
) -> JdbcDatabase:
    user, password = (
        os.environ.get(f"STARFORGE_{role}_{name}") for name in ("USER", "PASSWORD")
    )
    range_columns = dict(args.range_column)
    return JdbcDatabase(
        spark, url, user, password, args.connections, range_columns=range_columns
    )
