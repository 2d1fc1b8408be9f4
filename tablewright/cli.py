"""Command-line interface to normalize, load, ingest and profile flat tables."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import InputError, TablewrightError
from tablewright.operators.counting import table_sizes
from tablewright.operators.profiling import profile_text_columns
from tablewright.plans.all_sources import DATASETS, normalize_sources
from tablewright.plans.catalog.database import (
    append_titles,
    control_totals,
    create_catalog_database,
)
from tablewright.plans.catalog.load import DEFAULT_DATABASE, load_catalog
from tablewright.plans.deliveries.ingest import ingest_files, ingest_inferred
from tablewright.plans.quality.declared import split_by_dependencies
from tablewright.plans.quality.discovery import normalize_automatically
from tablewright.plans.sales.publish import (
    export_insert_script,
    load_sales_database,
    publish_valid_sales,
    split_sales,
)
from tablewright.plans.scripts import VIEWS, export_database_scripts
from tablewright.session import build_session
from tablewright.sources.csv_records import CSV_FILE_GLOB
from tablewright.sources.jdbc import Database, replace_tables
from tablewright.sources.loading import load_csv_tables
from tablewright.sources.sql_scripts import create_table_script
from tablewright.sources.store import open_store
from tablewright.sources.tables import read_parquet
from tablewright.workspace import temporary_scratch

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

PASSWORD_VARIABLE = "TABLEWRIGHT_JDBC_PASSWORD"

_ALL_ROWS = 2**31 - 1
_POSITIONAL_ARGS = {
    "dataset": {"choices": list(DATASETS)},
    "source": {
        "help": "a headed CSV file or folder, or a Parquet table with a row_no column"
    },
    "table": {"help": "a Parquet table"},
    "files": {"help": "a folder of CSV files"},
    "output": {"help": "the folder to write to"},
    "store": {"help": "the folder of the table store"},
    "url": {"help": f"a JDBC URL; the password is read from ${PASSWORD_VARIABLE}"},
}


def _normalize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split one flat source into its normalized CSV tables, overwriting existing output."""
    options = {"run_time": args.run_time} if args.dataset == "hospital" else {}
    return DATASETS[args.dataset].export(
        spark, args.source, args.output, args.limit, **options
    )


def _normalize_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Normalize several sources, skipping those already complete, and report the redundancy removed."""
    sources = {name: getattr(args, name) for name in DATASETS if getattr(args, name)}
    if not sources:
        raise InputError(f"give at least one of --{', --'.join(DATASETS)}")
    return normalize_sources(spark, sources, args.output, args.run_time)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Atomically load a dataset's normalized CSV tables into a store."""
    schema = DATASETS[args.dataset].loaded_schema
    return table_sizes(
        spark,
        load_csv_tables(open_store(spark, args.store), args.files, schema, args.append),
    )


def _publish_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Normalize and load the catalog, quarantining records that would violate a constraint."""
    return load_catalog(open_store(spark, args.store), args.source, args.database)


def _publish_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Normalize and publish the sales data, quarantining invalid rows and the rows that depend on them."""
    return table_sizes(
        spark,
        publish_valid_sales(
            open_store(spark, args.store), split_sales(spark, args.source)
        ),
    )


def _database_from_args(args: argparse.Namespace) -> Database:
    properties = {
        "user": args.user,
        "password": os.environ.get(PASSWORD_VARIABLE),
        "driver": args.driver,
    }
    provided_properties = {name: value for name, value in properties.items() if value}
    return Database(
        args.url, provided_properties, args.connections, args.attempts, args.pause
    )


def _export_sales_to_database(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Replace the sales staging table and the five sales tables in a relational database."""
    return load_sales_database(spark, args.source, _database_from_args(args))


def _export_store_to_database(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Export all tables in a store to a database, replacing existing tables."""
    store = open_store(spark, args.store)
    if not store:
        raise InputError(f"no tables are published at {args.store}")
    replace_tables(spark, _database_from_args(args), store)
    return table_sizes(spark, store)


def _append_titles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append incoming titles to the catalog tables of a relational database, writing rejected rows to the store."""
    database = _database_from_args(args)
    if args.start_from:
        create_catalog_database(spark, database, args.start_from)
    append_titles(open_store(spark, args.store), database, args.files)
    return control_totals(spark, database)


def _write_sql_scripts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write schema.sql and data.sql, which create and populate a dataset's PostgreSQL database."""
    return export_database_scripts(
        spark, args.dataset, args.source, args.output, args.run_time
    )


def _schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a dataset's CREATE TABLE statements, with all constraints."""
    print(
        create_table_script(
            DATASETS[args.dataset].loaded_schema, VIEWS.get(args.dataset)
        )
    )


def _export_sales_to_script(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the five sales tables as INSERT statements."""
    statements_df = export_insert_script(
        spark, split_sales(spark, args.source), args.output, args.limit
    )
    return statements_df.groupBy("table_name").count()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest CSV files into a typed table, inferring the schema unless a layout is specified."""
    store = open_store(spark, args.store)
    if args.layout:
        ingested = ingest_files(
            store, args.files, DATASETS[args.layout].layout, args.encoding, args.pattern
        )
    else:
        ingested = ingest_inferred(
            store, args.files, args.encoding or "utf-8", args.pattern
        )
    return table_sizes(spark, ingested)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the text columns of any table."""
    return profile_text_columns({args.table: read_parquet(spark, args.table)}).drop(
        "table_name"
    )


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Derive third-normal-form tables from any flat table and publish them."""
    store = open_store(spark, args.store)
    flat_df = read_parquet(spark, args.table)
    return normalize_automatically(
        store, flat_df, args.name, args.row_key, max_key_columns=args.max_key_columns
    )


def _parse_dependency(text: str) -> tuple[list[str], list[str]]:
    determinant, dependents = text.split(":")
    return determinant.split(","), dependents.split(",")


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split any flat table by declared functional dependencies, and report rows whose values are overridden."""
    store = open_store(spark, args.store)
    flat_df = read_parquet(spark, args.table)
    return split_by_dependencies(
        store, flat_df, args.dependencies, args.name, args.row_key
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands. Run a parsed command with ``args.run(spark, args)``."""
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for positional in positionals:
            command.add_argument(positional, **_POSITIONAL_ARGS[positional])
        command.set_defaults(run=handler)
        return command

    normalize = add_command("normalize", _normalize, "dataset", "source", "output")
    normalize.add_argument("--limit", type=int, help="read only this many first rows")
    normalize_all = add_command("normalize-all", _normalize_all, "output")
    for name in DATASETS:
        normalize_all.add_argument(f"--{name}", metavar="SOURCE")
    for command in (
        normalize,
        normalize_all,
        add_command("scripts", _write_sql_scripts, "dataset", "source", "output"),
    ):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, help="dates the hospital records"
        )

    add_command("load", _load, "dataset", "files", "store").add_argument(
        "--append", action="store_true"
    )
    add_command("publish-catalog", _publish_catalog, "source", "store").add_argument(
        "--database", default=DEFAULT_DATABASE
    )
    add_command("publish-sales", _publish_sales, "source", "store")

    append = add_command("append-titles", _append_titles, "files", "store", "url")
    append.add_argument(
        "--start-from",
        metavar="SOURCE",
        help="the catalog to load if the database has none",
    )
    for command in (
        append,
        add_command("sales-to-database", _export_sales_to_database, "source", "url"),
        add_command("store-to-database", _export_store_to_database, "store", "url"),
    ):
        command.add_argument("--user")
        command.add_argument(
            "--driver", help="the JDBC class, if its jar does not announce it"
        )
        command.add_argument(
            "--attempts", type=int, default=Database.attempts, help="to connect"
        )
        command.add_argument(
            "--pause",
            type=float,
            default=Database.pause_seconds,
            help="seconds between attempts",
        )
        command.add_argument(
            "--connections", type=int, default=Database.connections, help="per table"
        )
    add_command("schema", _schema, "dataset")
    to_script = add_command(
        "sales-to-script", _export_sales_to_script, "source", "output"
    )
    to_script.add_argument("--limit", type=int, help="rows per table")

    ingest = add_command("ingest", _ingest, "files", "store")
    ingest.add_argument("--layout", choices=list(DATASETS))
    ingest.add_argument("--encoding")
    ingest.add_argument(
        "--pattern", default=CSV_FILE_GLOB, help="a glob for the files to read"
    )
    add_command("profile", _profile, "table")
    synthesize = add_command("synthesize", _synthesize, "table", "store")
    synthesize.add_argument(
        "--max-key-columns", type=int, help="the widest determinant to look for"
    )
    split = add_command("split", _split, "table", "store")
    split.add_argument(
        "dependencies",
        nargs="+",
        type=_parse_dependency,
        help="such as shop,product:price",
    )
    for command in (synthesize, split):
        command.add_argument(
            "--name", default="facts", help="the prefix of the tables' names"
        )
        command.add_argument(
            "--row-key", default="row_no", help="a unique, non-null column"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with temporary_scratch(spark):
            summary_df = args.run(spark, args)
            if summary_df is not None:
                summary_df.show(_ALL_ROWS, truncate=False)
    except TablewrightError as error:
        print(f"tablewright: {error}", file=sys.stderr)
        return 1
    return 0
