"""Command-line interface: `python -m ladinglab <command>`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ladinglab import queries
from ladinglab.assistant.sandbox import run_adhoc_query, create_sandbox_session
from ladinglab.errors import DataQualityError, RejectedStatementError
from ladinglab.plans import (
    fact_table,
    loading,
    rebuild,
    refresh,
    reporting,
    tables,
    views,
)
from ladinglab.session import build_session
from ladinglab.sources.exports import stream_exports
from ladinglab.sources.scratch import releasing_steps
from ladinglab.sources.warehouse import Warehouse
from ladinglab.streaming.lines import LOAD_LEDGER, ingest_files


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the job entry points in `ladinglab.queries`, keyed by function name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, clean, validate and summarize CSV exports, resuming an interrupted run."""
    return refresh.full_refresh(
        args.exports, Warehouse(spark, args.warehouse), args.run_id
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the raw table with CSV exports, and show the rejected records."""
    result = loading.load_exports(
        args.exports, Warehouse(spark, args.warehouse), args.strict
    )
    return result.rejects.drop("record_text")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new CSV exports from a directory to the raw table, and show the load ledger."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest_files(
        stream_exports(spark, args.inbox), warehouse, args.every
    ).awaitTermination()
    return warehouse.read(LOAD_LEDGER)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the fact table from the raw table, and show the data quality report."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_df = warehouse.read(tables.RAW)
    if not args.strict:
        rebuild.rebuild_facts(raw_df, warehouse)
    elif not (
        status := rebuild.rebuild_facts_strictly(raw_df, warehouse).first()
    ).published:
        raise DataQualityError(f"The fact table was left as it is: {status.asDict()}")
    return warehouse.read(tables.QUALITY_REPORT)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the fact table and the KPI views in the catalog, and show their names."""
    return spark.sql(
        f"SHOW VIEWS IN {views.publish_catalog(Warehouse(spark, args.warehouse))}"
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the KPI chart data, and show the executive summary."""
    warehouse = Warehouse(spark, args.warehouse)
    views.register_views(fact_table.read(warehouse))
    return reporting.write_kpi_report(warehouse)


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write and show the exploratory profile of the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    return reporting.write_exploration_report(fact_table.read(warehouse), warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate one SELECT and run it against the fact table and the KPI views."""
    facts = fact_table.read(Warehouse(spark, args.warehouse))
    return run_adhoc_query(create_sandbox_session(facts), args.statement)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a stored table."""
    warehouse = Warehouse(spark, args.warehouse)
    return (
        fact_table.read(warehouse)
        if args.table == tables.FACTS
        else warehouse.read(args.table)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query against a directory of input tables."""
    query = find_queries()[args.name]
    writes_output = "output_dir" in inspect.signature(query).parameters
    return (
        query(spark, args.data_dir, args.warehouse)
        if writes_output
        else query(spark, args.data_dir)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladinglab", description="Shipment analytics on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("refresh", _refresh, "exports", "warehouse").add_argument(
        "--run-id",
        help="start afresh under this id even if the exports have not changed",
    )
    add_command("load", _load, "exports", "warehouse").add_argument(
        "--strict", action="store_true", help="store nothing if any record is broken"
    )
    add_command("ingest", _ingest, "inbox", "warehouse").add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    add_command("clean", _clean, "warehouse").add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any value or id is bad",
    )
    add_command("publish", _publish, "warehouse")
    add_command("report", _report, "warehouse")
    add_command("explore", _explore, "warehouse")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("show", _show, "warehouse", "table")
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(find_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--warehouse", help="where a query that stores tables puts them"
    )
    return parser


@releasing_steps()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ladinglab").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (DataQualityError, RejectedStatementError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    result.show(args.rows, truncate=False, vertical=len(result.columns) > 7)
