"""Validate untrusted SELECT statements and run them in a sandboxed Spark session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ladinglab.assistant.dialect import to_spark_sql
from ladinglab.errors import RejectedStatementError
from ladinglab.functions.expressions import literal
from ladinglab.functions.screening import (
    could_run_code,
    has_cross_join,
    strip_whitespace,
    strip_string_literals,
)
from ladinglab.operators.screening import screen_queries
from ladinglab.plans.tables import FACTS
from ladinglab.plans.views import VIEWS, register_views

SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # LLMs generate a PostgreSQL-like dialect, which uses double quotes for identifiers.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

DIALECT = "Write Spark SQL. The days between two dates are datediff(later, earlier)."
CODE_EXECUTION_MESSAGE = "Rejected: query could run code outside SQL."
CROSS_JOIN_MESSAGE = (
    "Rejected: cross joins are not allowed; use a scalar subquery for a single value."
)


def create_sandbox_session(facts: DataFrame) -> SparkSession:
    """Create a session on the same cluster with only the fact table and KPI views registered.

    It cannot read files by path. Catalog tables remain subject to the catalog's own permissions.
    """
    spark = facts.sparkSession
    sandbox = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - sandbox.conf.getAll.items()
    for key, value in (dict(inherited_conf) | SETTINGS).items():
        if sandbox.conf.isModifiable(key):
            sandbox.conf.set(key, value)
    register_views(transfer_to_session(sandbox, facts))
    return sandbox


def transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return `df` as a DataFrame bound to `session`, using a global temp view."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def describe_schema(sandbox: SparkSession) -> str:
    """Describe the SQL dialect and the queryable tables and columns for an LLM prompt."""
    descriptions = {FACTS: "One row per shipment line"} | {
        n: kpi.purpose for n, kpi in VIEWS.items()
    }
    table_schemas = (
        f"{name}({', '.join(map(' '.join, sandbox.table(name).dtypes))}): {description}"
        for name, description in descriptions.items()
    )
    return "\n".join([DIALECT, *table_schemas])


def screen_spark_queries(query_log: DataFrame) -> DataFrame:
    """Apply `screen_queries` plus Spark-specific checks, and strip trailing semicolons."""
    masked_statement = strip_string_literals("upper(statement)")
    rejection_reason = f"""CASE
        WHEN NOT valid THEN reason
        WHEN {could_run_code(masked_statement)} THEN {literal(CODE_EXECUTION_MESSAGE)}
        WHEN {has_cross_join(masked_statement)} THEN {literal(CROSS_JOIN_MESSAGE)}
    END"""
    trimmed_statement = strip_whitespace("trim(TRAILING ';' FROM statement)")
    return screen_queries(query_log).selectExpr(
        *query_log.columns,
        f"{trimmed_statement} AS statement",
        f"{rejection_reason} IS NULL AS valid",
        f"coalesce({rejection_reason}, reason) AS reason",
    )


def run_adhoc_query(
    sandbox: SparkSession, sql: str, args: Mapping[str, object] | None = None
) -> DataFrame:
    """Validate one SELECT and return its lazy result. `args` binds `:name` parameters."""
    validation = screen_spark_queries(
        sandbox.sql(f"VALUES ({literal(sql)}) AS asked(sql_text)")
    ).first()
    if not validation.valid:
        raise RejectedStatementError(validation.reason)
    return sandbox.sql(to_spark_sql(validation.statement), args)
