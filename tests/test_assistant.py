"""Tests for SQL screening and execution, using synthetic questions and model responses."""

import pytest
from pyspark.errors import AnalysisException

from ladinglab.assistant.sandbox import (
    CODE_EXECUTION_MESSAGE,
    run_adhoc_query,
    describe_schema,
    create_sandbox_session,
)
from ladinglab.errors import RejectedStatementError
from ladinglab.operators.screening import screen_queries, strip_sql_fences
from ladinglab.queries.inputs import read_facts
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def sandbox(spark, odd_dir):
    return create_sandbox_session(read_facts(spark, odd_dir))


def make_assistant_log(spark, responses):
    rows = (
        {"query_id": n, "question": "?", "sql_text": text}
        for n, text in enumerate(responses)
    )
    return make_df(spark, "assistant_log", rows)


def test_strips_code_fences_only_at_line_boundaries(spark):
    expected = {
        "\xa0```sql\n SELECT 1 \n``` ": ("SELECT 1", True),
        "```sql\n```": ("", True),
        "```SQL\nSELECT 1\n```": ("```SQL\nSELECT 1", True),
        "Try:\n```sql\nSELECT 1\n```\nDone": ("Try:\nSELECT 1\nDone", True),
        "a\r```sql b ```\r\nc": ("a\r```sql b ```\r\nc", False),
        None: (None, False),
    }
    stripped_df = strip_sql_fences(make_assistant_log(spark, expected))
    assert (
        dict(collect_rows(stripped_df, "sql_text", "(statement, had_fence)"))
        == expected
    )


def test_rejection_reason_reports_first_failed_rule(spark):
    expected = {
        "select 1;;": "OK",
        "SELECT * INTO u FROM t": "OK",
        None: "Rejected: query does not start with SELECT.",
        "WITH a AS (SELECT 1) DROP": "Rejected: query does not start with SELECT.",
        "SELECT created_at FROM t": "Rejected: query contains blocked keyword 'CREATE'.",
        "SELECT recall; drop table t": "Rejected: query contains blocked keyword 'DROP'.",
        "SELECT /* x */ 1": "Rejected: query contains blocked keyword '/*'.",
        "SELECT 1; ;": "Rejected: multiple statements not allowed.",
    }
    assert (
        dict(
            collect_rows(
                screen_queries(make_assistant_log(spark, expected)),
                "sql_text",
                "reason",
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT reflect('java.lang.Math', 'abs', -1)",
        "SELECT `java_method`('java.lang.Math', 'abs', -1)",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1)",
        "SELECT TRANSFORM(id) USING -- (\n 'cat' FROM shipment_facts",
        "SELECT * FROM (FROM shipment_facts MAP 1Lusing 'cat')",
        "SELECT reflect -- a, b\n('java.lang.Math', 'abs', -1)",
        "SELECT 1 -- '\n, reflect('java.lang.Math', 'abs', -1)",
        r"SELECT '\'', reflect('java.lang.Math', 'abs', -1)",
        "SELECT 1 AS `'`, reflect('java.lang.Math', 'abs', -1)",
    ],
)
def test_rejects_select_that_could_execute_code(sandbox, statement):
    with pytest.raises(RejectedStatementError, match=CODE_EXECUTION_MESSAGE):
        run_adhoc_query(sandbox, statement)


def test_rejects_explicit_and_implicit_cross_joins(sandbox):
    with pytest.raises(RejectedStatementError, match="cross joins"):
        run_adhoc_query(
            sandbox,
            "SELECT count(*) FROM shipment_facts a cross\njoin shipment_facts b",
        )
    with pytest.raises(AnalysisException, match="cartesian product"):
        run_adhoc_query(
            sandbox, "SELECT count(*) FROM shipment_facts a, shipment_facts b"
        ).collect()


def test_sandbox_cannot_access_files_or_parent_session_views(spark, sandbox, odd_dir):
    spark.range(1).createOrReplaceTempView("private_view")
    for source in ("private_view", f"parquet.`{odd_dir}/assistant_log.parquet`"):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            run_adhoc_query(sandbox, f"SELECT * FROM {source}")
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


def test_supports_postgres_style_identifiers_and_null_ordering(sandbox):
    statement = 'SELECT "n" FROM VALUES (2), (NULL), (1) AS t(n) ORDER BY n'
    assert collect_rows(run_adhoc_query(sandbox, statement + ";")) == [
        (1,),
        (2,),
        (None,),
    ]
    assert collect_rows(run_adhoc_query(sandbox, statement + " desc LIMIT 2")) == [
        (None,),
        (2,),
    ]


def test_supports_postgres_style_casts(sandbox):
    statement = """
        SELECT round(0.126::NUMERIC, 2)::float, CAST(id AS TEXT), 1.5::numeric(2, 0), 'a::text'
        FROM clean_shipment_pricing JOIN shipment_facts USING (id) WHERE id = 7"""
    assert collect_rows(run_adhoc_query(sandbox, statement)) == [
        (0.13, "7", 2, "a::text")
    ]


def test_allows_code_execution_keywords_in_literals_and_aliases(sandbox):
    statement = """
        SELECT id AS identifier, (1) AS reflect FROM shipment_facts
        WHERE id = 7 AND 'made using reflect(x)' LIKE '% using %'"""
    assert collect_rows(run_adhoc_query(sandbox, statement)) == [(7, 1)]


def test_nulls_sort_highest_by_default_in_all_order_by_clauses(sandbox):
    source = "VALUES ('dear', 9), ('unknown', NULL), ('cheap', 1) AS t(vendor, cost)"
    expected = {
        "SELECT vendor FROM {} GROUP BY 1 ORDER BY AVG(cost) LIMIT 1": "cheap",
        "SELECT vendor FROM {} ORDER BY round(cost, 0) DESC, 'a, ORDER BY' LIMIT 1": "unknown",
        "SELECT vendor FROM {} ORDER BY cost DESC NULLS LAST LIMIT 1": "dear",
        "SELECT max(vendor) FROM (SELECT * FROM {} ORDER BY t.cost -- low\n LIMIT 1)": "cheap",
        "SELECT DISTINCT first(vendor) OVER (ORDER BY cost ROWS 9 PRECEDING) FROM {}": "cheap",
    }
    actual = {
        sql: run_adhoc_query(sandbox, sql.format(source)).first()[0] for sql in expected
    }
    assert actual == expected


def test_all_blocked_keywords_are_reported_in_priority_order(spark):
    keyword_text = "DROP DELETE UPDATE INSERT ALTER TRUNCATE GRANT REVOKE CREATE EXECUTE CALL ;-- /*"
    keywords = keyword_text.split()
    responses = [
        "select " + " ".join(reversed(keywords[n:])).lower() for n in range(13)
    ]
    reasons = dict(
        collect_rows(
            screen_queries(make_assistant_log(spark, responses)), "query_id", "reason"
        )
    )
    expected = (
        f"Rejected: query contains blocked keyword '{keyword}'." for keyword in keywords
    )
    assert reasons == dict(enumerate(expected))


def test_schema_description_lists_dialect_table_and_views(sandbox):
    dialect, table, *views = describe_schema(sandbox).splitlines()
    assert "Spark SQL" in dialect and table.startswith("shipment_facts(id bigint, ")
    assert len(views) == 9
