"""Validate a log of LLM-generated SQL (the `sql_text` column) against the read-only rules."""

from pyspark.sql import DataFrame

from ladinglab.functions import screening as rules
from ladinglab.functions.expressions import literal, named_columns


def strip_sql_fences(query_log: DataFrame, column: str = "sql_text") -> DataFrame:
    """Add `statement`, the trimmed text without Markdown code fences, and a `had_fence` flag."""
    return (
        query_log.selectExpr("*", f"{rules.strip_whitespace(column)} AS stripped")
        .selectExpr("*", f"{rules.drop_fences('stripped')} AS unfenced")
        .selectExpr(
            *query_log.columns,
            f"{rules.strip_whitespace('unfenced')} AS statement",
            "stripped IS DISTINCT FROM unfenced AS had_fence",
        )
    )


def screen_queries(query_log: DataFrame, column: str = "sql_text") -> DataFrame:
    """Validate each query, adding the cleaned `statement`, a `valid` flag and the `reason`.

    The rules match substrings, so they reject a harmless `created_at` and accept `SELECT ... INTO`.
    `screening_audit` reports how often each happens.
    """
    # Wrap the check in a generator so it is evaluated once. A filter on a plain column would be
    # pushed down to the scan, duplicating the text cleanup inside every rule.
    return (
        strip_sql_fences(query_log, column)
        .selectExpr("*", "upper(coalesce(statement, '')) AS shouted")
        .selectExpr(
            "*", f"explode_outer(array({rules.check_read_only('shouted')})) AS reason"
        )
        .selectExpr(
            *query_log.columns,
            "statement",
            f"reason = {literal(rules.ACCEPTED)} AS valid",
            "reason",
        )
    )


def screening_audit(query_log: DataFrame) -> DataFrame:
    """Count queries, likely false positives and accepted queries that could write, per `reason`."""
    upper_statement = "upper(statement)"
    false_positive_cases = " ".join(
        f"WHEN {literal(rules.BLOCKED_KEYWORD_MESSAGE.format(keyword))} THEN NOT {rules.has_word(upper_statement, keyword)}"
        for keyword in rules.BLOCKED_KEYWORDS
        if keyword.isalpha()
    )
    # Many queries repeat, so deduplicate first to validate each only once.
    query_counts = query_log.groupBy("sql_text").agg(*named_columns(n="count(*)"))
    return (
        screen_queries(query_counts)
        .groupBy("reason")
        .agg(
            *named_columns(
                queries="sum(n)",
                distinct_statements="count(DISTINCT statement)",
                embedded_only=f"sum(if(CASE reason {false_positive_cases} END, n, 0))",
                select_into=f"sum(if(valid AND {rules.has_word(upper_statement, 'INTO')}, n, 0))",
            )
        )
    )
