"""Queries that validate LLM-generated SQL, plus two predefined follow-up queries."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.assistant.sandbox import run_adhoc_query, create_sandbox_session
from ladinglab.functions import measures as m
from ladinglab.operators import screening
from ladinglab.operators.reshaping import union_all
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts
from ladinglab.sources.tables import scan_table

WORST_VENDOR_QUERY = f"""
SELECT country, vendor, judged_shipments, on_time_delivery_rate_pct
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY country ORDER BY on_time_delivery_rate_pct, judged_shipments DESC, vendor
    ) AS place
    FROM (
        SELECT country, vendor, count(*) AS judged_shipments,
            {m.ON_TIME_RATE} AS on_time_delivery_rate_pct
        FROM shipment_facts
        WHERE {m.HAS_DELIVERY_DATES} AND country != '' AND vendor != ''
        GROUP BY country, vendor))
WHERE place = 1"""

MODE_FREIGHT_QUERY = f"""
SELECT count(*) AS shipments, count(freight_cost_usd) AS shipments_with_freight,
    {m.FREIGHT} AS total_freight_cost
FROM shipment_facts
WHERE shipment_mode = :mode AND line_item_value > :least_value"""


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "assistant_log")


def strip_sql_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip Markdown code fences and surrounding whitespace from each logged response."""
    stripped = screening.strip_sql_fences(_read_log(spark, data_dir))
    return stripped.select("query_id", "statement", "had_fence")


_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"

STRIPPED_STATEMENTS_SQL = f"""
SELECT query_id, regexp_replace(unfenced, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS statement,
    coalesce(unfenced != stripped, false) AS had_fence
FROM (
    SELECT query_id, regexp_replace(sql_text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS stripped,
        regexp_replace(stripped, '(?m)^```sql{_WHITESPACE_PATTERN}*|{_WHITESPACE_PATTERN}*```$', '', 'g') AS unfenced
    FROM assistant_log)"""


def screen_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check logged responses against the read-only rules; write accepted and rejected tables."""
    screened = screening.screen_queries(_read_log(spark, data_dir)).drop("sql_text")
    written_tables = open_warehouse(spark, output_dir).replace_all(
        {
            "accepted_statements": screened.filter("valid"),
            "rejected_statements": screened.filter("NOT valid"),
        }
    )
    return union_all(written_tables.values()).select(
        "query_id", "statement", "valid", "reason"
    )


SCREENED_QUERIES_SQL = f"""
SELECT query_id, statement, reason = 'OK' AS valid, reason
FROM (
    SELECT *, upper(coalesce(statement, '')) AS text,
        [word FOR word IN ['DROP', 'DELETE', 'UPDATE', 'INSERT', 'ALTER', 'TRUNCATE', 'GRANT',
                           'REVOKE', 'CREATE', 'EXECUTE', 'CALL', ';--', '/*']
         IF contains(text, word)][1] AS blocked,
        CASE WHEN text NOT LIKE 'SELECT%' THEN 'Rejected: query does not start with SELECT.'
             WHEN blocked IS NOT NULL
                THEN 'Rejected: query contains blocked keyword ''' || blocked || '''.'
             WHEN regexp_matches(text, ';[^;]') THEN 'Rejected: multiple statements not allowed.'
             ELSE 'OK'
        END AS reason
    FROM ({STRIPPED_STATEMENTS_SQL}))"""


def screening_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count screening outcomes, likely false positives and accepted statements that could write."""
    return screening.screening_audit(_read_log(spark, data_dir))


SCREENING_AUDIT_SQL = rf"""
SELECT reason, count(*) AS queries, count(DISTINCT statement) AS distinct_statements,
    count(*) FILTER (keyword != '' AND NOT list_contains(words, keyword)) AS embedded_only,
    count(*) FILTER (valid AND list_contains(words, 'INTO')) AS select_into
FROM (
    SELECT *, regexp_extract(reason, '''(\w+)''', 1) AS keyword,
        regexp_extract_all(upper(statement), '\w+') AS words
    FROM ({SCREENED_QUERIES_SQL}))
GROUP BY reason"""


def adhoc_worst_vendor_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendor with the lowest on-time rate in each country, using a screened SELECT."""
    return run_adhoc_query(
        create_sandbox_session(read_facts(spark, data_dir)), WORST_VENDOR_QUERY
    )


WORST_VENDOR_BY_COUNTRY_SQL = f"""
SELECT DISTINCT ON (country) country, vendor, count(*) AS judged_shipments,
    {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct
FROM {duck.FACTS} WHERE is_on_time IS NOT NULL AND country != '' AND vendor != ''
GROUP BY country, vendor ORDER BY on_time_delivery_rate_pct, judged_shipments DESC, vendor"""


def adhoc_ocean_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the freight cost of Ocean lines worth over $10,000, using a screened SELECT."""
    sandbox = create_sandbox_session(read_facts(spark, data_dir))
    return run_adhoc_query(
        sandbox, MODE_FREIGHT_QUERY, {"mode": "Ocean", "least_value": 10_000}
    )


OCEAN_FREIGHT_SQL = f"""
SELECT count(*) AS shipments, count(freight_cost_usd) AS shipments_with_freight,
    {duck.total("freight_cost_usd")} AS total_freight_cost
FROM shipment_facts WHERE shipment_mode = 'Ocean' AND line_item_value > 10000"""
