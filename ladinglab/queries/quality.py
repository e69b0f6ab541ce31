"""Queries that report data quality issues in the raw rows and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import cleaning, quality
from ladinglab.plans.rebuild import rebuild_facts_strictly
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts, read_raw
from ladinglab.schema import DUPLICATE_KEY, LINE_COLUMNS


def _is_unparseable_sql(column: str) -> str:
    if column in ("weight_kilograms", "freight_cost_usd"):
        return f"regexp_full_match({column}, '[0-9.]+') AND {duck.clean_column(column)} IS NULL"
    parsed = (
        duck.parse_signed_amount(column)
        if column == "unit_price"
        else duck.clean_column(column)
    )
    return f"trim({column}, ' ') != '' AND {parsed} IS NULL"


_PARSE_ERRORS_SQL = ", ".join(
    f"if({_is_unparseable_sql(name)}, {{column_name: '{name}', raw_value: {name}}}, NULL)"
    for name in quality.PARSED_COLUMNS
    if name != "line_item_quantity"
)
_LINE_PARSE_ERRORS_SQL = f"(SELECT id, [f FOR f IN [{_PARSE_ERRORS_SQL}] IF f IS NOT NULL] AS faults FROM {duck.DEDUPLICATED_ROWS})"


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each unparseable raw value that would fail a strict rebuild."""
    deduplicated_df = cleaning.deduplicate_lines(read_raw(spark, data_dir))
    return quality.unreadable_values(quality.line_faults(deduplicated_df))


UNPARSEABLE_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS cells, min(id) AS first_id
FROM (SELECT id, unnest(faults, recursive := true) FROM {_LINE_PARSE_ERRORS_SQL}) GROUP BY ALL"""


def clean_shipments_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table only if parsing and primary key checks pass; return the results."""
    return rebuild_facts_strictly(
        read_raw(spark, data_dir), open_warehouse(spark, output_dir)
    )


STRICT_VERDICT_SQL = f"""
SELECT (SELECT count(*) FROM raw_shipments) AS raw_rows,
    count(*) AS clean_rows,
    coalesce(sum(len(faults)), 0)::BIGINT AS unreadable_cells,
    count(*) FILTER (len(faults) > 0) AS unreadable_rows,
    count(*) FILTER (id IS NULL) AS null_id_rows,
    count(*) FILTER (bearers > 1) AS repeated_id_rows,
    unreadable_cells + null_id_rows + repeated_id_rows = 0 AS published
FROM (SELECT *, count(id) OVER (PARTITION BY id) AS bearers FROM {_LINE_PARSE_ERRORS_SQL})"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null or duplicate IDs that remain after deduplication."""
    return quality.primary_key_violations(quality.kept_keys(read_raw(spark, data_dir)))


KEY_VIOLATIONS_SQL = f"""
SELECT id, if(id IS NULL, 'null_id', 'repeated_id') AS violation, count(*) AS row_count
FROM {duck.DEDUPLICATED_ROWS} GROUP BY id HAVING count(id) != 1"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw and cleaned row counts, and nulls in weight, freight, price and quantity."""
    raw_df = read_raw(spark, data_dir)
    return quality.quality_report(raw_df, cleaning.clean_shipments(raw_df))


_NULL_METRICS_SQL = ", ".join(
    f"(count(*) - count({column}))::DOUBLE AS {count_alias}, "
    f"{duck.quotient(f'(100 * (count(*) - count({column})))', 'count(*)')} AS {pct_alias}"
    for column, (count_alias, pct_alias) in quality.GAP_METRICS.items()
)
QUALITY_REPORT_SQL = f"""
SELECT * FROM (
    SELECT (SELECT count(*) FROM raw_shipments)::DOUBLE AS raw_row_count,
        count(*)::DOUBLE AS clean_row_count, {_NULL_METRICS_SQL}
    FROM {duck.CLEANED_ROWS}
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))"""


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values missing at source and values nulled by cleaning, per date or numeric column."""
    return quality.cleaning_losses(
        cleaning.deduplicate_lines(read_raw(spark, data_dir))
    )


_CELL_PARSE_STATUS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', {name}, {duck.clean_column(name)} IS NOT NULL FROM kept"
    for name in quality.PARSED_COLUMNS
)
CLEANING_LOSSES_SQL = f"""
WITH kept AS MATERIALIZED {duck.DEDUPLICATED_ROWS}, cells(column_name, raw, ok) AS ({_CELL_PARSE_STATUS_SQL})
SELECT column_name,
    count(ok) FILTER (raw IS NULL) AS null_cells,
    count(ok) FILTER (trim(raw, ' ') = '') AS blank_cells,
    count(ok) FILTER (trim(raw, ' ') != '' AND NOT ok) AS discarded_cells,
    count(ok) FILTER (ok) AS kept_cells,
    {duck.quotient("(100 * kept_cells)", "count(ok)")} AS kept_pct
FROM (SELECT unnest({list(quality.PARSED_COLUMNS)}) AS column_name)
LEFT JOIN cells USING (column_name) GROUP BY column_name"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped row count and conflicting columns for each group of duplicates."""
    return quality.duplicate_audit(read_raw(spark, data_dir))


_NON_KEY_COLUMNS = [name for name in LINE_COLUMNS[1:] if name not in DUPLICATE_KEY]
DUPLICATE_AUDIT_SQL = f"""
SELECT {duck.DUPLICATE_KEY_SQL}, min(id) AS kept_id, count(*) - 1 AS dropped_rows,
    count(DISTINCT [{", ".join(_NON_KEY_COLUMNS)}]) AS versions,
    concat_ws(',', {", ".join(f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in _NON_KEY_COLUMNS)})
        AS conflicting_columns
FROM raw_shipments GROUP BY {duck.DUPLICATE_KEY_SQL} HAVING count(*) > 1"""


def surviving_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates missed due to padding or number formats, and the double-counted spend."""
    return quality.surviving_duplicates(read_raw(spark, data_dir))


SURVIVING_DUPLICATES_SQL = f"""
SELECT {duck.DUPLICATE_KEY_SQL}, count(*) AS lines, min(id) AS first_id,
    (sum(line_item_value) - line_item_value)::DOUBLE AS double_counted_usd
FROM {duck.CLEANED_ROWS} GROUP BY {duck.DUPLICATE_KEY_SQL} HAVING count(*) > 1"""


def implausible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact rows with out-of-order dates or inconsistent amounts, and the rule violated."""
    return quality.implausible_lines(read_facts(spark, data_dir))


IMPLAUSIBLE_LINES_SQL = """
SELECT id, vendor, po_so_number, rule
FROM (
    SELECT id, vendor, po_so_number,
        po_sent_to_vendor_date < pq_first_sent_to_client_date AS ordered_before_quoted,
        scheduled_delivery_date < po_sent_to_vendor_date AS due_before_ordered,
        delivered_to_client_date < po_sent_to_vendor_date AS delivered_before_ordered,
        delivery_recorded_date < delivered_to_client_date AS recorded_before_delivered,
        abs(line_item_value - worth) > 0.01 * abs(worth) + 0.01 AS value_mismatch,
        abs(unit_price - per_unit) > 0.01 * abs(per_unit) + 0.01 AS unit_price_mismatch
    FROM (
        SELECT *, pack_price::DOUBLE * line_item_quantity AS worth,
            pack_price::DOUBLE / nullif(unit_of_measure_per_pack, 0) AS per_unit
        FROM shipment_facts)
) UNPIVOT (broken FOR rule IN (COLUMNS('_before_|_mismatch')))
WHERE broken"""
