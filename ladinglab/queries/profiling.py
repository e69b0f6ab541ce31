"""Fact table profiling queries: nulls, statistics, outliers, distributions and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import distributions, profiling
from ladinglab.plans import reporting
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts
from ladinglab.schema import FACT_COLUMNS


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, type and non-null count, along with the table's shape."""
    return profiling.table_profile(read_facts(spark, data_dir))


TABLE_PROFILE_SQL = f"""
SELECT unnest(range(1, 39))::INT AS position, unnest({list(FACT_COLUMNS)}) AS column_name,
    replace(replace(lower(unnest(types)), 'varchar', 'string'), 'integer', 'int') AS data_type,
    unnest(counts) AS non_null_count, row_count, 38 AS column_count
FROM (
    SELECT [{", ".join(f"typeof(min({name}))" for name in FACT_COLUMNS)}] AS types,
        [{", ".join(f"count({name})" for name in FACT_COLUMNS)}] AS counts, count(*) AS row_count
    FROM {duck.FACTS})"""


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that contain nulls, highest null count first."""
    return profiling.missing_summary(table_profile(spark, data_dir))


MISSING_SUMMARY_SQL = f"""
SELECT column_name, row_count - non_null_count AS missing_count,
    {duck.quotient("(100 * missing_count)", "row_count", to_even=True)} AS missing_pct
FROM ({TABLE_PROFILE_SQL}) WHERE missing_count > 0"""


def quartile_sql(values: str, quartile: int) -> str:
    """Build SQL for an exact, linearly interpolated quartile of a sorted list of decimals."""
    position = f"((len({values}) - 1) * {quartile})"
    lower = f"{values}[{position} // 4 + 1]"
    upper = f"{values}[({position} + 3) // 4 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 4)::DECIMAL(1,0) * 0.25)"


def _per_column_sql(columns: Sequence[str], aggregates: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(v) AS value_count, {aggregates}
        FROM (SELECT {name}::DECIMAL(24,4) AS v FROM {duck.FACTS}) WHERE v IS NOT NULL"""
        for name in columns
    )


def _round_to_cents_sql(expr: str) -> str:
    return duck.quotient(duck.units(f"{expr} * 100"), "1000000", to_even=True)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the nine main numeric columns."""
    return profiling.describe_numeric(read_facts(spark, data_dir))


_SUMMARY_STATS_SQL = f"""{duck.mean("v", to_even=True)} AS mean,
    {duck.statistic("stddev_samp(v)", to_even=True)} AS stddev, list(v ORDER BY v) AS ordered"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, value_count, mean, stddev,
    {_round_to_cents_sql("ordered[1]")} AS min,
    {_round_to_cents_sql(quartile_sql("ordered", 1))} AS q1,
    {_round_to_cents_sql(quartile_sql("ordered", 2))} AS median,
    {_round_to_cents_sql(quartile_sql("ordered", 3))} AS q3,
    {_round_to_cents_sql("ordered[-1]")} AS max
FROM ({_per_column_sql(profiling.DESCRIBED_COLUMNS, _SUMMARY_STATS_SQL)})"""


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics in one pass, with approximate quartiles (rank error <= 0.1%)."""
    return profiling.approx_describe_numeric(read_facts(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price, value, freight and lead time outliers using the IQR rule."""
    return profiling.iqr_outliers(read_facts(spark, data_dir))


IQR_OUTLIERS_SQL = f"""
SELECT column_name, value_count, low::DOUBLE AS q1, high::DOUBLE AS q3,
    coalesce(len([v FOR v IN ordered
        IF v NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)]), 0)
        AS outlier_count
FROM (
    SELECT *, {quartile_sql("ordered", 1)} AS low, {quartile_sql("ordered", 3)} AS high
    FROM ({_per_column_sql(profiling.OUTLIER_COLUMNS, "list(v ORDER BY v) AS ordered")}))"""


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using IQR bounds derived from approximate quartiles."""
    return profiling.approx_iqr_outliers(read_facts(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for the top ten countries, all shipment modes and the top five product groups."""
    return profiling.category_counts(read_facts(spark, data_dir))


CATEGORY_COUNTS_SQL = " UNION ALL ".join(
    f"""(SELECT '{name}' AS column_name, {name} AS category, count(*) AS shipments,
        row_number() OVER (ORDER BY count(*) DESC, {name})::INT AS rank
    FROM shipment_facts WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY rank LIMIT {limit})"""
    for name, limit in (("country", 10), ("shipment_mode", "ALL"), ("product_group", 5))
)

_LEAD_TIMES_SQL = (
    f"(SELECT actual_lead_time_days::DOUBLE AS v FROM {duck.FACTS} WHERE v IS NOT NULL)"
)
_LOG_PRICES_SQL = (
    "(SELECT log10(unit_price) AS v FROM shipment_facts WHERE unit_price > 0)"
)


def _histogram_sql(values_sql: str, edge_template: str) -> str:
    return f"""
    WITH span AS (
        SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low,
            if(min(v) = max(v), 1, max(v) - min(v)) / 40 AS width
        FROM {values_sql} HAVING count(*) > 0)
    SELECT bin::INT AS bin,
        {edge_template.format("low + (bin - 1) * width")} AS lower_edge,
        {edge_template.format("low + bin * width")} AS upper_edge,
        (SELECT count(*) FROM {values_sql}
         WHERE least(floor(round((v - low) / width, 11)) + 1, 40) = bin) AS shipments
    FROM (SELECT *, unnest(range(1, 41)) AS bin FROM span)"""


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of actual lead time with 40 equal-width bins."""
    return distributions.histogram(read_facts(spark, data_dir), "actual_lead_time_days")


LEAD_TIME_HISTOGRAM_SQL = _histogram_sql(_LEAD_TIMES_SQL, "{}")


def unit_price_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of positive unit prices with 40 log-scale bins."""
    return distributions.histogram(read_facts(spark, data_dir), "unit_price", log=True)


UNIT_PRICE_HISTOGRAM_SQL = _histogram_sql(_LOG_PRICES_SQL, "pow(10, {})")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 200-point KDE curves to overlay on the lead time and unit price histograms."""
    return reporting.density_curves(read_facts(spark, data_dir))


DENSITY_CURVES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{series}' AS series, point::INT AS point, {x_expr} AS x,
        (SELECT sum(exp(-pow((g - v) / h, 2) / 2)) / sqrt(2 * pi()) * span / 40 / h AS d
         FROM {values_sql} HAVING d >= 1e-9 UNION ALL SELECT 0 ORDER BY 1 DESC LIMIT 1)
            AS scaled_density
    FROM (
        SELECT *, low + (point - 1) * span / 199 AS g
        FROM (
            SELECT min(v) AS low, max(v) - min(v) AS span,
                stddev_samp(v) * pow(count(*), -0.2) AS h, unnest(range(1, 201)) AS point
            FROM {values_sql} HAVING span > 0))"""
    for series, values_sql, x_expr in (
        ("actual_lead_time_days", _LEAD_TIMES_SQL, "g"),
        ("unit_price", _LOG_PRICES_SQL, "pow(10, g)"),
    )
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the eight key numeric columns."""
    return profiling.correlation_matrix(read_facts(spark, data_dir))


CORRELATION_MATRIX_SQL = f"WITH lines AS MATERIALIZED {duck.FACTS} " + " UNION ALL ".join(
    f"""SELECT '{col_a}' AS col_a, '{col_b}' AS col_b,
        {duck.statistic(duck.correlation("x", "y"), to_even=True)} AS corr
    FROM (SELECT {col_a} AS x, {col_b} AS y FROM lines) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for col_a in profiling.CORRELATED_COLUMNS
    for col_b in profiling.CORRELATED_COLUMNS
)


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five pairs of key numeric columns with the highest absolute correlation."""
    return profiling.strongest_correlations(correlation_matrix(spark, data_dir))


STRONGEST_CORRELATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY abs(corr) DESC, a, b)::INT AS rank, col_a, col_b, corr
FROM (
    SELECT *, {list(profiling.CORRELATED_COLUMNS)} AS names,
        list_position(names, col_a) AS a, list_position(names, col_b) AS b
    FROM ({CORRELATION_MATRIX_SQL}))
WHERE a < b AND corr IS NOT NULL QUALIFY rank <= 5"""


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profiling report and return its metrics, one per row."""
    warehouse = open_warehouse(spark, output_dir)
    return reporting.write_exploration_report(read_facts(spark, data_dir), warehouse)


def _section_sql(section: str, query: str) -> str:
    return f"""
    SELECT '{section}' AS section, column_name AS subject, statistic, value
    FROM (SELECT column_name, COLUMNS(* EXCLUDE column_name)::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (value FOR statistic IN (COLUMNS(* EXCLUDE column_name)))"""


_SHAPE_SQL = """
SELECT 'table' AS column_name, count(*) AS row_count, 38 AS column_count FROM shipment_facts"""

EXPLORATION_METRICS_SQL = f"""
{_section_sql("shape", _SHAPE_SQL)}
UNION ALL {_section_sql("missing", MISSING_SUMMARY_SQL)}
UNION ALL {_section_sql("describe", DESCRIBE_NUMERIC_SQL)}
UNION ALL {_section_sql("outliers", IQR_OUTLIERS_SQL)}
UNION ALL SELECT 'categories', * EXCLUDE rank FROM ({CATEGORY_COUNTS_SQL})
UNION ALL SELECT 'correlation', * FROM ({CORRELATION_MATRIX_SQL})
UNION ALL SELECT 'strongest', * EXCLUDE rank FROM ({STRONGEST_CORRELATIONS_SQL})"""
