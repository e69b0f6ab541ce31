"""Queries for the rankings, shares and summary derived from the KPIs."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import kpis, reports
from ladinglab.plans.reporting import write_kpi_report
from ladinglab.plans.views import register_views
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries import kpis as kpi_queries
from ladinglab.queries.inputs import open_warehouse, read_facts


def country_otd_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by on-time rate, alongside the unweighted average across countries."""
    rates_df = kpis.otd_by_country(read_facts(spark, data_dir), ordered=False)
    return reports.country_otd_vs_average(rates_df)


COUNTRY_OTD_VS_AVERAGE_SQL = f"""
SELECT country, on_time_delivery_rate_pct,
    avg(on_time_delivery_rate_pct) OVER () AS average_rate_pct,
    row_number() OVER (ORDER BY on_time_delivery_rate_pct DESC, country)::INT AS rank
FROM ({kpi_queries.OTD_BY_COUNTRY_SQL})"""


def mode_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shipment modes separately by on-time rate, lead time and freight share of value."""
    facts_df = read_facts(spark, data_dir)
    return reports.mode_rankings(
        kpis.otd_by_shipment_mode(facts_df, ordered=False),
        kpis.freight_efficiency_by_mode(facts_df, ordered=False),
    )


MODE_RANKINGS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, shipment_mode)::INT AS rank
FROM (
    SELECT unnest(['on_time_delivery_rate_pct', 'avg_lead_time_days']) AS metric, shipment_mode,
        unnest([on_time_delivery_rate_pct, avg_lead_time_days]) AS value
    FROM ({kpi_queries.OTD_BY_SHIPMENT_MODE_SQL})
    UNION ALL
    SELECT 'avg_freight_pct_of_value', shipment_mode, avg_freight_pct_of_value
    FROM ({kpi_queries.FREIGHT_EFFICIENCY_SQL}))"""


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecards of the top ten vendors by spend."""
    return reports.top_vendors(kpis.vendor_scorecard(read_facts(spark, data_dir)))


TOP_VENDORS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_order_value_usd DESC NULLS FIRST, vendor)::INT AS rank, *
FROM ({kpi_queries.VENDOR_SCORECARD_SQL}) QUALIFY rank <= 10"""


def vendor_cost_vs_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the top ten vendors by spend to quadrants of unit price and on-time rate."""
    return reports.vendor_cost_vs_reliability(top_vendors(spark, data_dir))


VENDOR_QUADRANTS_SQL = f"""
SELECT rank, vendor, avg_unit_price, on_time_delivery_rate_pct,
    2000 * total_order_value_usd / nullif(max(total_order_value_usd) OVER (), 0) AS bubble_size,
    avg(price) OVER () AS mean_price, avg(rate) OVER () AS mean_rate_pct,
    ['Budget', 'Highest Risk', 'Best Value', 'Premium'][
        1 + (price * count(price) OVER () >= sum(price) OVER ())::INT
        + 2 * (rate * count(rate) OVER () >= sum(rate) OVER ())::INT] AS quadrant
FROM (
    SELECT *, avg_unit_price::DECIMAL(24,2) AS price,
        on_time_delivery_rate_pct::DECIMAL(24,2) AS rate
    FROM ({TOP_VENDORS_SQL}))"""


def spend_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per product group, highest first."""
    spend_df = kpis.spend_by_product_country(read_facts(spark, data_dir))
    return reports.spend_by_product_group(spend_df)


_GROUP_SPEND_SQL = f"""(
    SELECT product_group, sum(total_spend::DECIMAL(30,2)) AS spend
    FROM ({kpi_queries.SPEND_BY_PRODUCT_COUNTRY_SQL}) GROUP BY ALL)"""

SPEND_BY_PRODUCT_GROUP_SQL = f"""
SELECT product_group, spend::DOUBLE AS total_spend FROM {_GROUP_SPEND_SQL}"""


def spend_share_by_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product group's spend and its share of total spend."""
    return reports.spend_share(
        kpis.spend_by_product_country(read_facts(spark, data_dir))
    )


SPEND_SHARE_SQL = f"""
SELECT product_group, spend::DOUBLE AS total_spend,
    {duck.quotient(duck.units("100 * spend"), duck.units("sum(spend) OVER ()"), 1)}
        AS spend_share_pct
FROM {_GROUP_SPEND_SQL}"""


def spend_by_country_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (country, product group) pairs by spend."""
    spend_df = kpis.spend_by_product_country(read_facts(spark, data_dir), ordered=False)
    return reports.spend_by_country_product(spend_df)


SPEND_BY_COUNTRY_PRODUCT_SQL = f"""
SELECT country, product_group, total_spend,
    row_number() OVER (ORDER BY total_spend DESC NULLS FIRST, country, product_group)::INT AS rank
FROM ({kpi_queries.SPEND_BY_PRODUCT_COUNTRY_SQL})"""


def top_late_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 (country, mode, vendor) combinations with the most late shipments."""
    return reports.top_late_drivers(
        kpis.late_shipment_drivers(read_facts(spark, data_dir))
    )


def _top_late_drivers_sql(facts: str, limit: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, country, shipment_mode, vendor)::INT AS rank,
        country, shipment_mode, vendor,
        country || ' / ' || shipment_mode || ' / ' || vendor AS combo_label,
        count(*) AS late_shipments
    FROM {facts} WHERE delivered_to_client_date > scheduled_delivery_date
    GROUP BY 2, 3, 4 QUALIFY rank <= {limit}"""


TOP_LATE_DRIVERS_SQL = _top_late_drivers_sql("shipment_facts", 15)


def late_combinations_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct (country, mode) combinations with late shipments for each vendor."""
    late_drivers_df = kpis.late_shipment_drivers(read_facts(spark, data_dir))
    return reports.late_combinations_by_vendor(late_drivers_df)


LATE_COMBINATIONS_SQL = """
SELECT vendor, count(DISTINCT [country, shipment_mode]) AS late_combinations
FROM shipment_facts WHERE delivered_to_client_date > scheduled_delivery_date GROUP BY ALL"""


def quantity_tier_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean unit price +/- one standard deviation per quantity tier, in tier order."""
    return reports.quantity_tier_bands(
        kpis.quantity_vs_price(read_facts(spark, data_dir))
    )


QUANTITY_TIER_BANDS_SQL = f"""
SELECT list_position({list(kpis.TIER_LABELS)}, quantity_tier) AS tier_order, quantity_tier,
    avg_unit_price,
    round(avg_unit_price - unit_price_stddev, 2) AS band_low,
    round(avg_unit_price + unit_price_stddev, 2) AS band_high
FROM ({kpi_queries.QUANTITY_VS_PRICE_SQL})"""


def kpi_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vendors with 10+ shipments, countries with 50+ and the top 20 late shipment drivers."""
    facts_df = read_facts(spark, data_dir)
    return reports.kpi_thresholds(
        kpis.vendor_scorecard(facts_df, ordered=False),
        kpis.otd_by_country(facts_df, ordered=False),
        kpis.late_shipment_drivers(facts_df, ordered=False),
    )


KPI_THRESHOLDS_SQL = f"""
SELECT 'late_drivers' AS list_name, country, shipment_mode, vendor, late_shipments AS shipments,
    NULL::DOUBLE AS on_time_delivery_rate_pct
FROM ({_top_late_drivers_sql("shipment_facts", 20)})
UNION ALL
SELECT 'vendors', NULL, NULL, vendor, count(*), {duck.ON_TIME_RATE}
FROM {duck.FACTS} GROUP BY vendor HAVING count(*) >= 10
UNION ALL
SELECT 'countries', country, NULL, NULL, count(*), {duck.ON_TIME_RATE}
FROM {duck.FACTS} GROUP BY country HAVING count(*) >= 50"""


def kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dataset for each KPI chart and return the executive summary."""
    register_views(read_facts(spark, data_dir))
    return write_kpi_report(open_warehouse(spark, output_dir))


def summary_sql(facts: str) -> str:
    """Build SQL for the executive summary of the given fact table."""

    def top_group_sql(key: str, order_by: str) -> str:
        return f"(SELECT {key} FROM lines GROUP BY {key} ORDER BY {order_by}, {key} LIMIT 1)"

    top_vendor_sql = top_group_sql(
        "vendor", duck.total("line_item_value") + " DESC NULLS FIRST"
    )
    return f"""
    WITH lines AS MATERIALIZED (FROM {facts}), worst AS ({_top_late_drivers_sql("lines", 1)})
    SELECT (SELECT {duck.ON_TIME_RATE} FROM lines) AS on_time_delivery_rate_pct,
        {top_group_sql("country", duck.ON_TIME_RATE + " DESC")} AS best_otd_country,
        {top_group_sql("country", duck.ON_TIME_RATE)} AS worst_otd_country,
        (SELECT shipment_mode FROM lines WHERE freight_pct_of_value IS NOT NULL GROUP BY 1
         ORDER BY {duck.mean("freight_pct_of_value")}, 1 LIMIT 1) AS cheapest_mode,
        if(EXISTS (FROM lines), {top_vendor_sql}, 'N/A') AS top_vendor,
        (SELECT combo_label FROM worst) AS top_late_driver,
        (SELECT late_shipments FROM worst) AS top_late_shipments,
        ({kpi_queries.quantity_price_correlation_sql("lines")}) AS quantity_price_correlation"""


KPI_SUMMARY_SQL = summary_sql(duck.FACTS)
