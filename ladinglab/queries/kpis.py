"""Queries for the standard KPIs and their published views."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import kpis, linking
from ladinglab.plans import fact_table, views
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts, read_raw
from ladinglab.queries.spend import VENDOR_NAME_CLUSTERS_SQL


def otd_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall on-time delivery rate."""
    return kpis.otd_overall(read_facts(spark, data_dir))


OTD_OVERALL_SQL = (
    f"SELECT {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct FROM {duck.FACTS}"
)


def otd_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time delivery rate per destination country, highest first."""
    return kpis.otd_by_country(read_facts(spark, data_dir))


def otd_by_country_sql(facts: str) -> str:
    """Build SQL for the on-time delivery rate per country in the given fact table."""
    return f"""
    SELECT country, count(*) AS total_shipments, {duck.ON_TIME_COUNT} AS on_time_shipments,
        {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct
    FROM {facts} GROUP BY ALL"""


OTD_BY_COUNTRY_SQL = otd_by_country_sql(duck.FACTS)


def otd_by_shipment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time delivery rate and mean lead time per shipment mode."""
    return kpis.otd_by_shipment_mode(read_facts(spark, data_dir))


OTD_BY_SHIPMENT_MODE_SQL = f"""
SELECT shipment_mode, count(*) AS total_shipments, {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct,
    {duck.mean("actual_lead_time_days", 1)} AS avg_lead_time_days
FROM {duck.FACTS} GROUP BY ALL"""


def lead_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean planned lead time with mean actual lead time."""
    return kpis.lead_time_summary(read_facts(spark, data_dir))


_FACTS_WITH_DELAY_SQL = f"(SELECT *, actual_lead_time_days - planned_lead_time_days AS slip FROM {duck.FACTS})"

LEAD_TIME_SUMMARY_SQL = f"""
SELECT {duck.mean("planned_lead_time_days", 1)} AS avg_planned_lead_time_days,
    {duck.mean("actual_lead_time_days", 1)} AS avg_actual_lead_time_days,
    {duck.mean("slip", 1)} AS avg_schedule_variance_days
FROM {_FACTS_WITH_DELAY_SQL} WHERE slip IS NOT NULL"""


def freight_efficiency_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight cost by shipment mode: as a percentage of value, per kg and in total."""
    return kpis.freight_efficiency_by_mode(read_facts(spark, data_dir))


FREIGHT_EFFICIENCY_SQL = f"""
SELECT shipment_mode, count(*) AS shipments,
    {duck.mean("freight_pct_of_value")} AS avg_freight_pct_of_value,
    {duck.mean("freight_cost_per_kg")} AS avg_freight_cost_per_kg,
    {duck.total("freight_cost_usd")} AS total_freight_cost
FROM {duck.FACTS} WHERE freight_pct_of_value IS NOT NULL GROUP BY ALL"""


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's spend, on-time rate, mean unit price and price volatility."""
    return kpis.vendor_scorecard(read_facts(spark, data_dir))


_SCORECARD_COLUMNS_SQL = f"""vendor, count(*) AS total_orders,
    {duck.total("line_item_value")} AS total_order_value_usd,
    {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct,
    {duck.mean("unit_price")} AS avg_unit_price,
    {duck.statistic("stddev_samp(unit_price)")} AS unit_price_volatility"""

VENDOR_SCORECARD_SQL = f"SELECT {_SCORECARD_COLUMNS_SQL} FROM {duck.FACTS} GROUP BY ALL"


def vendor_scorecard_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor scorecard from raw rows, with a count of spelling variants per vendor."""
    return kpis.vendor_scorecard_from_raw(read_raw(spark, data_dir))


VENDOR_SCORECARD_FROM_RAW_SQL = f"""
SELECT {_SCORECARD_COLUMNS_SQL}, count(DISTINCT spelling) AS raw_spellings
FROM {duck.clean_rows(f"(SELECT *, vendor AS spelling FROM {duck.DEDUPLICATED_ROWS})")} GROUP BY ALL"""


def merged_vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor scorecard grouped by canonical name (the most frequent spelling)."""
    scorecard = kpis.vendor_scorecard.with_measures(spellings="max(spellings)")
    return scorecard(linking.with_canonical_vendors(read_facts(spark, data_dir)))


MERGED_VENDOR_SCORECARD_SQL = f"""
SELECT {_SCORECARD_COLUMNS_SQL}, count(DISTINCT spelling) AS spellings
FROM (
    SELECT * EXCLUDE vendor, canonical_vendor AS vendor, line.vendor AS spelling
    FROM {duck.FACTS} line LEFT JOIN ({VENDOR_NAME_CLUSTERS_SQL}) USING (vendor))
GROUP BY ALL"""


def spend_by_product_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by product group and country, highest first."""
    return kpis.spend_by_product_country(read_facts(spark, data_dir))


SPEND_BY_PRODUCT_COUNTRY_SQL = f"""
SELECT product_group, country, count(*) AS total_shipments,
    {duck.total("line_item_value")} AS total_spend, {duck.mean("unit_price")} AS avg_unit_price
FROM shipment_facts GROUP BY ALL"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment count, spend and mean lead time per order month."""
    return kpis.monthly_trend(read_facts(spark, data_dir))


def monthly_trend_sql(facts: str) -> str:
    """Build SQL for the monthly trend of the given fact table."""
    return f"""
    SELECT po_sent_to_vendor_date - day(po_sent_to_vendor_date)::INT + 1 AS order_month,
        count(*) AS shipment_count, {duck.total("line_item_value")} AS total_value_usd,
        {duck.mean("actual_lead_time_days", 1)} AS avg_lead_time_days
    FROM {facts} WHERE order_month IS NOT NULL GROUP BY ALL"""


MONTHLY_TREND_SQL = monthly_trend_sql(duck.FACTS)


def late_shipment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late shipments by country, shipment mode and vendor."""
    return kpis.late_shipment_drivers(read_facts(spark, data_dir))


LATE_SHIPMENT_DRIVERS_SQL = f"""
SELECT country, shipment_mode, vendor, count(*) AS late_shipments,
    {duck.mean("slip", 1)} AS avg_days_late
FROM {_FACTS_WITH_DELAY_SQL} WHERE is_on_time = 'NO' GROUP BY ALL"""


def quantity_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unit price by order quantity tier to check for bulk discounts."""
    return kpis.quantity_vs_price(read_facts(spark, data_dir))


QUANTITY_VS_PRICE_SQL = f"""
SELECT {list(kpis.TIER_LABELS)}[
        1 + len([cut FOR cut IN {list(kpis.TIER_CUTS)} IF cut <= line_item_quantity])
    ] AS quantity_tier,
    count(*) AS total_shipments, {duck.mean("unit_price")} AS avg_unit_price,
    {duck.statistic("stddev_samp(unit_price)")} AS unit_price_stddev
FROM shipment_facts WHERE line_item_quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1"""


def quantity_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between order quantity and unit price."""
    return kpis.quantity_price_correlation(read_facts(spark, data_dir))


def quantity_price_correlation_sql(facts: str) -> str:
    """Build SQL for the correlation between quantity and unit price in the given fact table."""
    return f"""
    SELECT {duck.statistic(duck.correlation("x", "y"), 3)} AS quantity_price_correlation
    FROM (SELECT line_item_quantity AS x, unit_price AS y FROM {facts})
    WHERE x IS NOT NULL AND y IS NOT NULL"""


QUANTITY_PRICE_CORRELATION_SQL = quantity_price_correlation_sql("shipment_facts")


def publish_kpi_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, publish it and the nine `vw_` views, and read the views back."""
    warehouse = open_warehouse(spark, output_dir)
    fact_table.replace(read_facts(spark, data_dir), warehouse)
    database = views.publish_catalog(warehouse)
    views.report_headline_kpis(spark, database)
    return views.read_views(spark, database)


def _view_metrics_sql(view_name: str, query: str) -> str:
    kpi = views.VIEWS[view_name]
    key1, key2, key3, *_ = *kpi.keys, "NULL", "NULL", "NULL"
    return f"""
    SELECT '{view_name}' AS view_name, {key1}::TEXT AS key1, {key2}::TEXT AS key2, {key3}::TEXT AS key3,
        unnest({list(kpi.measures)}) AS measure,
        unnest([{", ".join(kpi.measures)}]::DOUBLE[]) AS value
    FROM ({query})"""


VIEW_METRICS_SQL = " UNION ALL ".join(
    _view_metrics_sql(view_name, query)
    for view_name, query in {
        "vw_otd_by_country": OTD_BY_COUNTRY_SQL,
        "vw_otd_by_shipment_mode": OTD_BY_SHIPMENT_MODE_SQL,
        "vw_lead_time_summary": LEAD_TIME_SUMMARY_SQL,
        "vw_freight_efficiency_by_mode": FREIGHT_EFFICIENCY_SQL,
        "vw_vendor_scorecard": VENDOR_SCORECARD_SQL,
        "vw_spend_by_product_country": SPEND_BY_PRODUCT_COUNTRY_SQL,
        "vw_monthly_trend": MONTHLY_TREND_SQL,
        "vw_late_shipment_drivers": LATE_SHIPMENT_DRIVERS_SQL,
        "vw_quantity_vs_price": QUANTITY_VS_PRICE_SQL,
    }.items()
)
