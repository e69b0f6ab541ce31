"""Spend analysis queries: dashboard aggregates, pricing, vendors and consolidated freight."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import linking, pricing, slices
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts
from ladinglab.queries.profiling import quartile_sql
from ladinglab.schema import DIMENSIONS


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, spend and on-time rate year over year across four dimensions."""
    return slices.year_over_year(read_facts(spark, data_dir))


_YEARLY_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {dimension} AS member,
        year(po_sent_to_vendor_date)::INT AS order_year, count(*) AS shipments,
        round(sum(line_item_value), 2) AS spend, {duck.ON_TIME_RATE} AS rate
    FROM {duck.FACTS} WHERE order_year IS NOT NULL GROUP BY ALL"""
    for dimension in DIMENSIONS
)
YEAR_OVER_YEAR_SQL = f"""
WITH years AS MATERIALIZED ({_YEARLY_METRICS_SQL})
SELECT a.dimension, a.member, a.order_year, a.shipments, a.spend::DOUBLE AS total_value_usd,
    a.rate AS on_time_delivery_rate_pct,
    b.shipments AS prior_shipments, b.spend::DOUBLE AS prior_value_usd, b.rate AS prior_rate_pct,
    {duck.quotient(duck.units("100 * (a.spend - b.spend)"), duck.units("abs(b.spend)"))}
        AS value_change_pct
FROM years a LEFT JOIN years b ON a.dimension = b.dimension
    AND a.member IS NOT DISTINCT FROM b.member AND a.order_year = b.order_year + 1"""


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of the headline KPIs by year, country, shipment mode and product group."""
    cube_df = slices.dashboard_cube(read_facts(spark, data_dir))
    return open_warehouse(spark, output_dir).replace("dashboard_cube", cube_df)


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(order_year, country, shipment_mode, product_group)::INT AS rolled_up,
    order_year, country, shipment_mode, product_group, count(*) AS shipments,
    count(DISTINCT po_so_number) AS distinct_orders,
    {duck.total("line_item_value")} AS total_spend,
    {duck.total("freight_cost_usd")} AS total_freight_cost, {duck.ON_TIME_RATE} AS on_time_delivery_rate_pct
FROM (SELECT *, year(po_sent_to_vendor_date)::INT AS order_year FROM {duck.FACTS})
GROUP BY CUBE (order_year, country, shipment_mode, product_group) HAVING count(*) > 0"""


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of orders and consignments."""
    return slices.approx_distinct_orders(read_facts(spark, data_dir))


def vendor_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vendor spend concentration (top shares and HHI) per product group and year."""
    return pricing.vendor_spend_concentration(read_facts(spark, data_dir))


VENDOR_SPEND_CONCENTRATION_SQL = """
SELECT product_group, order_year, count(*) AS vendors, sum(spend)::DOUBLE AS total_spend,
    first(vendor ORDER BY spend DESC, vendor) AS top_vendor, max(share) AS top_share_pct,
    list_sum(max(share, 5)) AS top5_share_pct, sum(share * share) AS hhi
FROM (
    SELECT product_group, year(po_sent_to_vendor_date)::INT AS order_year, vendor,
        sum(line_item_value) AS spend,
        100 * spend / sum(spend) OVER (PARTITION BY product_group, order_year) AS share
    FROM shipment_facts WHERE line_item_value > 0 AND order_year IS NOT NULL AND vendor != ''
    GROUP BY 1, 2, 3)
GROUP BY 1, 2"""


def bulk_discount_by_vendor_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bulk discounts as the elasticity of unit price to quantity per vendor and item."""
    return pricing.bulk_discount_by_vendor_item(read_facts(spark, data_dir))


BULK_DISCOUNT_SQL = """
SELECT vendor, item_description, count(*) AS lines, avg(unit_price) AS avg_unit_price,
    if(count(DISTINCT unit_price) = 1, 0, regr_slope(ln(unit_price), ln(line_item_quantity)))
        AS elasticity
FROM shipment_facts
WHERE line_item_quantity > 0 AND unit_price > 0 AND item_description IS NOT NULL AND vendor != ''
GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT line_item_quantity) >= 2"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose unit price is an IQR outlier for their item, for invoice review."""
    return pricing.price_outlier_lines(read_facts(spark, data_dir))


PRICE_OUTLIER_LINES_SQL = f"""
SELECT id, vendor, item_description, unit_price, low::DOUBLE AS q1, high::DOUBLE AS q3,
    if(unit_price < low, 'low', 'high') AS side
FROM shipment_facts JOIN (
    SELECT item_description, {quartile_sql("prices", 1)} AS low, {quartile_sql("prices", 3)} AS high
    FROM (
        SELECT item_description, list(unit_price::DECIMAL(24,4) ORDER BY unit_price) AS prices
        FROM shipment_facts WHERE unit_price IS NOT NULL GROUP BY ALL)
) USING (item_description)
WHERE unit_price NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)"""


def mode_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-country savings from switching non-urgent air freight to Ocean or Truck."""
    return pricing.mode_switch_savings(read_facts(spark, data_dir))


MODE_SWITCH_SAVINGS_SQL = f"""
WITH billed AS (
    SELECT * REPLACE (spelled AS shipment_mode)
    FROM {duck.FACTS} JOIN (VALUES ('Air'), ('Air Charter'), ('Ocean'), ('Truck')) modes(spelled)
        ON lower(shipment_mode) = lower(spelled)
    WHERE weight_kilograms > 0 AND freight_cost_usd > 0 AND country != ''
), options AS (
    SELECT country, shipment_mode AS alternative,
        sum(freight_cost_usd) / sum(weight_kilograms) AS rate, count(actual_lead_time_days) AS n,
        list_sort(list(actual_lead_time_days))[(9 * n + 9) // 10] AS days
    FROM billed WHERE shipment_mode IN ('Ocean', 'Truck') GROUP BY 1, 2 HAVING n >= 10)
SELECT country, shipment_mode, alternative, count(*) AS lines,
    sum(freight_cost_usd)::DOUBLE AS freight_paid_usd,
    sum(weight_kilograms) * rate AS alternative_freight_usd,
    freight_paid_usd - alternative_freight_usd AS savings_usd
FROM billed JOIN options USING (country)
WHERE shipment_mode IN ('Air', 'Air Charter') AND planned_lead_time_days >= days
GROUP BY country, shipment_mode, alternative, rate"""


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendor names by fuzzy matching and map each to its cluster's canonical name."""
    return linking.vendor_name_clusters(read_facts(spark, data_dir))


# DuckDB's edit distance counts bytes, so first map each character to a single-byte placeholder.
VENDOR_NAME_CLUSTERS_SQL = r"""
WITH RECURSIVE names AS (
    SELECT vendor, count(*) AS lines, lower(regexp_replace(vendor, '[^\pL\pN]', '', 'g')) AS form
    FROM shipment_facts WHERE vendor IS NOT NULL GROUP BY vendor
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY n) AS wide, string_agg(chr(n), '' ORDER BY n) AS narrow
    FROM (
        SELECT letter, row_number() OVER (ORDER BY letter)::INT AS n
        FROM (SELECT DISTINCT unnest(regexp_extract_all(form, '.')) AS letter FROM names))
), forms AS MATERIALIZED (
    SELECT vendor,
        translate(form, (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)) AS form
    FROM names WHERE form != ''
), links AS MATERIALIZED (
    SELECT a.vendor AS near, b.vendor AS far
    FROM forms a JOIN forms b ON levenshtein(a.form, b.form) <= 1
), reached(vendor, near) AS (
    SELECT vendor, vendor FROM names
    UNION SELECT vendor, far FROM reached JOIN links USING (near))
SELECT own.vendor, own.lines,
    first(other.vendor ORDER BY other.lines DESC, other.vendor) AS canonical_vendor,
    count(*) AS cluster_names, sum(other.lines)::BIGINT AS cluster_lines
FROM names own JOIN reached USING (vendor) JOIN names other ON other.vendor = near GROUP BY 1, 2"""


def consignment_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight share of value per connected component of orders sharing consignments."""
    return linking.consignment_freight(read_facts(spark, data_dir))


CONSIGNMENT_FREIGHT_SQL = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.po_so_number AS near, b.po_so_number AS far
    FROM shipment_facts a JOIN shipment_facts b USING (asn_dn_number)
), reached(po_so_number, near) AS (
    SELECT po_so_number, po_so_number FROM shipment_facts
    UNION SELECT po_so_number, far FROM reached JOIN links USING (near))
SELECT first_order, count(DISTINCT po_so_number) AS orders,
    count(DISTINCT asn_dn_number) AS consignments, count(*) AS lines,
    sum(line_item_value)::DOUBLE AS total_value_usd,
    sum(freight_cost_usd)::DOUBLE AS total_freight_cost,
    100 * total_freight_cost / nullif(total_value_usd, 0) AS freight_pct
FROM shipment_facts
JOIN (SELECT po_so_number, min(near) AS first_order FROM reached GROUP BY 1) USING (po_so_number)
GROUP BY first_order"""
