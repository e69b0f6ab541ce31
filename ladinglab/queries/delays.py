"""Queries that analyze the root causes of delays and flag overdue lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import delays, history
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts

AS_OF = datetime.date(2024, 12, 31)


def at_risk_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = AS_OF,
) -> DataFrame:
    """Write the alert table for `as_of`, listing overdue lines with no recorded delivery."""
    overdue = delays.at_risk_shipments(read_facts(spark, data_dir), as_of)
    return open_warehouse(spark, output_dir).replace(f"at_risk_{as_of:%Y%m%d}", overdue)


AT_RISK_SHIPMENTS_SQL = f"""
SELECT id, country, shipment_mode, vendor, scheduled_delivery_date,
    (DATE '{AS_OF}' - scheduled_delivery_date)::INT AS days_overdue, line_item_value
FROM shipment_facts WHERE delivered_to_client_date IS NULL AND days_overdue > 0"""


def late_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of delays, flagging the lanes that account for 80% of late lines."""
    return delays.late_concentration(read_facts(spark, data_dir))


_LANES_SQL = f"""(
    SELECT country, shipment_mode, vendor, {duck.LATE_COUNT} AS late_shipments,
        count(*) AS judged_shipments
    FROM {duck.FACTS} WHERE is_on_time IS NOT NULL GROUP BY ALL)"""

LATE_CONCENTRATION_SQL = f"""
SELECT *,
    100 * sum(late_shipments) OVER worst_first / sum(late_shipments) OVER () AS cumulative_pct,
    5 * (sum(late_shipments) OVER worst_first - sum(late_shipments) OVER tied)
        < 4 * sum(late_shipments) OVER () AS in_core
FROM {_LANES_SQL} WHERE late_shipments > 0
WINDOW worst_first AS (ORDER BY late_shipments DESC), tied AS (PARTITION BY late_shipments)"""


def country_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's late line count with that expected from its vendor and mode mix."""
    return delays.country_delay_attribution(read_facts(spark, data_dir))


COUNTRY_DELAY_ATTRIBUTION_SQL = f"""
WITH lanes AS MATERIALIZED {_LANES_SQL}, compared AS (
    SELECT *,
        (SELECT sum(late_shipments) / sum(judged_shipments) FROM lanes other
         WHERE other.country IS DISTINCT FROM own.country
            AND other.vendor IS NOT DISTINCT FROM own.vendor
            AND other.shipment_mode IS NOT DISTINCT FROM own.shipment_mode) AS alike,
        (SELECT sum(late_shipments) / sum(judged_shipments) FROM lanes other
         WHERE other.country IS DISTINCT FROM own.country) AS abroad
    FROM lanes own)
SELECT *, late_shipments / nullif(expected_late, 0) AS late_ratio
FROM (
    SELECT country, sum(judged_shipments)::BIGINT AS judged_shipments,
        sum(late_shipments)::BIGINT AS late_shipments,
        sum(judged_shipments * (alike IS NOT NULL)::INT)::BIGINT AS matched_shipments,
        sum(judged_shipments * coalesce(alike, abroad)) AS expected_late
    FROM compared GROUP BY country)"""


def mode_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modes per country on cost, speed and reliability, flagging Pareto-dominated ones."""
    return delays.mode_tradeoff(read_facts(spark, data_dir))


MODE_TRADEOFF_SQL = f"""
WITH modes AS MATERIALIZED (
    SELECT country, shipment_mode, count(*) AS shipments, {duck.ON_TIME_RATE} AS rate,
        {duck.mean("actual_lead_time_days", 1)} AS days, {duck.mean("freight_cost_per_kg")} AS cost
    FROM {duck.FACTS} WHERE country IS NOT NULL AND shipment_mode IS NOT NULL GROUP BY ALL)
SELECT country, shipment_mode, shipments, rate AS on_time_delivery_rate_pct,
    days AS avg_lead_time_days, cost AS avg_freight_cost_per_kg,
    if(rate + days + cost IS NULL, NULL, EXISTS (
        FROM modes b WHERE b.country = a.country
            AND b.rate >= a.rate AND b.days <= a.days AND b.cost <= a.cost
            AND (b.rate > a.rate OR b.days < a.days OR b.cost < a.cost))) AS dominated
FROM modes a"""


def vendor_rolling_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's rolling 12-month on-time rate, for contract renewals."""
    return delays.vendor_rolling_otd(read_facts(spark, data_dir))


VENDOR_ROLLING_OTD_SQL = f"""
SELECT vendor, due_month, judged_shipments, sum(judged_shipments) OVER past::BIGINT AS judged_12m,
    {duck.quotient("(100 * sum(on_time) OVER past)", "judged_12m")} AS on_time_rate_12m_pct
FROM (
    SELECT vendor, date_trunc('month', scheduled_delivery_date)::DATE AS due_month,
        count(*) AS judged_shipments, {duck.ON_TIME_COUNT} AS on_time
    FROM {duck.FACTS} WHERE is_on_time IS NOT NULL GROUP BY ALL)
WINDOW past AS (PARTITION BY vendor ORDER BY due_month RANGE INTERVAL 11 MONTH PRECEDING)"""


def approx_lane_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time percentiles per country, mode and vendor, for planning buffers."""
    return delays.lead_time_percentiles(read_facts(spark, data_dir))


def milestone_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days between quote, order, delivery and delivery recording per buying office."""
    return delays.milestone_durations(read_facts(spark, data_dir))


MILESTONE_DURATIONS_SQL = f"""
SELECT managed_by, stage, count(*) AS lines, {duck.mean("days", 1)} AS avg_days,
    max(days)::INT AS max_days
FROM (
    SELECT managed_by, po_sent_to_vendor_date - pq_first_sent_to_client_date AS approval,
        delivered_to_client_date - po_sent_to_vendor_date AS delivery,
        delivery_recorded_date - delivered_to_client_date AS recording
    FROM shipment_facts
) UNPIVOT (days FOR stage IN (approval, delivery, recording))
WHERE days >= 0 GROUP BY ALL"""


def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Compute the count and value of open and overdue lines per country at each month end."""
    return history.open_order_backlog(read_facts(spark, data_dir), as_of)


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT country, month_end, count(*) AS open_shipments,
    count(*) FILTER (scheduled_delivery_date < month_end) AS overdue_shipments,
    coalesce(sum(line_item_value), 0)::DOUBLE AS open_value_usd,
    coalesce(sum(line_item_value) FILTER (scheduled_delivery_date < month_end), 0)::DOUBLE
        AS overdue_value_usd
FROM shipment_facts JOIN (
    SELECT DISTINCT last_day(unnest(
        generate_series(min(po_sent_to_vendor_date), DATE '{AS_OF}', INTERVAL 1 DAY))) AS month_end
    FROM shipment_facts
) ON po_sent_to_vendor_date <= month_end AND (delivered_to_client_date <= month_end) IS NOT TRUE
WHERE month_end <= DATE '{AS_OF}' GROUP BY country, month_end"""
