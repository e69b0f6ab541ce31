"""Queries that merge the feeds into the fact table and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import history, updates
from ladinglab.plans import fact_table, merging, tables, views
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_facts
from ladinglab.queries.kpis import VIEW_METRICS_SQL, monthly_trend_sql
from ladinglab.schema import DIMENSIONS, FACT_COLUMNS
from ladinglab.sources.scratch import releasing_steps
from ladinglab.sources.tables import scan_table
from ladinglab.sources.warehouse import Warehouse


def _read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "shipment_revisions")


def _open_seeded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the warehouse, seeding its fact table from the input data if it is missing."""
    warehouse = open_warehouse(spark, output_dir)
    if not warehouse.exists(tables.FACTS):
        fact_table.replace(
            read_facts(spark, data_dir), warehouse, fact_table.require_key
        )
    return warehouse


def upsert_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert revised and new shipment lines into the warehouse fact table."""
    warehouse = _open_seeded_warehouse(spark, data_dir, output_dir)
    merging.upsert_revisions(_read_revisions(spark, data_dir), warehouse)
    return warehouse.read(tables.FACTS).selectExpr(
        *FACT_COLUMNS, "revision_change AS change"
    )


_LATEST_REVISIONS_SQL = """(
    FROM shipment_revisions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, revision_id DESC) = 1)"""

REVISED_LINES_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)}, revision_id, make_timestamp(epoch_us(exported_at)) AS exported_at
FROM {duck.clean_rows(_LATEST_REVISIONS_SQL)}"""

MERGED_FACTS_SQL = f"""
SELECT * EXCLUDE (revision_id, exported_at),
    if(id IN (SELECT id FROM shipment_facts), 'replaced', 'inserted') AS change
FROM ({REVISED_LINES_SQL})
UNION ALL SELECT *, 'untouched' FROM {duck.FACTS} ANTI JOIN shipment_revisions USING (id)"""


def merge_delivery_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected delivery records into the facts and recompute outcomes."""
    warehouse = _open_seeded_warehouse(spark, data_dir, output_dir)
    merging.merge_delivery_records(
        scan_table(spark, data_dir, "delivery_records"), warehouse
    )
    return warehouse.read(tables.FACTS).selectExpr(
        "id",
        "delivered_to_client_date",
        "delivery_recorded_date",
        "actual_lead_time_days",
        "is_on_time",
        f"{updates.DELIVERY_CHANGE} AS change",
    )


_DELIVERY_UPDATES_SQL = """(
    SELECT line.* REPLACE (
            coalesce(day, line.delivered_to_client_date) AS delivered_to_client_date,
            coalesce(entered, delivery_recorded_date) AS delivery_recorded_date),
        CASE WHEN day IS NULL THEN 'untouched'
             WHEN day = line.delivered_to_client_date THEN 'confirmed'
             WHEN day != line.delivered_to_client_date THEN 'corrected'
             ELSE 'closed'
        END AS change
    FROM shipment_facts line LEFT JOIN (
        SELECT id, delivered_to_client_date AS day,
            make_timestamp(epoch_us(recorded_at))::DATE AS entered
        FROM delivery_records WHERE day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC, delivery_id DESC) = 1
    ) USING (id))"""

MERGED_DELIVERIES_SQL = f"""
SELECT id, delivered_to_client_date, delivery_recorded_date, actual_lead_time_days, is_on_time,
    change
FROM {duck.with_derived_columns(_DELIVERY_UPDATES_SQL)}"""


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly trend, updating only the months affected by revisions."""
    warehouse = _open_seeded_warehouse(spark, data_dir, output_dir)
    merging.refresh_monthly_trend(warehouse)
    merging.upsert_revisions(_read_revisions(spark, data_dir), warehouse)
    return merging.refresh_monthly_trend(warehouse)


REFRESHED_TREND_SQL = f"""
WITH merged AS MATERIALIZED ({MERGED_FACTS_SQL})
SELECT *, EXISTS (
    FROM (FROM merged UNION ALL BY NAME FROM shipment_facts) SEMI JOIN shipment_revisions USING (id)
    WHERE date_trunc('month', po_sent_to_vendor_date) = order_month) AS refreshed
FROM ({monthly_trend_sql("merged")})"""


def kpi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published KPI before and after applying the revisions."""
    return updates.kpi_drift(
        read_facts(spark, data_dir), _read_revisions(spark, data_dir)
    )


def _kpi_metrics_sql(facts_sql: str) -> str:
    metrics = f"count(*) AS n, {duck.total('line_item_value')} AS spend, {duck.ON_TIME_RATE} AS rate"
    by_dimension = (
        f"SELECT '{name}', {name}, {metrics} FROM {facts_sql} GROUP BY 2"
        for name in DIMENSIONS
    )
    overall = f"SELECT 'overall' AS dimension, NULL::TEXT AS member, {metrics} FROM {facts_sql}"
    return " UNION ALL ".join([overall, *by_dimension])


KPI_DRIFT_SQL = f"""
WITH stored AS MATERIALIZED {duck.FACTS}, merged AS MATERIALIZED ({MERGED_FACTS_SQL})
SELECT coalesce(a.dimension, b.dimension) AS dimension, coalesce(a.member, b.member) AS member,
    coalesce(a.n, 0) AS shipments_before, coalesce(b.n, 0) AS shipments_after,
    a.spend AS spend_before, b.spend AS spend_after, a.rate AS rate_before, b.rate AS rate_after,
    [a.n, a.spend, a.rate] IS DISTINCT FROM [b.n, b.spend, b.rate] AS changed
FROM ({_kpi_metrics_sql("stored")}) a FULL JOIN ({_kpi_metrics_sql("merged")}) b
    ON a.dimension = b.dimension AND a.member IS NOT DISTINCT FROM b.member"""


def serve_kpi_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the published catalog from a separate session before and after the revisions."""
    warehouse = open_warehouse(spark, output_dir)
    fact_table.replace(read_facts(spark, data_dir), warehouse)
    database = views.publish_catalog(warehouse)
    reader_session = spark.newSession()

    def take_snapshot(stage: str) -> DataFrame:
        metrics_df = views.read_views(reader_session, database).union(
            views.read_shape(reader_session, database)
        )
        Warehouse(reader_session, warehouse.root).replace(
            f"figures_{stage}", metrics_df
        )
        return warehouse.read(f"figures_{stage}").selectExpr(f"'{stage}' AS stage", "*")

    published_df = take_snapshot("published")
    merging.upsert_revisions(_read_revisions(spark, data_dir), warehouse)
    return published_df.union(take_snapshot("updated"))


def _catalog_snapshot_sql(stage: str, facts_sql: str) -> str:
    return f"""(
    WITH shipment_facts AS MATERIALIZED (SELECT {duck.LINE_COLUMNS_SQL} FROM {facts_sql})
    SELECT '{stage}' AS stage, * FROM (
        {VIEW_METRICS_SQL}
        UNION ALL SELECT 'shipment_facts', NULL, NULL, NULL, unnest(['row_count', 'column_count']),
            unnest([(SELECT count(*) FROM shipment_facts), 38])))"""


CATALOG_SNAPSHOTS_SQL = f"""
WITH stored AS MATERIALIZED (FROM shipment_facts), merged AS MATERIALIZED ({MERGED_FACTS_SQL})
{_catalog_snapshot_sql("published", "stored")} UNION ALL {_catalog_snapshot_sql("updated", "merged")}"""


@releasing_steps()
def line_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each shipment line; query it with `history.lines_as_of`."""
    versions_df = history.line_history(
        read_facts(spark, data_dir), _read_revisions(spark, data_dir)
    )
    return open_warehouse(spark, output_dir).replace("line_history", versions_df)


_LATEST_REVISION_PER_TIMESTAMP_SQL = """(
    FROM shipment_revisions WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY revision_id DESC) = 1)"""

LINE_VERSIONS_SQL = f"""
SELECT {duck.LINE_COLUMNS_SQL}, row_number() OVER by_time::INT AS version, valid_from,
    lead(valid_from) OVER by_time AS valid_to
FROM (
    FROM (
        SELECT {duck.LINE_COLUMNS_SQL}, make_timestamp(epoch_us(exported_at)) AS valid_from
        FROM {duck.clean_rows(_LATEST_REVISION_PER_TIMESTAMP_SQL)}
        UNION ALL SELECT {duck.LINE_COLUMNS_SQL}, NULL FROM shipment_facts)
    QUALIFY row({duck.LINE_COLUMNS_SQL}) IS DISTINCT FROM
        lag(row({duck.LINE_COLUMNS_SQL})) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST))
WINDOW by_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)"""


def schedule_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vendor's schedule slippage and its effect on the vendor's on-time rate."""
    return history.schedule_slippage(
        read_facts(spark, data_dir), _read_revisions(spark, data_dir)
    )


SCHEDULE_SLIPPAGE_SQL = f"""
SELECT vendor, count(*) AS shipments, count(*) FILTER (slip > 0) AS postponed_shipments,
    avg(slip) FILTER (slip > 0) AS avg_days_postponed, count(delay) AS judged_shipments,
    100 * count(*) FILTER (delay + slip <= 0) / nullif(count(delay), 0) AS first_promise_rate_pct,
    100 * count(*) FILTER (delay <= 0) / nullif(count(delay), 0) AS current_promise_rate_pct
FROM (
    SELECT vendor, valid_to, delivered_to_client_date - scheduled_delivery_date AS delay,
        scheduled_delivery_date - first_value(scheduled_delivery_date IGNORE NULLS)
            OVER (PARTITION BY id ORDER BY version) AS slip
    FROM ({LINE_VERSIONS_SQL}))
WHERE valid_to IS NULL AND slip IS NOT NULL GROUP BY vendor"""
