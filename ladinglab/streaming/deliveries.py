"""Streaming jobs over delivery records: overdue alerts and weekly lateness."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladinglab.functions import measures as m
from ladinglab.functions.dates import utc_day, utc_midnight, year_and_month
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.updates import IS_USABLE_DELIVERY
from ladinglab.sources.scratch import materialize
from ladinglab.sources.warehouse import PARTITION_COLUMN, Warehouse, get_partition_ids
from ladinglab.streaming.runner import accumulate, start_job

FIRST_RECORDS = "first_delivery_records"
ALERTS = "delivery_alerts"
WEEKLY_LATENESS = "weekly_lateness"


def _join_fact_lines(records: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join materialized `records` to their fact lines, pruning the scan to their id range."""
    min_id, max_id = records.selectExpr("min(id)", "max(id)").first()
    return records.join(lines_df.filter(F.col("id").between(min_id, max_id)), "id")


def _get_earliest_records(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(*named_columns(recorded_at="min(recorded_at)"))


def _update_alert_status(alerts_df: DataFrame, earliest_df: DataFrame) -> DataFrame:
    cleared_at = F.least("cleared_at", "recorded_at")
    status = F.when(cleared_at.isNull(), "open").otherwise("cleared")
    return (
        alerts_df.join(earliest_df, "id", "left")
        .withColumns({"status": status, "cleared_at": cleared_at})
        .filter("cleared_at IS NULL OR cleared_at >= alert_at")
        .drop("recorded_at")
    )


def track_alerts(
    records: DataFrame,
    facts: DataFrame,
    warehouse: Warehouse,
    closing_day: datetime.date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `delivery_alerts`, with one row per undelivered line due before `closing_day`.

    A delivery recorded at or after `alert_at` marks the alert 'cleared'. One recorded earlier
    removes the alert, however late the record arrives. The earliest record per id is persisted, so
    the job can be restarted with newer facts or a later `closing_day`. If `closing_day` is far in
    the future, readers should filter the alerts by `alert_at`.
    """
    due_column = "scheduled_delivery_date"
    is_overdue = f"delivered_to_client_date IS NULL AND {due_column} < DATE '{closing_day.isoformat()}'"
    alerts_df = overdue_df = facts.filter(is_overdue).selectExpr(
        "id",
        "country",
        "vendor",
        f"{utc_midnight(f'date_add({due_column}, 1)')} AS alert_at",
        "'open' AS status",
        "timestamp(NULL) AS cleared_at",
        f"{year_and_month(due_column)} AS {PARTITION_COLUMN}",
    )
    if warehouse.exists(FIRST_RECORDS):
        alerts_df = _update_alert_status(
            overdue_df, _get_earliest_records(warehouse.read(FIRST_RECORDS))
        )
    warehouse.replace(ALERTS, alerts_df)

    def process_batch(batch_df: DataFrame, batch_warehouse: Warehouse) -> None:
        new_records_df = batch_warehouse.append(
            FIRST_RECORDS, _get_earliest_records(batch_df)
        )
        months = get_partition_ids(_join_fact_lines(new_records_df, overdue_df))
        batch_warehouse.patch(
            ALERTS,
            _update_alert_status(batch_warehouse.read(ALERTS, months), new_records_df),
            months,
        )

    return start_job(
        "alerts", records.filter(IS_USABLE_DELIVERY), warehouse, process_batch, every
    )


def _merge_weekly_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("week_start", "shipment_mode").agg(
        *named_columns(
            deliveries="sum(deliveries)",
            late_deliveries="sum(late_deliveries)",
            max_days_late="max(max_days_late)",
        )
    )


def track_weekly_lateness(
    records: DataFrame, facts: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `weekly_lateness`, with total and late deliveries per UTC week and shipment mode.

    Records are deduplicated by `delivery_id`; distinct records for the same line are all counted.
    """
    schedule_df = facts.filter("scheduled_delivery_date IS NOT NULL").select(
        "id", "shipment_mode", "scheduled_delivery_date"
    )

    def process_batch(batch_df: DataFrame, batch_warehouse: Warehouse) -> None:
        metrics_df = _join_fact_lines(materialize(batch_df), schedule_df).selectExpr(
            f"trunc({utc_day('recorded_at')}, 'week') AS week_start",
            "shipment_mode",
            "1L AS deliveries",
            f"bigint({m.IS_LATE}) AS late_deliveries",
            f"if({m.IS_LATE}, {m.DELAY_DAYS}, NULL) AS max_days_late",
        )
        accumulate(batch_warehouse, WEEKLY_LATENESS, metrics_df, _merge_weekly_metrics)

    deduplicated_df = records.filter(IS_USABLE_DELIVERY).dropDuplicates(["delivery_id"])
    return start_job(
        "weekly_lateness", deduplicated_df, warehouse, process_batch, every
    )
