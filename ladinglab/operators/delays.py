"""Delay attribution and overdue shipment detection."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions import measures as m
from ladinglab.functions.dates import month_number, month_start
from ladinglab.functions.expressions import named_columns
from ladinglab.schema import LANE_COLUMNS
from ladinglab.sources.scratch import materialize

# Percentage of all late lines that the core lanes account for.
CORE_PCT = 80

# Lifecycle stages of a line, mapped to their start and end date columns.
STAGES = {
    "approval": ("pq_first_sent_to_client_date", "po_sent_to_vendor_date"),
    "delivery": ("po_sent_to_vendor_date", "delivered_to_client_date"),
    "recording": ("delivered_to_client_date", "delivery_recorded_date"),
}


def at_risk_shipments(facts: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return lines that were due before `as_of` and have no recorded delivery."""
    as_of_literal = f"DATE '{as_of.isoformat()}'"
    overdue = facts.filter(
        f"delivered_to_client_date IS NULL AND scheduled_delivery_date < {as_of_literal}"
    )
    return overdue.selectExpr(
        "id",
        *LANE_COLUMNS,
        "scheduled_delivery_date",
        f"datediff({as_of_literal}, scheduled_delivery_date) AS days_overdue",
        "line_item_value",
    )


def lane_outcomes(facts: DataFrame) -> DataFrame:
    """Count late and total lines per lane, considering only lines with both delivery dates."""
    return (
        facts.filter(m.HAS_DELIVERY_DATES)
        .groupBy(*LANE_COLUMNS)
        .agg(
            *named_columns(
                late_shipments=m.LATE_LINE_COUNT, judged_shipments=m.LINE_COUNT
            )
        )
    )


def late_concentration(facts: DataFrame, core_pct: int = CORE_PCT) -> DataFrame:
    """Build a Pareto table of lanes; `in_core` flags those covering `core_pct` percent of late lines.

    Tied lanes share a rank, so the running total is computed over the distinct late counts
    instead of the lanes. N late lines have at most sqrt(2N) distinct counts, 1.5 million for a
    trillion lines, which bounds both the window and the broadcast.
    """
    lanes = materialize(lane_outcomes(facts).filter("late_shipments > 0"))
    running_total = "sum(lines) OVER (ORDER BY late_shipments DESC)"
    cumulative_shares = (
        lanes.groupBy("late_shipments")
        .agg(*named_columns(lines="sum(late_shipments)"))
        .selectExpr(
            "late_shipments",
            f"100 * {running_total} / sum(lines) OVER () AS cumulative_pct",
            f"100 * ({running_total} - lines) < {core_pct} * sum(lines) OVER () AS in_core",
        )
    )
    return lanes.join(F.broadcast(cumulative_shares), "late_shipments").select(
        *lanes.columns, "cumulative_pct", "in_core"
    )


def country_delay_attribution(facts: DataFrame) -> DataFrame:
    """Compare each country's late count with a baseline from the same vendors and modes elsewhere.

    A `late_ratio` above 1 suggests a country-specific cause, such as customs. Lines whose vendor
    and mode serve no other country fall back to the overall late rate of the other countries.
    """

    def sum_other_countries(column: str, window: str) -> str:
        return f"(sum({column}) OVER ({window}) - {column})"

    def build_baseline_rate(window: str) -> str:
        late = sum_other_countries("late_shipments", window)
        total = sum_other_countries("judged_shipments", window)
        return f"try_divide({late}, {total})"

    # In both windows, a partition contains one row per country.
    countries = (
        lane_outcomes(facts)
        .selectExpr(
            "*", f"{build_baseline_rate('PARTITION BY vendor, shipment_mode')} AS share"
        )
        .groupBy("country")
        .agg(
            *named_columns(
                judged_shipments="sum(judged_shipments)",
                late_shipments="sum(late_shipments)",
                matched_shipments="sum(if(share IS NULL, 0, judged_shipments))",
                matched_late="coalesce(sum(judged_shipments * share), 0)",
            )
        )
    )
    unmatched_late = (
        f"(judged_shipments - matched_shipments) * {build_baseline_rate('')}"
    )
    return (
        countries.selectExpr("*", f"matched_late + {unmatched_late} AS expected_late")
        .selectExpr("*", "try_divide(late_shipments, expected_late) AS late_ratio")
        .drop("matched_late")
    )


def mode_tradeoff(facts: DataFrame) -> DataFrame:
    """Compute reliability, speed and cost per country and mode, and flag Pareto-dominated modes."""
    mode_metrics = (
        facts.filter("country IS NOT NULL AND shipment_mode IS NOT NULL")
        .groupBy("country", "shipment_mode")
        .agg(
            *named_columns(
                shipments=m.LINE_COUNT,
                on_time_delivery_rate_pct=m.ON_TIME_RATE,
                avg_lead_time_days=m.MEAN_LEAD_TIME,
                avg_freight_cost_per_kg=m.mean("freight_cost_per_kg"),
            )
        )
    )
    # Lower is better for every score. The list collected per country is bounded by the mode count.
    scores = (
        "array(-on_time_delivery_rate_pct, avg_lead_time_days, avg_freight_cost_per_kg)"
    )
    dominates = "rival != scores AND forall(zip_with(rival, scores, (r, s) -> r <= s), ok -> ok)"
    return (
        mode_metrics.selectExpr(
            "*", f"if(exists({scores}, s -> s IS NULL), NULL, {scores}) AS scores"
        )
        .selectExpr("*", "collect_list(scores) OVER (PARTITION BY country) AS rivals")
        .selectExpr(
            *mode_metrics.columns,
            f"if(scores IS NULL, NULL, exists(rivals, rival -> {dominates})) AS dominated",
        )
    )


def vendor_rolling_otd(facts: DataFrame) -> DataFrame:
    """Compute each vendor's rolling 12-month on-time rate for every month with lines due."""
    rolling_window = (
        f"PARTITION BY vendor ORDER BY {month_number('due_month')} RANGE 11 PRECEDING"
    )
    return (
        facts.filter(m.HAS_DELIVERY_DATES)
        .groupBy(
            "vendor", *named_columns(due_month=month_start("scheduled_delivery_date"))
        )
        .agg(
            *named_columns(judged_shipments=m.LINE_COUNT, on_time=m.ON_TIME_LINE_COUNT)
        )
        .selectExpr(
            "*",
            f"sum(judged_shipments) OVER ({rolling_window}) AS judged_12m",
            f"sum(on_time) OVER ({rolling_window}) AS on_time_12m",
        )
        .selectExpr(
            "*", f"{m.percent('on_time_12m', 'judged_12m')} AS on_time_rate_12m_pct"
        )
        .drop("on_time", "on_time_12m")
    )


def lead_time_percentiles(
    facts: DataFrame,
    keys: Sequence[str] = LANE_COLUMNS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact lead time percentiles, in days, for each group.

    Lead times are whole days, so a count per day summarizes a group of any size in a few hundred
    rows. This is cheaper than a quantile sketch and has no rank error, but does not interpolate.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    percentile_exprs = {
        f"p{pct}_days": f"double(min(if(100 * arrived >= {pct} * shipments, days, NULL)))"
        for pct in percentiles
    }
    return (
        facts.filter("actual_lead_time_days IS NOT NULL")
        .groupBy(*keys, *named_columns(days="actual_lead_time_days"))
        .agg(*named_columns(lines=m.LINE_COUNT))
        .selectExpr(
            "*",
            f"sum(lines) OVER ({partition_clause} ORDER BY days) AS arrived",
            f"sum(lines) OVER ({partition_clause}) AS shipments",
        )
        .groupBy(*keys, "shipments")
        .agg(*named_columns(**percentile_exprs))
    )


def milestone_durations(facts: DataFrame, group_by: str = "managed_by") -> DataFrame:
    """Compute mean and maximum days per lifecycle stage; lead time covers only the delivery stage.

    A line counts toward a stage only if both dates are present and in chronological order.
    """
    duration_exprs = (
        f"datediff({end}, {start}) AS {stage}" for stage, (start, end) in STAGES.items()
    )
    return (
        facts.selectExpr(group_by, *duration_exprs)
        .unpivot(group_by, None, "stage", "days")
        .filter("days >= 0")
        .groupBy(group_by, "stage")
        .agg(
            *named_columns(
                lines=m.LINE_COUNT, avg_days=m.mean("days", 1), max_days="max(days)"
            )
        )
    )
