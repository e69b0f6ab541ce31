"""Historical analysis: line version history, schedule slippage and month-end backlogs."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.dates import month_number
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.cleaning import standardize
from ladinglab.operators.ranking import (
    first_per_group,
    with_adjacent_values,
    with_preceding_sums,
)
from ladinglab.operators.reshaping import union_all
from ladinglab.schema import LINE_COLUMNS
from ladinglab.sources.scratch import materialize

# Lines from the fact table have no `valid_from` and sort before all revisions.
_VALID_FROM_MICROS = f"coalesce(unix_micros(valid_from), {-(2**62)})"
_MICROS_PER_DAY = 86_400 * 10**6


def _build_line_versions(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union the facts with the cleaned latest revision for each line and export timestamp."""
    valid_revisions = revisions.filter("id IS NOT NULL")
    latest_revisions = standardize(
        first_per_group(valid_revisions, ["id", "exported_at"], ["revision_id DESC"])
    )
    base_versions = facts.selectExpr(*LINE_COLUMNS, "timestamp(NULL) AS valid_from")
    versions = base_versions.union(
        latest_revisions.select(*LINE_COLUMNS, "exported_at")
    )
    return versions.selectExpr("*", f"{_VALID_FROM_MICROS} AS moment")


def line_history(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 line history, with each `version` valid over `[valid_from, valid_to)`.

    No-op revisions do not create a version. `valid_from` is null for the first version of a line in
    `facts`, and `valid_to` is null for the current version. Lines without revisions are passed
    through. Each line's revisions are bucketed by day to avoid skew from heavily revised lines.
    """
    line_struct = f"struct({', '.join(LINE_COLUMNS)}) AS line"
    snapshots = materialize(
        _build_line_versions(
            facts.join(revisions, "id", "left_semi"), revisions
        ).selectExpr(
            "id",
            line_struct,
            "valid_from",
            "moment",
            f"moment DIV {_MICROS_PER_DAY} AS day",
        )
    )
    with_previous = with_adjacent_values(
        snapshots, "day", "moment", ["id"], "lag", before="line"
    )
    changes = materialize(
        with_previous.filter("line IS DISTINCT FROM before").drop("before")
    )
    numbered = with_preceding_sums(changes, "day", ["moment"], ["id"], earlier="1")
    revised = with_adjacent_values(
        numbered, "day", "moment", ["id"], "lead", valid_to="valid_from"
    )
    unrevised = facts.join(revisions, "id", "left_anti")
    versions = revised.selectExpr(
        "line.*", "int(earlier + 1) AS version", "valid_from", "valid_to"
    )
    return union_all([versions, unrevised.selectExpr(*LINE_COLUMNS, "1 AS version")])


def lines_as_of(history: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the lines at `as_of`, for reproducing past reports."""
    has_started = F.coalesce(F.col("valid_from") <= as_of, F.lit(True))
    has_expired = F.coalesce(F.col("valid_to") <= as_of, F.lit(False))
    return history.filter(has_started & ~has_expired).select(*LINE_COLUMNS)


def schedule_slippage(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute each vendor's postponements and on-time rates against original and current due dates."""
    due_date = "scheduled_delivery_date"
    state_struct = f"struct(vendor, {due_date} AS current_promise, delivered_to_client_date AS arrival)"
    lines = (
        _build_line_versions(facts, revisions)
        .groupBy("id")
        .agg(
            *named_columns(
                first_promise=f"min_by({due_date}, if({due_date} IS NULL, NULL, moment))",
                last=f"max_by({state_struct}, moment)",
            )
        )
        .select("first_promise", "last.*")
        .filter("current_promise IS NOT NULL")
    )
    is_postponed = "current_promise > first_promise"
    days_postponed = "datediff(current_promise, first_promise)"
    on_time_rates = {
        f"{date_column}_rate_pct": f"100 * avg(int(arrival <= {date_column}))"
        for date_column in ("first_promise", "current_promise")
    }
    return lines.groupBy("vendor").agg(
        *named_columns(
            shipments="count(*)",
            postponed_shipments=f"count_if({is_postponed})",
            avg_days_postponed=f"avg(if({is_postponed}, {days_postponed}, NULL))",
            judged_shipments="count(arrival)",
            **on_time_rates,
        )
    )


def open_order_backlog(facts: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute open and overdue line counts and USD values per country and month end up to `as_of`.

    Lines are pre-aggregated by their open, due and close months, so that only the aggregates are
    exploded to one row per month.
    """
    day_after = as_of + datetime.timedelta(days=1)
    first_incomplete_month = day_after.year * 12 + day_after.month - 1
    open_intervals = (
        facts.groupBy(
            "country",
            *named_columns(
                opens=month_number("po_sent_to_vendor_date"),
                falls_due=month_number("date_add(scheduled_delivery_date, 1)"),
                closes=f"least({month_number('delivered_to_client_date')}, {first_incomplete_month})",
            ),
        )
        .agg(
            *named_columns(lines="count(*)", value="coalesce(sum(line_item_value), 0)")
        )
        .filter("opens < closes")
    )
    return (
        open_intervals.selectExpr("*", "explode(sequence(opens, closes - 1)) AS month")
        .groupBy(
            "country",
            *named_columns(month_end="last_day(add_months(DATE '0000-01-01', month))"),
        )
        .agg(
            *named_columns(
                open_shipments="sum(lines)",
                overdue_shipments="sum(if(month >= falls_due, lines, 0))",
                open_value_usd="double(sum(value))",
                overdue_value_usd="double(sum(if(month >= falls_due, value, 0)))",
            )
        )
    )
