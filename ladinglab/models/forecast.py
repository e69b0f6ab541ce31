"""Forecast next year's monthly volume and spend per product group for demand and budget planning."""

from pyspark.sql import DataFrame

from ladinglab.functions import measures as m
from ladinglab.functions.dates import month_number
from ladinglab.functions.expressions import named_columns

# Pseudo-count of on-trend lines that shrinks each calendar month's seasonal factor toward 1.
SEASON_PRIOR_LINES = 200

# With a short history the slope mostly reflects seasonality, so it is regularized. The penalty is
# the centered sum of squares of 24 consecutive month indices: it halves the slope at 24 months and
# has little effect after several years.
SLOPE_RIDGE = 1150


def spend_forecast(facts: DataFrame, year: int) -> DataFrame:
    """Return monthly forecasts and actuals for `year`, training only on earlier years.

    Volume is the group's linear trend times a seasonal factor shared by all groups. Spend is that
    volume times the group's spend per line, since monthly spend is too heavy-tailed to fit
    directly. After the initial aggregation, all work runs on a grid of product groups by months.
    """
    monthly_totals = (
        facts.filter(
            f"product_group IS NOT NULL AND po_sent_to_vendor_date <= DATE '{year}-12-31'"
        )
        .groupBy("product_group", *named_columns(order_month=m.ORDER_MONTH))
        .agg(*named_columns(lines=m.LINE_COUNT, spend="double(sum(line_item_value))"))
    )
    year_start = f"DATE '{year}-01-01'"
    in_training = f"order_month < {year_start}"
    last_month_offset = f"{year * 12 + 11} - {month_number('start')}"
    grid = (
        monthly_totals.groupBy("product_group")
        .agg(
            *named_columns(
                first_month="min(order_month)",
                history="map_from_entries(collect_list((order_month, (lines, spend))))",
            )
        )
        .filter(f"first_month < {year_start}")
        .selectExpr("*", "min(first_month) OVER () AS start")
        .selectExpr("*", f"explode(sequence(0, {last_month_offset})) AS t")
        .selectExpr(
            "product_group", "history", "t", "add_months(start, t) AS order_month"
        )
        .selectExpr(
            "product_group",
            "order_month",
            "t",
            "coalesce(try_element_at(history, order_month).lines, 0) AS actual_shipments",
            "coalesce(try_element_at(history, order_month).spend, 0) AS actual_spend",
        )
    )

    def mask_holdout(expr: str) -> str:
        return f"if({in_training}, {expr}, NULL)"

    lines = mask_holdout("actual_shipments")
    over_group = "OVER (PARTITION BY product_group)"
    over_month = "OVER (PARTITION BY month(order_month))"
    slope = f"regr_sxy({lines}, t) {over_group} / (regr_sxx({lines}, t) {over_group} + {SLOPE_RIDGE})"
    trend = f"greatest(0, avg({lines}) {over_group} + {slope} * (t - avg({mask_holdout('t')}) {over_group}))"
    spend_per_line = f"greatest(0, sum({mask_holdout('actual_spend')}) {over_group} / sum({lines}) {over_group})"
    seasonal_factor = (
        f"coalesce((sum({lines}) {over_month} + {SEASON_PRIOR_LINES})"
        f" / (sum({mask_holdout('trend')}) {over_month} + {SEASON_PRIOR_LINES}), 1)"
    )
    return (
        grid.selectExpr("*", f"{trend} AS trend", f"{spend_per_line} AS spend_per_line")
        .selectExpr("*", f"trend * {seasonal_factor} AS forecast_shipments")
        .selectExpr("*", "forecast_shipments * spend_per_line AS forecast_spend")
        .filter(f"NOT {in_training}")
        .drop("t", "trend", "spend_per_line")
    )
