"""Procurement analytics: vendor concentration, bulk discounts, price outliers and savings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.delays import lead_time_percentiles
from ladinglab.operators.quantiles import (
    FENCE_FACTOR,
    OUTER_QUARTILES,
    exact_quantiles,
    with_iqr_fences,
)
from ladinglab.operators.ranking import top_per_group
from ladinglab.operators.reshaping import union_all
from ladinglab.sources.scratch import materialize

AIR_MODES = ("Air", "Air Charter")
SURFACE_MODES = ("Ocean", "Truck")

_HAS_VENDOR = "vendor != ''"


def vendor_spend_concentration(facts: DataFrame) -> DataFrame:
    """Compute the top vendors' share of spend per product group and order year.

    `hhi` is the Herfindahl-Hirschman index: 10,000 for a single vendor. Credits are excluded.
    """
    group_keys = ("product_group", "order_year")
    vendor_spend = (
        facts.filter(
            f"line_item_value > 0 AND po_sent_to_vendor_date IS NOT NULL AND {_HAS_VENDOR}"
        )
        .groupBy("product_group", *named_columns(order_year=m.ORDER_YEAR), "vendor")
        .agg(*named_columns(spend="sum(line_item_value)"))
    )
    # Compute totals and top vendors separately so no task has to hold all of a group's vendors.
    top_vendors = top_per_group(vendor_spend, group_keys, ("spend DESC", "vendor"), 5)
    spend_dfs = [
        vendor_spend.drop("vendor"),
        top_vendors.withColumnRenamed("spend", "leader_spend"),
    ]
    total_sql = "double(sum(spend))"
    return (
        union_all(spend_dfs)
        .groupBy(*group_keys)
        .agg(
            *named_columns(
                vendors="count(spend)",
                total_spend=total_sql,
                top_vendor="min_by(vendor, rank)",
                top_share_pct=f"double(max(leader_spend)) / {total_sql} * 100",
                top5_share_pct=f"double(sum(leader_spend)) / {total_sql} * 100",
                hhi=f"sum(pow(spend, 2)) / pow({total_sql}, 2) * 10000",
            )
        )
    )


def bulk_discount_by_vendor_item(facts: DataFrame, min_lines: int = 5) -> DataFrame:
    """Estimate how price varies with quantity, per vendor and item to control for product mix.

    `elasticity` is the slope of log price on log quantity: -0.05 means that an order 1 percent
    larger is 0.05 percent cheaper per unit.
    """
    slope_sql = "regr_slope(ln(unit_price), ln(line_item_quantity))"
    return (
        facts.filter("line_item_quantity > 0 AND unit_price > 0")
        .filter(f"item_description IS NOT NULL AND {_HAS_VENDOR}")
        .groupBy("vendor", "item_description")
        .agg(
            *named_columns(
                lines=m.LINE_COUNT,
                avg_unit_price="double(sum(unit_price)) / count(*)",
                elasticity=f"if({m.has_multiple_values('unit_price')}, {slope_sql}, 0)",
                has_quantities=m.has_multiple_values("line_item_quantity"),
            )
        )
        .filter(f"lines >= {min_lines} AND has_quantities")
        .drop("has_quantities")
    )


def price_outlier_lines(facts: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Return lines whose unit price is outside the exact IQR fences for their item."""
    lines = facts.filter("item_description IS NOT NULL AND unit_price IS NOT NULL")
    prices = lines.selectExpr("item_description", "unit_price AS value")
    fences = with_iqr_fences(
        exact_quantiles(prices, "item_description", OUTER_QUARTILES), factor
    )
    return (
        lines.join(materialize(fences), "item_description")
        .filter("unit_price < low_fence OR unit_price > high_fence")
        .selectExpr(
            "id",
            "vendor",
            "item_description",
            "unit_price",
            "double(q1) AS q1",
            "double(q3) AS q3",
            "if(unit_price < low_fence, 'low', 'high') AS side",
        )
    )


def mode_switch_savings(facts: DataFrame, min_lines: int = 10) -> DataFrame:
    """Estimate savings per country from moving non-urgent air shipments to each surface mode.

    A line is non-urgent if its planned lead time is at least the surface mode's p90 lead time.
    A mode needs `min_lines` deliveries to the country and is priced at its freight per kilogram.
    A line can qualify for both alternatives, so their savings are not additive. Mode matching is
    case-insensitive.
    """
    route_keys = ("country", "shipment_mode")
    billed_lines = facts.filter(
        "weight_kilograms > 0 AND freight_cost_usd > 0 AND country != ''"
    )
    billed_lines = billed_lines.withColumn("shipment_mode", F.initcap("shipment_mode"))
    surface_lines = billed_lines.filter(F.col("shipment_mode").isin(*SURFACE_MODES))
    rates = surface_lines.groupBy(*route_keys).agg(
        *named_columns(
            rate="double(sum(freight_cost_usd)) / double(sum(weight_kilograms))"
        )
    )
    alternatives = (
        lead_time_percentiles(surface_lines, route_keys, [90])
        .filter(f"shipments >= {min_lines}")
        .join(rates, list(route_keys))
        .selectExpr("country", "shipment_mode AS alternative", "p90_days", "rate")
    )
    return (
        billed_lines.filter(F.col("shipment_mode").isin(*AIR_MODES))
        .join(materialize(alternatives), "country")
        .filter("planned_lead_time_days >= p90_days")
        .groupBy(*route_keys, "alternative")
        .agg(
            *named_columns(
                lines=m.LINE_COUNT,
                freight_paid_usd="double(sum(freight_cost_usd))",
                alternative_freight_usd="double(sum(weight_kilograms)) * first(rate)",
            )
        )
        .selectExpr("*", "freight_paid_usd - alternative_freight_usd AS savings_usd")
    )
