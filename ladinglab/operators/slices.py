"""Headline KPIs aggregated across multiple dimensions of the fact table for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.reshaping import explode_dimensions, union_all
from ladinglab.schema import DIMENSIONS

CUBE_COLUMNS = ("order_year", "country", "shipment_mode", "product_group")

# HLL sketches with 2^14 buckets have a standard error below 1% and stay compact for small groups.
SKETCH_BITS = 14


def year_over_year(
    facts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compare each dimension member's volume, spend and on-time rate with the prior order year."""
    lines = facts.filter("po_sent_to_vendor_date IS NOT NULL").selectExpr(
        "*", f"{m.ORDER_YEAR} AS order_year"
    )
    passthrough_columns = (
        "order_year",
        "line_item_value",
        "scheduled_delivery_date",
        "delivered_to_client_date",
    )
    window = "OVER (PARTITION BY dimension, member ORDER BY order_year)"

    def lag_one_year(metric: str) -> str:
        return f"if(lag(order_year) {window} = order_year - 1, lag({metric}) {window}, NULL)"

    current_value = m.to_exact_decimal("total_value_usd")
    prior_value = m.to_exact_decimal("prior_value_usd")
    change_pct = m.amount_percent(
        f"{current_value} - {prior_value}", f"abs({prior_value})"
    )
    return (
        explode_dimensions(lines, dimensions, passthrough_columns)
        .groupBy("dimension", "member", "order_year")
        .agg(
            *named_columns(
                shipments=m.LINE_COUNT,
                total_value_usd=m.SPEND,
                on_time_delivery_rate_pct=m.ON_TIME_RATE,
            )
        )
        .selectExpr(
            "*",
            f"{lag_one_year('shipments')} AS prior_shipments",
            f"{lag_one_year('total_value_usd')} AS prior_value_usd",
            f"{lag_one_year('on_time_delivery_rate_pct')} AS prior_rate_pct",
        )
        .selectExpr("*", f"{change_pct} AS value_change_pct")
    )


def _count_distinct_orders_per_slice(lines: DataFrame) -> DataFrame:
    """Compute exact order counts per cube slice, shuffling each order once instead of 16 times.

    Each order is reduced to a `footprint`: the set of finest-grain cells containing its lines. Its
    size is bounded by the number of cells, regardless of order size. Orders are counted per
    footprint, and each footprint contributes its count once to every slice it overlaps.
    """
    last_index = len(CUBE_COLUMNS) - 1
    slice_columns = (
        f"if(getbit(rolled_up, {last_index - index}) = 0, {name}, NULL) AS {name}"
        for index, name in enumerate(CUBE_COLUMNS)
    )
    return (
        lines.filter("po_so_number IS NOT NULL")
        .groupBy("po_so_number")
        .agg(
            *named_columns(
                footprint=f"sort_array(collect_set(struct({', '.join(CUBE_COLUMNS)})))"
            )
        )
        .groupBy("footprint")
        .agg(
            *named_columns(
                orders="count(*)", footprint_id="sha2(to_json(footprint), 256)"
            )
        )
        .selectExpr("footprint_id", "orders", "inline(footprint)")
        .selectExpr(
            "*", f"explode(sequence(0, {2 ** len(CUBE_COLUMNS) - 1})) AS rolled_up"
        )
        .selectExpr("footprint_id", "orders", "rolled_up", *slice_columns)
        .distinct()
        .drop("footprint_id")
    )


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Compute headline KPIs for every combination of year, country, mode and product group.

    `rolled_up` is the grouping ID: a bitmask of the rolled-up dimensions (8, 4, 2 and 1,
    respectively). It distinguishes subtotals from groups with a null key.
    """
    lines = facts.selectExpr("*", f"{m.ORDER_YEAR} AS order_year")
    # The measures are additive, so pre-aggregate to avoid expanding every line in the cube.
    base_aggregates = lines.groupBy(*CUBE_COLUMNS).agg(
        *named_columns(
            lines=m.LINE_COUNT,
            value="sum(line_item_value)",
            freight="sum(freight_cost_usd)",
            on_time=m.ON_TIME_LINE_COUNT,
            judged=m.EVALUATED_LINE_COUNT,
        )
    )
    cube_metrics = base_aggregates.cube(*CUBE_COLUMNS).agg(
        *named_columns(
            rolled_up="int(grouping_id())",
            shipments="sum(lines)",
            spend=m.rounded_sum("value"),
            freight=m.rounded_sum("freight"),
            rate=m.percent("sum(on_time)", "sum(judged)"),
        )
    )
    return (
        union_all([cube_metrics, _count_distinct_orders_per_slice(lines)])
        .groupBy("rolled_up", *CUBE_COLUMNS)
        .agg(
            *named_columns(
                shipments="max(shipments)",
                distinct_orders="coalesce(sum(orders), 0)",
                total_spend="max(spend)",
                total_freight_cost="max(freight)",
                on_time_delivery_rate_pct="max(rate)",
            )
        )
    )


def approx_distinct_orders(
    facts: DataFrame, dimensions: Sequence[str] = ("vendor", "country")
) -> DataFrame:
    """Count lines and estimate distinct orders and consignments, per member and overall."""

    def estimate_distinct(column: str) -> str:
        # Add a prefix so empty strings are counted; the sketch would otherwise skip them like nulls.
        return f"hll_sketch_estimate(hll_sketch_agg('#' || {column}, {SKETCH_BITS}))"

    lines = facts.selectExpr("*", "true AS is_line")
    return (
        explode_dimensions(
            lines,
            dimensions,
            ("is_line", "po_so_number", "asn_dn_number"),
            overall=True,
        )
        .groupBy("dimension", "member")
        .agg(
            *named_columns(
                lines="count(is_line)",
                orders=estimate_distinct("po_so_number"),
                consignments=estimate_distinct("asn_dn_number"),
            )
        )
    )
