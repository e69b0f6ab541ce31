"""Datasets for the KPI charts. Inputs are results of `kpis`, or the views of the same name.

Every ranking breaks ties by name, so reports are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns
from ladinglab.functions.measures import amount_percent, to_exact_decimal
from ladinglab.operators.kpis import TIERS
from ladinglab.operators.ranking import rank_small_table, top_n
from ladinglab.operators.reshaping import combine_single_rows, union_all
from ladinglab.schema import LANE_COLUMNS

ON_TIME_RATE_COLUMN = "on_time_delivery_rate_pct"
MAX_BUBBLE_SIZE = 2000


def _global_mean_sql(metric: str) -> str:
    return f"try_divide(double(sum({to_exact_decimal(metric)}) OVER ()), count({metric}) OVER ())"


def _at_least_global_mean_sql(metric: str) -> str:
    """Build a `metric >= mean` predicate without division, so rounding cannot affect equality."""
    return f"{to_exact_decimal(metric)} * count({metric}) OVER () >= sum({to_exact_decimal(metric)}) OVER ()"


def country_otd_vs_average(otd_by_country: DataFrame) -> DataFrame:
    """Rank countries by on-time rate and add the unweighted mean of the country rates."""
    rates = otd_by_country.selectExpr(
        "country",
        ON_TIME_RATE_COLUMN,
        f"{_global_mean_sql(ON_TIME_RATE_COLUMN)} AS average_rate_pct",
    )
    return rank_small_table(
        rates, F.desc_nulls_last(ON_TIME_RATE_COLUMN), F.asc_nulls_last("country")
    )


def mode_rankings(
    otd_by_shipment_mode: DataFrame, freight_by_mode: DataFrame
) -> DataFrame:
    """Rank shipment modes on each of on-time rate, lead time and freight share, highest first."""
    metrics = otd_by_shipment_mode.unpivot(
        "shipment_mode", [ON_TIME_RATE_COLUMN, "avg_lead_time_days"], "metric", "value"
    ).union(
        freight_by_mode.unpivot(
            "shipment_mode", "avg_freight_pct_of_value", "metric", "value"
        )
    )
    window = (
        "PARTITION BY metric ORDER BY value DESC NULLS LAST, shipment_mode NULLS LAST"
    )
    return metrics.selectExpr(
        "metric", "shipment_mode", "value", f"row_number() OVER ({window}) AS rank"
    )


def top_vendors(vendor_scorecard: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` vendors by spend. Null spend sorts first, as in the scorecard."""
    order_by = F.desc_nulls_first("total_order_value_usd"), F.asc_nulls_last("vendor")
    return top_n(vendor_scorecard, n, *order_by)


def vendor_cost_vs_reliability(largest_vendors: DataFrame) -> DataFrame:
    """Classify a `top_vendors` result into quadrants around its mean price and on-time rate."""
    is_expensive = _at_least_global_mean_sql("avg_unit_price")
    is_reliable = _at_least_global_mean_sql(ON_TIME_RATE_COLUMN)
    quadrant_sql = f"""CASE
        WHEN avg_unit_price IS NULL OR {ON_TIME_RATE_COLUMN} IS NULL THEN NULL
        WHEN {is_reliable} THEN if({is_expensive}, 'Premium', 'Best Value')
        ELSE if({is_expensive}, 'Highest Risk', 'Budget')
    END"""
    spend_col = "total_order_value_usd"
    return largest_vendors.selectExpr(
        "rank",
        "vendor",
        "avg_unit_price",
        ON_TIME_RATE_COLUMN,
        f"try_divide({MAX_BUBBLE_SIZE} * {spend_col}, max({spend_col}) OVER ()) AS bubble_size",
        f"{_global_mean_sql('avg_unit_price')} AS mean_price",
        f"{_global_mean_sql(ON_TIME_RATE_COLUMN)} AS mean_rate_pct",
        f"{quadrant_sql} AS quadrant",
    )


def spend_by_product_group(spend_by_product_country: DataFrame) -> DataFrame:
    """Roll up the published country totals by product group, highest spend first."""
    return (
        spend_by_product_country.groupBy("product_group")
        .agg(
            *named_columns(
                total_spend=f"double(sum({to_exact_decimal('total_spend')}))"
            )
        )
        .orderBy(F.desc_nulls_first("total_spend"), F.asc_nulls_last("product_group"))
    )


def spend_share(spend_by_product_country: DataFrame) -> DataFrame:
    """Compute each product group's spend and its percentage of total spend."""
    return (
        spend_by_product_country.groupBy("product_group")
        .agg(
            *named_columns(
                spend=to_exact_decimal(f"sum({to_exact_decimal('total_spend')})")
            )
        )
        .selectExpr(
            "product_group",
            "double(spend) AS total_spend",
            f"{amount_percent('spend', 'sum(spend) OVER ()', 1)} AS spend_share_pct",
        )
    )


def spend_by_country_product(spend_by_product_country: DataFrame) -> DataFrame:
    """Rank all (country, product group) pairs by spend."""
    return rank_small_table(
        spend_by_product_country.select("country", "product_group", "total_spend"),
        F.desc_nulls_first("total_spend"),
        F.asc_nulls_last("country"),
        F.asc_nulls_last("product_group"),
    )


def top_late_drivers(late_shipment_drivers: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` lanes with the most late lines. A null lane column gives a null label."""
    label_sql = " || ' / ' || ".join(LANE_COLUMNS)
    worst_lanes = top_n(
        late_shipment_drivers,
        n,
        F.desc("late_shipments"),
        *map(F.asc_nulls_last, LANE_COLUMNS),
    )
    return worst_lanes.selectExpr(
        "rank", *LANE_COLUMNS, f"{label_sql} AS combo_label", "late_shipments"
    )


def late_combinations_by_vendor(late_shipment_drivers: DataFrame) -> DataFrame:
    """Count the (country, mode) combinations with late shipments for each vendor."""
    return (
        late_shipment_drivers.groupBy("vendor")
        .agg(*named_columns(late_combinations="count(*)"))
        .orderBy(F.desc("late_combinations"), F.asc_nulls_last("vendor"))
    )


def quantity_tier_bands(quantity_vs_price: DataFrame) -> DataFrame:
    """Sort tiers by quantity and add a band of one standard deviation around the mean price."""
    price_sql = to_exact_decimal("avg_unit_price")
    stddev_sql = to_exact_decimal("unit_price_stddev")
    return quantity_vs_price.selectExpr(
        f"int(array_position({TIERS}, quantity_tier)) AS tier_order",
        "quantity_tier",
        "avg_unit_price",
        f"double({price_sql} - {stddev_sql}) AS band_low",
        f"double({price_sql} + {stddev_sql}) AS band_high",
    ).orderBy("tier_order")


def kpi_thresholds(
    vendor_scorecard: DataFrame,
    otd_by_country: DataFrame,
    late_shipment_drivers: DataFrame,
    min_vendor_lines: int = 10,
    min_country_lines: int = 50,
    max_late_lanes: int = 20,
) -> DataFrame:
    """Union the vendor, country and late-lane lists, excluding low-volume entries as noise."""
    vendors = vendor_scorecard.filter(f"total_orders >= {min_vendor_lines}").selectExpr(
        "'vendors' AS list_name",
        "vendor",
        "total_orders AS shipments",
        ON_TIME_RATE_COLUMN,
    )
    countries = otd_by_country.filter(
        f"total_shipments >= {min_country_lines}"
    ).selectExpr(
        "'countries' AS list_name",
        "country",
        "total_shipments AS shipments",
        ON_TIME_RATE_COLUMN,
    )
    lanes = top_late_drivers(late_shipment_drivers, max_late_lanes).selectExpr(
        "'late_drivers' AS list_name", *LANE_COLUMNS, "late_shipments AS shipments"
    )
    return union_all([vendors, countries, lanes]).select(
        "list_name", *LANE_COLUMNS, "shipments", ON_TIME_RATE_COLUMN
    )


def kpi_summary(
    headline: DataFrame,
    country_rates: DataFrame,
    freight_by_mode: DataFrame,
    largest_vendors: DataFrame,
    worst_lanes: DataFrame,
) -> DataFrame:
    """Build the executive summary: always one row, with nulls where an input has no data.

    The last two arguments are results of `top_vendors` and `top_late_drivers`.
    """

    def argmin_sql(name_col: str, metric: str) -> str:
        return f"min_by({name_col}, ({metric} IS NULL, {metric}, {name_col} IS NULL, {name_col}))"

    return combine_single_rows(
        headline,
        country_rates.selectExpr(
            f"{argmin_sql('country', f'-{ON_TIME_RATE_COLUMN}')} AS best_otd_country",
            f"{argmin_sql('country', ON_TIME_RATE_COLUMN)} AS worst_otd_country",
        ),
        freight_by_mode.selectExpr(
            f"{argmin_sql('shipment_mode', 'avg_freight_pct_of_value')} AS cheapest_mode"
        ),
        largest_vendors.filter("rank = 1").selectExpr("vendor", "true AS has_vendors"),
        worst_lanes.filter("rank = 1").select("combo_label", "late_shipments"),
    ).selectExpr(
        ON_TIME_RATE_COLUMN,
        "best_otd_country",
        "worst_otd_country",
        "cheapest_mode",
        "if(has_vendors, vendor, 'N/A') AS top_vendor",
        "combo_label AS top_late_driver",
        "late_shipments AS top_late_shipments",
        "quantity_price_correlation",
    )
