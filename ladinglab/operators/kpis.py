"""The standard KPIs: delivery, lead time, freight, vendors, spend and bulk discounts.

Each KPI is a single aggregation, so partial aggregation before the shuffle mitigates skew by
vendor, country or mode. Call one on a DataFrame, `otd_by_country(facts)`, or publish it as a view.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import literal
from ladinglab.operators.cleaning import deduplicate_lines, standardize
from ladinglab.schema import LANE_COLUMNS

# Dashboard labels for the order quantity tiers, and the lower bound of each tier after the first.
TIER_LABELS = (
    "Under 1,000",
    "1,000 - 4,999",
    "5,000 - 9,999",
    "10,000 -24,999",
    "25,000+",
)
TIER_CUTS = (1000, 5000, 10000, 25000)

TIERS = f"array({', '.join(map(literal, TIER_LABELS))})"
_TIER_INDEX = " + ".join(
    f"int(line_item_quantity >= {threshold})" for threshold in TIER_CUTS
)

# Null when the order date is missing, unlike delivery date minus scheduled date.
_DAYS_OVER_PLAN = "actual_lead_time_days - planned_lead_time_days"


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: `measures` over fact rows filtered by `where` and grouped by `keys`.

    Rows are sorted by the `highest_first` measure (descending, nulls first) if set, then by key.
    """

    purpose: str
    measures: Mapping[str, str]
    keys: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"
    highest_first: str | None = None

    def sql(self, table: str, ordered: bool = True) -> str:
        """Build the SELECT statement for this KPI over the given fact table."""
        columns = ", ".join(
            f"{sql} AS {name}" for name, sql in (self.keys | self.measures).items()
        )
        query = f"SELECT {columns} FROM {table} WHERE {self.where} GROUP BY ALL"
        if not (ordered and self.keys):
            return query
        # Breaking ties by key makes the order deterministic and avoids a skewed sort when most
        # groups have the same value.
        sort_exprs = [f"{name} NULLS LAST" for name in self.keys]
        if self.highest_first:
            sort_exprs.insert(0, f"{self.highest_first} DESC NULLS FIRST")
        return f"{query} ORDER BY {', '.join(sort_exprs)}"

    def __call__(self, facts: DataFrame, ordered: bool = True) -> DataFrame:
        """Compute the KPI over `facts`. Pass `ordered=False` if the caller ranks the rows itself."""
        return facts.sparkSession.sql(self.sql("{facts}", ordered), facts=facts)

    def with_measures(self, **measures: str) -> "Kpi":
        """Return a copy of this KPI with additional measures, computed in the same pass."""
        return replace(self, measures=self.measures | measures)


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


otd_overall = Kpi(
    purpose="On-time lines as a percentage of those with a scheduled and a delivery date",
    measures={"on_time_delivery_rate_pct": m.ON_TIME_RATE},
)

quantity_price_correlation = Kpi(
    purpose="Whether larger orders get lower unit prices, as one coefficient",
    measures={
        "quantity_price_correlation": m.round_float(
            m.correlation("line_item_quantity", "unit_price"), 3
        )
    },
)

headline = Kpi(
    purpose="The on-time rate and the quantity-price correlation, in one pass",
    measures=otd_overall.measures | quantity_price_correlation.measures,
)

otd_by_country = Kpi(
    purpose="On-time delivery per destination country",
    keys=_identity_mapping("country"),
    measures={
        "total_shipments": m.LINE_COUNT,
        "on_time_shipments": m.ON_TIME_LINE_COUNT,
        "on_time_delivery_rate_pct": m.ON_TIME_RATE,
    },
    highest_first="on_time_delivery_rate_pct",
)

otd_by_shipment_mode = Kpi(
    purpose="On-time delivery and lead time per shipment mode",
    keys=_identity_mapping("shipment_mode"),
    measures={
        "total_shipments": m.LINE_COUNT,
        "on_time_delivery_rate_pct": m.ON_TIME_RATE,
        "avg_lead_time_days": m.MEAN_LEAD_TIME,
    },
    highest_first="on_time_delivery_rate_pct",
)

lead_time_summary = Kpi(
    purpose="Planned against actual lead time, over lines that have both",
    measures={
        "avg_planned_lead_time_days": m.mean("planned_lead_time_days", 1),
        "avg_actual_lead_time_days": m.MEAN_LEAD_TIME,
        "avg_schedule_variance_days": m.mean(_DAYS_OVER_PLAN, 1),
    },
    where=f"{m.HAS_DELIVERY_DATES} AND po_sent_to_vendor_date IS NOT NULL",
)

freight_efficiency_by_mode = Kpi(
    purpose="Freight cost per shipment mode; means of the line ratios, not ratios of sums",
    keys=_identity_mapping("shipment_mode"),
    measures={
        "shipments": m.LINE_COUNT,
        "avg_freight_pct_of_value": m.mean("freight_pct_of_value"),
        "avg_freight_cost_per_kg": m.mean("freight_cost_per_kg"),
        "total_freight_cost": m.FREIGHT,
    },
    where="freight_pct_of_value IS NOT NULL",
    highest_first="avg_freight_pct_of_value",
)

vendor_scorecard = Kpi(
    purpose="Spend, punctuality, price level and price stability per vendor; orders are lines",
    keys=_identity_mapping("vendor"),
    measures={
        "total_orders": m.LINE_COUNT,
        "total_order_value_usd": m.SPEND,
        "on_time_delivery_rate_pct": m.ON_TIME_RATE,
        "avg_unit_price": m.MEAN_PRICE,
        "unit_price_volatility": m.PRICE_STDDEV,
    },
    highest_first="total_order_value_usd",
)

spend_by_product_country = Kpi(
    purpose="Spend per product group and country",
    keys=_identity_mapping("product_group", "country"),
    measures={
        "total_shipments": m.LINE_COUNT,
        "total_spend": m.SPEND,
        "avg_unit_price": m.MEAN_PRICE,
    },
    highest_first="total_spend",
)

monthly_trend = Kpi(
    purpose="Volume, spend and lead time per month of ordering",
    keys={"order_month": m.ORDER_MONTH},
    measures={
        "shipment_count": m.LINE_COUNT,
        "total_value_usd": m.SPEND,
        "avg_lead_time_days": m.MEAN_LEAD_TIME,
    },
    where="po_sent_to_vendor_date IS NOT NULL",
)

late_shipment_drivers = Kpi(
    purpose="Late lines per country, mode and vendor; those with an order date are averaged",
    keys=_identity_mapping(*LANE_COLUMNS),
    measures={
        "late_shipments": m.LINE_COUNT,
        "avg_days_late": m.mean(_DAYS_OVER_PLAN, 1),
    },
    where=m.IS_LATE,
    highest_first="late_shipments",
)

quantity_vs_price = Kpi(
    purpose="Unit price per order quantity tier, to show whether bulk orders earn a discount",
    keys={"quantity_tier": f"{TIERS}[{_TIER_INDEX}]"},
    measures={
        "total_shipments": m.LINE_COUNT,
        "avg_unit_price": m.MEAN_PRICE,
        "unit_price_stddev": m.PRICE_STDDEV,
    },
    where="line_item_quantity IS NOT NULL AND unit_price IS NOT NULL",
)


def vendor_scorecard_from_raw(raw_df: DataFrame) -> DataFrame:
    """Build the vendor scorecard from raw data, with each vendor's count of distinct spellings."""
    lines = standardize(deduplicate_lines(raw_df).selectExpr("*", "vendor AS spelling"))
    return vendor_scorecard.with_measures(raw_spellings="count(DISTINCT spelling)")(
        lines
    )
