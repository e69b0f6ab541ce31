"""Transform raw lines into facts: deduplicate, standardize and cast values, and derive measures."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ladinglab.functions import dates, numbers, text
from ladinglab.functions.measures import IS_LATE, IS_ON_TIME
from ladinglab.operators.ranking import first_per_group
from ladinglab.schema import (
    DATE_COLUMNS,
    DUPLICATE_KEY,
    LINE_COLUMNS,
    RATIO_TYPE,
    TEXT_COLUMNS,
)

# Maps each raw column to the function that builds its cleaning expression.
CLEANING_RULES: dict[str, Callable[[str], str]] = {
    **dict.fromkeys(TEXT_COLUMNS, text.blank_to_null),
    **dict.fromkeys(DATE_COLUMNS, dates.parse_date),
    "country": text.title_case,
    "vendor": text.title_case,
    "vendor_inco_term": text.upper_code,
    "unit_of_measure_per_pack": numbers.parse_int,
    "line_item_quantity": numbers.positive_quantity,
    "line_item_value": numbers.parse_decimal,
    "pack_price": numbers.parse_decimal,
    "unit_price": numbers.zero_to_null,
    "weight_kilograms": numbers.numeric_or_null,
    "freight_cost_usd": numbers.numeric_or_null,
    "line_item_insurance_usd": numbers.parse_decimal,
}

DELIVERY_MEASURES = {
    "planned_lead_time_days": "datediff(scheduled_delivery_date, po_sent_to_vendor_date)",
    "actual_lead_time_days": "datediff(delivered_to_client_date, po_sent_to_vendor_date)",
    "is_on_time": f"CASE WHEN {IS_ON_TIME} THEN 'YES' WHEN {IS_LATE} THEN 'NO' END",
}

# Divide before scaling by 100 so the quotient retains 20 decimal places before rounding.
FREIGHT_RATIOS = {
    "freight_pct_of_value": (
        f"try_cast(round(try_divide(freight_cost_usd, line_item_value), 4) * 100 AS {RATIO_TYPE})"
    ),
    "freight_cost_per_kg": (
        f"try_cast(try_divide(freight_cost_usd, weight_kilograms) AS {RATIO_TYPE})"
    ),
}


def dedupe_first(
    raw: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, order_by: str = "id"
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the lowest `order_by` value (nulls last).

    Keys are not normalized, so `'10'` and `'10.0'` differ. Ties are broken by the remaining columns
    in schema order, so the result is deterministic across input orderings and task retries.
    """
    tie_breakers = [name for name in raw.columns if name not in (order_by, *keys)]
    return first_per_group(
        raw, keys, [f"`{name}` NULLS LAST" for name in (order_by, *tie_breakers)]
    )


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Drop load metadata columns and deduplicate the raw lines for the fact table."""
    return dedupe_first(raw.drop(*set(raw.columns).difference(LINE_COLUMNS)))


def standardize(raw: DataFrame) -> DataFrame:
    """Apply the cleaning rule for each line column in `raw`; unparseable values become null."""
    cleaning_exprs = {
        name: f"{rule(name)} AS {name}" for name, rule in CLEANING_RULES.items()
    }
    return raw.selectExpr(
        *(cleaning_exprs.get(name, f"`{name}`") for name in raw.columns)
    )


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Add or recompute the lead times, on-time flag and freight ratios of typed lines."""
    derived_exprs = DELIVERY_MEASURES | FREIGHT_RATIOS
    return lines.drop(*derived_exprs).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in derived_exprs.items())
    )


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Build the 38-column fact table in one shuffle. Only duplicates are dropped, before cleaning."""
    return add_derived_columns(standardize(deduplicate_lines(raw)))
