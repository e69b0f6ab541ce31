"""Shared SQL fragments for the DuckDB reference queries.

No business logic is imported from the Spark code, so its bugs are not reproduced here. DuckDB
divides decimals in floating point, so exact rounding uses integer arithmetic.
"""

from ladinglab.schema import DATE_COLUMNS, DUPLICATE_KEY, LINE_COLUMNS, TEXT_COLUMNS

DUPLICATE_KEY_SQL = ", ".join(DUPLICATE_KEY)
LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)


def units(amount: str) -> str:
    """Return SQL that converts an amount to an integer scaled by 10,000."""
    return f"(({amount})::DECIMAL(38,4) * 10000)::HUGEINT"


def _scaled_quotient(dividend: str, divisor: str, scale: int, to_even: bool) -> str:
    numerator = f"(2 * abs({dividend})::HUGEINT * {10**scale} + abs({divisor}))"
    denominator = f"nullif(2 * abs({divisor})::HUGEINT, 0)"
    half_even_correction = (
        f"({numerator} % (2 * {denominator}) = {denominator})::INT" if to_even else "0"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({numerator} // {denominator} - {half_even_correction}))"


def quotient(dividend: str, divisor: str, scale: int = 2, to_even: bool = False) -> str:
    """Return SQL for the exactly rounded quotient of two integers."""
    return f"({_scaled_quotient(dividend, divisor, scale, to_even)} / {10**scale})"


def mean(value: str, scale: int = 2, to_even: bool = False) -> str:
    """Return SQL for the exactly rounded mean."""
    return quotient(units(f"sum({value})"), f"(count({value}) * 10000)", scale, to_even)


def total(amount: str) -> str:
    """Return SQL for the sum, rounded to two decimal places."""
    return f"round(sum({amount}), 2)::DOUBLE"


def statistic(value: str, scale: int = 2, to_even: bool = False) -> str:
    """Return SQL that rounds a floating-point statistic to nine decimal places, then to `scale`."""
    return quotient(f"(({value}) * 1e9)::HUGEINT", "1000000000", scale, to_even)


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of non-null pairs, or null for a constant column."""
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


ON_TIME_COUNT = "count(*) FILTER (is_on_time = 'YES')"
LATE_COUNT = "count(*) FILTER (is_on_time = 'NO')"
ON_TIME_RATE = quotient(f"(100 * {ON_TIME_COUNT})", "count(is_on_time)")


def with_derived_columns(relation: str) -> str:
    """Return a subquery that adds the five derived columns to typed lines."""

    def build_freight_ratio(divisor: str, factor: int) -> str:
        scaled_ratio = _scaled_quotient(
            f"({factor} * {units('freight_cost_usd')})", units(divisor), 2, False
        )
        return f"try_cast({scaled_ratio}::DECIMAL(30,0) * 0.01 AS DECIMAL(18,2))"

    return f"""(
    SELECT *,
        date_diff('day', po_sent_to_vendor_date, scheduled_delivery_date)::INT
            AS planned_lead_time_days,
        date_diff('day', po_sent_to_vendor_date, delivered_to_client_date)::INT
            AS actual_lead_time_days,
        ['YES', 'NO'][1 + (delivered_to_client_date > scheduled_delivery_date)::INT] AS is_on_time,
        {build_freight_ratio("line_item_value", 100)} AS freight_pct_of_value,
        {build_freight_ratio("weight_kilograms", 1)} AS freight_cost_per_kg
    FROM {relation})"""


def deduplicate(relation: str) -> str:
    """Return a subquery that deduplicates raw rows on `DUPLICATE_KEY`."""
    return f"""(
    SELECT {LINE_COLUMNS_SQL} FROM {relation} QUALIFY row_number() OVER (PARTITION BY {DUPLICATE_KEY_SQL} ORDER BY {LINE_COLUMNS_SQL}) = 1)"""


def _trim_whitespace(column: str) -> str:
    return f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def _cast(text: str, regex: str, data_type: str = "DECIMAL(18,4)") -> str:
    return f"if(regexp_full_match({text}, '{regex}'), try_cast({text} AS {data_type}), NULL)"


def parse_signed_amount(column: str) -> str:
    """Return SQL that parses a raw amount with optional sign, exponent and whitespace padding."""
    return _cast(_trim_whitespace(column), r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _parse_date(column: str) -> str:
    text = _trim_whitespace(column)
    with_century = f"{text}[:-3] || if({text}[-2:] < '70', '20', '19') || {text}[-2:]"
    return rf"""CASE
        WHEN contains({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        WHEN regexp_full_match({text}, '\d\d?(/\d\d?/|-[A-Za-z]{{3}}-)\d\d')
            THEN try_strptime({with_century}, ['%m/%d/%Y', '%d-%b-%Y'])
    END::DATE"""


def clean_column(column: str) -> str:
    """Return SQL that cleans a raw column."""
    trimmed = f"trim({column}, ' ')"
    if column in ("country", "vendor"):
        tokens = rf"regexp_extract_all({trimmed}, '[\pL\pN]+|[^\pL\pN]+')"
        title_cased = f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
        return f"if({trimmed} = '', '', {title_cased})"
    if column == "vendor_inco_term":
        return f"if({trimmed} != '', upper({trimmed}), NULL)"
    if column in TEXT_COLUMNS:
        return f"if({trimmed} != '', {trimmed}, NULL)"
    if column in DATE_COLUMNS:
        return _parse_date(column)
    if column == "unit_of_measure_per_pack":
        return _cast(_trim_whitespace(column), r"[+-]?\d+", "INT")
    if column == "line_item_quantity":
        return f"nullif({_cast(trimmed, '[0-9]+')}, 0)"
    if column in ("weight_kilograms", "freight_cost_usd"):
        return _cast(column, r"\d+\.?\d*|\.\d+")
    if column == "unit_price":
        return f"nullif({parse_signed_amount(column)}, 0)"
    return column if column == "id" else parse_signed_amount(column)


def clean_rows(relation: str) -> str:
    """Return a subquery that cleans raw rows and adds derived columns, keeping extra columns."""
    cleaned_columns = ", ".join(
        f"{clean_column(column)} AS {column}" for column in LINE_COLUMNS
    )
    return with_derived_columns(
        f"(SELECT * REPLACE ({cleaned_columns}) FROM {relation})"
    )


FACTS = with_derived_columns("shipment_facts")
DEDUPLICATED_ROWS = deduplicate("raw_shipments")
CLEANED_ROWS = clean_rows(DEDUPLICATED_ROWS)
