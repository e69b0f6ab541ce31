"""Shared aggregate measures that keep KPI definitions consistent across reports.

Metrics are published as doubles but computed and rounded as decimals: a mean of exactly 2.675
must not round to 2.67 because of floating-point representation or summation order.
"""

from ladinglab.functions.dates import month_start

# Spark SQL function names by rounding mode.
HALF_UP = "round"
HALF_EVEN = "bround"

ORDER_MONTH = month_start("po_sent_to_vendor_date")
ORDER_YEAR = "year(po_sent_to_vendor_date)"

# A line is evaluated once it has both a scheduled and a delivery date. Filtering on the dates
# rather than the flag lets Parquet predicate pushdown skip rows where either is null.
HAS_DELIVERY_DATES = (
    "(delivered_to_client_date IS NOT NULL AND scheduled_delivery_date IS NOT NULL)"
)
IS_ON_TIME = "(delivered_to_client_date <= scheduled_delivery_date)"
IS_LATE = "(delivered_to_client_date > scheduled_delivery_date)"
DELAY_DAYS = "datediff(delivered_to_client_date, scheduled_delivery_date)"

LINE_COUNT = "count(*)"
EVALUATED_LINE_COUNT = f"count_if({HAS_DELIVERY_DATES})"
ON_TIME_LINE_COUNT = f"count_if({IS_ON_TIME})"
LATE_LINE_COUNT = f"count_if({IS_LATE})"


def round_decimal(value: str, scale: int = 2, rounding: str = HALF_UP) -> str:
    """Round an exact numeric value to `scale` decimal places and cast it to double."""
    return f"double({rounding}({value}, {scale}))"


def round_float(value: str, scale: int = 2, rounding: str = HALF_UP) -> str:
    """Round a floating-point value to `scale` decimal places and return it as a double.

    Casting to a decimal with scale 9 first removes floating-point noise, so ties round correctly.
    """
    return round_decimal(f"CAST({value} AS decimal(38,9))", scale, rounding)


def to_exact_decimal(value: str) -> str:
    """Cast a published metric with up to two decimal places back to an exact decimal."""
    return f"CAST({value} AS decimal(26,2))"


def percent(part: str, total: str, scale: int = 2, rounding: str = HALF_UP) -> str:
    """Return the count `part` as a percentage of `total`, or null if `total` is 0."""
    return f"double({rounding}(try_divide(({part}) * 1BD, {total}), {scale + 2}) * 100)"


def amount_percent(part: str, total: str, scale: int = 2) -> str:
    """Return the monetary amount `part` as a percentage of `total`, or null if `total` is 0.

    Ties round away from zero. Dividing such high-precision decimals in Spark leaves too little
    scale to round afterwards, so this adds half a rounding unit and truncates instead.
    """
    dividend = (
        f"(({part}) * {100 * 10**scale} + if(({part}) < 0, -0.5, 0.5) * abs({total}))"
    )
    divisor = f"nullif({total}, 0)"
    return f"(double(({dividend} - {dividend} % {divisor}) / {divisor}) / {10**scale})"


def rounded_sum(amount: str) -> str:
    """Return the sum of an amount, rounded to cents."""
    return round_decimal(f"sum({amount})")


def exact_mean(value: str) -> str:
    """Return the mean as a high-precision decimal; `avg` would round early or use doubles."""
    return f"try_divide(sum({value}), CAST(count({value}) AS decimal(19,0)))"


def mean(value: str, scale: int = 2, rounding: str = HALF_UP) -> str:
    """Return the rounded mean of the non-null values."""
    return round_decimal(exact_mean(value), scale, rounding)


def rounded_stddev(value: str, scale: int = 2, rounding: str = HALF_UP) -> str:
    """Return the rounded sample standard deviation, or null for fewer than two values."""
    return round_float(f"stddev_samp({value})", scale, rounding)


def has_multiple_values(value: str) -> str:
    """Check whether a column has at least two distinct values.

    Compares min and max because the computed variance of a constant column is not reliably 0.
    """
    return f"(min({value}) < max({value}))"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation over rows where both values are non-null.

    A constant column yields null rather than an error.
    """
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    stddev_product = f"stddev_pop({paired_x}) * stddev_pop({paired_y})"
    coefficient = f"try_divide(covar_pop({x}, {y}), {stddev_product})"
    return f"if({has_multiple_values(paired_x)} AND {has_multiple_values(paired_y)}, {coefficient}, NULL)"


ON_TIME_RATE = percent(ON_TIME_LINE_COUNT, EVALUATED_LINE_COUNT)
SPEND = rounded_sum("line_item_value")
FREIGHT = rounded_sum("freight_cost_usd")
MEAN_PRICE = mean("unit_price")
PRICE_STDDEV = rounded_stddev("unit_price")
MEAN_LEAD_TIME = mean("actual_lead_time_days", 1)
