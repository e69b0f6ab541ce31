"""Parse numbers from raw strings. Malformed or out-of-range values become null.

Every cast is guarded by a regex because Spark would otherwise also accept non-ASCII digits and
control characters.
"""

from ladinglab.functions.expressions import full_match
from ladinglab.schema import AMOUNT_TYPE

_UNSIGNED = r"(?:\d++\.?+\d*+|\.\d++)"
_SIGNED = rf"\s*+[+-]?{_UNSIGNED}"

# Matches zero with any exponent, or any number with a huge negative exponent. Spark's cast rejects
# the former when the exponent is large, and takes minutes on the latter.
_ZERO_WITH_EXPONENT = (
    rf"\s*+[+-]?(?:0++\.?+0*+|\.0++)[eE][+-]?\d++\s*+|{_SIGNED}[eE]-0*+\d{{5,}}+\s*+"
)


def _cast_if_matches(text: str, regex: str, data_type: str) -> str:
    return f"if({full_match(text, regex)}, try_cast({text} AS {data_type}), NULL)"


def parse_int(text: str) -> str:
    """Parse an integer with an optional sign and surrounding whitespace."""
    return _cast_if_matches(text, r"\s*+[+-]?\d++\s*+", "int")


def parse_decimal(text: str) -> str:
    """Parse an amount to four decimal places, allowing a sign, exponent and whitespace padding."""
    is_plain = full_match(text, rf"{_SIGNED}\s*+")
    is_scientific = full_match(text, rf"{_SIGNED}[eE][+-]?\d++\s*+")
    return f"""try_cast(CASE
        WHEN {is_plain} THEN {text}
        WHEN {full_match(text, _ZERO_WITH_EXPONENT)} THEN '0'
        WHEN {is_scientific} THEN {text}
    END AS {AMOUNT_TYPE})"""


def zero_to_null(text: str) -> str:
    """Parse a price, treating 0 as missing. Negative prices are credits and are preserved."""
    return f"nullif({parse_decimal(text)}, 0)"


def positive_quantity(text: str) -> str:
    """Parse a positive pack quantity, allowing only digits and surrounding spaces."""
    return _cast_if_matches(text, r" *+0*+[1-9]\d*+ *+", AMOUNT_TYPE)


def numeric_or_null(text: str) -> str:
    """Parse a plain unsigned number from a column that often holds text such as "Billed Later"."""
    return _cast_if_matches(text, _UNSIGNED, AMOUNT_TYPE)
