"""Property-based tests comparing text rules with Python references on random synthetic input."""

import datetime
import decimal
import itertools
import re
import string
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ladinglab.functions import csv_grammar, dates, numbers, screening, text
from tests.compare import evaluate_expr


def title_case(value: str) -> str:
    runs = itertools.groupby(
        value.strip(" "), lambda c: unicodedata.category(c)[0] in "LN"
    )
    return "".join("".join(run).capitalize() for _, run in runs)


def parse_decimal(value: str) -> Decimal | None:
    value = value.strip(string.whitespace)
    if not set(value) <= set("0123456789+-.eE"):
        return None
    try:
        decimal_context = decimal.Context(prec=18, rounding=decimal.ROUND_HALF_UP)
        return Decimal(value).quantize(Decimal("0.0001"), context=decimal_context)
    except decimal.InvalidOperation:
        return None


def numeric_or_null(value: str) -> Decimal | None:
    return parse_decimal(value) if set(value) <= set("0123456789.") else None


def positive_quantity(value: str) -> Decimal | None:
    return (parse_decimal(value) or None) if value.strip(" ").isdigit() else None


def parse_date(value: str) -> datetime.date | None:
    value = value.strip(string.whitespace)
    for fmt in () if " " in value else ("%Y-%m-%d", "%m/%d/%Y", "%m/%d/%y", "%d-%b-%y"):
        try:
            date = datetime.datetime.strptime(value, fmt).date()
        except ValueError:
            continue
        # Python's two-digit year pivot is one year earlier than the Spark rule's.
        return date.replace(year=2069) if "%y" in fmt and date.year == 1969 else date
    return None


def field_count(record: str) -> int | None:
    transitions = {
        "start": {'"': "quoted", ",": "start", "\n": None, "other": "bare"},
        "bare": {'"': None, ",": "start", "\n": None, "other": "bare"},
        "quoted": {'"': "closed", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start", "other": None},
    }
    state, num_fields = "start", 1
    for character in record.replace("\r", "\n"):
        state = transitions[state].get(character, transitions[state]["other"])
        if state is None:
            return None
        num_fields += state == "start"
    return None if state == "quoted" else num_fields


def drop_fences(reply: str) -> str:
    result, remaining = "", reply
    while remaining:
        at_line_start = ("\n" + reply)[-len(remaining) - 1] == "\n"
        if at_line_start and remaining.startswith("```sql"):
            remaining = remaining.removeprefix("```sql").lstrip()
        elif re.match(r"```(\n|\Z)", remaining.lstrip()):
            remaining = remaining.lstrip().removeprefix("```")
        else:
            result = result + remaining[0]
            remaining = remaining[1:]
    return result


PADDING = ["", "", "", " ", "\t", "\n"]
NUMERIC_TOKENS = ["", "", "0", "5", "49", "99999", ".", "e", "-", "+", " ", "٣"]
DATE_TOKENS = [
    "0",
    "2",
    "02",
    "12",
    "29",
    "31",
    "69",
    "70",
    "0000",
    "0404",
    "2024",
    "feb",
    "DEC",
]

# Maps each rule to its Python reference and the candidate tokens for each input position.
REFERENCE_IMPLEMENTATIONS = {
    text.title_case: (title_case, [["", *"aB4é Ø'.-_(\t\xa0²中"]] * 7),
    numbers.parse_decimal: (parse_decimal, [PADDING, *[NUMERIC_TOKENS] * 5, PADDING]),
    numbers.numeric_or_null: (numeric_or_null, [*[NUMERIC_TOKENS] * 4, PADDING]),
    numbers.positive_quantity: (
        positive_quantity,
        [PADDING, *[NUMERIC_TOKENS] * 3, PADDING],
    ),
    dates.parse_date: (
        parse_date,
        [PADDING, DATE_TOKENS, "-/", DATE_TOKENS, "-/", DATE_TOKENS, PADDING],
    ),
    csv_grammar.field_count: (
        field_count,
        [["", "", '"', '"', ",", ",", "a", "\n", "\r"]] * 8,
    ),
    screening.drop_fences: (drop_fences, [["```", "```sql", *"`\n\r \xa0x"]] * 7),
}


@pytest.mark.parametrize("rule", REFERENCE_IMPLEMENTATIONS)
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(rng=st.randoms(use_true_random=True))
def test_rule_matches_reference_implementation(spark, rule, rng):
    reference, token_choices = REFERENCE_IMPLEMENTATIONS[rule]
    inputs = {"".join(map(rng.choice, token_choices)) for _ in range(20_000)}
    actual = evaluate_expr(spark, rule, inputs)
    assert [
        (value, actual[value]) for value in inputs if actual[value] != reference(value)
    ] == []
