"""Tests for the cleaning rules on hand-written values. Malformed inputs are synthetic."""

import datetime
from decimal import Decimal

import pytest

from ladinglab.functions import dates, numbers, text
from ladinglab.functions.expressions import literal
from ladinglab.operators import cleaning
from ladinglab.schema import FACT_COLUMNS
from ladinglab.sources.tables import scan_table
from tests.builders import day, make_delivery_row, facts, make_df
from tests.compare import evaluate_expr, assert_same_rows, collect_rows

JUNE_2 = day("2021-06-02")

CLEANING_CASES = {
    text.blank_to_null: {
        " Air ": "Air",
        "air": "air",
        "  ": None,
        "\ta  b\xa0": "\ta  b\xa0",
    },
    text.upper_code: {" exw ": "EXW", "": None},
    text.title_case: {
        " cote d'IVOIRE ": "Cote D'Ivoire",
        "île d'ORVANE s.a.": "Île D'Orvane S.A.",
        "HEALTH 4U, inc.": "Health 4u, Inc.",
        "(a)\tb-4c_d": "(A)\tB-4c_D",
        "ⓐb": "ⓐB",
        "  ": "",
    },
    dates.parse_date: {
        **dict.fromkeys(
            ["2021-06-02", "2021-6-2", "6/2/2021", "06/02/21", "2-Jun-21"], JUNE_2
        ),
        **dict.fromkeys(["\t2021-06-02\n", " 6/2/21\x0b", "\f02-JUN-21\r\n"], JUNE_2),
        **{"1/1/70": day("1970-01-01"), "31-dec-69": day("2069-12-31")},
        **{"2/29/00": day("2000-02-29"), "1/2/0021": day("0021-01-02")},
        **dict.fromkeys(
            ["", " ", "tbc", "2021-02-30", "31/12/2022", "0000-01-01", "1/1/0000"]
        ),
        **dict.fromkeys(["2020-07", "2-Jun-2021", "2-Jux-21", "2021-06-02T00"]),
        **dict.fromkeys(["６/2/21", "6/2/021"]),
    },
    numbers.parse_int: {
        " 30 ": 30,
        "+30\t": 30,
        "-1": -1,
        "1.5": None,
        "2147483648": None,
    },
    numbers.parse_decimal: {
        **{".5": Decimal("0.5"), "12.": 12, " -1.2E+3\n": -1200, "1e3": 1000, "0": 0},
        **{
            "0.00005": Decimal("0.0001"),
            "-0.00005": Decimal("-0.0001"),
            "0" * 50 + "7": 7,
        },
        **{"0e999": 0, "1e-999999999": 0, "1e-99999999999": 0},
        **dict.fromkeys(["", ".", "1,000", "$5", "1.2.3", "１２", "NaN", "1d"]),
        **dict.fromkeys(["1e14", "1e999999999"]),
    },
    numbers.zero_to_null: {"0.00": None, "0.00004": None, "-2": -2},
    numbers.positive_quantity: {
        **{" 12 ": 12, "007": 7},
        **dict.fromkeys(["0", "00", "-1", "+5", "1.5", "1,000", "12\t", "9" * 15]),
    },
    numbers.numeric_or_null: {
        **{"0": 0, ".5": Decimal("0.5"), "12.": 12},
        **dict.fromkeys(["Billed Later", " 12", "12\n", "-3", "1e3", "1.2.3", "."]),
    },
}


@pytest.mark.parametrize("rule", CLEANING_CASES)
def test_cleaning_rule_returns_expected_values(spark, rule):
    expected = CLEANING_CASES[rule] | {None: None}
    assert evaluate_expr(spark, rule, expected) == expected


def test_parse_date_round_trips_full_century_in_all_formats(spark):
    all_dates = [day("1970-01-01") + datetime.timedelta(n) for n in range(36525)]
    formats = ("%Y-%m-%d", "%m/%d/%Y", "%-m/%-d/%y", "%-d-%b-%y")
    expected = {date.strftime(fmt): date for date in all_dates for fmt in formats}
    assert evaluate_expr(spark, dates.parse_date, expected) == expected


@pytest.mark.parametrize(
    "value", ["", "it's", "a\\'b", "\\u0041\n{x}", "${env:HOME} :name %_\\%"]
)
def test_sql_literal_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_dedupe_keeps_lowest_id_per_raw_key(spark):
    rows = [
        {"id": 7, "line_item_value": "10"},
        {"id": None, "line_item_value": "10"},
        {"id": 3, "line_item_value": "10"},
        {"id": 3, "line_item_value": "10.0"},
        {"id": 9},
        {"id": 8},
        {"id": 10, "project_code": ""},
    ]
    deduped_df = cleaning.dedupe_first(make_df(spark, "raw_shipments", rows))
    assert sorted(collect_rows(deduped_df, "id")) == [(3,), (3,), (8,), (10,)]


def test_dedupe_breaks_ties_by_comparing_whole_rows(spark):
    rows = [
        {"id": 1, "country": None, "brand": "a"},
        {"id": 1, "country": "\U0001f600", "brand": "b"},
        {"id": 1, "country": "\uff5e", "brand": "c"},
    ]
    deduped_df = cleaning.dedupe_first(make_df(spark, "raw_shipments", rows))
    assert collect_rows(deduped_df, "country", "brand") == [("\uff5e", "c")]


def test_cleaning_ignores_row_order_duplicates_and_load_metadata(spark, odd_dir):
    raw_df = scan_table(spark, odd_dir, "raw_shipments")
    shuffled_df = (
        raw_df.union(raw_df)
        .repartition(5)
        .selectExpr("monotonically_increasing_id() AS n", "*")
    )
    clean_df = cleaning.clean_shipments(shuffled_df)
    assert tuple(clean_df.columns) == FACT_COLUMNS
    assert_same_rows(clean_df, cleaning.clean_shipments(cleaning.dedupe_first(raw_df)))


def test_delivery_measures(spark):
    po_fields = {"po_sent_to_vendor_date": "2021-06-03"}
    facts_df = facts(
        spark,
        [
            make_delivery_row(0, **po_fields),
            make_delivery_row(1),
            make_delivery_row(None, **po_fields),
        ],
    )
    assert collect_rows(facts_df, *cleaning.DELIVERY_MEASURES) == [
        (-2, -2, "YES"),
        (None, None, "NO"),
        (-2, None, None),
    ]


@pytest.mark.parametrize(
    ("freight", "value", "weight", "ratio"),
    [
        (1, 800, 8, Decimal("0.13")),
        (1, -800, -8, Decimal("-0.13")),
        (1, "800.0001", "8.0001", Decimal("0.12")),
        (0, 5, 5, 0),
        (1, 0, 0, None),
        (None, 5, 5, None),
        (10**13, "0.0001", "0.0001", None),
    ],
)
def test_freight_ratios(spark, freight, value, weight, ratio):
    row = {
        "freight_cost_usd": freight,
        "line_item_value": value,
        "weight_kilograms": weight,
    }
    assert collect_rows(facts(spark, [row]), *cleaning.FREIGHT_RATIOS) == [
        (ratio, ratio)
    ]
