"""Tests for KPIs and reports, using hand-computed expected values."""

import pytest

from ladinglab.operators import delays, kpis, pricing, reports, slices
from ladinglab.queries.inputs import read_facts
from tests.builders import day, make_delivery_row, facts
from tests.compare import collect_rows


def test_undelivered_lines_count_as_shipments_but_not_in_otd_rate(spark):
    facts_df = facts(
        spark, [make_delivery_row(days, country="A") for days in (0, -3, 1, None)]
    )
    assert collect_rows(kpis.otd_by_country(facts_df)) == [("A", 4, 2, 66.67)]


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        (["1", "1.005", "1.01"], (1.01, 0.01)),
        (["-2.675"], (-2.68, None)),
        ([None], (None, None)),
    ],
)
def test_exact_halves_round_away_from_zero(spark, prices, expected):
    scorecard_df = kpis.vendor_scorecard(
        facts(spark, [{"unit_price": price} for price in prices])
    )
    assert collect_rows(scorecard_df, "avg_unit_price", "unit_price_volatility") == [
        expected
    ]


@pytest.mark.parametrize(
    ("kpi", "column"),
    [
        (kpis.otd_by_country, "on_time_delivery_rate_pct"),
        (kpis.otd_by_shipment_mode, "on_time_delivery_rate_pct"),
        (kpis.freight_efficiency_by_mode, "avg_freight_pct_of_value"),
        (kpis.vendor_scorecard, "total_order_value_usd"),
        (kpis.spend_by_product_country, "total_spend"),
        (kpis.late_shipment_drivers, "late_shipments"),
    ],
)
def test_kpi_rows_are_sorted_descending_with_nulls_first(spark, small_dir, kpi, column):
    null_metrics_df = facts(
        spark, [dict.fromkeys(["country", "shipment_mode", "vendor"], "New")]
    )
    values = [
        row[0]
        for row in collect_rows(
            kpi(read_facts(spark, small_dir).union(null_metrics_df)), column
        )
    ]
    assert values == sorted(
        values, key=lambda value: (value is None, value), reverse=True
    )


def test_quantity_tiers_have_inclusive_lower_bounds_and_per_tier_bands(spark):
    quantities = (999, 1000, 5000, 10000, 25000, 25001)
    facts_df = facts(
        spark, [{"line_item_quantity": n, "unit_price": n} for n in quantities]
    )
    tiers_df = kpis.quantity_vs_price(facts_df)
    assert [row.quantity_tier for row in tiers_df.collect()] == sorted(kpis.TIER_LABELS)
    assert collect_rows(reports.quantity_tier_bands(tiers_df)) == [
        (1, "Under 1,000", 999, None, None),
        (2, "1,000 - 4,999", 1000, None, None),
        (3, "5,000 - 9,999", 5000, None, None),
        (4, "10,000 -24,999", 10000, None, None),
        (5, "25,000+", 25000.5, 24999.79, 25001.21),
    ]


def test_constant_price_has_null_correlation_regardless_of_partitioning(spark):
    facts_df = facts(
        spark, [{"line_item_quantity": n, "unit_price": "0.9"} for n in range(1, 200)]
    )
    assert collect_rows(
        kpis.quantity_price_correlation(facts_df.repartition(29, "id"))
    ) == [(None,)]


def test_vendor_exactly_at_mean_is_classified_as_high(spark):
    vendors = {"A": ("0.1", 0), "B": ("0.2", 1), "C": ("0.3", 0), "D": (None, 1)}
    rows = [
        make_delivery_row(days, vendor=v, unit_price=price)
        for v, (price, days) in vendors.items()
    ]
    top_vendors_df = reports.top_vendors(kpis.vendor_scorecard(facts(spark, rows)))
    assert dict(
        collect_rows(
            reports.vendor_cost_vs_reliability(top_vendors_df), "vendor", "quadrant"
        )
    ) == {
        "A": "Best Value",
        "B": "Highest Risk",
        "C": "Premium",
        "D": None,
    }


def test_undelivered_line_is_at_risk_from_day_after_due_date(spark):
    rows = [
        make_delivery_row(None, "2021-06-01"),
        make_delivery_row(None, "2021-06-02"),
        make_delivery_row(5),
    ]
    overdue_df = delays.at_risk_shipments(facts(spark, rows), day("2021-06-02"))
    assert collect_rows(overdue_df, "id", "days_overdue") == [(1, 1)]


def test_delay_attribution_has_no_baseline_for_single_country(spark):
    attribution_df = delays.country_delay_attribution(
        facts(spark, [make_delivery_row(1), make_delivery_row(0)])
    )
    assert collect_rows(attribution_df) == [(None, 2, 1, 0, None, None)]


def test_equal_modes_do_not_dominate_each_other(spark):
    base_fields = {
        "country": "A",
        "po_sent_to_vendor_date": "2021-05-01",
        "weight_kilograms": 1,
    }
    costs = {"Air": 1, "Ocean": 1, "Truck": 2, "Rail": None}
    rows = [
        make_delivery_row(1, shipment_mode=m, freight_cost_usd=c, **base_fields)
        for m, c in costs.items()
    ]
    tradeoff_df = delays.mode_tradeoff(facts(spark, rows))
    dominated = dict(collect_rows(tradeoff_df, "shipment_mode", "dominated"))
    assert dominated == {"Air": False, "Ocean": False, "Truck": True, "Rail": None}


def test_year_over_year_change_is_null_when_prior_year_is_missing(spark):
    values = {"2019-12-31": -200, "2020-01-01": 100, "2022-01-01": 50}
    rows = [
        {"po_sent_to_vendor_date": d, "line_item_value": v} for d, v in values.items()
    ]
    yoy_df = slices.year_over_year(facts(spark, rows), ["vendor"])
    changes = dict(collect_rows(yoy_df, "order_year", "value_change_pct"))
    assert changes == {2019: None, 2020: 150, 2022: None}


def test_elasticity_recovers_known_discount(spark):
    item = {"vendor": "A", "item_description": "kit"}
    rows = [
        item | {"line_item_quantity": 4**n, "unit_price": 64 / 2**n} for n in range(5)
    ]
    (result,) = pricing.bulk_discount_by_vendor_item(facts(spark, rows)).collect()
    assert result.elasticity == pytest.approx(-0.5)


def test_mode_switch_savings_include_only_non_urgent_air_shipments(spark):
    def make_row(mode: str, order_date: str, freight_cost: int) -> dict:
        freight_fields = {"weight_kilograms": 10, "freight_cost_usd": freight_cost}
        return make_delivery_row(
            0,
            country="A",
            shipment_mode=mode,
            po_sent_to_vendor_date=order_date,
            **freight_fields
        )

    rows = [make_row(mode, "2021-04-01", 20) for mode in ("Ocean", "ocean")]
    rows += [make_row("Truck", "2021-05-30", 1)]
    rows += [make_row("air", "2021-04-01", 90), make_row("Air", "2021-04-02", 500)]
    savings_df = pricing.mode_switch_savings(facts(spark, rows), min_lines=2)
    assert collect_rows(savings_df) == [("A", "Air", "Ocean", 1, 90, 20, 70)]
