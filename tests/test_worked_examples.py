"""Tests comparing query results on small synthetic datasets with hand-calculated values."""

from decimal import Decimal

import pytest

from ladinglab.queries import (
    assistant,
    delays,
    kpis,
    loading,
    profiling,
    quality,
    reports,
    spend,
    updates,
)
from tests.builders import day, make_delivery_row, write_tables
from tests.compare import collect_rows

SHIPMENT_COLUMNS = (
    """country shipment_mode vendor product_group po_so_number po_sent_to_vendor_date
    line_item_value unit_price freight_cost_usd weight_kilograms""".split()
)

# Days late, then SHIPMENT_COLUMNS. All rows are due on 2021-06-01; the third has no order date.
SHIPMENT_ROWS = [
    (0, "A", "Air", "Acme", "G1", "P1", "2021-05-22", 300, 1, 1, 2),
    (5, "A", "Air", "Acme", "G1", "P1", "2021-05-22", 300, 3, 1.005, None),
    (9, "A", "Air", "Acme", "G2", "P2", None, 100, 2, None, None),
    (-4, "B", "Ocean", "Acme", "G1", "P3", "2021-05-02", 200, 2, 50, 10),
    (2, "B", None, "Zenith", "G1", "P4", "2021-05-22", 200, None, None, None),
    (None, "C", "Ocean", "Acme.", "G2", None, "2021-05-22", None, None, None, None),
]

FIRST = {
    "id": 1,
    "pq_number": "Q",
    "line_item_value": "10",
    "vendor": "acme",
    "unit_price": "0",
}
INPUT_TABLES = {
    "shipment_facts": [
        make_delivery_row(
            days_late, id=row_id, **dict(zip(SHIPMENT_COLUMNS, values, strict=True))
        )
        for row_id, (days_late, *values) in enumerate(SHIPMENT_ROWS, start=1)
    ],
    "shipment_revisions": [
        {"revision_id": 1, "exported_at": "2025-01-01"}
        | {"id": 5, "country": "a", "line_item_value": "50"}
    ],
    "raw_shipments": [
        FIRST | {"id": 2, "brand": "other", "unit_price": "7"},
        FIRST,
        FIRST,
        FIRST
        | {"id": 3, "line_item_value": "10.0", "vendor": " ACME", "unit_price": "4"},
        {
            "id": 4,
            "unit_price": " ",
            "weight_kilograms": "2",
            "line_item_quantity": "1.5",
        },
    ],
    "assistant_log": [
        {"query_id": query_id, "sql_text": sql_text}
        for query_id, sql_text in enumerate(
            [
                "SELECT 1",
                "SELECT 1",
                "SELECT 1 INTO t",
                "SELECT created_at",
                "SELECT create",
                None,
            ]
        )
    ],
}

EXPECTED = {
    loading.row_count: [(5,)],
    kpis.otd_by_shipment_mode: [
        ("Air", 3, 33.33, 12.5),
        ("Ocean", 2, 100, 26),
        (None, 1, 0, 12),
    ],
    kpis.lead_time_summary: [(15, 15.8, 0.8)],
    # The mean of the rounded ratios 0.33 and 0.34; the unrounded ones would give 0.33.
    kpis.freight_efficiency_by_mode: [
        ("Air", 2, 0.34, 0.5, 2.01),
        ("Ocean", 1, 25, 5, 50),
    ],
    kpis.spend_by_product_country: [
        ("G1", "A", 2, 600, 2),
        ("G1", "B", 2, 400, 2),
        ("G2", "A", 1, 100, 2),
        ("G2", "C", 1, None, None),
    ],
    # The late row with no order date is counted, but its 9-day delay is excluded from the average.
    kpis.late_shipment_drivers: [
        ("A", "Air", "Acme", 2, 5),
        ("B", None, "Zenith", 1, 2),
    ],
    kpis.merged_vendor_scorecard: [
        ("Acme", 5, 900, 50, 2, 0.82, 2),
        ("Zenith", 1, 200, 0, None, None, 1),
    ],
    kpis.vendor_scorecard_from_raw: [
        ("Acme", 2, 20, None, 4, None, 2),
        (None, 1, None, None, None, None, 0),
    ],
    reports.country_otd_vs_average: [
        ("B", 50, 41.665, 1),
        ("A", 33.33, 41.665, 2),
        ("C", None, 41.665, 3),
    ],
    reports.mode_rankings: [
        ("on_time_delivery_rate_pct", "Ocean", 100, 1),
        ("on_time_delivery_rate_pct", "Air", 33.33, 2),
        ("on_time_delivery_rate_pct", None, 0, 3),
        ("avg_lead_time_days", "Ocean", 26, 1),
        ("avg_lead_time_days", "Air", 12.5, 2),
        ("avg_lead_time_days", None, 12, 3),
        ("avg_freight_pct_of_value", "Ocean", 25, 1),
        ("avg_freight_pct_of_value", "Air", 0.34, 2),
    ],
    reports.top_vendors: [
        (1, "Acme.", 1, None, None, None, None),
        (2, "Acme", 4, 900, 50, 2, 0.82),
        (3, "Zenith", 1, 200, 0, None, None),
    ],
    reports.spend_by_product_group: [("G1", 1000), ("G2", 100)],
    reports.spend_share_by_product_group: [("G1", 1000, 90.9), ("G2", 100, 9.1)],
    reports.spend_by_country_product: [
        ("C", "G2", None, 1),
        ("A", "G1", 600, 2),
        ("B", "G1", 400, 3),
        ("A", "G2", 100, 4),
    ],
    reports.top_late_drivers: [
        (1, "A", "Air", "Acme", "A / Air / Acme", 2),
        (2, "B", None, "Zenith", None, 1),
    ],
    reports.late_combinations_by_vendor: [("Acme", 1), ("Zenith", 1)],
    profiling.category_counts: [
        ("country", "A", 3, 1),
        ("country", "B", 2, 2),
        ("country", "C", 1, 3),
        ("shipment_mode", "Air", 3, 1),
        ("shipment_mode", "Ocean", 2, 2),
        ("product_group", "G1", 4, 1),
        ("product_group", "G2", 2, 2),
    ],
    quality.quality_report: [
        ("raw_row_count", 5),
        ("clean_row_count", 3),
        ("null_weight_rows", 2),
        ("nullpct_weights", 66.67),
        ("null_freight_rows", 3),
        ("nullpct_freight", 100),
        ("null_price_rows", 2),
        ("nullpct_price", 66.67),
        ("null_qty_rows", 3),
        ("nullpct_qty", 100),
    ],
    quality.duplicate_audit: [
        (None, "Q", None, None, "10", 1, 2, 2, "brand,unit_price")
    ],
    quality.surviving_duplicates: [(None, "Q", None, None, 10, 2, 1, 10)],
    spend.vendor_spend_concentration: [("G1", 2021, 2, 1000, "Acme", 80, 100, 6800)],
    assistant.screening_audit: [
        ("OK", 3, 2, 0, 1),
        ("Rejected: query contains blocked keyword 'CREATE'.", 2, 2, 1, 0),
        ("Rejected: query does not start with SELECT.", 1, 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("example"), INPUT_TABLES)
    return lambda query: query(spark, data_dir)


@pytest.fixture
def over(spark, tmp_path):
    def run_query(query, rows: list[dict]) -> set[tuple]:
        fact_rows = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
        return set(
            collect_rows(
                query(spark, write_tables(tmp_path, {"shipment_facts": fact_rows}))
            )
        )

    return run_query


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(example, query):
    actual = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in collect_rows(example(query))
    ]
    assert set(actual) == set(EXPECTED[query]) and len(actual) == len(EXPECTED[query])


def test_preview_profile_and_missing_summary(example):
    preview = collect_rows(example(loading.preview_rows), "id", "row_count")
    assert sorted(preview) == [(1, 6), (2, 6), (3, 6), (4, 6), (5, 6)]
    assert (10, "shipment_mode", "string", 5, 6, 38) in collect_rows(
        example(profiling.table_profile)
    )
    null_stats = {
        name: metrics for name, *metrics in example(profiling.missing_summary).collect()
    }
    assert (null_stats["unit_price"], null_stats["is_on_time"]) == (
        [2, 33.33],
        [1, 16.67],
    )
    assert "country" not in null_stats


def test_cleaning_losses_counts_null_blank_discarded_and_kept_values(example):
    losses = {
        name: metrics for name, *metrics in example(quality.cleaning_losses).collect()
    }
    assert len(losses) == 13 and losses["unit_price"] == [0, 1, 1, 1, 33.33]
    assert losses["line_item_quantity"] == [2, 0, 1, 0, 0]


def test_cube_distinguishes_null_year_from_grand_total(example):
    cube_df = example(spend.dashboard_cube).drop(
        "country", "shipment_mode", "product_group"
    )
    assert set(collect_rows(cube_df.filter("rolled_up IN (7, 15)"))) == {
        (15, None, 6, 4, 1100, 52.01, 40),
        (7, 2021, 5, 3, 1000, 52.01, 50),
        (7, None, 1, 1, 100, None, 0),
    }


def test_country_revision_changes_kpis_for_old_and_new_country(example):
    drift_df = example(updates.kpi_drift).filter("dimension IN ('overall', 'country')")
    assert set(collect_rows(drift_df)) == {
        ("overall", None, 6, 6, 1100, 950, 40, 50, True),
        ("country", "A", 3, 4, 700, 750, 33.33, 33.33, True),
        ("country", "B", 2, 1, 400, 200, 50, 100, True),
        ("country", "C", 1, 1, None, None, None, None, False),
    }


def test_tied_lanes_share_cumulative_percentage_beyond_pareto_cutoff(over):
    rows = [make_delivery_row(1, vendor=name) for name in "AAAAAAAABC"] + [
        make_delivery_row(0, vendor="B")
    ]
    assert over(delays.late_concentration, rows) == {
        (None, None, "A", 8, 8, 80, True),
        (None, None, "B", 1, 2, 100, False),
        (None, None, "C", 1, 1, 100, False),
    }


def test_rolling_otd_window_spans_twelve_calendar_months(over):
    rows = [make_delivery_row(0, "2020-01-31")] * 2
    rows += [make_delivery_row(1, "2020-12-01"), make_delivery_row(0, "2021-01-01")]
    assert over(delays.vendor_rolling_otd, rows) == {
        (None, day("2020-01-01"), 2, 2, 100),
        (None, day("2020-12-01"), 1, 3, 66.67),
        (None, day("2021-01-01"), 1, 2, 50),
    }


def test_kpi_row_count_thresholds_are_inclusive(over):
    rows = [make_delivery_row(0, country="A", vendor="Ten")] * 10 + [
        make_delivery_row(None, country="A")
    ] * 40
    rows += [make_delivery_row(1, country="B", vendor="Nine")] * 9 + [
        make_delivery_row(None, country="B")
    ] * 40
    assert over(reports.kpi_thresholds, rows) == {
        ("vendors", None, None, "Ten", 10, 100),
        ("vendors", None, None, None, 80, None),
        ("countries", "A", None, None, 50, 100),
        ("late_drivers", "B", None, "Nine", 9, None),
    }


def test_price_at_iqr_bound_is_not_an_outlier(over):
    rows = [
        {"item_description": "kit", "unit_price": price}
        for price in (7, 10, 11, 12, 15.0001)
    ]
    outlier = (5, None, "kit", Decimal("15.0001"), 10, 12, "high")
    assert over(spend.price_outlier_lines, rows) == {outlier}


def test_correlations_rank_by_absolute_value_and_preserve_sign(over):
    columns = ("line_item_quantity", "unit_price", "weight_kilograms")
    rows = [
        dict(zip(columns, values, strict=True))
        for values in [(1, 3, 1), (2, 2, 3), (3, 1, 2)]
    ]
    assert over(profiling.strongest_correlations, rows) == {
        (1, "line_item_quantity", "unit_price", -1),
        (2, "line_item_quantity", "weight_kilograms", 0.5),
        (3, "unit_price", "weight_kilograms", -0.5),
    }


def test_flags_mismatches_over_one_percent_and_out_of_order_dates(over):
    base_row = {
        "pack_price": 10,
        "line_item_quantity": 10,
        "unit_of_measure_per_pack": 5,
    }
    rows = [
        base_row | {"line_item_value": 101, "unit_price": 2},
        base_row | {"line_item_value": 102, "unit_price": 200},
        make_delivery_row(5, po_sent_to_vendor_date="2021-06-02"),
    ]
    assert over(quality.implausible_lines, rows) == {
        (2, None, None, "value_mismatch"),
        (2, None, None, "unit_price_mismatch"),
        (3, None, None, "due_before_ordered"),
    }


def test_milestone_durations_exclude_missing_or_out_of_order_dates(over):
    order_fields = {"po_sent_to_vendor_date": "2021-05-22"}
    rows = [
        make_delivery_row(0, pq_first_sent_to_client_date="2021-05-20", **order_fields),
        make_delivery_row(5, delivery_recorded_date="2021-06-05", **order_fields),
    ]
    assert over(delays.milestone_durations, rows) == {
        (None, "approval", 1, 2, 2),
        (None, "delivery", 2, 12.5, 15),
    }
