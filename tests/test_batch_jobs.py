"""Tests for batch job outputs, failure recovery and reruns."""

from pathlib import Path

import pytest

from ladinglab import cli
from ladinglab.plans import tables
from ladinglab.plans.refresh import full_refresh
from ladinglab.queries import profiling, reports
from ladinglab.sources.scratch import get_shared_folder
from tests.builders import csv_line
from tests.compare import assert_same_rows, run_duckdb

LINE = {
    "id": 1,
    "country": " north land",
    "vendor": "ACME",
    "shipment_mode": "Air",
    "item_description": 'kit, "large"\nsealed',
    "scheduled_delivery_date": "6/2/21",
    "delivered_to_client_date": "3-Jun-21",
}
EXPECTED_SUMMARY = {
    "loaded_rows": 2,
    "rejected_records": 1,
    "clean_rows": 1,
    "bad_key_rows": 0,
    "on_time_delivery_rate_pct": 0,
    "best_otd_country": "North Land",
    "worst_otd_country": "North Land",
    "cheapest_mode": None,
    "top_vendor": "Acme",
    "top_late_driver": "North Land / Air / Acme",
    "top_late_shipments": 1,
    "quantity_price_correlation": None,
}


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    records = ["header", csv_line(LINE), "broken", csv_line(LINE | {"id": 2})]
    (export_dir / "a.csv").write_text("\n".join(records))
    return str(export_dir)


def test_full_refresh_cleans_up_intermediate_files(spark, exports, warehouse):
    paths_before = set(Path(get_shared_folder(spark)).glob("step-*"))
    full_refresh(exports, warehouse)
    assert set(Path(get_shared_folder(spark)).glob("step-*")) == paths_before


def test_full_refresh_resumes_after_failure_at_any_stage(
    exports, warehouse, stopped_at
):
    stages = (tables.RAW, tables.FACTS, tables.QUALITY_REPORT, "refresh_summary")
    for table in stages:
        with stopped_at(table):
            full_refresh(exports, warehouse)
        assert not warehouse.exists(table)
    assert [row.asDict() for row in full_refresh(exports, warehouse).collect()] == [
        EXPECTED_SUMMARY
    ]
    # Each stage was written twice: one failed attempt and one committed write.
    assert [len(list(Path(warehouse.root, table).iterdir())) for table in stages] == [
        2
    ] * 4

    Path(exports, "b.csv").write_text("header\n" + csv_line({"id": 1}))
    assert full_refresh(exports, warehouse).first()[:4] == (3, 1, 2, 2)


def test_kpi_report_writes_all_chart_tables(spark, small_dir, empty_dir, warehouse):
    reports.kpi_report(spark, empty_dir, warehouse.root)
    reports.kpi_report(spark, small_dir, warehouse.root)
    for table, sql in {
        "kpi_country_rates": reports.COUNTRY_OTD_VS_AVERAGE_SQL,
        "kpi_mode_rankings": reports.MODE_RANKINGS_SQL,
        "kpi_top_vendors": reports.TOP_VENDORS_SQL,
        "kpi_vendor_quadrants": reports.VENDOR_QUADRANTS_SQL,
        "kpi_monthly_trend": reports.kpi_queries.MONTHLY_TREND_SQL,
        "kpi_spend_shares": reports.SPEND_SHARE_SQL,
        "kpi_top_late_drivers": reports.TOP_LATE_DRIVERS_SQL,
        "kpi_quantity_tiers": reports.QUANTITY_TIER_BANDS_SQL,
        "kpi_summary": reports.KPI_SUMMARY_SQL,
    }.items():
        assert_same_rows(warehouse.read(table), run_duckdb(sql, small_dir))


def test_exploration_report_writes_profile_and_distributions(
    spark, small_dir, warehouse
):
    profiling.exploration_report(spark, small_dir, warehouse.root)
    for table, sql in {
        "profile_columns": profiling.TABLE_PROFILE_SQL,
        "profile_lead_time_histogram": profiling.LEAD_TIME_HISTOGRAM_SQL,
        "profile_unit_price_histogram": profiling.UNIT_PRICE_HISTOGRAM_SQL,
        "profile_density_curves": profiling.DENSITY_CURVES_SQL,
    }.items():
        assert_same_rows(warehouse.read(table), run_duckdb(sql, small_dir))


def test_cli_runs_pipeline_end_to_end(exports, warehouse, capsys):
    with pytest.raises(SystemExit, match="Record 4"):
        cli.main(["load", exports, warehouse.root, "--strict"])
    cli.main(["load", exports, warehouse.root])
    cli.main(["clean", warehouse.root, "--strict"])
    cli.main(["sql", warehouse.root, "SELECT country FROM vw_otd_by_country"])
    assert "|North Land|" in capsys.readouterr().out
    cli.main(["publish", warehouse.root])
    assert "vw_monthly_trend" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not start with SELECT"):
        cli.main(["sql", warehouse.root, "DROP VIEW shipment_facts"])


def test_cli_runs_queries_by_name(spark, small_dir, capsys):
    cli.main(["query", "otd_overall", small_dir])
    assert "on_time_delivery_rate_pct" in capsys.readouterr().out
    assert "read_facts" not in cli.find_queries()
