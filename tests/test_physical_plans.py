"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ladinglab.operators import linking, pricing
from ladinglab.operators.kpis import vendor_scorecard
from ladinglab.queries import delays, kpis, loading, profiling, reports, spend, updates
from ladinglab.queries.inputs import read_facts
from tests.compare import get_physical_plan


def merged_scorecard(facts):
    return vendor_scorecard(linking.with_canonical_vendors(facts))


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (loading.csv_rejects, 0),
        (reports.top_vendors, 1),
        (profiling.table_profile, 1),
        (profiling.correlation_matrix, 1),
        (profiling.approx_describe_numeric, 1),
        (spend.approx_distinct_orders, 1),
        (spend.bulk_discount_by_vendor_item, 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, small_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, small_dir))
    assert (
        plan.count("ReadSchema"),
        extract_plan_operators(plan).count("Exchange"),
    ) == (1, shuffles)


@pytest.mark.parametrize(
    "query",
    [
        loading.preview_rows,
        kpis.vendor_scorecard_from_raw,
        reports.country_otd_vs_average,
        profiling.describe_numeric,
        profiling.iqr_outliers,
        profiling.lead_time_histogram,
        profiling.density_curves,
        delays.country_delay_attribution,
        delays.mode_tradeoff,
        updates.kpi_drift,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, query):
    operators = " ".join(
        extract_plan_operators(get_physical_plan(query(spark, small_dir)))
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operators)


def test_kpi_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(kpis.monthly_trend(spark, small_dir))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert columns == [
        "po_sent_to_vendor_date",
        "delivered_to_client_date",
        "line_item_value",
    ]
    assert "PushedFilters: [IsNotNull(po_sent_to_vendor_date)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.country_otd_vs_average,
        reports.mode_rankings,
        reports.spend_by_country_product,
        reports.kpi_thresholds,
    ],
)
def test_report_skips_global_sort_of_upstream_kpis(spark, small_dir, query):
    assert "rangepartitioning" not in get_physical_plan(query(spark, small_dir))


def test_top_n_query_avoids_global_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in extract_plan_operators(
        get_physical_plan(reports.top_late_drivers(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("operator", "read", "hot_columns"),
    [
        (pricing.price_outlier_lines, read_facts, ["item_description"]),
        (linking.consignment_freight, read_facts, ["po_so_number"]),
        (merged_scorecard, read_facts, ["vendor"]),
    ],
)
def test_aqe_splits_skewed_partitions_when_lookup_cannot_be_broadcast(
    spark, medium_dir, operator, read, hot_columns
):
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }.items():
        session.conf.set(key, value)
    df = read(session, medium_dir).repartition(6, "id")
    skewed_df = df.selectExpr(
        *(
            f"if(id % 3 = 0, 'hot', {c}) AS {c}" if c in hot_columns else c
            for c in df.columns
        )
    )
    result_df = operator(skewed_df)
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)
