"""Tests comparing profiling statistics and sketches with NumPy, pandas and exact counts."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from ladinglab.operators import delays, distributions, profiling, slices
from ladinglab.operators.quantiles import exact_quantiles
from ladinglab.queries.inputs import read_facts
from ladinglab.schema import LANE_COLUMNS
from tests.builders import facts
from tests.compare import collect_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def lines(spark, request):
    return read_facts(spark, request.getfixturevalue(request.param)).repartition(
        7, "id"
    )


def make_facts_with_prices(spark, *prices):
    return facts(spark, [{"unit_price": price} for price in prices])


def collect_sorted_values(df, columns) -> dict[str, list]:
    table = df.select(*columns).toArrow()
    return {name: sorted(table[name].drop_null().to_pylist()) for name in columns}


def assert_within_rank_error(
    estimate: float, sorted_values: list, quantile: float, error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(1, math.floor((quantile - error) * n))
    max_rank = min(n, math.ceil((quantile + error) * n) + 1)
    assert (
        float(sorted_values[min_rank - 1])
        <= estimate
        <= float(sorted_values[max_rank - 1])
    )


def test_exact_quantiles_match_numpy_on_edge_cases(spark):
    rng = random.Random(0)
    groups = {
        "single": [5],
        "constant": [3] * 500,
        "far apart": [-(10**17), 10**17],
        "around zero": range(-40, 37),
        "crowded": [10**12 + rng.randrange(900) for _ in range(2000)],
        "long tail": [int(rng.lognormvariate(12, 4)) for _ in range(2001)],
    }
    rows = [
        (key, Decimal(n).scaleb(-4)) for key, group in groups.items() for n in group
    ]
    df = spark.createDataFrame(
        [*rows, ("single", None)], "key string, value decimal(18,4)"
    )
    quantiles = {"lowest": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1}
    actual = {
        key: stats for key, *stats in exact_quantiles(df, "key", quantiles).collect()
    }
    assert actual.keys() == groups.keys()
    for key, group in groups.items():
        expected = np.quantile(np.array(group) / 1e4, list(quantiles.values()))
        assert list(map(float, actual[key])) == pytest.approx(
            [len(group), *expected], rel=1e-14
        )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [((1, 2, 3, 10), (4, 1.75, 4.75, 1)), ((-1, 2, 3, 4, 7), (5, 2, 4, 0))],
)
def test_outliers_are_strictly_outside_iqr_bounds(spark, prices, expected):
    outliers_df = profiling.iqr_outliers(
        make_facts_with_prices(spark, *prices), ["unit_price"]
    )
    assert collect_rows(outliers_df) == [("unit_price", *expected)]


def test_describe_numeric_rounds_half_to_even(spark):
    summary_df = profiling.describe_numeric(
        make_facts_with_prices(spark, "2.665", "2.675"), ["unit_price"]
    )
    assert collect_rows(summary_df, "min", "median", "max") == [(2.66, 2.67, 2.68)]


def test_correlations_drop_nulls_pairwise_like_pandas(spark, small_dir):
    facts_df = read_facts(spark, small_dir)
    expected = (
        facts_df.select(*profiling.CORRELATED_COLUMNS).toPandas().astype(float).corr()
    )
    for a, b, coefficient in profiling.correlation_matrix(facts_df).collect():
        assert coefficient == pytest.approx(expected[a][b], abs=0.005)


def test_histogram_matches_numpy(spark, small_dir):
    facts_df = read_facts(spark, small_dir)
    (values,) = collect_sorted_values(facts_df, ["line_item_value"]).values()
    counts, edges = np.histogram(np.array(values, float), bins=12)
    actual = distributions.histogram(facts_df, "line_item_value", bins=12).toPandas()
    assert list(actual.shipments) == list(counts)
    assert [*actual.lower_edge, actual.upper_edge.iloc[-1]] == pytest.approx(edges)


@pytest.mark.parametrize(
    ("prices", "filled_bins"),
    [((7, 7), {21: 2}), ((3, 9, 27, 0, -1), {1: 1, 21: 1, 40: 1}), ((0, None), {})],
)
def test_histogram_assigns_edge_values_to_upper_bin(spark, prices, filled_bins):
    bins = distributions.histogram(
        make_facts_with_prices(spark, *prices), "unit_price", log=True
    ).collect()
    assert [row.bin for row in bins] == (list(range(1, 41)) if filled_bins else [])
    assert {row.bin: row.shipments for row in bins if row.shipments} == filled_bins


def test_density_matches_exact_kde_including_sparse_regions(spark):
    values = np.array([*np.random.default_rng(0).integers(50, size=3000), 10**6])
    curve_df = distributions.density_curve(
        make_facts_with_prices(spark, *values), "unit_price"
    ).orderBy("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(0, 10**6, 200)[:, None] - values) / bandwidth
    expected = (
        np.exp(-z * z / 2).sum(axis=1) / math.sqrt(2 * math.pi) * 10**6 / 40 / bandwidth
    )
    expected[expected < 1e-9] = 0
    assert list(curve_df.toPandas().scaled_density) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_density_curve_is_empty_for_constant_column(spark):
    assert distributions.density_curve(
        make_facts_with_prices(spark, 3, 3), "unit_price"
    ).isEmpty()


def test_approx_describe_is_exact_except_for_quartiles(lines):
    values = collect_sorted_values(lines, profiling.DESCRIBED_COLUMNS)
    rows = profiling.approx_describe_numeric(lines).collect()
    assert sorted(row.column_name for row in rows) == sorted(values)
    for row in rows:
        sorted_values = np.array(values[row.column_name], float)
        assert row.value_count == len(sorted_values)
        if not len(sorted_values):
            assert set(row[2:]) == {None}
            continue
        expected = (
            sorted_values.mean(),
            sorted_values.std(ddof=1),
            sorted_values[0],
            sorted_values[-1],
        )
        assert (row.mean, row.stddev, row.min, row.max) == pytest.approx(
            expected, rel=1e-10
        )
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert_within_rank_error(estimate, sorted_values, quantile, 0.001)


def test_outlier_counts_are_exact_for_approximate_iqr_bounds(lines):
    values = collect_sorted_values(lines, profiling.OUTLIER_COLUMNS)
    rows = profiling.approx_iqr_outliers(lines).collect()
    assert sorted(row.column_name for row in rows) == sorted(values)
    for row in rows:
        sorted_values = values[row.column_name]
        if not sorted_values:
            assert row[1:] == (0, None, None, 0)
            continue
        assert_within_rank_error(row.q1, sorted_values, 0.25, 0.001)
        assert_within_rank_error(row.q3, sorted_values, 0.75, 0.001)
        q1, q3 = Decimal(str(row.q1)), Decimal(str(row.q3))
        margin = (q3 - q1) * 3 / 2
        outlier_count = sum(
            not q1 - margin <= value <= q3 + margin for value in sorted_values
        )
        assert (row.value_count, row.outlier_count) == (
            len(sorted_values),
            outlier_count,
        )


def test_lane_lead_time_percentiles_are_within_rank_error(lines):
    lead_times = {}
    for *lane, days in collect_rows(lines, *LANE_COLUMNS, "actual_lead_time_days"):
        if days is not None:
            lead_times.setdefault(tuple(lane), []).append(days)
    rows = delays.lead_time_percentiles(lines).collect()
    assert {row[:3]: row.shipments for row in rows} == {
        k: len(days) for k, days in lead_times.items()
    }
    for row in rows:
        for quantile, estimate in {
            0.5: row.p50_days,
            0.9: row.p90_days,
            0.99: row.p99_days,
        }.items():
            assert_within_rank_error(
                estimate, sorted(lead_times[row[:3]]), quantile, 0.005
            )


def test_approx_distinct_orders_are_close_to_exact_counts(lines):
    groups = {("overall", None): []}
    columns = ("vendor", "country", "po_so_number", "asn_dn_number")
    for vendor, country, *document_ids in collect_rows(lines, *columns):
        for group_key in (("vendor", vendor), ("country", country), ("overall", None)):
            groups.setdefault(group_key, []).append(document_ids)
    rows = slices.approx_distinct_orders(lines).collect()
    assert {row[:2]: row.lines for row in rows} == {
        k: len(group) for k, group in groups.items()
    }
    for row in rows:
        for index, estimate in enumerate((row.orders, row.consignments)):
            exact_count = len(
                {document_ids[index] for document_ids in groups[row[:2]]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.03)
