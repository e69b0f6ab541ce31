"""Data profiling statistics. Each takes a fixed number of passes, regardless of column count."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import explode_rows, literal, named_columns
from ladinglab.operators.quantiles import (
    FENCE_FACTOR,
    QUARTILES,
    exact_quantiles,
    with_iqr_fences,
)
from ladinglab.operators.ranking import top_n

# Default fact table columns for each statistic.
DESCRIBED_COLUMNS = (
    "line_item_quantity",
    "line_item_value",
    "unit_price",
    "pack_price",
    "weight_kilograms",
    "freight_cost_usd",
    "freight_pct_of_value",
    "actual_lead_time_days",
    "planned_lead_time_days",
)
OUTLIER_COLUMNS = (
    "unit_price",
    "line_item_value",
    "freight_cost_usd",
    "actual_lead_time_days",
)
CORRELATED_COLUMNS = (
    "line_item_quantity",
    "unit_price",
    "line_item_value",
    "weight_kilograms",
    "freight_cost_usd",
    "freight_pct_of_value",
    "actual_lead_time_days",
    "planned_lead_time_days",
)
# Number of most frequent values to list per column; None means no limit.
CATEGORY_TOP_N = {"country": 10, "shipment_mode": None, "product_group": 5}

# KLL quantile sketch size. At this size, a rank error of 0.1 percent is seven standard deviations.
SKETCH_SIZE = 8192


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.selectExpr("count(*) AS row_count")


def preview(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """Return the `n` rows with the lowest non-null keys, with the table's total `row_count`.

    Only the key column is scanned to find them; Parquet statistics then skip most other data.
    """
    lowest_keys = df.select(key).orderBy(F.asc_nulls_last(key)).limit(n)
    first_rows = df.filter(F.col(key) <= lowest_keys.agg(F.max(key)).scalar())
    return (
        first_rows.orderBy(key).limit(n).withColumn("row_count", row_count(df).scalar())
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Aggregate to one row per column in one pass. `{0}` is the column placeholder in the SQL."""
    rows = (
        {"column_name": literal(name)}
        | {alias: sql.format(f"`{name}`") for alias, sql in statistics.items()}
        for name in columns
    )
    return df.agg(F.expr(explode_rows(rows)))


def _unpivot_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )


def _array_position_sql(names: Sequence[str], name_col: str) -> str:
    return f"int(array_position(array({', '.join(map(literal, names))}), {name_col}))"


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the table's shape."""
    names, types = zip(*df.dtypes, strict=True)
    position_sql = _array_position_sql(names, "column_name")
    return _aggregate_per_column(
        df, names, non_null_count="count({0})", row_count="count(*)"
    ).selectExpr(
        f"{position_sql} AS position",
        "column_name",
        f"elt({position_sql}, {', '.join(map(literal, types))}) AS data_type",
        "non_null_count",
        "row_count",
        f"{len(names)} AS column_count",
    )


def missing_summary(profile: DataFrame) -> DataFrame:
    """List the columns with nulls in a `table_profile`, highest null percentage first."""
    null_count_sql = "row_count - non_null_count"
    return (
        profile.filter(f"{null_count_sql} > 0")
        .selectExpr(
            "column_name",
            f"{null_count_sql} AS missing_count",
            f"{m.percent(null_count_sql, 'row_count', rounding=m.HALF_EVEN)} AS missing_pct",
        )
        .orderBy(F.desc("missing_pct"), "column_name")
    )


def column_quartiles(
    df: DataFrame, columns: Sequence[str] = DESCRIBED_COLUMNS
) -> DataFrame:
    """Compute exact quartiles for each column that has non-null values."""
    # Safe to broadcast: the lookup has at most six buckets per column.
    quartiles = exact_quantiles(
        _unpivot_non_null_values(df, columns), "column_name", QUARTILES, F.broadcast
    )
    return quartiles.drop("value_count")


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] = DESCRIBED_COLUMNS,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles, rounded half-even to two places.

    Pass a precomputed `column_quartiles` result as `quartiles` to reuse it.
    """

    def round_half_even(expr: str) -> str:
        return m.round_decimal(expr, rounding=m.HALF_EVEN)

    stats = _aggregate_per_column(
        df,
        columns,
        value_count="count({0})",
        mean=m.mean("{0}", rounding=m.HALF_EVEN),
        stddev=m.rounded_stddev("{0}", rounding=m.HALF_EVEN),
        min=round_half_even("min({0})"),
        max=round_half_even("max({0})"),
    )
    if quartiles is None:
        quartiles = column_quartiles(df, columns)
    return stats.join(F.broadcast(quartiles), "column_name", "left").selectExpr(
        "column_name",
        "value_count",
        "mean",
        "stddev",
        "min",
        *(f"{round_half_even(name)} AS {name}" for name in QUARTILES),
        "max",
    )


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    factor: float = FENCE_FACTOR,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Count the values strictly outside the IQR fences for each column.

    The fences come from the exact quartiles, or from `quartiles` (one row per column) if given.
    """
    if quartiles is None:
        quartiles = column_quartiles(df, columns)
    # Add a null placeholder per column so columns with no values still appear in the result.
    names_sql = ", ".join(map(literal, columns))
    placeholders = df.sparkSession.sql(f"SELECT explode(array({names_sql})), NULL")
    return (
        _unpivot_non_null_values(df, columns)
        .union(placeholders)
        .join(F.broadcast(with_iqr_fences(quartiles, factor)), "column_name", "left")
        .groupBy("column_name")
        .agg(
            *named_columns(
                value_count="count(value)",
                q1="double(first(q1))",
                q3="double(first(q3))",
                outlier_count="count_if(value < low_fence OR value > high_fence)",
            )
        )
    )


def _approx_quartile_exprs(sketch_size: int) -> dict[str, str]:
    sketch_sql = f"kll_sketch_agg_double(double({{0}}), {sketch_size})"
    return {
        name: f"if(count({{0}}) = 0, NULL, kll_sketch_get_quantile_double({sketch_sql}, {probability}D))"
        for name, probability in QUARTILES.items()
    }


def approx_describe_numeric(
    df: DataFrame,
    columns: Sequence[str] = DESCRIBED_COLUMNS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Compute unrounded summary statistics in one pass; only the quartiles are approximate."""
    return _aggregate_per_column(
        df,
        columns,
        value_count="count({0})",
        mean="try_divide(double(sum({0})), count({0}))",
        stddev="stddev_samp({0})",
        min="double(min({0}))",
        **_approx_quartile_exprs(sketch_size),
        max="double(max({0}))",
    )


def approx_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Count outliers exactly against IQR fences from approximate quartiles, in two passes."""
    # The sketch returns actual input values, so casting back to decimal avoids floating-point error.
    quartiles = _aggregate_per_column(
        df, columns, **_approx_quartile_exprs(sketch_size)
    ).selectExpr(
        "column_name",
        *(f"CAST({name} AS decimal(24,4)) AS {name}" for name in QUARTILES),
    )
    return iqr_outliers(df, columns, quartiles=quartiles)


def category_counts(
    df: DataFrame, limits: Mapping[str, int | None] = CATEGORY_TOP_N
) -> DataFrame:
    """Count and rank the most frequent non-null values of low-cardinality string columns."""
    window = "PARTITION BY column_name ORDER BY shipments DESC, category"
    rank_filter = " OR ".join(
        f"column_name = {literal(name)}"
        + ("" if limit is None else f" AND rank <= {limit}")
        for name, limit in limits.items()
    )
    return (
        df.unpivot([], list(limits), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(*named_columns(shipments="count(*)"))
        .selectExpr("*", f"row_number() OVER ({window}) AS rank")
        .filter(rank_filter)
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, excluding nulls pairwise."""
    column_pairs = explode_rows(
        {"a": str(a), "b": str(b), "x": f"v{a}", "y": f"v{b}"}
        for a, b in combinations_with_replacement(range(len(columns)), 2)
    )
    corr_sql = m.round_float(m.correlation("x", "y"), rounding=m.HALF_EVEN)
    names_sql = f"array({', '.join(map(literal, columns))})"
    # Add an all-null row so an empty table still produces the full matrix.
    placeholder = df.sparkSession.sql("SELECT " + ", ".join(["NULL"] * len(columns)))
    return (
        df.selectExpr(
            *(f"double(`{name}`) AS v{index}" for index, name in enumerate(columns))
        )
        .union(placeholder)
        .selectExpr(column_pairs)
        .groupBy("a", "b")
        .agg(*named_columns(corr=corr_sql))
        .selectExpr(
            "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair", "corr"
        )
        .selectExpr(
            f"{names_sql}[pair[0]] AS col_a", f"{names_sql}[pair[1]] AS col_b", "corr"
        )
    )


def strongest_correlations(
    matrix: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS, n: int = 5
) -> DataFrame:
    """Return the top `n` off-diagonal pairs of a `correlation_matrix` by absolute correlation."""
    position_a = _array_position_sql(columns, "col_a")
    position_b = _array_position_sql(columns, "col_b")
    pairs = matrix.filter(f"corr IS NOT NULL AND {position_a} < {position_b}")
    return top_n(pairs, n, F.abs("corr").desc(), F.expr(position_a), F.expr(position_b))
