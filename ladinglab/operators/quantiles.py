"""Exact quantiles for groups of any size.

Spark's `percentile` holds every distinct value of a group in one task's memory. This module first
builds a fine-grained histogram to find the few buckets (the `cell` column) that contain the target
ranks, then examines only those buckets in a second pass. Only counts are shuffled and sorted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ladinglab.functions.expressions import named_columns
from ladinglab.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# Values more than this many interquartile ranges (IQRs) below Q1 or above Q3 are outliers.
FENCE_FACTOR = 1.5

# Order-preserving log-scale buckets, 0.4 percent wide. Regardless of row count, amounts with four
# decimal places span at most 22,000 buckets, and the bucket around x holds 40 * x distinct values.
_BUCKET_EXPR = "int(signum(double(value)) * ln(1 + abs(double(value)) * 1e4) * 256)"


def _preceding_count_sql(partition_by: str, order_by: str) -> str:
    return f"sum(n) OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) - n"


def exact_quantiles(
    df: DataFrame,
    key: str,
    quantiles: Mapping[str, float],
    prepare_lookup: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Compute the count and interpolated quantiles of non-null `value`s per non-null `key`.

    Decimal and integer values give exact decimal results. `prepare_lookup` is applied to the target
    buckets (at most two per key and quantile) before they are joined to the values. By default,
    their size determines the join strategy; pass `F.broadcast` if the number of keys is fixed.
    """
    positions = {
        name: f"(value_count - 1) * {probability}BD"
        for name, probability in quantiles.items()
    }
    contains_target_rank = " OR ".join(
        f"(cell_start <= ceil({position}) AND floor({position}) < cell_start + n)"
        for position in positions.values()
    )
    bucketed_values = df.filter("value IS NOT NULL").selectExpr(
        key, "value", f"{_BUCKET_EXPR} AS cell"
    )
    target_buckets = (
        bucketed_values.groupBy(key, "cell")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "*",
            f"{_preceding_count_sql(key, 'cell')} AS cell_start",
            f"sum(n) OVER (PARTITION BY {key}) AS value_count",
        )
        .filter(contains_target_rank)
        .drop("n")
    )
    candidates = (
        bucketed_values.join(prepare_lookup(target_buckets), [key, "cell"])
        .groupBy(key, "value_count", "cell_start", "value")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            "*",
            f"cell_start + {_preceding_count_sql(f'{key}, cell_start', 'value')} AS start",
        )
    )

    def interpolate(position: str) -> str:
        lower = f"max(if(start <= floor({position}), value, NULL))"
        upper = f"max(if(start <= ceil({position}), value, NULL))"
        return f"{lower} + ({upper} * 1BD - {lower}) * ({position} % 1BD)"

    return candidates.groupBy(key, "value_count").agg(
        *named_columns(
            **{name: interpolate(position) for name, position in positions.items()}
        )
    )


def with_iqr_fences(quartiles: DataFrame, factor: float = FENCE_FACTOR) -> DataFrame:
    """Add the IQR outlier bounds `low_fence` and `high_fence`, computed from `q1` and `q3`."""
    return quartiles.selectExpr(
        "*",
        f"q1 - {factor}BD * (q3 - q1) AS low_fence",
        f"q3 + {factor}BD * (q3 - q1) AS high_fence",
    )
