"""Ranking and window operations that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ladinglab.functions.expressions import named_columns


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows per key by the SQL sort expressions `order_by`, with their `rank`.

    Spark applies the limit before and after the shuffle (`WindowGroupLimit`), so even a heavily
    skewed key shuffles only `n` rows from each input partition.
    """
    partition_by = ", ".join(keys)
    if df.schema[keys[0]].dataType == StringType():
        # A leading hash lets the sorts compare numbers instead of strings; groups are unchanged.
        partition_by = f"xxhash64({partition_by}), {partition_by}"
    window = f"PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS rank").filter(
        f"rank <= {n}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare equal."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def rank_small_table(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add a 1-based row number as `rank`, using a single partition.

    Use only when the size is independent of the fact table's: a top-n result, or an aggregate by
    country, mode or product group. Vendors and lanes grow with the data, so use `top_n` for those.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top `n` rows of a table of any size, with `rank` as the first column."""
    return rank_small_table(df.orderBy(*order_by).limit(n), *order_by).select(
        "rank", *df.columns
    )


def with_preceding_sums(
    df: DataFrame,
    block_col: str,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    **exprs: str,
) -> DataFrame:
    """For each `name="sql"`, add a running sum of preceding rows with the same non-null `keys`.

    Rows are ordered by the non-null `block_col`, then by the SQL expressions `order_by`. Blocks are
    summed in parallel, and only their totals are combined in a single task. `df` is scanned twice.
    """

    def preceding_sum_sql(
        expr: str, partition_by: Sequence[str], sort_exprs: Sequence[str]
    ) -> str:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({expr}) OVER ({partition_clause} ORDER BY {', '.join(sort_exprs)} {frame}), 0)"

    block_keys = [*keys, block_col]
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(*named_columns(**{name: f"sum({sql})" for name, sql in exprs.items()}))
        .select(
            *block_keys,
            *named_columns(
                **{name: preceding_sum_sql(name, keys, [block_col]) for name in exprs}
            ),
        )
    )
    return df.join(block_offsets, block_keys).select(
        *df.columns,
        *named_columns(
            **{
                name: f"{name} + {preceding_sum_sql(sql, block_keys, order_by)}"
                for name, sql in exprs.items()
            }
        ),
    )


def with_adjacent_values(
    df: DataFrame,
    block_col: str,
    order_by: str,
    keys: Sequence[str],
    window_fn: Literal["lag", "lead"],
    **value_cols: str,
) -> DataFrame:
    """For each `name="column"`, add the lag or lead of that non-null column within `keys`.

    `block_col` must be non-decreasing in the `order_by` column. As in `with_preceding_sums`, a key's
    blocks run in parallel, only one row per block is combined, and `df` is scanned twice.
    """
    block_keys = [*keys, block_col]
    boundary_fn = {"lag": "max_by", "lead": "min_by"}[window_fn]
    key_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {block_col})"
    block_window = f"OVER (PARTITION BY {', '.join(block_keys)} ORDER BY {order_by})"
    boundary_values = (
        df.groupBy(*block_keys)
        .agg(
            *named_columns(
                **{
                    name: f"{boundary_fn}({column}, {order_by})"
                    for name, column in value_cols.items()
                }
            )
        )
        .select(
            *block_keys,
            *named_columns(
                **{name: f"{window_fn}({name}) {key_window}" for name in value_cols}
            ),
        )
    )
    adjacent_exprs = {
        name: f"coalesce({window_fn}({column}) {block_window}, {name})"
        for name, column in value_cols.items()
    }
    return df.join(boundary_values, block_keys).select(
        *df.columns, *named_columns(**adjacent_exprs)
    )
