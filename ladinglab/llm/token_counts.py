"""Exact corpus token statistics computed from a histogram of encoded document lengths.

The distinct lengths sum to at most the corpus size, so a corpus of T tokens has fewer than
sqrt(2T) + 1 of them. The histogram therefore stays small, and totals, quantiles and context limit
statistics are all derived from its suffix sums without rescanning the documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns
from ladinglab.operators.ranking import with_preceding_sums
from ladinglab.sources.scratch import materialize, materialized


@materialized
def length_histogram(lengths: DataFrame) -> DataFrame:
    """Aggregate per-document `lengths` into a histogram with one row per `n_tokens` value.

    - `documents` counts documents of this length; `quantile` is the fraction at or below it.
    - `longer_documents` counts documents above this length; `longer_tokens` is their token total.
    - `truncated_tokens` is the total after truncating every document to this length. Up to the next
      length in the histogram, each additional token of context increases it by `longer_documents`.
    - `total_documents` and `total_tokens` are the same in every row.

    A null length counts as 0, duplicate rows are all counted, and empty input gives no rows.
    """
    counts = materialize(
        lengths.groupBy(*named_columns(n_tokens="bigint(coalesce(n_tokens, 0))")).agg(
            *named_columns(documents="count(*)")
        )
    )
    n_docs, total_tokens = counts.selectExpr(
        "sum(documents)", "sum(documents * n_tokens)"
    ).first()
    suffix_sums = with_preceding_sums(
        counts.selectExpr("*", "-(n_tokens DIV 64) AS block"),
        "block",
        ["n_tokens DESC"],
        longer_documents="documents",
        longer_tokens="documents * n_tokens",
    )
    return suffix_sums.drop("block").selectExpr(
        "*",
        f"{n_docs or 0}L AS total_documents",
        f"{total_tokens or 0}L AS total_tokens",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + longer_documents * n_tokens AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_documents`, `kept_tokens` and `lost_tokens` for each `context_limit`."""

    def sum_over_limit(suffix_sum: str) -> str:
        return f"max(if(n_tokens > context_limit, {suffix_sum}, 0))"

    n_truncated = sum_over_limit("longer_documents + documents")
    lost_tokens = f"{sum_over_limit('longer_tokens + documents * n_tokens')} - {n_truncated} * context_limit"
    return _group_by_values(histogram, "context_limit", limits, "bigint").agg(
        *named_columns(
            truncated_documents=n_truncated,
            kept_tokens=f"max(total_tokens) - ({lost_tokens})",
            lost_tokens=lost_tokens,
        )
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` whose cumulative document fraction reaches each `share`."""
    meets_quantile = "total_documents - longer_documents >= share * total_documents"
    return (
        _group_by_values(histogram, "share", quantiles, "decimal(13, 12)")
        .agg(*named_columns(n_tokens=f"min(if({meets_quantile}, n_tokens, NULL))"))
        .withColumn("share", F.col("share").cast("double"))
    )


def _group_by_values(
    histogram: DataFrame, column: str, values: Sequence[float], data_type: str
):
    exploded_values = F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))
    return histogram.withColumn(column, exploded_values).groupBy(column)
