"""DataFrame reshaping helpers shared by several reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ladinglab.functions.expressions import named_columns

OVERALL = "overall"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into one row; empty inputs give null columns."""
    unioned = union_all(dfs)
    return unioned.agg(
        *named_columns(**{name: f"max(`{name}`)" for name in unioned.columns})
    )


def explode_dimensions(
    df: DataFrame,
    dimensions: Sequence[str],
    keep_cols: Sequence[str],
    overall: bool = False,
) -> DataFrame:
    """Unpivot `dimensions` into (`dimension`, `member`) rows so all can be aggregated in one pass.

    With `overall`, each row also appears under the "overall" dimension with a null member. A null
    placeholder row is added there so an empty table still gets a total; measures must not count it.
    """
    if not overall:
        return df.unpivot(list(keep_cols), list(dimensions), "dimension", "member")
    with_overall = df.selectExpr("*", f"CAST(NULL AS string) AS {OVERALL}")
    placeholder = df.sparkSession.sql(f"SELECT '{OVERALL}' AS dimension")
    return union_all(
        [
            explode_dimensions(with_overall, (*dimensions, OVERALL), keep_cols),
            placeholder,
        ]
    )
