"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import contextlib
import datetime
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir) -> pa.Table:
    """Run `sql` over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Put float columns last in the sort key so that rounding errors cannot misalign rows.
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(
        *(map(_normalize_value, column.to_pylist()) for column in table.columns),
        strict=True,
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir) -> None:
    """Assert that `actual` matches the DuckDB result of `sql` over the tables in `data_dir`."""
    assert_same_rows(actual, run_duckdb(sql, data_dir))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def evaluate_expr(spark, build_expr, texts) -> dict:
    """Map each input string to the result of the SQL expression built by `build_expr`."""
    table = pa.table({"given": pa.array(list(texts), pa.string())})
    return dict(
        collect_rows(
            spark.createDataFrame(table).repartition(2), "given", build_expr("given")
        )
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
