"""Helpers for building SQL expressions."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert `name="sql"` pairs to aliased columns for `select`, `groupBy` or `agg`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    # Also escape the brace in `${` to prevent Spark variable substitution.
    return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", text) + "'"


def full_match(text: str, regex: str) -> str:
    """Check whether all of `text` matches. Avoids `$`, which would allow a trailing newline."""
    anchored_pattern = literal(rf"\A(?:{regex})\z")
    return f"({text} RLIKE {anchored_pattern})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an expression that explodes each input row into one row per `name: sql` mapping."""
    structs = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"
