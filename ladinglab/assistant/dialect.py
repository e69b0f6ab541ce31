"""Translate PostgreSQL idioms in LLM-generated SQL that Spark would silently misinterpret."""

import re
from collections.abc import Iterator

# PostgreSQL-to-Spark cast types. In Spark, a bare NUMERIC has scale 0 and FLOAT is 32-bit.
CAST_TYPES = {
    "NUMERIC": "DECIMAL(30,10)",
    "DECIMAL": "DECIMAL(30,10)",
    "FLOAT": "DOUBLE",
    "DOUBLE PRECISION": "DOUBLE",
    "TEXT": "STRING",
    "VARCHAR": "STRING",
}

# Also match string literals so that their contents are not mistaken for casts.
_TYPE = "|".join(CAST_TYPES)
_LITERAL_OR_CAST = re.compile(
    rf"'[^']*'|(?<=::)(?:{_TYPE})\b(?!\s*\()|(?<=\sAS )(?:{_TYPE})(?=\s*\))",
    re.IGNORECASE,
)

_TOKEN = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--.*|ORDER\s+BY\b|\w+|\S|\Z""", re.IGNORECASE
)
_ORDER_BY_TERMINATORS = {"", ")", "LIMIT", "OFFSET", "ROWS", "RANGE"}


def to_spark_sql(statement: str) -> str:
    """Rewrite casts and ORDER BY null ordering to match PostgreSQL semantics.

    Otherwise `ROUND(x::NUMERIC, 2)` would lose its decimal places, and a query for the lowest rate
    would return a vendor whose rate is null.
    """
    sql = _LITERAL_OR_CAST.sub(lambda m: CAST_TYPES.get(m[0].upper(), m[0]), statement)
    for offset, null_order in reversed(list(_find_null_order_insertions(sql))):
        sql = f"{sql[:offset]} NULLS {null_order} {sql[offset:]}"
    return sql


def _find_null_order_insertions(statement: str) -> Iterator[tuple[int, str]]:
    """Yield the end offset and null order of each sort key that has no NULLS clause.

    Nulls sort as the largest value: FIRST for descending keys and LAST otherwise.
    """
    in_order_by = [False]
    prev_tokens, prev_end = ("", ""), 0
    for match in _TOKEN.finditer(statement):
        token = " ".join(match[0].upper().split())
        if token.startswith("--"):
            continue
        if in_order_by[-1] and token in {",", *_ORDER_BY_TERMINATORS}:
            if prev_tokens[0] != "NULLS":
                yield prev_end, "FIRST" if prev_tokens[1] == "DESC" else "LAST"
            in_order_by[-1] = token == ","
        if token == "ORDER BY":
            in_order_by[-1] = True
        elif token == "(":
            in_order_by.append(False)
        elif token == ")" and len(in_order_by) > 1:
            in_order_by.pop()
        prev_tokens = (prev_tokens[1], token)
        prev_end = match.end()
