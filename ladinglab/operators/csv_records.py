"""Classify CSV export records as headers, valid rows or rejects.

`records` has one row per CSV record: `record_text`, its position (`file_name` and `record_no`), and
any additional non-null columns, which are passed through. Spark's CSV reader tolerates malformed
quoting, so records are validated with a regex and only well-formed ones are parsed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions import csv_grammar as grammar
from ladinglab.schema import LINE_COLUMNS, RAW_SCHEMA

IS_HEADER = "(record_no = 1)"

_IS_LOADABLE = grammar.is_loadable("record_text")
_READER_OPTIONS = {
    "escape": '"',
    # Without this option, the reader treats NUL characters in quoted fields as escapes.
    "charToEscapeQuoteEscaping": '"',
    # Sentinel that no export contains. By default, `""` would be null like an unquoted empty field.
    "nullValue": "\ufdd0no value\ufdd1",
}


def _position_columns(records: DataFrame) -> list[str]:
    return [name for name in records.columns if name != "record_text"]


def parse_valid_records(
    records: DataFrame, rejects: DataFrame | None = None
) -> DataFrame:
    """Parse well-formed records into the 33 raw columns, by position and without trimming.

    Pass the persisted output of `rejected_records` as `rejects` to avoid validating twice.
    """
    if rejects is None:
        valid_records = records.filter(_IS_LOADABLE)
    else:
        valid_records = records.join(rejects, _position_columns(records), "left_anti")
    # Parse the id separately because the reader does not accept padding around numbers.
    string_schema = RAW_SCHEMA.replace("id bigint", "id string", 1)
    return (
        valid_records.filter(f"NOT {IS_HEADER}")
        .withColumn("fields", F.from_csv("record_text", string_schema, _READER_OPTIONS))
        .selectExpr(
            *_position_columns(records),
            f"{grammar.line_id('record_text')} AS id",
            *(f"fields.{name}" for name in LINE_COLUMNS[1:]),
        )
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return invalid records with their rejection `reason` and `field_count` (null for bad quoting)."""
    reason = f"""CASE
        WHEN field_count IS NULL THEN 'bad_quoting'
        WHEN field_count != {len(LINE_COLUMNS)} THEN 'field_count'
        ELSE 'bad_id'
    END"""
    return (
        records.filter(f"NOT {IS_HEADER} AND NOT {_IS_LOADABLE}")
        .selectExpr("*", f"{grammar.field_count('record_text')} AS field_count")
        .selectExpr(
            *_position_columns(records),
            f"{reason} AS reason",
            "field_count",
            "record_text",
        )
    )
