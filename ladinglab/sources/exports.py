"""Read CSV exports as numbered records, the input to `operators.csv_records`.

A line starts a multiline record only if the combined lines form a loadable record. Otherwise it is
treated as a single-line record and parsing resumes at the next line. A malformed record therefore
never consumes an adjacent one, and quoted text in a valid record is never mistaken for a record.

Spark's `multiLine` option reads each file in one task; this reader keeps files splittable. A
multiline record can only run from one line with an odd number of quotes to the next such line, and
the span is accepted if its field counts add up to a complete record. Each line's field count
depends only on its own text, so only these counts are compared across splits.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladinglab.functions import csv_grammar as grammar
from ladinglab.functions.expressions import named_columns
from ladinglab.operators.ranking import with_adjacent_values, with_preceding_sums
from ladinglab.schema import INPUT_SCHEMAS, LINE_COLUMNS
from ladinglab.sources.scratch import materialize
from ladinglab.sources.tables import file_stream

_SPLIT_KEY = ["file_name", "split_start"]
_LINE_KEY = ["file_name", "line_no"]
_BYTE_ORDER_MARK_BYTES = 3

# Broadcast the offsets for up to this many splits (about 128 TB of input); otherwise shuffle join.
_MAX_BROADCAST_SPLITS = 1_000_000


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read records from `path`, either a `.parquet` table with one row per record or CSV files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(INPUT_SCHEMAS["csv_records"]).parquet(path)
    return records_from_lines(with_file_metadata(spark.read.text(path, lineSep="\n")))


def stream_exports(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream CSV lines with file metadata from `folder`. Each micro-batch contains whole files."""
    return with_file_metadata(
        file_stream(spark, batch_bytes).text(folder, lineSep="\n")
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at `path` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path, file size and split offset to each line of a text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble the lines from `with_file_metadata` into records.

    Each record spans `line_count` lines, starting at line `record_no`. Lines that look like
    complete records and are not part of a multiline record are not shuffled.
    """
    numbered_df = _with_line_numbers(materialize(_scan_lines(lines_df)))
    span_lines_df = materialize(_find_multiline_spans(numbered_df)).selectExpr(
        "file_name", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    complete_df = numbered_df.filter("looks_whole")
    partial_df = numbered_df.filter("NOT looks_whole")
    quoted_keys_df = materialize(
        complete_df.select(*_LINE_KEY).join(span_lines_df, _LINE_KEY, "left_semi")
    )
    single_line_df = complete_df.join(
        quoted_keys_df, _LINE_KEY, "left_anti"
    ).selectExpr(
        "file_name",
        "line_no AS record_no",
        "1 AS line_count",
        "line AS text",
        "has_line_feed",
    )
    assembled_df = (
        partial_df.unionByName(complete_df.join(quoted_keys_df, _LINE_KEY, "left_semi"))
        .join(span_lines_df, _LINE_KEY, "left")
        .groupBy("file_name", *named_columns(record_no="coalesce(first_line, line_no)"))
        .agg(
            *named_columns(
                line_count="int(count(*))",
                text=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')",
                has_line_feed="bool_and(has_line_feed)",
            )
        )
    )
    record_text = (
        f"if(has_line_feed, {_strip_carriage_return('text')}, text) AS record_text"
    )
    return single_line_df.union(assembled_df).selectExpr(
        "file_name", "record_no", "line_count", record_text
    )


def _strip_carriage_return(expr: str) -> str:
    return rf"if(endswith({expr}, '\r'), left({expr}, length({expr}) - 1), {expr})"


def _scan_lines(lines_df: DataFrame) -> DataFrame:
    """Compute each line's parsing metadata in the task that reads it."""

    def count_char(character: str) -> str:
        return f"(octet_length(line) - octet_length(replace(line, '{character}')))"

    has_odd_quotes = count_char('"') + " % 2 = 1"
    # An invalid continuation line gets a field count high enough to reject any span containing it.
    added_fields = f"coalesce({grammar.continuation_line_field_count('line')}, {len(LINE_COLUMNS)})"
    # Only position differences within a split are used, and those are stable across task retries.
    return lines_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS position",
        "octet_length(line) + 1 AS bytes",
        r"endswith(line, '\r') AS ends_in_return",
        f"NOT {has_odd_quotes} AND {count_char(',')} >= {len(LINE_COLUMNS) - 1} AS looks_whole",
        f"{has_odd_quotes} AS is_odd",
        f"if({has_odd_quotes}, 0, {added_fields}) AS added",
        f"if({has_odd_quotes}, {grammar.opening_line_field_count('line')}, NULL) AS begun",
        f"if({has_odd_quotes}, {grammar.closing_line_field_count(_strip_carriage_return('line'))}, NULL) AS ended",
    )


def _with_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Add `line_no` and `has_line_feed`. Only a file's last line can lack a line feed."""
    running_window = "OVER (PARTITION BY file_name ORDER BY split_start)"
    # Byte counts assume a line feed on every line and exclude the BOM, which the reader strips.
    excess_bytes = "sum(bytes) OVER (PARTITION BY file_name) - file_bytes"
    lacks_line_feed = f"{excess_bytes} IN (1, {1 - _BYTE_ORDER_MARK_BYTES})"
    splits_df = materialize(
        scanned_df.groupBy(*_SPLIT_KEY, "file_bytes")
        .agg(
            *named_columns(lines="count(*)", first="min(position)", bytes="sum(bytes)")
        )
        .selectExpr(
            *_SPLIT_KEY,
            f"sum(lines) {running_window} - lines + 1 - first AS shift",
            f"if({lacks_line_feed}, sum(lines) OVER (PARTITION BY file_name), 0) AS unended_line",
        )
    )
    if splits_df.count() <= _MAX_BROADCAST_SPLITS:
        splits_df = F.broadcast(splits_df)
    return scanned_df.join(splits_df, _SPLIT_KEY).selectExpr(
        "*", "position + shift AS line_no", "line_no != unended_line AS has_line_feed"
    )


def _find_multiline_spans(numbered_df: DataFrame) -> DataFrame:
    """Return the `first_line` and `last_line` of each multiline record."""
    closing_fields = "if(has_line_feed OR NOT ends_in_return, ended, NULL) AS ended"
    relevant_lines_df = numbered_df.filter("line_no > 1 AND (is_odd OR added > 0)")
    odd_quote_lines_df = materialize(
        with_preceding_sums(
            relevant_lines_df, "split_start", ["line_no"], ["file_name"], fields="added"
        )
        .filter("is_odd")
        .selectExpr(
            *_SPLIT_KEY,
            "line_no",
            f"struct(line_no, fields, begun, {closing_fields}) AS own",
        )
    )
    candidates_df = materialize(
        with_adjacent_values(
            odd_quote_lines_df,
            "split_start",
            "line_no",
            ["file_name"],
            "lead",
            next="own",
        )
        .filter(
            f"own.begun + next.fields - own.fields + next.ended - 1 = {len(LINE_COLUMNS)}"
        )
        .selectExpr(
            "file_name",
            "line_no AS first_line",
            "next.line_no AS last_line",
            "coalesce(own.ended, next.begun) IS NOT NULL AS may_touch",
        )
    )
    # In rare cases a line can both close one span and open the next. In a chain of such
    # overlapping spans, keep every other one, starting with the first.
    span_window = "OVER (PARTITION BY file_name ORDER BY first_line)"
    resolved_df = (
        candidates_df.filter("may_touch")
        .selectExpr(
            "*",
            f"row_number() {span_window} AS number",
            f"lag(last_line) {span_window} <=> first_line AS touches",
        )
        .selectExpr(
            "*", f"number - max(if(touches, NULL, number)) {span_window} AS place"
        )
        .filter("place % 2 = 0")
    )
    return candidates_df.filter("NOT may_touch").union(
        resolved_df.select(*candidates_df.columns)
    )
