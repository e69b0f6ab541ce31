"""Tests for CSV file loading and record parsing. Malformed records are synthetic."""

import random
import re

import pytest

from ladinglab.errors import DataQualityError
from ladinglab.functions.csv_grammar import is_loadable
from ladinglab.operators.csv_records import parse_valid_records, rejected_records
from ladinglab.plans import tables
from ladinglab.plans.loading import load_exports, load_raw
from ladinglab.schema import LINE_COLUMNS
from ladinglab.sources.exports import (
    with_file_metadata,
    fingerprint,
    records_from_lines,
)
from ladinglab.sources.scratch import materialize
from ladinglab.sources.tables import scan_table
from tests.builders import csv_line, make_df
from tests.compare import assert_same_rows, collect_rows

EMPTY_FIELDS = "," * 32
RECORD_PATTERN = re.compile(
    r"""(?:( *[+-]?\d+ *)|"( *[+-]?\d+ *)")?(?:,(?:"(?:[^"]|"")*+"|[^",\r\n]*)){32}(?=\r?\n|\Z)""",
    re.ASCII,
)
LINE_PATTERN = re.compile(r"[^\n]*?(?=\r?\n|\Z)")


def parse_records_sequentially(content: str) -> list[tuple]:
    """Parse a file sequentially into reference `(start_line, line_count, text, is_valid)` tuples."""
    records = []
    offset = len(content.partition("\n")[0]) + 1
    line_no = 2
    while offset < len(content):
        match = RECORD_PATTERN.match(content, offset)
        is_valid = bool(match) and -(2**63) <= int(match[1] or match[2] or 0) < 2**63
        text = (match if is_valid else LINE_PATTERN.match(content, offset))[0]
        records.append((line_no, text.count("\n") + 1, text, is_valid))
        line_no += text.count("\n") + 1
        offset += len(text) + 1 + content.startswith("\r", offset + len(text))
    return records


def generate_random_rows(count: int) -> list[dict]:
    rng = random.Random(count)

    def generate_value():
        text = "".join(rng.choices('ab ,,"""\n\r\\\t#\0\ufeffé', k=rng.randrange(6)))
        return rng.choice([None, "plain", text])

    return [
        {"id": n} | {name: generate_value() for name in LINE_COLUMNS[1:]}
        for n in range(count)
    ]


def make_csv_records_df(spark, texts):
    rows = (
        {"record_id": n, "file_name": "a.csv", "record_no": n, "record_text": text}
        for n, text in enumerate(["any header", *texts], start=1)
    )
    return make_df(spark, "csv_records", rows)


def test_rows_round_trip_through_csv_records(spark):
    rows = generate_random_rows(1500) + [
        {"id": -(2**63), "item_description": 'a"' * 200_000},
        {},
    ]
    texts = [csv_line(row, quote_all=n % 3 == 0) for n, row in enumerate(rows)]
    parsed_df = parse_valid_records(make_csv_records_df(spark, texts)).select(
        *LINE_COLUMNS
    )
    assert_same_rows(parsed_df, make_df(spark, "raw_shipments", rows))


def test_malformed_records_report_first_rejection_reason(spark):
    expected_rejects = {
        '1,"cut off': ("bad_quoting", None),
        '1,a"b' + EMPTY_FIELDS[1:]: ("bad_quoting", None),
        "1" + EMPTY_FIELDS + "\n": ("bad_quoting", None),
        "": ("field_count", 1),
        'x,"a,b"': ("field_count", 2),
        "1," + EMPTY_FIELDS: ("field_count", 34),
        "id" + EMPTY_FIELDS: ("bad_id", 33),
        '""' + EMPTY_FIELDS: ("bad_id", 33),
        str(2**63) + EMPTY_FIELDS: ("bad_id", 33),
    }
    records_df = make_csv_records_df(spark, [*expected_rejects, " +7 " + EMPTY_FIELDS])
    assert (
        dict(
            collect_rows(
                rejected_records(records_df), "record_text", "(reason, field_count)"
            )
        )
        == expected_rejects
    )
    assert collect_rows(parse_valid_records(records_df), "id") == [(7,)]


def load_records_by_file(
    spark, export_dir, contents: dict[str, str], split_bytes: int
) -> dict:
    """Write and reload files, returning `(start_line, line_count, text, is_valid)` tuples by file."""
    for file_name, content in contents.items():
        (export_dir / file_name).write_bytes(content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    lines_df = materialize(
        with_file_metadata(session.read.text(str(export_dir), lineSep="\n"))
    )
    session.conf.unset("spark.sql.files.maxPartitionBytes")

    file_name = "url_decode(substring_index(file_name, '/', -1))"
    columns = (
        file_name,
        "record_no",
        "line_count",
        "record_text",
        is_loadable("record_text"),
    )
    rows = sorted(
        collect_rows(records_from_lines(lines_df).filter("record_no > 1"), *columns)
    )
    return {
        file_name: [row[1:] for row in rows if row[0] == file_name]
        for file_name in contents
    }


def test_malformed_lines_do_not_consume_or_create_records(spark, tmp_path):
    record_2, record_3 = (
        csv_line({"id": n, "item_description": "a\nb"}) for n in (2, 3)
    )
    plain_record = "4" + EMPTY_FIELDS
    nested_record = csv_line({"id": 5, "item_description": f"a\n99{EMPTY_FIELDS}\nb"})
    contents = {
        "cut off.csv": "\n".join(
            ["header", '1,"cut off', record_2, record_3, plain_record]
        ),
        "stray.csv": "\r\n".join(
            ['\ufeff"header', '1,5" pipe' + EMPTY_FIELDS[1:], record_2, ""]
        ),
        "nested.csv": "\n".join(["header", nested_record, "", plain_record + "\r"]),
        "empty.csv": "",
    }
    assert load_records_by_file(spark, tmp_path, contents, 2**20) == {
        "cut off.csv": [
            (2, 1, '1,"cut off', False),
            (3, 2, record_2, True),
            (5, 2, record_3, True),
            (7, 1, plain_record, True),
        ],
        "stray.csv": [
            (2, 1, '1,5" pipe' + EMPTY_FIELDS[1:], False),
            (3, 2, record_2, True),
        ],
        "nested.csv": [
            (2, 3, nested_record, True),
            (5, 1, "", False),
            (6, 1, plain_record + "\r", False),
        ],
        "empty.csv": [],
    }


@pytest.mark.parametrize("split_bytes", [331, 2500, 2**20])
def test_record_parsing_is_independent_of_file_splits(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    ambiguous_quote_line = "7" + "," * 16 + '"' + "," * 16
    fragments = [
        *map(csv_line, generate_random_rows(4)),
        *[ambiguous_quote_line] * 5,
        csv_line({"id": 2, "brand": '""\n' * 150}),
        csv_line({"id": 3, "vendor": "a\nb", "brand": "c\n\nd"}),
        csv_line({"id": 2**63, "brand": "a\nb"}),
        *(
            "",
            '1,"cut off',
            'x"' + EMPTY_FIELDS[1:],
            "1" + EMPTY_FIELDS,
            '"a",b',
            "too,short",
        ),
    ]
    contents = {
        f"{n}.csv": bom
        + line_sep.join(["header", *rng.choices(fragments, k=30)])
        + trailing_sep
        for n, (bom, line_sep, trailing_sep) in enumerate(
            [
                ("", "\n", "\n"),
                ("\ufeff", "\r\n", "\r"),
                ("\ufeff", "\r\n", "\r\n"),
                ("", "\n", ""),
            ]
        )
    }
    expected = {
        name: parse_records_sequentially(content) for name, content in contents.items()
    }
    assert load_records_by_file(spark, tmp_path, contents, split_bytes) == expected


def test_loading_from_files_matches_parsing_sample_records(
    spark, medium_dir, tmp_path, warehouse
):
    records_df = scan_table(spark, medium_dir, "csv_records")
    (export_dir := tmp_path / "exports").mkdir()
    for name, _, text in sorted(
        collect_rows(records_df, "file_name", "record_no", "record_text")
    ):
        with open(export_dir / name.replace("/", "-"), "ab") as export_file:
            export_file.write(text.encode() + b"\n")
    result = load_exports(str(export_dir), warehouse)
    assert_same_rows(
        result.raw.select(*LINE_COLUMNS),
        parse_valid_records(records_df).select(*LINE_COLUMNS),
    )
    rejected_lines_df = rejected_records(records_df).selectExpr(
        r"explode(split(record_text, '\r?\n'))"
    )
    assert sorted(collect_rows(result.rejects, "record_text")) == sorted(
        collect_rows(rejected_lines_df)
    )


def test_strict_load_validates_each_record_once(spark, warehouse, written_plans):
    load_raw(
        materialize(make_csv_records_df(spark, ["1" + EMPTY_FIELDS])),
        warehouse,
        strict=True,
    )
    assert sum("RLIKE" in plan for plan in written_plans) == 1


def test_load_overwrites_previous_load(spark, warehouse):
    load_raw(make_csv_records_df(spark, ["1" + EMPTY_FIELDS, "broken"]), warehouse)
    result = load_raw(make_csv_records_df(spark, ["2" + EMPTY_FIELDS] * 2), warehouse)
    assert result.row_count == 2
    assert collect_rows(warehouse.read(tables.RAW), "id") == [(2,), (2,)]
    assert warehouse.read(tables.CSV_REJECTS).isEmpty()


def test_strict_load_writes_no_tables_if_any_record_is_malformed(spark, warehouse):
    with pytest.raises(DataQualityError, match="Record 3 of a.csv .* field_count"):
        load_raw(
            make_csv_records_df(spark, ["1" + EMPTY_FIELDS, "broken"]),
            warehouse,
            strict=True,
        )
    assert not warehouse.exists(tables.RAW) and not warehouse.exists(tables.CSV_REJECTS)
    assert (
        load_raw(
            make_csv_records_df(spark, ["1" + EMPTY_FIELDS]), warehouse, strict=True
        ).row_count
        == 1
    )


def test_fingerprint_is_stable_until_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\n")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "b.csv").write_text("header\n")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint
