"""Input table builders for tests. All values, including the malformed strings, are synthetic."""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ladinglab.operators.cleaning import add_derived_columns
from ladinglab.schema import (
    DATE_COLUMNS,
    DUPLICATE_KEY,
    INPUT_SCHEMAS,
    LINE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}
ARROW_SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    for table, ddl in INPUT_SCHEMAS.items()
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def _coerce_value(value, dtype: pa.DataType):
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(dtype):
        return day(value) if pa.types.is_date(dtype) else parse_utc_timestamp(value)
    return value


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an input table from dicts. Missing columns are null; dates and times may be ISO strings."""
    schema, rows = ARROW_SCHEMAS[table], list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.table(
        [[_coerce_value(row.get(f.name), f.type) for row in rows] for f in schema],
        schema,
    )


def make_df(spark, table: str, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def facts(spark, rows):
    """Build a fact DataFrame with derived columns. `id` defaults to the 1-based row number."""
    rows_with_ids = ({"id": row_id, **row} for row_id, row in enumerate(rows, start=1))
    return add_derived_columns(make_df(spark, "shipment_facts", rows_with_ids))


def make_delivery_row(
    days_late: int | None, due_date: str = "2021-06-01", **columns
) -> dict:
    """Build a fact row delivered `days_late` days after `due_date`. None means undelivered."""
    delivered_date = (
        None if days_late is None else day(due_date) + datetime.timedelta(days_late)
    )
    return {
        "scheduled_delivery_date": due_date,
        "delivered_to_client_date": delivered_date,
        **columns,
    }


def write_tables(output_dir: Path, tables) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), output_dir / f"{table}.parquet")
    return str(output_dir)


def csv_line(row: dict, quote_all: bool = False) -> str:
    """Serialize a raw row as a CSV record."""

    def format_field(value) -> str:
        if value is None:
            return ""
        text = str(value)
        needs_quotes = quote_all or not text or any(char in text for char in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(row.get(name)) for name in LINE_COLUMNS)


_TEXTS = (
    None,
    "",
    "  ",
    "a",
    " a",
    "A",
    "b\t",
    "é",
    "\U0001f600",
    "\uff5e",
    'x,"y"\r\nz',
    "\\",
)
_NAMES = (
    None,
    "",
    " ",
    "île d'ORVANE s.a.",
    "4U",
    " acme ",
    "ACME",
    "acme\xa0co",
    "\tacme",
    "-",
)
_DATE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\t",
        "2021-06-02",
        "2021-6-3",
        "6/4/21",
        "06/01/2021",
        " 2-jUN-21\n",
    ),
    *(
        "1/1/70",
        "31-Dec-69",
        "2021-02-30",
        "31/12/2022",
        "0000-01-01",
        "1/2/0021",
        "tbc",
    ),
)
_NUMBER_TEXTS = (
    *(
        None,
        "",
        "  ",
        "\t",
        "10",
        "10.0",
        " 10 ",
        "0",
        "-1",
        "+5",
        "1.5",
        ".5",
        "12.",
        "12\n",
    ),
    *(
        "1,000",
        "1.2E+3",
        "1e-7",
        "1.2.3",
        ".",
        "0.00005",
        "１２",
        "99999999999",
        "9" * 15,
    ),
)
_AMOUNT_VALUES = (
    None,
    0,
    -5,
    "0.0001",
    1,
    "1.005",
    "1.01",
    "2.665",
    "2.675",
    8,
    800,
    1000,
    25000,
)
_VENDORS = (
    None,
    "",
    "-",
    "Acme",
    "Acme.",
    "Acne",
    "Acnes",
    "Ácme",
    "Amce",
    "B",
    "C",
    "Zenith",
)
_REPLIES = (
    *(None, "", " ;; ", "select 1;;", "```sql```"),
    *("```sql\nSELECT 1\n```", "```SQL\nSELECT 1\n```"),
    *(
        "\xa0SELECT created_at FROM t ",
        "SELECT 1; DROP TABLE t",
        "SELECT 1; ;",
        "selection",
    ),
    *(
        "SELECT * INTO u FROM t",
        "SELECT /* x */ 1",
        "Try:\n```sql\r\nSELECT 1\r\n```\r\nOK",
    ),
)


def _make_raw_row(choice) -> dict:
    return (
        {"id": choice([None, *range(1, 150)])}
        | {name: choice(_TEXTS) for name in TEXT_COLUMNS}
        | {name: choice(_NAMES) for name in ("country", "vendor")}
        | {name: choice(_DATE_TEXTS) for name in DATE_COLUMNS}
        | {name: choice(_NUMBER_TEXTS) for name in NUMERIC_COLUMNS}
    )


def _make_raw_rows(choice, count: int) -> list[dict]:
    """Generate raw rows where a third share a hot key and a third are near or exact duplicates."""
    rows = [_make_raw_row(choice) for _ in range(count // 3)]
    duplicates = [
        choice(rows) | dict([choice(list(_make_raw_row(choice).items()))]) for _ in rows
    ]
    hot_key_rows = [
        _make_raw_row(choice) | dict.fromkeys(DUPLICATE_KEY) | {"id": choice([None, 3])}
        for _ in rows
    ]
    return [
        row
        for group in zip(duplicates, hot_key_rows, rows, strict=True)
        for row in group
    ] + rows[:5]


def _make_fact_row(choice, row_id: int) -> dict:
    order_date = day(
        choice(["2019-12-31", "2021-01-01", "2021-02-28", "2022-02-01", "2024-12-01"])
    )
    return (
        {"id": row_id, "unit_of_measure_per_pack": choice([None, 30])}
        | {name: choice(_AMOUNT_VALUES) for name in NUMERIC_COLUMNS[1:]}
        | {
            name: choice(
                [
                    None,
                    *(
                        order_date + datetime.timedelta(n)
                        for n in (-9, 0, 30, 31, 40, 212)
                    ),
                ]
            )
            for name in DATE_COLUMNS
        }
        | {
            "po_sent_to_vendor_date": choice(
                [None, order_date, order_date, order_date]
            ),
            "country": choice([None, "", "Hot", "Hot", "Île", "Zed"]),
            "shipment_mode": choice([None, "", "Air", "air", "Ocean"]),
            "vendor": choice([*_VENDORS, *["Hot"] * 6]),
            "product_group": choice([None, "", "Test"]),
            "item_description": choice([None, "", "x" * 3000]),
            "po_so_number": choice(
                [None, "", "PO-hot", f"PO-{row_id // 2}", f"PO-{row_id}"]
            ),
            "asn_dn_number": choice([None, None, f"DN-{row_id // 3}", f"DN-{row_id}"]),
        }
    )


def _make_csv_records(choice) -> list[dict]:
    lines = [
        csv_line(row, quote_all=choice([False, True]))
        for row in _make_raw_rows(choice, 90)
    ]
    empty_fields = "," * 32
    lines += ["", empty_fields, empty_fields + ",", empty_fields + "\n"]
    lines += [
        '"' + empty_fields,
        '1,a"b' + empty_fields[1:],
        '1,"a"b' + empty_fields[1:],
    ]
    lines += [
        id_field + empty_fields
        for id_field in ("id", '""', " +7 ", '" 7"', "\t7", "7.0", str(2**63), " ")
    ]
    records = [(f"file{n % 2}.csv", 2 + n // 2, line) for n, line in enumerate(lines)]
    records += [
        (f"file{n}.csv", 1, line)
        for n, line in enumerate(["\ufeffID", "1" + empty_fields, '"'])
    ]
    columns = ("file_name", "record_no", "record_text")
    return [dict(zip(columns, record), record_id=n) for n, record in enumerate(records)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small input tables with nulls, blanks, ties, duplicates, hot keys and malformed values."""
    choice = random.Random(seed).choice
    timestamps = [
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-01-05 23:30",
        "2025-01-06",
        "2025-07-02",
    ]
    line_ids = [None, *range(1, 320, 3), *[7] * 50]
    revisions = [
        _make_raw_row(choice)
        | {"id": choice(line_ids), "revision_id": n}
        | {"exported_at": choice(timestamps), "received_at": choice(timestamps)}
        for n in range(120)
    ]
    deliveries = [
        {"delivery_id": n, "id": choice(line_ids)}
        | {
            "delivered_to_client_date": choice(
                [None, "2021-01-31", "2024-12-31", "2025-02-01"]
            )
        }
        | {"recorded_at": choice(timestamps), "received_at": choice(timestamps)}
        for n in range(300)
    ]
    return {
        "csv_records": _make_csv_records(choice),
        "raw_shipments": _make_raw_rows(choice, 300),
        "shipment_facts": [
            _make_fact_row(choice, row_id) for row_id in range(300, 0, -1)
        ],
        "shipment_revisions": revisions + revisions[:9],
        "delivery_records": deliveries + deliveries[:20],
        "assistant_log": [
            {
                "query_id": n,
                "asked_at": choice(timestamps),
                "question": "?",
                "sql_text": choice(_REPLIES),
            }
            for n in range(80)
        ],
    }
