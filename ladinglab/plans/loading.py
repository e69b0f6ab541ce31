"""Load CSV exports into the raw table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ladinglab.errors import DataQualityError
from ladinglab.operators.csv_records import parse_valid_records, rejected_records
from ladinglab.plans import tables
from ladinglab.sources.exports import read_exports
from ladinglab.sources.scratch import materialize, releasing_steps
from ladinglab.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


class LoadResult(NamedTuple):
    """The tables written by a load, with the raw table's row count and a preview."""

    raw: DataFrame
    rejects: DataFrame
    row_count: int
    preview: list[Row]


@releasing_steps()
def load_exports(path: str, warehouse: Warehouse, strict: bool = False) -> LoadResult:
    """Run `load_raw` on the CSV files or records table at `path`."""
    return load_raw(read_exports(warehouse.spark, path), warehouse, strict)


@releasing_steps()
def load_raw(
    records: DataFrame, warehouse: Warehouse, strict: bool = False
) -> LoadResult:
    """Overwrite the raw table with the valid `records` and quarantine malformed ones.

    With `strict`, any malformed record fails the load and nothing is written.
    """
    rejects = materialize(rejected_records(records))
    if strict and (first_reject := rejects.orderBy("file_name", "record_no").first()):
        raise DataQualityError(
            f"Record {first_reject.record_no} of {first_reject.file_name} cannot be loaded: {first_reject.reason}."
        )
    raw, quarantined = warehouse.replace_all(
        {tables.RAW: parse_valid_records(records, rejects), tables.CSV_REJECTS: rejects}
    ).values()
    result = LoadResult(raw, quarantined, raw.count(), raw.take(PREVIEW_ROWS))
    log.info(
        "Stored %d raw rows, such as:\n%s",
        result.row_count,
        "\n".join(map(str, result.preview)),
    )
    return result
