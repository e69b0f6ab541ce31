"""Queries that load CSV exports or preview a table."""

from pyspark.sql import DataFrame, SparkSession

from ladinglab.operators import profiling
from ladinglab.operators.csv_records import rejected_records
from ladinglab.plans import refresh
from ladinglab.plans.loading import load_raw
from ladinglab.queries import duckdb_sql as duck
from ladinglab.queries.inputs import open_warehouse, read_raw
from ladinglab.queries.reports import summary_sql
from ladinglab.schema import LINE_COLUMNS
from ladinglab.sources.tables import scan_table, table_path

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

CLASSIFIED_RECORDS_SQL = rf"""
WITH split AS (
    SELECT *, if(regexp_full_match(record_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+'),
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), nullif(f, ''))
         FOR f IN regexp_extract_all(record_text || ',', '({_CSV_FIELD_PATTERN}),', 1)], NULL) AS fields
    FROM csv_records)
SELECT *,
    if(regexp_full_match(fields[1], ' *[+-]?\d+ *'), try_cast(fields[1] AS BIGINT), NULL) AS id,
    CASE WHEN record_no = 1 THEN 'header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN len(fields) != 33 THEN 'field_count'
         WHEN fields[1] IS NOT NULL AND id IS NULL THEN 'bad_id'
    END AS reason
FROM split"""


def load_raw_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the raw table with valid CSV records; quarantine the rest, or fail if `strict`."""
    records_df = scan_table(spark, data_dir, "csv_records")
    load_result = load_raw(records_df, open_warehouse(spark, output_dir), strict)
    return load_result.raw.drop("file_name", "record_no")


LOADED_ROWS_SQL = f"""
SELECT record_id, id,
    {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(LINE_COLUMNS[1:], start=2))}
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason IS NULL"""


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV records with their location and reason so they can be fixed upstream."""
    return rejected_records(scan_table(spark, data_dir, "csv_records")).drop(
        "record_text"
    )


CSV_REJECTS_SQL = f"""
SELECT record_id, file_name, record_no, reason, len(fields)::INT AS field_count
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason != 'header'"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table as a post-load sanity check."""
    return profiling.row_count(read_raw(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM raw_shipments"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fact rows with the lowest IDs, along with the total row count."""
    return profiling.preview(scan_table(spark, data_dir, "shipment_facts"))


PREVIEW_ROWS_SQL = (
    "SELECT *, count(*) OVER () AS row_count FROM shipment_facts ORDER BY id LIMIT 5"
)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a resumable full refresh of tables, checks, views and the summary from CSV records."""
    source_path = table_path(data_dir, "csv_records")
    return refresh.full_refresh(source_path, open_warehouse(spark, output_dir))


REFRESH_SUMMARY_SQL = f"""
WITH loaded AS MATERIALIZED ({LOADED_ROWS_SQL}),
     clean AS MATERIALIZED {duck.clean_rows(duck.deduplicate("loaded"))}
SELECT (SELECT count(*) FROM loaded) AS loaded_rows,
    (SELECT count(*) FROM ({CSV_REJECTS_SQL})) AS rejected_records,
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(*) FROM clean a WHERE (SELECT count(*) FROM clean b WHERE a.id = b.id) != 1)
        AS bad_key_rows,
    *
FROM ({summary_sql("clean")})"""
