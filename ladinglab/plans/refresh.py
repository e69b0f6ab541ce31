"""The end-to-end batch pipeline as one resumable job: load, clean, validate, publish, summarize."""

from pyspark.sql import DataFrame

from ladinglab.operators.reshaping import combine_single_rows
from ladinglab.plans import tables
from ladinglab.plans.loading import load_exports
from ladinglab.plans.rebuild import rebuild_facts
from ladinglab.plans.reporting import summarize_views
from ladinglab.plans.views import publish_catalog
from ladinglab.sources.exports import fingerprint
from ladinglab.sources.warehouse import Warehouse


def full_refresh(
    exports_path: str, warehouse: Warehouse, run_id: str | None = None
) -> DataFrame:
    """Rebuild everything from the CSV exports at `exports_path` and return a one-row summary.

    Rerunning with the same `run_id` skips tables that were already written. The default id is a
    fingerprint of the export files, so a restart resumes and changed exports start a new run.
    """
    spark = warehouse.spark
    run_warehouse = warehouse.for_run(run_id or fingerprint(spark, exports_path))
    if run_warehouse.has_written(tables.RAW) and run_warehouse.has_written(
        tables.CSV_REJECTS
    ):
        raw = run_warehouse.read(tables.RAW)
        rejects = run_warehouse.read(tables.CSV_REJECTS)
    else:
        raw, rejects, *_ = load_exports(exports_path, run_warehouse)
    rebuild_result = rebuild_facts(raw, run_warehouse)
    database = publish_catalog(run_warehouse)
    summary = combine_single_rows(
        raw.selectExpr("count(*) AS loaded_rows"),
        rejects.selectExpr("count(*) AS rejected_records"),
        rebuild_result.facts.selectExpr("count(*) AS clean_rows"),
        rebuild_result.key_violations.selectExpr(
            "coalesce(sum(row_count), 0) AS bad_key_rows"
        ),
        summarize_views(spark, database),
    )
    return run_warehouse.replace("refresh_summary", summary)
