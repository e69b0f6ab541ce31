"""Register the fact table and the nine KPI views in a session or the catalog."""

import logging
import re
import zlib

from pyspark.sql import DataFrame, SparkSession

from ladinglab.functions.expressions import literal
from ladinglab.operators import kpis
from ladinglab.operators.reshaping import union_all
from ladinglab.plans.tables import FACTS
from ladinglab.schema import FACT_COLUMNS
from ladinglab.sources import files
from ladinglab.sources.warehouse import PARTITION_COLUMN, Warehouse

log = logging.getLogger(__name__)

VIEWS = {
    "vw_otd_by_country": kpis.otd_by_country,
    "vw_otd_by_shipment_mode": kpis.otd_by_shipment_mode,
    "vw_lead_time_summary": kpis.lead_time_summary,
    "vw_freight_efficiency_by_mode": kpis.freight_efficiency_by_mode,
    "vw_vendor_scorecard": kpis.vendor_scorecard,
    "vw_spend_by_product_country": kpis.spend_by_product_country,
    "vw_monthly_trend": kpis.monthly_trend,
    "vw_late_shipment_drivers": kpis.late_shipment_drivers,
    "vw_quantity_vs_price": kpis.quantity_vs_price,
}

# Alias of the fact table, for compatibility with existing SQL scripts.
FACTS_ALIAS = "clean_shipment_pricing"

_KEY_COLUMNS = ("key1", "key2", "key3")


def register_views(facts: DataFrame) -> None:
    """Register `facts` as the `shipment_facts` temp view and create the KPI temp views over it."""
    facts.select(*FACT_COLUMNS).createOrReplaceTempView(FACTS)
    _create_views(facts.sparkSession, "TEMPORARY VIEW", prefix="")


def get_database_name(warehouse: Warehouse) -> str:
    """Derive the database name from the warehouse's directory name and a checksum of its URI."""
    location = files.to_uri(warehouse.spark, warehouse.root)
    dir_name = re.sub(r"[^a-z\d]", "_", location.rpartition("/")[2].lower())
    return f"{dir_name}_db{zlib.crc32(location.encode()):08x}"


def publish_catalog(warehouse: Warehouse) -> str:
    """Register the fact table and KPI views in the catalog and return the database name.

    The views persist for the lifetime of the catalog. All sessions sharing it see subsequent
    rebuilds and merges without republishing or refreshing.
    """
    spark = warehouse.spark
    database = get_database_name(warehouse)
    location = literal(files.qualify_path(spark, f"{warehouse.root}/catalog"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    update_catalog(warehouse)
    _create_views(spark, "VIEW", prefix=f"{database}.")
    log.info("Published %s and its views in the database %s.", FACTS, database)
    return database


def update_catalog(warehouse: Warehouse) -> None:
    """Point the fact table view at the latest snapshot, if the warehouse is published.

    Sessions cache table file listings but not view definitions. Each write is therefore registered
    as a separate external table, behind a stable view that switches to it atomically.
    """
    spark = warehouse.spark
    database = get_database_name(warehouse)
    if not spark.catalog.databaseExists(database):
        return

    def build_location_clause(path: str) -> str:
        return f"LOCATION {literal(files.qualify_path(spark, path))}"

    last_write = warehouse.last_write(FACTS)
    snapshot = f"{database}.{FACTS}_{last_write.number:06}"
    schema_ddl = ", ".join(map(" ".join, warehouse.read(FACTS, parts=()).dtypes))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {snapshot} ({schema_ddl}) USING parquet"
        f" PARTITIONED BY ({PARTITION_COLUMN}) {build_location_clause(last_write.path)}"
    )
    if partition_specs := " ".join(
        f"PARTITION ({PARTITION_COLUMN} = {partition}) {build_location_clause(write.folder(partition))}"
        for partition, write in warehouse.parts(FACTS)
    ):
        spark.sql(f"ALTER TABLE {snapshot} ADD IF NOT EXISTS {partition_specs}")
    view_query = f"SELECT {', '.join(FACT_COLUMNS)} FROM {snapshot}"
    ddl_command = (
        "ALTER" if spark.catalog.tableExists(f"{database}.{FACTS}") else "CREATE"
    )
    spark.sql(f"{ddl_command} VIEW {database}.{FACTS} AS {view_query}")


def report_headline_kpis(spark: SparkSession, database: str) -> dict[str, float | None]:
    """Log and return the two KPIs that have no view."""
    metrics = spark.sql(kpis.headline.sql(f"{database}.{FACTS}")).first().asDict()
    log.info("Headline figures of %s: %s", database, metrics)
    return metrics


def read_views(spark: SparkSession, database: str) -> DataFrame:
    """Return the metrics of all published views in long format, for exports and comparisons."""
    # The rows are already unique; distinct() lets the optimizer eliminate the view's sort.
    return union_all(
        _unpivot_metrics(
            spark.table(f"{database}.{name}").distinct(), name, list(kpi.keys)
        )
        for name, kpi in VIEWS.items()
    )


def read_shape(spark: SparkSession, database: str) -> DataFrame:
    """Return the published fact table's row and column counts in the `read_views` schema."""
    facts = spark.table(f"{database}.{FACTS}")
    shape = facts.selectExpr(
        "count(*) AS row_count", f"{len(facts.columns)} AS column_count"
    )
    return _unpivot_metrics(shape, FACTS, [])


def _create_views(spark: SparkSession, view_type: str, prefix: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE {view_type} {prefix}{FACTS_ALIAS} AS TABLE {prefix}{FACTS}"
    )
    for name, kpi in VIEWS.items():
        definition = f"COMMENT {literal(kpi.purpose)} AS {kpi.sql(prefix + FACTS)}"
        spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} {definition}")


def _unpivot_metrics(df: DataFrame, view_name: str, keys: list[str]) -> DataFrame:
    padded_keys = [*keys, *["NULL"] * len(_KEY_COLUMNS)]
    return df.selectExpr(
        f"{literal(view_name)} AS view_name",
        *(
            f"string({key}) AS {column}"
            for column, key in zip(_KEY_COLUMNS, padded_keys)
        ),
        *(
            f"double({measure}) AS {measure}"
            for measure in df.columns
            if measure not in keys
        ),
    ).unpivot(["view_name", *_KEY_COLUMNS], None, "measure", "value")
