"""Bringing stored tables up to date from the feeds, without a rebuild.

A merge looks its ids up in a few narrow columns of the fact table, and then reads and writes only
the order months that lines leave or enter. A stopped job leaves the earlier table readable and can
simply be run again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.dates import year_and_month
from ladinglab.operators import kpis, updates
from ladinglab.operators.reshaping import union_all
from ladinglab.plans import fact_table, tables
from ladinglab.sources.scratch import materialize, releasing_steps
from ladinglab.sources.warehouse import PARTITION_COLUMN, Warehouse, get_partition_ids

DELIVERY_REJECTS = "delivery_rejects"
PENDING_DELIVERIES = "pending_deliveries"
MONTHLY_TREND = "monthly_trend"


def _union_with_existing(
    warehouse: Warehouse, table: str, rows: DataFrame
) -> DataFrame:
    return union_all([rows, warehouse.read(table)]) if warehouse.exists(table) else rows


@releasing_steps()
def upsert_revisions(revisions: DataFrame, warehouse: Warehouse) -> None:
    """Merge re-exported and new lines into the stored fact table.

    Revisions without an id are added to a quarantine table. The rewritten months are published
    only if their ids are unique; a changed id is left in no other month.
    """
    rejects = _union_with_existing(
        warehouse, tables.REVISION_REJECTS, revisions.filter("id IS NULL")
    )
    warehouse.replace(tables.REVISION_REJECTS, rejects.distinct())

    stamps = warehouse.read(tables.FACTS).select(
        "id", PARTITION_COLUMN, *updates.REVISION_STAMP
    )
    # With their size known, few changes are broadcast and the wide fact rows are not shuffled.
    revised = materialize(updates.revised_lines(revisions))
    held = materialize(stamps.join(revised, "id", "left_semi"))
    changes = updates.effective_revisions(held, revised)
    left = held.join(changes, "id", "left_semi").select(PARTITION_COLUMN)
    months = get_partition_ids(left.union(changes.selectExpr(fact_table.ORDER_PART)))

    merged = updates.replace_lines(warehouse.read(tables.FACTS, months), changes)
    fact_table.patch(merged, months, warehouse, fact_table.require_key)


@releasing_steps()
def merge_delivery_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Enter delivery records into the stored fact table.

    Records without an id or date are added to a quarantine table. Records of lines that the table
    does not have yet wait in `pending_deliveries` and are tried again by every later run.
    """
    usable = _union_with_existing(
        warehouse, PENDING_DELIVERIES, records.filter(updates.IS_USABLE_DELIVERY)
    )
    unusable = records.filter(f"NOT ({updates.IS_USABLE_DELIVERY})")
    latest = materialize(updates.latest_deliveries(usable))
    stamps = warehouse.read(tables.FACTS).select(
        "id", PARTITION_COLUMN, *updates.DELIVERY_STAMP
    )
    held = materialize(stamps.join(latest, "id", "left_semi"))
    months = get_partition_ids(updates.outdated_lines(held, latest))

    # The facts go first: no record leaves the waiting list before it is safely entered.
    merged = updates.apply_deliveries(warehouse.read(tables.FACTS, months), latest)
    fact_table.patch(merged, months, warehouse)
    warehouse.replace_all(
        {
            PENDING_DELIVERIES: usable.distinct().join(held, "id", "left_anti"),
            DELIVERY_REJECTS: _union_with_existing(
                warehouse, DELIVERY_REJECTS, unusable
            ).distinct(),
        }
    )


def refresh_monthly_trend(warehouse: Warehouse) -> DataFrame:
    """Bring the stored monthly trend up to the stored fact table, and return it.

    The trend is written under the number of the fact table's last write, so the next refresh knows
    which months were written since. Those are recomputed, not adjusted, and so cannot count
    anything twice. `refreshed` marks the months that merges have touched since the last rebuild.
    """
    earlier = warehouse.last_write(MONTHLY_TREND)
    seen = int(earlier.run_id or 0) if earlier else 0
    parts = warehouse.parts(tables.FACTS)
    month = F.expr(year_and_month("order_month"))

    stale = [part for part, write in parts if write.number > seen]
    trend = kpis.monthly_trend(warehouse.read(tables.FACTS, stale), ordered=False)
    if current := [part for part, write in parts if write.number <= seen]:
        trend = trend.unionByName(
            warehouse.read(MONTHLY_TREND).filter(month.isin(current))
        )
    run = warehouse.for_run(str(warehouse.last_write(tables.FACTS).number))
    merged = month.isin([part for part, write in parts if write.kind == "patch"])
    return (
        run.replace(MONTHLY_TREND, trend)
        .withColumn("refreshed", merged)
        .orderBy("order_month")
    )
