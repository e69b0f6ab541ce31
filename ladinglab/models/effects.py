"""Delay effects in days by country, mode and vendor, each controlling for the other two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions import measures as m
from ladinglab.functions.expressions import named_columns
from ladinglab.models import linear
from ladinglab.operators.reshaping import union_all
from ladinglab.schema import LANE_COLUMNS
from ladinglab.sources.scratch import materialized

# Ridge penalty, equivalent to adding this many zero-effect pseudo-observations per level.
RIDGE = 10.0


@materialized
def delay_effects(facts: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """Return the line count, overall mean delay and additive effect for each factor and level.

    The effects are the exact solution of a ridge regression on the three factors.
    """
    delays = facts.filter(m.HAS_DELIVERY_DATES).selectExpr(
        *LANE_COLUMNS, f"{m.DELAY_DAYS} AS days"
    )
    base_days = delays.selectExpr("coalesce(avg(days), 0)").first()[0]
    design = linear.Design("vendor", ("country", "shipment_mode"), (), ridge)
    effects, _ = linear.fit(
        delays.withColumn("label", F.col("days") - base_days), design
    )
    unpivoted = delays.unpivot([], list(LANE_COLUMNS), "factor", "level")
    return (
        union_all([unpivoted, effects])
        .groupBy("factor", "level")
        .agg(
            *named_columns(lines="count_if(effect IS NULL)"),
            F.lit(base_days).alias("base_days"),
            *named_columns(effect_days="max(effect)"),
        )
    )
