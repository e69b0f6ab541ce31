"""Vendor segmentation by price and reliability using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns
from ladinglab.functions.measures import has_multiple_values
from ladinglab.sources.scratch import materialize

SEGMENTS = 4
MIN_LINES = 10

_RATE = "on_time_delivery_rate_pct"
_FEATURES = ("ln(avg_unit_price)", _RATE)
_SEEDS = range(20)


def vendor_segments(
    vendor_scorecard: DataFrame,
    num_segments: int = SEGMENTS,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Assign a `segment` to each vendor with at least `min_lines` lines.

    Segments are numbered by ascending on-time rate. Log price and on-time rate are standardized
    first so that both features have equal weight.
    """
    vendors = materialize(
        vendor_scorecard.filter(f"vendor != '' AND total_orders >= {min_lines}")
        .filter(f"avg_unit_price > 0 AND {_RATE} IS NOT NULL")
        .select("vendor", "avg_unit_price", _RATE)
    )
    num_distinct_points, *feature_stats = vendors.selectExpr(
        f"count(DISTINCT avg_unit_price, {_RATE})",
        *(
            f"(avg({feature}), if({has_multiple_values(feature)}, stddev_samp({feature}), 1))"
            for feature in _FEATURES
        ),
    ).first()
    num_segments = min(num_segments, num_distinct_points)
    if num_segments < 2:
        return vendors.withColumn("segment", F.lit(1))

    scaled_features = ", ".join(
        f"({feature} - {mean!r}D) / {stddev!r}D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    )
    features = vendors.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_features})"))
    )
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in _SEEDS:
        clustered = (
            KMeans(k=num_segments, seed=seed, maxIter=300)
            .fit(features)
            .transform(features)
        )
        clusters = (
            clustered.groupBy("prediction")
            .agg(*named_columns(rate=f"avg({_RATE})"))
            .collect()
        )
        if len(clusters) == num_segments:
            ids_by_rate = [
                cluster.prediction for cluster in sorted(clusters, key=lambda c: c.rate)
            ]
            segment = F.array_position(F.lit(ids_by_rate), F.col("prediction")).cast(
                "int"
            )
            return clustered.select(*vendors.columns, segment.alias("segment"))
    raise RuntimeError(f"k-means found no {num_segments} non-empty segments.")
