"""Histograms and density curves for plotting.

Both operate on distinct values weighted by frequency, so expensive calculations run once per
distinct value rather than once per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns

BINS = 40
CURVE_POINTS = 200

# Densities below this threshold are reported as 0.
DENSITY_FLOOR = 1e-9

# Kernel cutoff in bandwidths. Weights beyond it are below 1e-31, too small to sum to DENSITY_FLOOR.
_KERNEL_RADIUS = 12

# In bin widths. Prevents rounding error in logarithms from moving an edge value into the lower bin.
_EDGE_TOLERANCE = 1e-11


def _select_values(df: DataFrame, column: str, log: bool) -> DataFrame:
    valid_rows = df.filter(f"`{column}` > 0" if log else f"`{column}` IS NOT NULL")
    return valid_rows.selectExpr(f"{'log10' if log else 'double'}(`{column}`) AS value")


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("value").agg(*named_columns(weight="count(*)"))


def _with_summary(
    value_counts: DataFrame, source: DataFrame, **statistics: str
) -> DataFrame:
    """Add the named aggregates of `source` to every row using a single scalar subquery."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    summary = source.selectExpr(f"struct({fields})").scalar()
    return value_counts.select("*", F.inline_outer(F.array(summary)))


def _to_original_scale(position: str, log: bool) -> str:
    return f"pow(10, {position})" if log else position


def histogram(
    df: DataFrame, column: str, bins: int = BINS, log: bool = False
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge, and a constant column is given a range of 1. With `log`,
    the bins have equal width on a log scale and only positive values are counted.
    """
    margin = "if(min(value) = max(value), 0.5D, 0)"
    low = f"min(value) - {margin}"
    high = f"max(value) + {margin}"
    bin_index = f"floor((value - low) * {bins} / (high - low) + {_EDGE_TOLERANCE}) + 1"
    value_counts = _count_values(_select_values(df, column, log))
    # Including sum(weight) lets the subquery reuse the shuffle, so the table is scanned only once.
    value_counts = _with_summary(
        value_counts, value_counts, low=low, high=high, n="sum(weight)"
    )

    def get_bin_edge(index: str) -> str:
        return _to_original_scale(
            f"(low * ({bins} - ({index})) + high * ({index})) / {bins}", log
        )

    return (
        value_counts.groupBy(
            "low", "high", *named_columns(bin=f"int(least({bin_index}, {bins}))")
        )
        .agg(*named_columns(shipments="sum(weight)"))
        .groupBy("low", "high")
        .agg(*named_columns(counts="map_from_entries(collect_list((bin, shipments)))"))
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .selectExpr(
            "bin",
            f"{get_bin_edge('bin - 1')} AS lower_edge",
            f"{get_bin_edge('bin')} AS upper_edge",
            "coalesce(try_element_at(counts, bin), 0) AS shipments",
        )
    )


def density_curve(
    df: DataFrame,
    column: str,
    num_points: int = CURVE_POINTS,
    bins: int = BINS,
    log: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, scaled to overlay `histogram`.

    The result is empty if the column has fewer than two distinct values.
    """
    values = _select_values(df, column, log)
    value_counts = _with_summary(
        _count_values(values),
        values,
        low="min(value)",
        high="max(value)",
        bandwidth="stddev_samp(value) * pow(count(*), -0.2D)",
    ).filter("low < high")

    def get_nearest_point(position: str) -> str:
        grid_offset = f"try_divide(({position} - low) * {num_points - 1}, high - low)"
        return f"int(greatest(1, least({num_points}, round({grid_offset}) + 1)))"

    first_point = get_nearest_point(f"value - {_KERNEL_RADIUS} * bandwidth")
    last_point = get_nearest_point(f"value + {_KERNEL_RADIUS} * bandwidth")
    position = f"(low * ({num_points} - point) + high * (point - 1)) / {num_points - 1}"
    density = f"kernels * (high - low) / {bins} / bandwidth / sqrt(2 * pi())"
    # Explode the minimum value over the full grid so that points far from any value still get a row.
    return (
        value_counts.selectExpr(
            "*",
            f"explode(sequence({first_point}, if(value = low, {num_points}, {last_point}))) AS point",
        )
        .selectExpr("*", f"({position} - value) / bandwidth AS z")
        .groupBy("point", "low", "high", "bandwidth")
        .agg(*named_columns(kernels="sum(weight * exp(-z * z / 2))"))
        .selectExpr(
            "point",
            f"{_to_original_scale(position, log)} AS x",
            f"if({density} < {DENSITY_FLOOR}, 0, {density}) AS scaled_density",
        )
    )
