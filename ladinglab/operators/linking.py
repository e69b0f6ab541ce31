"""Record linkage: cluster vendor name variants and group orders that share consignments."""

from pyspark.sql import DataFrame

from ladinglab.functions.expressions import named_columns
from ladinglab.functions.text import edit_positions, normalize_name, one_edit_pattern
from ladinglab.operators.components import link_by_shared_key
from ladinglab.sources.scratch import materialize


def _with_group_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add `group_id`: the node's connected component, or the node itself if it is unlinked."""
    return (
        df.join(components.withColumnRenamed("node", node_col), node_col, "left")
        .selectExpr("*", f"coalesce(component, {node_col}) AS group_id")
        .drop("component")
    )


def vendor_name_clusters(facts: DataFrame) -> DataFrame:
    """Map each vendor name to its canonical name, the most frequent spelling in its cluster.

    Names are linked if their lowercase alphanumeric forms are at most one edit apart. Clusters
    are the connected components of those links.
    """
    vendor_counts = materialize(
        facts.filter("vendor IS NOT NULL")
        .groupBy("vendor")
        .agg(*named_columns(lines="count(*)"))
    )
    # Each name explodes into dozens of patterns, which Spark's size estimates miss. Repartition
    # explicitly, and materialize the patterns so they are not underestimated and broadcast.
    patterns = materialize(
        vendor_counts.repartition(
            facts.sparkSession.sparkContext.defaultParallelism, "vendor"
        )
        .selectExpr("vendor AS node", f"{normalize_name('vendor')} AS form")
        .filter("form != ''")
        .selectExpr("*", f"explode({edit_positions('form')}) AS place")
        .selectExpr("node", f"{one_edit_pattern('form', 'place')} AS key")
    )
    members = _with_group_id(vendor_counts, "vendor", link_by_shared_key(patterns))
    clusters = members.groupBy("group_id").agg(
        *named_columns(
            canonical_vendor="min_by(vendor, (-lines, vendor))",
            cluster_names="count(*)",
            cluster_lines="sum(lines)",
        )
    )
    return members.join(materialize(clusters), "group_id").drop("group_id")


def with_canonical_vendors(facts: DataFrame) -> DataFrame:
    """Replace each vendor with its canonical name and add the cluster size as `spellings`."""
    # Exclude single-name clusters to keep the lookup table small.
    clustered = vendor_name_clusters(facts).filter("cluster_names > 1")
    lookup = materialize(
        clustered.select("vendor", "canonical_vendor", "cluster_names")
    )
    return facts.join(lookup, "vendor", "left").selectExpr(
        "* EXCEPT (vendor, canonical_vendor, cluster_names)",
        "coalesce(canonical_vendor, vendor) AS vendor",
        "coalesce(cluster_names, int(vendor IS NOT NULL)) AS spellings",
    )


def consignment_freight(facts: DataFrame) -> DataFrame:
    """Aggregate value and freight per group of orders transitively linked by shared consignments.

    A consignment's freight is often billed on one line, so only group-level ratios are meaningful.
    """
    lines = facts.filter("po_so_number IS NOT NULL")
    components = link_by_shared_key(
        lines.selectExpr("po_so_number AS node", "asn_dn_number AS key")
    )
    return (
        _with_group_id(lines, "po_so_number", components)
        .groupBy(*named_columns(first_order="group_id"))
        .agg(
            *named_columns(
                orders="count(DISTINCT po_so_number)",
                consignments="count(DISTINCT asn_dn_number)",
                lines="count(*)",
                total_value_usd="double(sum(line_item_value))",
                total_freight_cost="double(sum(freight_cost_usd))",
            )
        )
        .selectExpr(
            "*", "try_divide(100 * total_freight_cost, total_value_usd) AS freight_pct"
        )
    )
