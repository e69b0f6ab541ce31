"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Following Ugander and Backstrom (2013), linked documents start in balanced shards. Each sweep uses
joins to find the shard with the most neighbours of each document. Quotas computed from the total
demand between shards then accept as many moves as capacity allows, larger gains first. Unlinked
documents are assigned last to even out the load. Only built-in DataFrame operations are used.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import named_columns
from ladinglab.operators.components import star_edges
from ladinglab.operators.ranking import with_preceding_sums
from ladinglab.sources.scratch import materialize, materialized

# Maximum number of cells in the demand array, aggregated by source, target and priority tranche.
_DEMAND_CELLS = 1 << 18
MAX_SHARDS = 256

# A deterministic pseudorandom row order, split into 16,384 blocks.
_ROW_HASH = "xxhash64(doc_id, size)"
_BLOCK = f"shiftright({_ROW_HASH}, 50) AS block"


@materialized
def shard_by_equal_text(
    docs: DataFrame, shards: int = 16, slack: float = 0.01
) -> DataFrame:
    """Shard `docs` with `assign_shards`, linking documents that have identical text.

    Returns `doc_id`, `size`, `text_crc32`, `shard` and `slot`. A document's size is its UTF-8 byte
    length plus one for a separator. A null text is treated as empty.
    """
    text_bytes = "binary(coalesce(text, ''))"
    doc_metadata = materialize(
        docs.selectExpr(
            "doc_id",
            f"length({text_bytes}) + 1L AS size",
            f"crc32({text_bytes}) AS text_crc32",
            f"unhex(sha2({text_bytes}, 256)) AS key",
        )
    )
    links = star_edges(doc_metadata.selectExpr("doc_id AS node", "key"))
    return assign_shards(doc_metadata.drop("key"), links, shards, slack)


def assign_shards(
    items: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = 0.01,
    min_gain: float = 0.001,
) -> DataFrame:
    """Assign each row of `items (doc_id, size, ...)` a `shard` and a consecutive `slot` within it.

    `links (a, b)` are undirected and deduplicated; links to null or unknown ids are ignored.
    No shard exceeds the mean size by more than the fraction `slack` or the largest document, so a
    linked group that does not fit is split across shards. Iteration stops when two consecutive
    sweeps reduce the edge cut by less than the fraction `min_gain` of all links.

    Rows that share a linked id move as one document, a null id has no links, and a null size is 0.
    Existing `shard` or `slot` columns are replaced. `items` is read several times.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"There must be 1 to {MAX_SHARDS} shards; shard again to get more."
        )
    rows = items.drop("shard", "slot").selectExpr(
        "doc_id", "bigint(coalesce(size, 0)) AS size", "struct(*) AS item"
    )
    total = _total_size(rows)
    both_directions = (
        "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (doc_id, neighbour)"
    )
    edges = materialize(links.filter("a != b").selectExpr(both_directions).distinct())
    degree_sort_key = (
        "shiftleft(count(*), 32) + shiftrightunsigned(xxhash64(doc_id), 32)"
    )
    nodes = materialize(
        rows.groupBy("doc_id")
        .agg(*named_columns(size="sum(size)"))
        .join(
            edges.groupBy("doc_id").agg(*named_columns(seniority=degree_sort_key)),
            "doc_id",
        )
    )
    initial = materialize(
        _fill_least_loaded_shards(nodes, _total_size(nodes), np.zeros(shards))
    )
    node_shards, loads = _propagate_labels(
        initial, edges, shards, total / shards * (1 + slack), min_gain
    )

    rows = materialize(
        rows.join(node_shards.select("doc_id", "shard"), "doc_id", "left")
    )
    unlinked = _fill_least_loaded_shards(
        rows.filter("shard IS NULL").drop("shard"), total - loads.sum(), loads
    )
    assigned = materialize(rows.filter("shard IS NOT NULL").unionByName(unlinked))
    with_slots = with_preceding_sums(
        assigned.selectExpr("*", _BLOCK), "block", [_ROW_HASH], ["shard"], slot="1"
    )
    return with_slots.select("item.*", "shard", "slot")


def compute_move_quotas(
    demand: np.ndarray, loads: np.ndarray, capacity: float
) -> np.ndarray:
    """Return how many tranches of `demand[source, target, tranche]` each target shard accepts.

    All moves are accepted initially, so that moves that free capacity for each other can happen.
    Overloaded shards then reject their lowest-priority tranche until no shard exceeds the larger
    of its capacity and its current load.
    """
    shards, _, n_tranches = demand.shape
    quotas = np.full(shards, n_tranches)
    headroom = np.maximum(capacity, loads) - loads
    net_inflow = demand.sum(axis=(0, 2)) - demand.sum(axis=(1, 2))
    while (overloaded := np.flatnonzero(net_inflow > headroom)).size:
        quotas[overloaded] -= 1
        rejected = demand[:, overloaded, quotas[overloaded]]
        net_inflow += rejected.sum(axis=1)
        net_inflow[overloaded] -= rejected.sum(axis=0)
    return quotas


def _total_size(df: DataFrame) -> int:
    return df.agg(F.sum("size")).first()[0] or 0


def _fill_least_loaded_shards(
    df: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign a `shard` to rows totalling `total_size`, filling the least loaded shards first."""
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    with_offsets = with_preceding_sums(
        df.selectExpr("*", _BLOCK), "block", [_ROW_HASH], ahead="size"
    )
    midpoint = F.expr("ahead + size / 2")
    preceding = F.filter(
        F.lit(boundaries).cast("array<double>"), lambda end: end <= midpoint
    )
    return with_offsets.select(*df.columns, F.size(preceding).alias("shard"))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, capacity: float, min_gain: float
) -> tuple[DataFrame, np.ndarray]:
    """Return the assignment with the smallest edge cut across all sweeps, and its shard loads."""
    n_tranches = min(256, _DEMAND_CELLS // shards**2)
    cuts = []
    while True:
        proposals = materialize(
            _propose_moves(nodes, edges, n_tranches, sweep=len(cuts))
        )
        totals = proposals.groupBy("shard", "target", "tranche").sum(
            "size", "cut", "degree"
        )
        source, target, tranche, size, cut, degree = (
            np.int64(totals.collect()).reshape(-1, 6).T
        )
        demand = np.zeros((shards, shards, n_tranches), np.int64)
        demand[source, target, tranche] = size
        loads = demand.sum(axis=(1, 2))
        cuts.append(cut.sum())
        if cuts[-1] == min(cuts):
            best = proposals, loads
        converged = (
            len(cuts) > 2 and min(cuts[:-2]) - min(cuts) <= min_gain * degree.sum()
        )
        if converged or not cuts[-1]:
            return best

        demand[range(shards), range(shards)] = 0
        quota = F.get(
            F.lit(compute_move_quotas(demand, loads, capacity).tolist()), "target"
        )
        new_shard = F.when(F.col("tranche") < quota, F.col("target")).otherwise(
            F.col("shard")
        )
        nodes = proposals.select(
            "doc_id", "size", "seniority", new_shard.alias("shard")
        )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, n_tranches: int, sweep: int
) -> DataFrame:
    """Propose a `target` shard (the current one to stay) and a priority `tranche` for each node.

    Two neighbours moving at once would only swap shards. To avoid this, a node moves only to a
    shard with a higher-degree neighbour in even sweeps, or a lower-degree one in odd sweeps.
    """
    priority = "-seniority" if sweep % 2 else "seniority"
    neighbours = nodes.selectExpr(
        "doc_id AS neighbour", "shard AS there", f"{priority} AS pull"
    )
    neighbour_counts = (
        edges.join(neighbours, "neighbour")
        .groupBy("doc_id", "there")
        .agg(*named_columns(votes="count(*)", pull="max(pull)"))
    )
    random_fraction = f"pmod(xxhash64({sweep}, doc_id), 1000000) / 1e6"
    tranche = f"int({n_tranches} * pow({random_fraction}, best.votes - at_home))"
    return (
        nodes.join(neighbour_counts, "doc_id", "left")
        .groupBy(*nodes.columns)
        .agg(
            *named_columns(
                best="max(struct(votes, pull, there))",
                at_home="max(if(there = shard, votes, 0))",
                degree="coalesce(sum(votes), 0)",
            )
        )
        .selectExpr(
            *nodes.columns,
            "degree",
            "degree - at_home AS cut",
            f"if(best.votes > at_home AND best.pull > {priority}, best.there, shard) AS target",
            f"if(target = shard, 0, {tranche}) AS tranche",
        )
    )
