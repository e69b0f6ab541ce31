import itertools
import random
import re
import zlib

import numpy as np
import pytest

from ladinglab.llm import queries
from ladinglab.llm.sharding import (
    compute_move_quotas,
    assign_shards,
    shard_by_equal_text,
)
from tests.llm.corpus import documents, make_edge_case_rows, ordered, prose


def assert_balanced_and_contiguous(
    assignments, n_shards: int, slack: float = 0.01
) -> None:
    loads = assignments.groupby("shard")["size"].sum()
    mean_load = assignments["size"].sum() / n_shards
    assert set(loads.index) <= set(range(n_shards))
    assert loads.max() <= mean_load + max(slack * mean_load, assignments["size"].max())
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_move_quotas_allow_swaps_without_exceeding_capacity():
    demand = np.zeros((3, 3, 2), int)
    demand[0, 1, 0] = demand[1, 0, 0] = 5
    demand[2, 1, 1] = 1
    assert compute_move_quotas(
        demand, np.array([10, 10, 10]), capacity=10
    ).tolist() == [2, 1, 2]
    assert compute_move_quotas(
        demand, np.array([10, 10, 10]), capacity=11
    ).tolist() == [2, 2, 2]


def test_colocates_duplicates_and_splits_skewed_group(spark, written_plans):
    rng = random.Random(0)
    unique_texts = [prose(rng, rng.randint(5, 60)) for _ in range(500)]
    hot_text = prose(rng, 40)
    texts = unique_texts + unique_texts[:40] + unique_texts[:10] * 3 + [hot_text] * 280
    assignments = shard_by_equal_text(
        documents(spark, enumerate(texts)), shards=8
    ).toPandas()

    assert sorted(assignments.doc_id) == list(range(len(texts)))
    assert_balanced_and_contiguous(assignments, 8)
    shards_per_text = assignments.groupby("text_crc32")["shard"].nunique()
    assert shards_per_text.pop(zlib.crc32(hot_text.encode())) >= 3
    assert (shards_per_text > 1).sum() <= 2
    assert written_plans and not re.search(
        "EvalPython|InArrow|InPandas", "".join(written_plans)
    )


def test_reduces_edge_cut_on_graph_without_isolated_nodes(spark):
    rng = random.Random(1)
    edges = [
        pair
        for start in range(0, 600, 6)
        for pair in itertools.combinations(range(start, start + 6), 2)
    ]
    edges += [(rng.randrange(600), rng.randrange(600)) for _ in range(30)]
    edges_df = spark.createDataFrame([*edges, (1, None), (1, 7777)], "a long, b long")
    nodes_df = spark.range(600).selectExpr(
        "id AS doc_id", "10 AS size", "'extra' AS shard"
    )
    assignments = assign_shards(
        nodes_df, edges_df, shards=4, slack=0.05, min_gain=0.05
    ).toPandas()
    assert_balanced_and_contiguous(assignments, 4, slack=0.05)
    shard_by_id = dict(zip(assignments.doc_id, assignments.shard, strict=True))
    assert np.mean([shard_by_id[a] != shard_by_id[b] for a, b in edges]) < 0.2


def test_assigns_slots_to_all_edge_case_rows(spark):
    assignments = shard_by_equal_text(documents(spark, make_edge_case_rows()), shards=3)
    encoded_rows = (
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    )
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_rows
    ]
    assert ordered(assignments.drop("shard", "slot").collect()) == ordered(expected)
    assert_balanced_and_contiguous(assignments.toPandas(), 3)


def test_handles_empty_table_and_rejects_invalid_shard_count(spark):
    assert shard_by_equal_text(documents(spark, []), shards=1).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        shard_by_equal_text(documents(spark, []), shards=0)


def test_sample_corpus_shards_are_balanced_with_duplicates_colocated(spark, medium_dir):
    assignments = queries.balanced_shards(spark, medium_dir).toPandas()
    assert_balanced_and_contiguous(assignments, 16)
    assert assignments.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
