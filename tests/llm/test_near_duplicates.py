import itertools
import random
import re

import numpy as np
import pytest

from ladinglab.llm import near_duplicates, queries
from ladinglab.llm.arrays import Ragged, mix64
from ladinglab.llm.superminhash import SIGNATURE_SLOTS, signatures
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, ordered, words


def brute_force_near_duplicates(rows, shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, left), (b, right) in itertools.combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and left
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return ordered(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def replace_random_words(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edit_positions = dict.fromkeys(rng.sample(range(len(tokens)), n_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


def make_random_sets(*sizes: int) -> list[np.ndarray]:
    rng = np.random.default_rng(0)
    return [rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes]


def test_early_termination_matches_full_permutation_signature():
    sets = make_random_sets(1, 7, 300)
    seed_offsets = np.arange(1, SIGNATURE_SLOTS + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for elements, signature in zip(
        sets, signatures(Ragged.from_rows(sets)), strict=True
    ):
        candidates_by_slot = [[] for _ in signature]
        for element in elements:
            slots = list(range(SIGNATURE_SLOTS))
            for rank, hash_value in enumerate(mix64(element + seed_offsets).tolist()):
                swap_index = rank + (
                    (hash_value >> 32) * (SIGNATURE_SLOTS - rank) >> 32
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                candidates_by_slot[slots[rank]].append((rank, hash_value & 0xFFFFFFFF))
        assert signature.tolist() == [
            min(candidates)[1] & 0xFFFF for candidates in candidates_by_slot
        ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = make_random_sets(*[100] * 2000)
    left, right = (
        Ragged.from_rows([u[subset] for u in unions]) for subset in np.s_[:90, 10:]
    )
    estimates = (signatures(left) == signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / SIGNATURE_SLOTS


@pytest.mark.parametrize("units", [{}, {"block_bytes": 8192, "tile_rows": 16}])
def test_near_threshold_clusters_chains_and_boilerplate_match_brute_force(spark, units):
    rng = random.Random(0)
    base = words(rng, 120)
    boilerplate = words(rng, 100)
    texts = [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += itertools.accumulate(
        [1] * 40, lambda acc, n: replace_random_words(rng, acc, n), initial=base[::-1]
    )
    texts += [boilerplate + words(rng, rng.randint(8, 40)) for _ in range(80)]
    texts += [words(rng, 30)] * 100 + [
        words(rng, rng.randint(1, 50)) for _ in range(60)
    ]
    rng.shuffle(texts)
    rows = [(n - 50, " ".join(text)) for n, text in enumerate(texts)]
    result = near_duplicates.group_near_duplicates(documents(spark, rows), **units)
    assert ordered(result.collect()) == brute_force_near_duplicates(rows, 5)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    threshold_rows = [
        (1, "a b c d e f g"),
        (2, "A\tb c d e f g h"),
        (3, "x y a b c d e f g"),
    ]
    short_rows = [(4, "É one"), (5, "É ONE "), (6, "é one"), (2**62 + 1, "é  one")]
    rows = make_edge_case_rows() + threshold_rows + short_rows + [(1, None), (3, "")]
    result = near_duplicates.group_near_duplicates(
        documents(spark, rows), shingle_words=4
    ).collect()
    assert ordered(result) == brute_force_near_duplicates(rows, 4)
    assert {row.doc_id for row in result if not row.kept} == {2, 5, 2**62 + 1}


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (5, None),
        (6, None),
        (None, "a b"),
        (None, "c"),
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(documents(spark, rows))
    assert ordered(deduplicated_df.collect()) == ordered(
        documents(spark, rows[2:]).collect()
    )


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark):
    docs = documents(spark, [(1, "a b"), (2, "A B"), (3, "c")])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", get_physical_plan(deduplicated_df)
    ) == ["0"]


def test_empty_table_has_no_groups(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_reference_sql(spark, medium_dir):
    result = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, medium_dir)
