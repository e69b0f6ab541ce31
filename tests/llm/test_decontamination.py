import itertools
import random
import re

import numpy as np

from ladinglab.llm import decontamination as leaks
from ladinglab.llm import queries
from ladinglab.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, ordered, words


def make_benchmark_df(spark, texts):
    return (
        documents(spark, enumerate(texts))
        .drop("item_id")
        .withColumnRenamed("doc_id", "item_id")
    )


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    match_matrix = np.equal.outer(
        np.array(doc_words, object), np.array(item_words, object)
    )
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    max_matches = max(
        np.convolve(diagonal, np.ones(13)).max() for diagonal in diagonals
    )
    return len(item_words) >= 8 and max_matches >= min(len(item_words), 11)


def test_seed_masks_cover_all_substitution_patterns():
    for edit_positions in itertools.combinations(
        range(leaks.WINDOW_WORDS), leaks.MAX_SUBSTITUTIONS
    ):
        assert any(
            all(
                bit == "0" or start + i not in edit_positions
                for i, bit in enumerate(mask)
            )
            for mask in leaks.SEED_MASKS
            for start in range(leaks.WINDOW_WORDS - len(mask) + 1)
        )
    assert min(map(len, leaks.SEED_MASKS)) <= leaks.MIN_ITEM_WORDS


def test_edited_and_partial_passages_match_brute_force(spark, written_plans):
    rng = random.Random(0)
    items = [words(rng, n) for n in (5, 7, 8, 10, 11, 12, 13, 14, 20, 30)]
    texts = []
    for item in items * 25:
        passage = item[rng.choice([0, 0, 1, 9]) :]
        passage = ["changed" if rng.random() < 0.15 else word for word in passage]
        prefix, suffix = (words(rng, rng.choice([0, 1, 9])) for _ in range(2))
        texts.append(prefix + passage + suffix)
    texts = [text for text in texts if text]

    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = leaks.find_overlaps(docs, make_benchmark_df(spark, map(" ".join, items)))
    pairs = itertools.product(range(len(texts)), range(len(items)))
    expected = {
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if overlaps(texts[doc_id], items[item_id])
    }
    assert {row[:2] for row in result.collect()} == expected and 50 < len(
        expected
    ) < 200
    assert written_plans and not re.search(
        "EvalPython|InArrow|InPandas", "".join(written_plans)
    )


def test_finds_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = words(random.Random(1), 15, "south")
    text = "filler " * 50_000 + ",\n".join(item).upper()
    benchmark = make_benchmark_df(spark, [" ".join(item)] * 2)
    result = leaks.find_overlaps(documents(spark, [(7, text)]), benchmark)
    assert ordered(result.collect()) == [(7, 0, 50_000, 50_014)]


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = " ".join(words(random.Random(2), 14, "east"))
    benchmark = make_benchmark_df(spark, [None, "", "x", item])
    clean = [row for row in make_edge_case_rows() if row[0] is not None]
    contaminated = [(1, item), (1, item), (None, item)]
    docs = documents(spark, clean + contaminated)
    expected = [(doc_id, False, 0) for doc_id, _ in clean] + [
        (doc_id, True, 1) for doc_id, _ in contaminated
    ]
    assert ordered(leaks.flag_contaminated(docs, benchmark).collect()) == ordered(
        expected
    )
    decontaminated_df = leaks.drop_contaminated(docs, benchmark)
    assert ordered(decontaminated_df.collect()) == ordered(
        documents(spark, clean).collect()
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a b c d e f g h i")])
    assert leaks.drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 1
    assert leaks.flag_contaminated(
        docs.limit(0), make_benchmark_df(spark, ["a b c"])
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    benchmark = read_table(spark, medium_dir, "benchmark").collect()
    items = [" ".join(row.text.split()) for row in benchmark]
    docs = read_table(spark, medium_dir, "documents").collect()
    exact_match_ids = {
        row.doc_id
        for row in docs
        if any(item in " ".join(row.text.split()) for item in items)
    }
    result = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)
