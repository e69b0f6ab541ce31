import random

import numpy as np
from tokenizers import Tokenizer

from ladinglab.llm.__main__ import main
from ladinglab.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import documents, make_edge_case_rows, ordered


def make_length_histogram(spark, lengths):
    rows = [(n, "extra", "extra") for n in lengths]
    lengths_df = spark.createDataFrame(
        rows, "n_tokens int, documents string, block string"
    )
    return length_histogram(lengths_df)


def test_histogram_matches_hand_computed_values(spark):
    assert sorted(
        map(tuple, make_length_histogram(spark, [None, 3, 3, 100]).collect())
    ) == [
        (0, 1, 3, 106, 4, 106, 0.25, 0),
        (3, 2, 1, 100, 4, 106, 0.75, 9),
        (100, 1, 0, 0, 4, 106, 1.0, 106),
    ]


def test_truncated_totals_and_quantiles_match_numpy(spark):
    rng = random.Random(0)
    lengths = np.array([int(rng.expovariate(1 / 90)) for _ in range(600)] + [64] * 400)
    histogram_df = make_length_histogram(spark, lengths.tolist())

    limits = range(lengths.max() + 2)
    retained_tokens = {limit: int(np.minimum(lengths, limit).sum()) for limit in limits}
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (limit, (lengths > limit).sum(), n, lengths.sum() - n)
        for limit, n in retained_tokens.items()
    ]
    quantiles = [0.0, 0.125, 0.5, 0.75, 0.9375, 1.0]
    expected = np.quantile(lengths, quantiles, method="inverted_cdf")
    assert dict(length_quantiles(histogram_df, quantiles).collect()) == dict(
        zip(quantiles, expected)
    )


def test_empty_corpus_returns_empty_results(spark):
    histogram_df = make_length_histogram(spark, [])
    assert histogram_df.isEmpty() and truncated_totals(histogram_df, [8]).isEmpty()


def test_edge_case_token_counts_match_tokenizer(spark, tmp_path, byte_level_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer = Tokenizer.from_file(byte_level_path)
    lengths = [len(tokenizer.encode(text or "")) for _, text in make_edge_case_rows()]
    main(["token_length_histogram", str(tmp_path), str(tmp_path / "histogram")])
    histogram_df = spark.read.parquet(str(tmp_path / "histogram")).select(
        "n_tokens", "documents"
    )
    assert ordered(histogram_df.collect()) == ordered(
        (n, lengths.count(n)) for n in set(lengths)
    )
