"""Detect benchmark contamination in training documents, allowing for word substitutions.

A document *overlaps* a benchmark item if a 13-word window of each matches in at least 11 positions.
Items of 8 to 10 words must match in full, and shorter items are not evidence of contamination.
Words are lowercased runs of letters and digits, so case, spacing and punctuation are ignored.

Both sides are hashed with two fixed masks at every word position (spaced seeds: Ma, Tromp and Li,
2002). For any two substitutions in 13 words, one of the masks avoids both, so joining on the hashes
has no false negatives. Each candidate is then verified against its surrounding words. A
bounded-size Bloom filter of the benchmark hashes prunes nearly all positions during the scan,
before the join. Only built-in DataFrame operations are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladinglab.functions.expressions import explode_rows, literal, named_columns
from ladinglab.llm.bloom import bloom_semi_join
from ladinglab.sources.scratch import materialize, materialized

WINDOW_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8

# A seed hashes the words at a mask's 1 bits and ignores those at its 0 bits.
SEED_MASKS = ("1111101", "1011000111")

# The context starts `_LEADING_WORDS` before a seed and covers every window that contains the seed.
_LEADING_WORDS = WINDOW_WORDS - min(map(len, SEED_MASKS))
_CONTEXT_WORDS = _LEADING_WORDS + WINDOW_WORDS
_CONTEXT = f"slice(words, position + 1, {_CONTEXT_WORDS})"
_WORD = literal(r"[\p{L}\p{M}\p{N}]+")


@materialized
def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the matched word range for each overlapping document and benchmark item.

    `benchmark` has columns `(item_id, text)`. The result has `doc_id`, `item_id`, and the
    zero-based document positions `first_word` and `last_word`. A passage shared by several items
    is attributed to the smallest id. Null and empty texts never match. Rows with the same id,
    including null, are treated as one document or item.
    """
    min_matches = (
        f"least(size(words) - {_CONTEXT_WORDS}, {WINDOW_WORDS - MAX_SUBSTITUTIONS})"
    )
    benchmark_seeds = materialize(
        _build_spaced_seeds(benchmark, "item_id", padding=1)
        .groupBy("seed", *named_columns(item_words=_CONTEXT, needed=min_matches))
        .agg(*named_columns(item_id="min(item_id)"))
        .filter(f"needed >= {MIN_ITEM_WORDS}")
    )
    candidates = (
        bloom_semi_join(
            _build_spaced_seeds(docs, "doc_id", padding=0), benchmark_seeds, "seed"
        )
        .selectExpr("doc_id", "seed", "position", "span", f"{_CONTEXT} AS own_words")
        .join(benchmark_seeds, "seed")
    )

    word_matches = "zip_with(own_words, item_words, (own, item) -> int(own = item))"
    match_bitmask = f"aggregate({word_matches}, 0, (bits, bit) -> 2 * bits + bit)"
    window_masks = (
        ((1 << WINDOW_WORDS) - 1) << start for start in range(_LEADING_WORDS + 1)
    )
    match_counts = ", ".join(f"bit_count(agreeing & {mask})" for mask in window_masks)
    return (
        candidates.selectExpr("*", f"{match_bitmask} AS agreeing")
        .groupBy(
            "doc_id",
            "item_id",
            *named_columns(verified=f"greatest({match_counts}) >= needed"),
        )
        .agg(
            *named_columns(
                first_word="min(position)", last_word="max(position + span - 1)"
            )
        )
        .filter("verified")
        .drop("verified")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated` and `n_items` for each row of `docs`.

    `n_items` counts the items reported by `find_overlaps` and is 0 for a clean document. If the
    benchmark is empty, all documents are clean.
    """
    overlap_counts = (
        find_overlaps(docs, benchmark)
        .groupBy(*named_columns(leaking_id="doc_id"))
        .agg(*named_columns(items="count(*)"))
    )
    return (
        docs.select("doc_id")
        .join(overlap_counts, F.expr("doc_id <=> leaking_id"), "left")
        .selectExpr(
            "doc_id", "items IS NOT NULL AS contaminated", "nvl(items, 0) AS n_items"
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, leaving the other rows unchanged."""
    overlaps = find_overlaps(docs, benchmark)
    return docs.join(
        overlaps, docs["doc_id"].eqNullSafe(overlaps["doc_id"]), "left_anti"
    )


def _build_spaced_seeds(texts: DataFrame, id_col: str, padding: int) -> DataFrame:
    """Return one row per position and mask, with its `seed`, `span` and the text's hashed `words`.

    The word array is padded at both ends. Documents and items use different padding values, so
    out-of-bounds positions never match.
    """
    word_hashes = f"transform(regexp_extract_all(lower(text), {_WORD}, 0), word -> xxhash64(word))"
    left_pad, right_pad = (
        f"array_repeat({padding}L, {n})" for n in (_LEADING_WORDS, WINDOW_WORDS)
    )

    def build_seed_exprs(mask: str) -> dict[str, str]:
        words = (
            f"words[position + {_LEADING_WORDS + i}]"
            for i, bit in enumerate(mask)
            if bit == "1"
        )
        return {
            "seed": f"xxhash64({int(mask, 2)}, {', '.join(words)})",
            "span": str(len(mask)),
        }

    return (
        texts.select(id_col, "text")
        .selectExpr(id_col, f"concat({left_pad}, {word_hashes}, {right_pad}) AS words")
        .selectExpr(
            "*", f"explode(sequence(0, size(words) - {_CONTEXT_WORDS})) AS position"
        )
        .selectExpr("*", explode_rows(map(build_seed_exprs, SEED_MASKS)))
    )
