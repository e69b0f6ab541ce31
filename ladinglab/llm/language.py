"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, prefixes, suffixes and lexicon entry. Learned
transition weights use context to resolve ambiguous words while still allowing a text to switch
languages. Labels are only available per document, so the CRF is trained on synthetic code-switched
sequences built from passages of documents with different labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ladinglab.llm.arrays import Ragged, Words, mix64, prefix_sums
from ladinglab.llm.chain import forward_backward
from ladinglab.llm.columns import map_documents
from ladinglab.llm.training import minimize, sample_labels, join_texts
from ladinglab.sources.scratch import releasing_steps

UNDETERMINED = "und"
MAX_LANGUAGES = 64

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MEAN_PASSAGE_WORDS = 8
_SEQUENCE_WORDS = 48
_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start int, words int>>"


@dataclass(frozen=True)
class LanguageCrf:
    """A trained CRF model. `weights` has one row per language and one column per feature."""

    languages: tuple[str, ...]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Predict each text's main language, that language's expected word share, and spans."""
        words = Words.of_letters(texts)
        word_ids, feature_ids = _extract_features(words.vocabulary, self.lexicon)
        emissions = _scatter_add(
            self.weights, feature_ids, word_ids, len(words.vocabulary)
        ).T
        codes = words.codes
        marginals = forward_backward(
            emissions[codes.values], self.transitions, codes.offsets
        )[0]
        text_ids = codes.owners
        counts = _scatter_add(marginals.T, slice(None), text_ids, len(texts))
        shares = np.minimum(counts / np.maximum(codes.lengths, 1), 1)

        names = pa.array(self.languages, pa.string())
        has_letter = pc.match_substring_regex(texts, r"\pL")
        lang_pred = pc.if_else(
            has_letter, names.take(shares.argmax(axis=0)), UNDETERMINED
        )
        is_known = pc.not_equal(lang_pred, UNDETERMINED).to_numpy(zero_copy_only=False)

        word_labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(
            np.diff(text_ids * len(names) + word_labels, prepend=-1)
        )
        spans = pa.StructArray.from_arrays(
            [
                names.take(word_labels[starts]),
                pa.array(starts - codes.offsets[text_ids[starts]], pa.int32()),
                pa.array(np.diff(starts, append=len(word_labels)), pa.int32()),
            ],
            ["lang", "start", "words"],
        )
        span_offsets = pa.array(np.searchsorted(starts, codes.offsets), pa.int32())
        return (
            lang_pred,
            shares.max(axis=0) * is_known,
            pa.ListArray.from_arrays(span_offsets, spans),
        )


@releasing_steps()
def fit_language_field(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_language: int = 2000,
    bytes_per_language: int = 256 << 10,
    penalty: float = 10.0,
) -> LanguageCrf:
    """Train a CRF on the texts in `docs` that have a language in `labels (doc_id, label)`.

    At most `rows_per_language` whole texts are sampled per language, stopping once
    `bytes_per_language` is reached. `penalty` is the L2 regularization strength. Null labels and
    empty texts are ignored; with no training data, the model predicts `und` for every text.
    """
    sampled_labels = sample_labels(docs, labels, rows_per_language)
    if sampled_labels.select("label").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A field tells at most {MAX_LANGUAGES} languages apart.")
    cumulative_bytes = (
        "sum(octet_length(text)) OVER (PARTITION BY label ORDER BY xxhash64(doc_id))"
    )
    sample = (
        join_texts(sampled_labels, docs)
        .selectExpr("*", f"{cumulative_bytes} - octet_length(text) AS bytes_before")
        .filter(f"bytes_before < {bytes_per_language}")
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    languages = sample["label"].combine_chunks().dictionary_encode()
    words = Words.of_letters(sample["text"].combine_chunks())
    counts = np.bincount(words.codes.values, minlength=len(words.vocabulary))
    lexicon = words.vocabulary.filter(counts > 1)
    names = tuple(languages.dictionary.to_pylist()) if counts.any() else (UNDETERMINED,)

    weights = np.zeros((len(names), (1 << _HASH_BITS) + len(lexicon)), np.float32)
    transitions = np.zeros((len(names), len(names)))
    if len(names) > 1:
        word_ids, feature_ids = _extract_features(words.vocabulary, lexicon)
        seen_features, feature_ids = np.unique(feature_ids, return_inverse=True)
        sequences, word_labels = _build_mixed_sequences(
            words.codes, languages.indices.to_numpy()
        )
        weights[:, seen_features], transitions = _fit_crf(
            sequences, word_labels, word_ids, feature_ids, len(names), penalty
        )
    return LanguageCrf(names, lexicon, weights, transitions)


def identify_languages(docs: DataFrame, model: LanguageCrf) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` for each row of `docs`.

    `lang_pred` is the language with the highest expected share of words, with ties broken by name,
    and `score` is that share. `spans` lists runs of words with the same predicted language, using
    zero-based word positions. Texts that are null or have no letters get `und` with score 0.
    Duplicate rows and rows with null ids are labelled like any other.
    """
    return map_documents(docs, model.label, _SCHEMA)


def _extract_features(
    vocabulary: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and feature ids, one entry per feature occurrence."""
    delimited = "".join(f"<{word}>" for word in vocabulary.to_pylist())
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    words = Ragged(code_points, prefix_sums(pc.utf8_length(vocabulary).to_numpy() + 2))
    char_word_ids = words.owners
    remaining_chars = words.offsets[1:][char_word_ids] - np.arange(len(code_points))

    lexicon_ids = pc.index_in(vocabulary, lexicon).fill_null(-1).to_numpy()
    word_ids = [np.flatnonzero(lexicon_ids >= 0)]
    feature_ids = [lexicon_ids[lexicon_ids >= 0] + (1 << _HASH_BITS)]
    ngram_hashes = np.zeros_like(code_points)
    for size in range(1, _MAX_AFFIX_LENGTH + 2):
        ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - size))
        is_feature = remaining_chars >= size
        if size > _MAX_NGRAM_LENGTH:
            is_feature &= (code_points == ord("<")) | (remaining_chars == size)
        word_ids.append(char_word_ids[is_feature])
        feature_ids.append(
            (ngram_hashes[is_feature] >> (64 - _HASH_BITS)).astype(np.int64)
        )
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def _scatter_add(
    matrix: np.ndarray, sources, targets: np.ndarray, size: int
) -> np.ndarray:
    """Add column `sources[i]` of `matrix` to output column `targets[i]` (a sparse product)."""
    return np.array(
        [np.bincount(targets, row[sources], size) for row in matrix], np.float64
    )


def _build_mixed_sequences(
    texts: Ragged, languages: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Split texts into passages and shuffle them into sequences with per-word language labels."""
    rng = np.random.default_rng(0)
    passage_ids = np.cumsum(rng.random(len(texts.values)) < 1 / _MEAN_PASSAGE_WORDS)
    order = np.argsort(rng.permutation(passage_ids[-1] + 1)[passage_ids], kind="stable")
    offsets = np.append(np.arange(0, len(order), _SEQUENCE_WORDS), len(order))
    return Ragged(texts.values[order], offsets), languages[texts.owners][order]


def _fit_crf(
    sequences: Ragged,
    word_labels: np.ndarray,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    n_languages: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximizing the L2-penalized conditional likelihood."""
    n_words = word_ids.max() + 1
    n_features = feature_ids.max() + 1
    true_labels = np.eye(n_languages)[word_labels]
    pair_starts = np.flatnonzero(np.diff(sequences.owners) == 0)
    true_transitions = true_labels[pair_starts].T @ true_labels[pair_starts + 1]

    # Precondition each parameter by its frequency to even out the curvature.
    feature_counts = np.bincount(
        feature_ids, np.bincount(sequences.values, minlength=n_words)[word_ids]
    )
    scale = (
        np.hstack([np.tile(feature_counts / 50, (n_languages, 1)), true_transitions])
        + penalty
    ) ** -0.5

    def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = point.reshape(scale.shape) * scale
        weights, transitions = np.hsplit(parameters, [n_features])
        emissions = _scatter_add(weights, feature_ids, word_ids, n_words).T[
            sequences.values
        ]
        posterior = forward_backward(emissions, transitions, sequences.offsets)
        true_score = (emissions * true_labels).sum() + (
            transitions * true_transitions
        ).sum()
        errors = (posterior.marginals - true_labels).T
        word_gradient = _scatter_add(errors, slice(None), sequences.values, n_words)
        feature_gradient = _scatter_add(
            word_gradient, word_ids, feature_ids, n_features
        )
        gradient = np.hstack(
            [feature_gradient, posterior.transitions - true_transitions]
        )
        loss = (
            posterior.log_partition - true_score + penalty / 2 * (parameters**2).sum()
        )
        return loss, ((gradient + penalty * parameters) * scale).ravel()

    solution = minimize(objective, np.zeros(scale.size), tolerance=1e-2)
    return tuple(np.hsplit(solution.reshape(scale.shape) * scale, [n_features]))
