"""Score document quality using two heuristic rules and boosted trees over text statistics."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    records,
)
from starmart.llm.boosting import Forest, fit_forest
from starmart.llm.examples import sample_labelled_texts
from starmart.llm.texts import WHITESPACE, TextChunk, map_text_chunks

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features, each a ratio of two per-text counts: (numerator, denominator).
FEATURES = {
    "words": ("n_words", "n_texts"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "full_stop_rate": ("n_full_stops", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}

# Regardless of the labels, increasing a feature can only raise (1) or lower (-1) the score.
MONOTONIC_CONSTRAINTS = {
    "letter_share": 1,
    "symbol_share": -1,
    "capital_share": -1,
    "repeat_word_share": -1,
    "duplicate_line_share": -1,
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    constraints: Mapping[str, int] = MONOTONIC_CONSTRAINTS,
) -> Forest:
    """Train on at most `max_examples` labelled documents; labels above 0 mean good quality.

    Only the features are collected for training. Null ids and labels are skipped, and examples
    are deduplicated by id and label. With no examples, the model accepts every document.
    """
    if unknown := constraints.keys() - FEATURES.keys():
        raise ValueError(f"unknown features: {sorted(unknown)}")

    def extract_features(texts: list[str]) -> pa.Array:
        return to_list_array(
            _compute_features(_count(texts)).ravel(), np.full(len(texts), len(FEATURES))
        )

    examples = (
        sample_labelled_texts(docs, labels, label_col, max_examples)
        .withColumn(
            "features", map_text_chunks("text", extract_features, "array<double>")
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    directions = np.array([constraints.get(name, 0) for name in FEATURES])
    is_positive = examples["label"].to_numpy() > 0
    return fit_forest(
        features.reshape(-1, len(FEATURES)), is_positive.astype(float), directions
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_ratio: float = 0.5,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add text statistics, a `quality_score` from 0 to 1, and a `kept` flag.

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated
    trigram). `base_failed` flags texts that are too short or too repetitive; these are never
    kept.

    Each row is scored independently and without truncation, so duplicate rows get identical
    results and empty input gives empty output. Null or empty text has all-zero counts and fails.
    `min_score` is inclusive. Existing columns named like an output column are overwritten; other
    columns are unchanged, including nulls.
    """

    def score_chunk(texts: list[str]) -> pa.Array:
        counts = _count(texts)
        probabilities = model.probability(_compute_features(counts))
        return records(
            **{name: counts[name] for name in COUNT_COLUMNS}, score=probabilities
        )

    metrics = map_text_chunks(
        text,
        score_chunk,
        ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), "score double"]),
    )
    n_words = metrics["n_words"]
    fails_rules = (n_words < min_words) | (
        metrics["n_repeat_words"] > max_repeat_ratio * n_words
    )
    return docs.withColumns(
        {
            **{name: metrics[name] for name in COUNT_COLUMNS},
            "base_failed": fails_rules,
            "kept": ~fails_rules & (metrics["score"] >= min_score),
            "quality_score": metrics["score"],
        }
    )


def _compute_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[a] / np.maximum(counts[b], 1) for a, b in FEATURES.values()]
    )


def _count(texts: Sequence[str]) -> dict[str, np.ndarray]:
    chunk = TextChunk(texts)
    is_word_char = chunk.translate(lambda character: character not in WHITESPACE)
    words = chunk.runs(is_word_char)
    lines = chunk.runs(chunk.codes != ord("\n"))
    # Salt each hash with its text index so that keys only match within the same text.
    word_keys, line_keys = (
        runs.hashes(chunk.codes) ^ mix64(runs.owners) for runs in (words, lines)
    )
    word_chars_before = lengths_to_offsets(is_word_char)
    has_word = (
        word_chars_before[lines.starts + lines.lengths]
        > word_chars_before[lines.starts]
    )
    line_keys = line_keys[has_word]
    line_text_indices = lines.owners[has_word]

    def count_distinct(keys: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return chunk.count(text_indices[np.unique(keys, return_index=True)[1]])

    return {
        "n_texts": np.ones(chunk.size),
        "n_words": chunk.count(words.owners),
        "n_distinct_words": count_distinct(word_keys, words.owners),
        "n_repeat_words": chunk.count(
            words.owners[_in_repeated_window(word_keys, words.owners)]
        ),
        "n_lines": chunk.count(line_text_indices),
        "n_dup_lines": chunk.count(line_text_indices)
        - count_distinct(line_keys, line_text_indices),
        "word_chars": np.diff(word_chars_before[chunk.bounds]),
        "n_symbols": chunk.count_characters(lambda character: character in SYMBOLS),
        "n_full_stops": chunk.count_characters(lambda character: character == "."),
        "n_letters": chunk.count_characters(str.isalpha),
        "n_capitals": chunk.count_characters(str.isupper),
        "n_digits": chunk.count_characters(str.isdigit),
    }


def _in_repeated_window(words: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = (
        words[starts] * GOLDEN_GAMMA + words[starts + 1]
    ) * GOLDEN_GAMMA + words[starts + 2]
    _, trigram_ids, frequencies = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[frequencies[trigram_ids] > 1, None] + np.arange(3)] = True
    return is_repeated
