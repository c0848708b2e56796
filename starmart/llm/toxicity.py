"""Score text toxicity with ordinal regression on word and word-stem features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, log, sqrt

from starmart.llm.arrays import (
    hash_prefixes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from starmart.llm.examples import sample_labelled_texts
from starmart.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from starmart.llm.texts import HashBags, TextChunk, lower_code, map_text_chunks
from starmart.sources.scratch import materialized

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_RIDGE, _LASSO = 0.01, 0.1
# Minimum weight for a term to count as abusive when converting binary labels to grades.
_ABUSIVE_WEIGHT = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes, sorted ascending, and the regression fitted on those terms."""

    terms: np.ndarray
    regression: OrdinalModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    max_examples: int = 20_000,
    max_terms: int = 1_000,
    split_flags: int = 1,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents with integer grades, where 0 is non-toxic.

    Feature selection runs in Spark: only counts of the `max_terms` terms most associated with
    toxic documents are collected for fitting. For binary labels, `split_flags` buckets the
    positive examples into that many grades by their count of terms an initial fit finds abusive.

    Null ids and grades are dropped, and examples are deduplicated by id and grade. With fewer than
    two distinct grades, the model always predicts the only grade seen, or 0 if there is none.
    """
    texts = sample_labelled_texts(docs, labels, grade_col, max_examples)
    with materialized(texts, "examples") as examples:
        terms = _select_top_terms(examples, max_terms)
        counts, grades = _collect_counts(examples, terms)
    regression = fit_ordinal(_log_scale_counts(counts), grades, _RIDGE, _LASSO)
    if split_flags > 1 and np.any(grades > 0):
        abusive_counts = counts.times(regression.weights >= _ABUSIVE_WEIGHT)
        cutoffs = np.quantile(
            abusive_counts[grades > 0], np.arange(1, split_flags) / split_flags
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(cutoffs, abusive_counts), 0)
        regression = fit_ordinal(_log_scale_counts(counts), grades, _RIDGE, _LASSO)
    return ToxicityModel(terms, regression)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `toxic`, `toxic_probability` (of a grade above 0) and `severity` (the expected grade).

    Null or empty text has no terms and scores the same as text with no abusive terms. Rows are
    scored independently without truncation, so duplicates get identical results and empty input
    gives empty output. The `min_probability` threshold is inclusive. Other columns pass through,
    including nulls; existing columns with an output column's name are overwritten.
    """
    grades = model.regression.grades

    def predict(texts: list[str]) -> pa.Array:
        probs = model.regression.probabilities(
            _log_scale_counts(_count_terms(texts, model.terms))
        )
        return records(probability=probs @ (grades > 0), severity=probs @ grades)

    prediction = map_text_chunks(
        text_col, predict, "probability double, severity double"
    )
    return docs.withColumns(
        {
            "toxic": prediction["probability"] >= min_probability,
            "toxic_probability": prediction["probability"],
            "severity": prediction["severity"],
        }
    )


def _extract_terms(texts: Sequence[str]) -> HashBags:
    """Tokenize into lowercase alphabetic words, and hash each word and its prefix stems."""
    chunk = TextChunk(texts)
    words = chunk.runs(chunk.translate(str.isalpha))
    prefixes = hash_prefixes(
        chunk.translate(lower_code, np.uint32), words.starts, words.lengths
    )
    prefix_lengths = concat_ranges(1, words.lengths)
    is_term = np.zeros((len(prefix_lengths), 2), bool)
    is_term[:, 0] = (prefix_lengths >= _SHORTEST_STEM) & (
        prefix_lengths <= _LONGEST_STEM
    )
    is_term[lengths_to_offsets(words.lengths)[1:] - 1, 1] = True
    positions, is_full_word = np.divmod(np.flatnonzero(is_term), 2)
    text_indices = np.repeat(words.owners, words.lengths)[positions]
    return HashBags.of(
        prefixes[positions] + is_full_word.view(np.uint64), text_indices, chunk.size
    )


def _count_terms(texts: Sequence[str], terms: np.ndarray) -> SparseRows:
    bags = _extract_terms(texts)
    columns = pc.index_in(bags.hashes, pa.array(terms))
    matched_indices = np.flatnonzero(columns.is_valid())
    rows = np.searchsorted(lengths_to_offsets(bags.sizes), matched_indices, "right") - 1
    shape = (len(texts), len(terms))
    return SparseRows(
        rows, columns.drop_null().to_numpy(), bags.counts[matched_indices], shape
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return replace(counts, values=1 + np.log(counts.values))


def _select_top_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms by the lower confidence bound of their toxic/harmless log odds ratio."""

    def extract_distinct_terms(texts: list[str]) -> pa.Array:
        bags = _extract_terms(texts)
        return to_list_array(bags.hashes.view(np.int64), bags.sizes)

    is_toxic = col("label") > 0
    count_exprs = count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias(
        "harmless"
    )
    totals = examples.agg(*count_exprs).first()
    term = explode(
        map_text_chunks("text", extract_distinct_terms, "array<long>")
    ).alias("term")
    freqs = examples.select("label", term).groupBy("term").agg(*count_exprs)

    a, b = (freqs[name] + 0.5 for name in ("toxic", "harmless"))
    c, d = (totals[name] - freqs[name] + 0.5 for name in ("toxic", "harmless"))
    score = log(a * d / (b * c)) - 2 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    top = (
        freqs.where((freqs.toxic > 1) & (score > 0))
        .orderBy(score.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top.toArrow()["term"].to_numpy().view(np.uint64))


def _collect_counts(
    examples: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(texts: list[str]) -> pa.Array:
        counts = _count_terms(texts, terms)
        sizes = np.bincount(counts.rows, minlength=len(texts))
        return to_list_array(records(column=counts.columns, n=counts.values), sizes)

    sparse_row = map_text_chunks(
        "text", vectorize, "array<struct<column: int, n: long>>"
    )
    table = (
        examples.withColumn("entries", sparse_row)
        .groupBy("doc_id", "label")
        .agg(F.max("entries").alias("entries"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    entries = table["entries"].combine_chunks()
    coo_arrays = entries.value_parent_indices(), *entries.flatten().flatten()
    counts = SparseRows(
        *(array.to_numpy() for array in coo_arrays), (len(entries), len(terms))
    )
    return counts, table["label"].to_numpy()
