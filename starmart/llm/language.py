"""Identify the language of a text, and of each span in a multilingual text.

A word's script rules out the languages that are not written in it. Character trigrams score the
remaining languages, and the Viterbi algorithm finds the best labelling given a penalty per switch.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.llm.arrays import (
    changes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    records,
)
from starmart.llm.texts import (
    TextChunk,
    chunk_row_indices,
    lower_code,
    map_text_chunks,
    text_or_empty,
)

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters are grouped under "Other".
SCRIPTS = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFEFC)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}
# These scripts have too many trigrams to learn, so their letters are scored as unigrams.
_SYLLABIC = ("Kana", "Han", "Hangul")

_SCRIPT_NUMBERS = {
    name: script_id for script_id, name in enumerate([*SCRIPTS, "Other"], 1)
}
_TRIGRAM_BITS = 16
_TRIGRAMS = 1 << _TRIGRAM_BITS
_FEATURES = _TRIGRAMS + len(_SCRIPT_NUMBERS) + 1
_MIN_SCRIPT_SHARE = 0.01
_MIN_UNSEEN_SHARE = 0.02
_EXCLUDED_SCORE = -1e6
_SEGMENT_WORDS = 512
_RESULT_SCHEMA = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language script usage and log odds of each hashed trigram against a uniform baseline."""

    languages: tuple[str, ...]
    log_odds: np.ndarray
    uses_script: np.ndarray


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit on trigram and script counts of each full `text` whose `lang` is neither null nor `und`.

    Counts are pre-aggregated per task, so a dominant language causes no skew. The model takes
    256 KiB per language. Raises ValueError if there are more than `max_languages` languages.
    """
    labelled = docs.select("lang", text_or_empty("text").alias("text"))
    labelled = labelled.where(col("lang") != UNDETERMINED)
    names = (
        labelled.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .toArrow()["lang"]
        .sort()
    )
    if len(names) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(names), _FEATURES))
    rows = pc.index_in(totals["lang"], names).to_numpy()
    counts[rows, totals["feature"].to_numpy()] = totals["n"].to_numpy()

    # Put the language with the most training data first so that it wins ties.
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    trigram_counts, script_counts = np.hsplit(counts[order], [_TRIGRAMS])
    letter_counts = np.maximum(trigram_counts.sum(axis=1, keepdims=True), 1)
    # Witten-Bell smoothing: more varied samples reserve more probability mass for unseen trigrams.
    distinct_counts = np.count_nonzero(trigram_counts, axis=1, keepdims=True)
    unseen_mass = np.maximum(
        distinct_counts / (distinct_counts + letter_counts), _MIN_UNSEEN_SHARE
    )
    log_odds = np.log(
        (1 - unseen_mass) * _TRIGRAMS * trigram_counts / letter_counts + unseen_mass
    )
    languages = tuple(names.take(order).to_pylist())
    return LanguageModel(
        languages,
        np.float32(log_odds),
        script_counts / letter_counts >= _MIN_SCRIPT_SHARE,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 25.0,
    text_col: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `lang_spans` (`lang`, `start`, `end`).

    Span offsets are in code points, end-exclusive. Words that fit no language better than chance
    form `und` spans. The prediction is the language whose spans contain the most letters; ties are
    broken by fit, then by amount of training data. The score is the language's fraction of the
    letters times its probability on them, so gibberish and unknown scripts score 0.

    A text that is null, empty or has no letters is `und` with score 0 and no spans; a model with
    no languages always predicts `und`. Each row is labelled independently from its full text, so
    duplicate rows get identical results and empty input returns no rows. Other columns pass
    through, including nulls; existing columns with the same name as an output column are replaced.
    """
    # Large chunks vectorise each Viterbi step over many texts, but each word stores a score per language.
    chunk_bytes = min(1 << 20, (32 << 20) // (len(model.languages) + 1))
    result = map_text_chunks(
        text_col,
        lambda texts: _label(texts, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return docs.withColumns(
        {
            "lang_pred": result["lang"],
            "score": result["score"],
            "lang_spans": result["spans"],
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose `identify_language` score is at least `min_score`, unchanged.

    A model with no languages cannot score texts, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.where(text_or_empty("text").rlike(r"\p{L}"))
    scored = identify_language(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.where(col("score") >= min_score).select("doc.*")


def viterbi(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    segment_words: int = _SEGMENT_WORDS,
) -> np.ndarray:
    """Return each word's state on the best path, given `scores[state, word]` and words per text.

    Long texts are split into segments that are decoded in parallel. A segment is recomputed until
    its initial scores agree with the end of the previous one, so splitting never changes the
    result. This rarely takes more than one extra pass, because paths converge quickly regardless
    of their initial scores (Maleki et al., PPoPP 2014).
    """
    segment_counts = -(-lengths // segment_words)
    word_offsets = segment_words * concat_ranges(0, segment_counts)
    sizes = np.minimum(np.repeat(lengths, segment_counts) - word_offsets, segment_words)
    starts = lengths_to_offsets(sizes)[:-1]

    path_scores = np.empty(scores.shape)
    initial_scores = np.zeros((len(scores), len(sizes)))
    stale = np.arange(len(sizes))
    while len(stale):
        _viterbi_forward(
            path_scores,
            scores,
            starts[stale],
            sizes[stale],
            initial_scores[:, stale],
            penalty,
        )
        boundary_scores = np.where(
            word_offsets > 0, np.maximum(path_scores[:, starts - 1], -penalty), 0.0
        )
        initial_scores, stale = boundary_scores, np.flatnonzero(
            (boundary_scores != initial_scores).any(axis=0)
        )
    return _viterbi_backtrack(path_scores, lengths, penalty)


def _viterbi_forward(
    path_scores: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    initial_scores: np.ndarray,
    penalty: float,
) -> None:
    """Fill `path_scores` for the given segments with each state's best score minus the maximum.

    Words are regrouped by position, longest segment first, to vectorise each step across segments.
    """
    order = np.argsort(-sizes)
    widths = np.bincount(concat_ranges(0, sizes))
    word_indices = starts[order][concat_ranges(0, widths)] + np.repeat(
        np.arange(len(widths)), widths
    )
    regrouped = scores.take(word_indices, axis=1).astype(float)
    previous = initial_scores[:, order]
    for current in np.hsplit(regrouped, lengths_to_offsets(widths)[1:-1]):
        current += np.maximum(previous[:, : current.shape[1]], -penalty)
        current -= current.max(axis=0)
        previous = current
    path_scores[:, word_indices] = regrouped


def _viterbi_backtrack(
    path_scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Recover the best path.

    A word depends on the next one only if several states are within `penalty` of the best score.
    """
    path = path_scores.argmax(axis=0)
    within_penalty = path_scores >= -penalty
    is_ambiguous = within_penalty.sum(axis=0) > 1
    is_ambiguous[np.cumsum(lengths[lengths > 0]) - 1] = False
    indices = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while len(indices):
        next_states = path[indices + 1]
        path[indices] = np.where(
            within_penalty[next_states, indices], next_states, path[indices]
        )
        indices = indices[is_ambiguous[indices - 1]] - 1
    return path


class _LetterFeatures:
    """Words (single-script runs) and the trigram centred on each letter, for a batch of texts."""

    def __init__(self, texts: Sequence[str]):
        self.chunk = TextChunk(texts)
        scripts = self.chunk.translate(
            lambda c: _SCRIPT_NUMBERS.get(_get_script(c), 0), np.uint8
        )
        self.words = self.chunk.runs(scripts)
        self.scripts = scripts[self.words.starts]

        context = self.chunk.translate(_get_context_code, np.uint32)
        # Multiply-shift hashing with arbitrary odd factors.
        context_hashes = (
            np.roll(context, 1) * 0x85EBCA6B + np.roll(context, -1) * 0xC2B2AE35
        )
        hashes = self.chunk.translate(
            lower_code, np.uint32
        ) * 0x9E3779B1 + context_hashes * (context > 0)
        self.trigrams = (hashes[scripts > 0] >> 32 - _TRIGRAM_BITS).astype(np.intp)


def _get_script(character: str) -> str | None:
    if not character.isalpha():
        return None
    code = ord(character)
    names = (
        name
        for name, blocks in SCRIPTS.items()
        if any(lo <= code <= hi for lo, hi in blocks)
    )
    return next(names, "Other")


def _get_context_code(character: str) -> int:
    return 0 if _get_script(character) in (None, *_SYLLABIC) else lower_code(character)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for indices in chunk_row_indices(texts):
                features = _LetterFeatures(texts.take(indices).to_pylist())
                counts[language] += np.bincount(features.trigrams, minlength=_FEATURES)
                np.add.at(
                    counts[language][_TRIGRAMS:],
                    features.scripts,
                    features.words.lengths,
                )
    for language, feature_counts in counts.items():
        seen = np.flatnonzero(feature_counts)
        columns = {
            "lang": pa.repeat(language, len(seen)),
            "feature": seen,
            "n": feature_counts[seen],
        }
        yield pa.record_batch(columns)


def _label(texts: Sequence[str], model: LanguageModel, penalty: float) -> pa.Array:
    features = _LetterFeatures(texts)
    chunk, words = features.chunk, features.words
    # State 0 is the uniform baseline that the log odds are relative to.
    names = pa.array([UNDETERMINED, *model.languages])
    scores = np.zeros((len(names), len(words.starts)), np.float32)
    letter_offsets = lengths_to_offsets(words.lengths)[:-1]
    for language_scores, log_odds, uses_script in zip(
        scores[1:], model.log_odds, model.uses_script
    ):
        is_candidate = uses_script[features.scripts]
        if is_candidate.any():
            language_scores[:] = np.add.reduceat(
                log_odds[features.trigrams], letter_offsets
            )
        language_scores[~is_candidate] = _EXCLUDED_SCORE
    states = viterbi(scores, chunk.count(words.owners), penalty)

    first_words = changes(words.owners, states)
    last_words = first_words + np.diff(first_words, append=len(states)) - 1
    text_offsets = chunk.bounds[words.owners[first_words]]
    spans = records(
        lang=names.take(states[first_words]),
        start=words.starts[first_words] - text_offsets,
        end=words.starts[last_words] + words.lengths[last_words] - text_offsets,
    )
    best_states, score = _select_dominant_states(features, scores, states)
    return records(
        lang=names.take(best_states),
        score=score,
        spans=to_list_array(spans, chunk.count(words.owners[first_words])),
    )


def _select_dominant_states(
    features: _LetterFeatures, scores: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's dominant state and its score."""
    words = features.words
    text_indices = np.arange(features.chunk.size)

    def sum_by_text(rows: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(words.owners, row, len(text_indices)) for row in rows], float
        )

    letters_by_state = sum_by_text(
        (states == np.arange(len(scores))[:, None]) * words.lengths
    )
    letter_counts = letters_by_state.sum(axis=0)
    letters_by_state[0] = np.where(letter_counts > 0, -1, 1)
    best_states = np.lexsort([-sum_by_text(scores), -letters_by_state], axis=0)[0]

    # Each letter appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
    evidence = sum_by_text(scores * (states == best_states[words.owners])) / 3
    probability = np.exp(
        evidence[best_states, text_indices] - np.logaddexp.reduce(evidence, axis=0)
    )
    coverage = np.where(
        best_states > 0,
        letters_by_state[best_states, text_indices] / np.maximum(letter_counts, 1),
        0.0,
    )
    return best_states, coverage * probability
