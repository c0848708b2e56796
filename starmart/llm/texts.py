"""Process a text column with NumPy in small chunks, and extract words and shingles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word delimiters: space and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"
SHINGLE_WORDS = 5

_CHUNK_BYTES = 1 << 18
_ROW_BYTES = 256


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_row_indices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> list[np.ndarray]:
    """Group row indices by text length into chunks of about `chunk_bytes`, or one longer text."""
    sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
    order = np.argsort(sizes)
    return np.split(order, changes(np.cumsum(sizes[order]) // chunk_bytes)[1:])


def map_text_chunks(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply `func` to whole texts to build a `return_type` column, treating null as empty text.

    `func` receives one chunk at a time, so its memory use is independent of Spark's batch size.
    """

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunk_indices = chunk_row_indices(texts, chunk_bytes)
        results = [func(texts.take(indices).to_pylist()) for indices in chunk_indices]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(chunk_indices)))

    return apply_in_chunks(text_or_empty(text))


@dataclass(frozen=True)
class Runs:
    """Ordered runs of code points in a chunk; `owners` holds the text index of each run."""

    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each run in `codes`."""
        return hash_slices(codes, self.starts, self.lengths)


@dataclass(frozen=True)
class HashBags:
    """Per-text multisets of hashes: distinct values in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, text_indices: np.ndarray, text_count: int
    ) -> HashBags:
        """Build the multisets from hashes that are already grouped by text."""
        hashes = hashes.copy()
        for text_hashes in np.split(hashes, changes(text_indices)[1:]):
            text_hashes.sort()
        run_starts = changes(text_indices, hashes)
        sizes = np.bincount(text_indices[run_starts], minlength=text_count)
        return cls(hashes[run_starts], np.diff(run_starts, append=len(hashes)), sizes)


class TextChunk:
    """Texts concatenated into one code point array, each terminated by a newline."""

    def __init__(self, texts: Sequence[str]):
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.size = len(texts)
        self.codes = np.frombuffer(encoded, "<u4").astype(np.intp)
        self.bounds = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def translate(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map every character through `func`, calling it once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup[self.codes]

    def runs(self, char_classes: np.ndarray) -> Runs:
        """Return maximal runs of the same non-zero character class. Newlines must have class 0."""
        boundaries = changes(char_classes)
        is_nonzero = char_classes[boundaries] != 0
        starts = boundaries[is_nonzero]
        text_indices = np.repeat(
            np.arange(self.size), np.diff(np.searchsorted(starts, self.bounds))
        )
        return Runs(
            starts,
            np.diff(boundaries, append=len(char_classes))[is_nonzero],
            text_indices,
        )

    def count(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in `text_indices`."""
        return np.bincount(text_indices, minlength=self.size)

    def count_characters(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the characters in each text that match `predicate`, which must reject newlines."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.translate(predicate)), self.bounds)
        )


def lower_code(character: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(character.lower()[0])


def shingles(texts: Sequence[str], shingle_size: int = SHINGLE_WORDS) -> HashBags:
    """Hash every window of `shingle_size` words, ignoring case and whitespace differences.

    A shorter text, even an empty one, produces a single shingle of all its words.
    """
    chunk = TextChunk(texts)
    words = chunk.runs(chunk.translate(lambda character: character not in WHITESPACE))
    word_counts = chunk.count(words.owners)
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.full(offsets[-1], GOLDEN_GAMMA)
    padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes(
        chunk.translate(lower_code, np.uint32)
    )

    window_counts = np.diff(offsets) - shingle_size + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    hashes = np.zeros(len(window_starts), np.uint64)
    for position in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[window_starts + position]
    return HashBags.of(
        mix64(hashes), np.repeat(np.arange(chunk.size), window_counts), chunk.size
    )
