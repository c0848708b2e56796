"""ProbMinHash signatures and exact probability Jaccard similarity for weighted shingles.

The similarity (Moulton and Jiang, ICDM 2018) is the probability that two texts sample the same
shingle, each in proportion to its weights. With equal weights it reduces to the Jaccard index.
"""

from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from starmart.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges
from starmart.llm.texts import HashBags, shingles

Shares = TypeVar("Shares", np.ndarray, Column)

_ROUNDING_TOLERANCE = 1e-9


def compute_shingle_weights(counts: np.ndarray) -> np.ndarray:
    """Return log-scaled shingle weights, so that a single repeated line cannot dominate."""
    return 1 + np.log(counts)


def compute_normalized_weights(bags: HashBags) -> np.ndarray:
    """Return shingle weights normalised to sum to 1 within each text."""
    weights = compute_shingle_weights(bags.counts)
    return weights / np.repeat(
        np.add.reduceat(weights, lengths_to_offsets(bags.sizes)[:-1]), bags.sizes
    )


def can_reach_threshold(a: Shares, b: Shares, threshold: float) -> Shares:
    """Check whether two texts sharing at most weight fractions a and b can meet `threshold`.

    The upper bound on their similarity is ab / (a + b - ab).
    """
    return a * b > (threshold - 2 * _ROUNDING_TOLERANCE) * (a + b - a * b)


def compute_signatures(
    hashes: np.ndarray, weights: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute a ProbMinHash signature (Ertl, TKDE 2020) of `num_registers` shingles per text.

    Each shingle generates arrivals at random registers as a Poisson process whose rate is its
    weight. A register keeps its earliest arrival, so two texts match on it with probability equal
    to their similarity. A shingle is dropped once it can no longer update any register of its
    text. The remaining shingles are processed together in vectorised rounds.
    """
    first_arrival = np.full(len(sizes) * num_registers, np.inf)
    signatures = np.zeros(len(first_arrival), np.uint64)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    last_times, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = -(
            -num_registers
            * (1 + np.count_nonzero(np.diff(text_indices)))
            // len(hashes)
        )
        draw_indices = np.arange(num_draws + 1, num_draws + steps + 1, dtype=np.uint64)
        bits = mix64(hashes + GOLDEN_GAMMA * draw_indices[:, None])
        # The high bits give the exponential inter-arrival time; the low bits select the register.
        elapsed = -np.log(((bits >> 24).view(np.int64) + 0.5) / 2.0**40)
        slots = text_indices * num_registers + (
            (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        for step_times in elapsed:
            step_times += last_times
            last_times = step_times
        arrivals = (elapsed / weights).ravel()
        slots = slots.ravel()

        np.minimum.at(first_arrival, slots, arrivals)
        min_indices = np.flatnonzero(first_arrival[slots] == arrivals)
        signatures[slots[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = first_arrival.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(last_times / weights < stop_times[text_indices])
        hashes, weights, text_indices, last_times = (
            x[active] for x in (hashes, weights, text_indices, last_times)
        )
        num_draws += steps
    return signatures.reshape(-1, num_registers)


def compute_lsh_buckets(
    texts: Sequence[str], shingle_size: int, bands: int, band_rows: int
) -> np.ndarray:
    """Return one signed 64-bit LSH bucket key per band of `band_rows` registers for each text."""
    bags = shingles(texts, shingle_size)
    signatures = compute_signatures(
        bags.hashes, compute_shingle_weights(bags.counts), bags.sizes, bands * band_rows
    )
    register_hashes = mix64(
        signatures + GOLDEN_GAMMA * np.arange(bands * band_rows, dtype=np.uint64)
    )
    return register_hashes.reshape(-1, bands, band_rows).sum(axis=2).view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the similarity of two distributions from their probabilities on shared elements.

    The result is the sum over i of 1 / sum over j of max(x[j] / x[i], y[j] / y[i]). Sorting by
    x / y turns the inner sums into cumulative sums.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


class SimilarityVerifier:
    """Exact similarity checks within a bounded set of texts, referenced by index."""

    def __init__(self, texts: Sequence[str], shingle_size: int, threshold: float):
        bags = shingles(texts, shingle_size)
        self._sizes = bags.sizes
        self._starts = lengths_to_offsets(bags.sizes)
        self._shares = compute_normalized_weights(bags)
        _, self._shingles, doc_freqs = np.unique(
            bags.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[self._shingles] > 1
        self._overlaps = np.add.reduceat(self._shares * is_shared, self._starts[:-1])
        self._spread = np.zeros(len(doc_freqs))
        self._threshold = threshold

    def plausible(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates not ruled out by the weight of shingles unique to one text."""
        return candidates[
            can_reach_threshold(
                self._overlaps[[query_idx]], self._overlaps[candidates], self._threshold
            )
        ]

    def similar(self, query_idx: int, candidates: np.ndarray) -> Iterator[int]:
        """Yield the candidates whose similarity to the text at `query_idx` meets the threshold."""
        query_slice = slice(*self._starts[query_idx : query_idx + 2])
        positions = concat_ranges(self._starts[candidates], self._sizes[candidates])
        self._spread[self._shingles[query_slice]] = self._shares[query_slice]
        x = self._spread[self._shingles[positions]]
        self._spread[self._shingles[query_slice]] = 0
        y = self._shares[positions] * (x > 0)

        bounds = lengths_to_offsets(self._sizes[candidates])
        a = np.add.reduceat(x, bounds[:-1])
        b = np.add.reduceat(y, bounds[:-1])
        for i in np.flatnonzero(can_reach_threshold(a, b, self._threshold)):
            shared = bounds[i] + np.flatnonzero(y[bounds[i] : bounds[i + 1]])
            if (
                probability_jaccard(x[shared], y[shared])
                >= self._threshold - _ROUNDING_TOLERANCE
            ):
                yield candidates[i]
