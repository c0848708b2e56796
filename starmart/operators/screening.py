"""Bloom filter pruning: avoid shuffling rows whose join key cannot match."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialized

_WORD_COLUMNS = tuple(f"_word_{n}" for n in range(8))
# Two bytes per key, for a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
# Caps the broadcast bitset at 32 MB. Beyond 16 million keys, the false positive rate rises.
_MAX_BLOCKS = 1 << 19
# Caps the broadcast of false positives at about 10 MB of IDs, Spark's default threshold.
_MAX_SPARED_KEYS = 1 << 18


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter on column `key`, held in a DataFrame that is safe to broadcast.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    The key column must have the same type on the build and probe sides.
    """

    key: str
    block_count: int
    blocks: DataFrame

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> KeyBloomFilter:
        """Build a filter from a materialized table, counting its rows to size the filter."""
        block_count = min(keys.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        key_hash = col("_hash")
        # Shuffle before aggregating: hashes are far smaller than each task's partial blocks.
        blocks = (
            keys.select(xxhash64(key).alias("_hash"))
            .repartition(_block(key_hash, block_count))
            .groupBy(_block(key_hash, block_count).alias("_block"))
            .agg(*(bit_or(mask).alias(word) for word, mask in _bits(key_hash).items()))
        )
        return cls(key, block_count, blocks)

    @contextmanager
    def stored(self) -> Iterator[KeyBloomFilter]:
        """Yield a materialized copy of the filter for reuse by all jobs in the `with` block."""
        with materialized(self.blocks, "screen") as blocks:
            yield replace(self, blocks=blocks)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Flag possible matches in column `name`, without a shuffle. Null keys never match."""
        key_hash = xxhash64(self.key)
        join_condition = _block(key_hash, self.block_count) == col("_block")
        joined = rows.join(broadcast(self.blocks), join_condition, "left")
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _bits(key_hash).items()
        )
        might_match = coalesce(
            reduce(operator.and_, bit_checks, isnotnull(self.key)), lit(False)
        )
        return joined.withColumn(name, might_match).drop("_block", *_WORD_COLUMNS)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into possible matches and non-matches (including null keys), without a shuffle."""
        flagged = self.mark(rows, "_passes")
        might_match = col("_passes")
        candidates, unmatched = (
            flagged.where(cond).drop("_passes") for cond in (might_match, ~might_match)
        )
        return candidates, unmatched

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.split(rows)[0]


@dataclass(frozen=True)
class ExactKeyFilter:
    """An exact key membership test: a Bloom filter plus its known false positives (`spared`)."""

    screen: KeyBloomFilter
    spared: DataFrame
    spared_count: int

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the key set."""
        return self.mark(rows, "_listed").where(~col("_listed")).drop("_listed")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Flag exact matches in column `name`. Null keys never match."""
        key = self.screen.key
        false_positives = self.spared.withColumn("_spared", lit(True))
        if self.spared_count <= _MAX_SPARED_KEYS:
            joined = lookup_join(
                self.screen.mark(rows, name), broadcast(false_positives), key
            )
            return joined.withColumn(name, col(name) & isnull("_spared")).drop(
                "_spared"
            )
        candidates, unmatched = self.screen.split(rows)
        joined = (
            lookup_join(candidates, false_positives, key)
            .withColumn(name, isnull("_spared"))
            .drop("_spared")
        )
        return unmatched.withColumn(name, lit(False)).union(joined)


@contextmanager
def key_remover(
    keys: DataFrame, key: str, among: DataFrame
) -> Iterator[ExactKeyFilter]:
    """Yield an exact anti join filter against the materialized `keys`.

    Only valid for tables whose keys all appear in `among`. Finding the Bloom filter's false
    positives shuffles only keys. They are usually few enough to broadcast, so a table is scanned
    once with no shuffle. Otherwise it is scanned twice, so that only possible matches are shuffled.
    """
    with KeyBloomFilter.of(keys, key).stored() as bloom_filter:
        candidate_keys = bloom_filter.passing(among.select(key)).distinct()
        unmatched_keys = lookup_join(candidate_keys, keys.select(key), key, "left_anti")
        with materialized(unmatched_keys, "unlisted") as false_positives:
            yield ExactKeyFilter(bloom_filter, false_positives, false_positives.count())


def _block(key_hash: Column, block_count: int) -> Column:
    return pmod(xxhash64(key_hash), lit(block_count))


def _bits(key_hash: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word of a block, each chosen by six bits of the hash."""
    one = lit(1).cast("long")
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORD_COLUMNS))
    )
    return {
        word: call_function("shiftleft", one, offset)
        for word, offset in zip(_WORD_COLUMNS, offsets)
    }
