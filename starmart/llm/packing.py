"""Pack documents, in order, into fixed-length training sequences.

Dynamic programming selects the sequence boundaries that minimise padding plus split penalties.
Splitting between documents is free; splitting within a document incurs a penalty.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    struct,
    when,
    xxhash64,
)

from starmart.llm.arrays import lengths_to_offsets, concat_ranges
from starmart.llm.shards import assign_shard, compute_shard_boundaries
from starmart.llm.texts import text_or_empty
from starmart.llm.tokens import Vocabulary

_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)
_ID_TYPE = np.dtype("<u4")
_MAX_KEY = (1 << 63) - 1
_ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length and the penalties, in padding tokens, for splitting a document.

    Long sentences can be split every `long_sentence` tokens, so any text can be packed.
    """

    size: int = 2048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    order_col: str = "doc_id",
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each and pack them, returning one row per segment.

    A segment is the part of a document that falls in one sequence. Its columns are `doc_id`,
    `start` (token offset in the document), `length`, `ids` (little-endian uint32), `doc_tokens`,
    `sequence_id` and `offset`. Sorting by the last two gives the order of the integer column
    `order_col`. Sequence ids are not contiguous.

    Splits are optimal within shards of about `shard_bytes` of text and are independent of the
    input partitioning. The text is shuffled once.

    Null or empty text yields only `eos_id`, and long text spans multiple sequences. Duplicate
    rows are preserved. Null keys sort last, and ties are broken by id and a hash of the text.
    Other columns are ignored. Empty input produces no segments.
    """
    sort_key = coalesce(col(order_col).cast("long"), lit(_MAX_KEY))
    keyed_df = docs.select(
        sort_key.alias("key"),
        col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
    ).withColumn("salt", xxhash64("doc_id", "text"))
    boundaries = compute_shard_boundaries(
        keyed_df, col("key"), octet_length("text") + _ROW_BYTES, shard_bytes
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_documents(batches, vocabulary, eos_id)
        for shard, shard_docs in groupby(documents, lambda document: document.shard):
            next_sequence_id = shard << 32
            for doc_batch in _batch_by_token_count(shard_docs, shard_bytes):
                segments = _split_into_segments(
                    doc_batch, vocabulary, config, next_sequence_id
                )
                next_sequence_id = segments["sequence_id"][-1].as_py() + 1
                yield segments

    return (
        keyed_df.withColumn("shard", assign_shard(boundaries, col("key"), col("salt")))
        .repartition("shard")
        .sortWithinPartitions("shard", "key", "doc_id", "salt")
        .mapInArrow(pack_shards, _SEGMENT_SCHEMA)
    )


def assemble_sequences(
    segments: DataFrame, size: int = PackingConfig.size, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into sequences with columns `sequence_id`, `length` and `ids`.

    Sequences are padded to `size`, except for power-of-two lengths, which can be batched as is.
    """
    ordered_parts = array_sort(collect_list(struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(ordered_parts, lit(b""), lambda acc, part: concat(acc, part)).alias(
            "ids"
        ),
    )
    padded = rpad(
        "ids", size * _ID_TYPE.itemsize, lit(np.array(pad_id, _ID_TYPE).tobytes())
    )
    is_power_of_two = bit_count("length") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def find_optimal_splits(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the minimum-cost split points from the first to the last of the sorted `positions`.

    Each sequence has at most `max_length` tokens and costs its padding plus the penalty at its
    end: cost[j] = penalty[j] + max_length - position[j] + min(cost[i] + position[i]) over all i
    within `max_length` tokens before j. A monotonic queue gives this sliding-window minimum in
    amortised constant time. Ties prefer the later split.
    """
    predecessors = [0] * len(positions)
    window = deque([(positions[0], positions[0], 0)])
    for end in range(1, len(positions)):
        while window[0][1] < positions[end] - max_length:
            window.popleft()
        min_cost, _, predecessors[end] = window[0]
        cost = min_cost + max_length + penalties[end]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, positions[end], end))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _Document(NamedTuple):
    shard: int
    doc_id: int | None
    ids: np.ndarray


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[_Document]:
    eos = np.array([eos_id], _ID_TYPE)
    encode = vocabulary.encoder()
    for batch in batches:
        doc_keys = zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist())
        for doc_key, ids in zip(doc_keys, encode(batch["text"])):
            yield _Document(*doc_key, np.concatenate([ids, eos], dtype=_ID_TYPE))


def _batch_by_token_count(
    documents: Iterable[_Document], max_tokens: int
) -> Iterator[list[_Document]]:
    """Batch documents, flushing on reaching `max_tokens` so that oversized shards are streamed."""
    batch, token_count = [], 0
    for document in documents:
        batch.append(document)
        token_count += len(document.ids) + _ROW_BYTES // 2
        if token_count >= max_tokens:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


def _split_into_segments(
    documents: list[_Document],
    vocabulary: Vocabulary,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids = np.concatenate([document.ids for document in documents])
    doc_bounds = lengths_to_offsets(
        np.array([len(document.ids) for document in documents])
    )
    positions, penalties = _find_split_candidates(
        doc_bounds, vocabulary.sentence_ends(ids), config
    )
    splits = np.array(
        find_optimal_splits(positions.tolist(), penalties.tolist(), config.size)
    )

    segment_bounds = np.union1d(splits, doc_bounds)
    starts = segment_bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(bounds, starts, "right") - 1 for bounds in (doc_bounds, splits)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(
                [document.doc_id for document in documents], pa.int64()
            ).take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(segment_bounds),
            "ids": [segment.tobytes() for segment in np.split(ids, starts[1:])],
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": starts - splits[seq_idx],
        }
    )


def _find_split_candidates(
    doc_bounds: np.ndarray, is_sentence_end: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in ascending order, along with their penalties."""
    penalties = np.full(len(is_sentence_end) + 1, -1, np.int32)
    penalties[1:][is_sentence_end] = config.sentence_penalty
    penalties[doc_bounds] = 0
    natural_splits = np.flatnonzero(penalties >= 0)
    step = min(config.long_sentence, config.size)
    num_forced = (np.diff(natural_splits) - 1) // step
    forced_splits = np.repeat(natural_splits[:-1], num_forced) + step * concat_ranges(
        1, num_forced
    )
    penalties[forced_splits] = config.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
