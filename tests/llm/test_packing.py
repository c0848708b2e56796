"""Test that sequence packing round-trips exactly and split costs match a quadratic search."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest, lit, xxhash64
from tokenizers import Tokenizer

from starmart.llm import shards
from starmart.llm.jobs import packed_pieces
from starmart.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    assemble_sequences,
)
from starmart.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_sequences(pieces, max_length: int) -> list[tuple]:
    """Rebuild documents in packed order, asserting sequences are gapless and fit `max_length`."""
    documents, sequence_lengths = [], defaultdict(int)
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.start == len(documents[-1][2])
        sequence_lengths[piece.sequence_id] += piece.length
        documents[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert max(sequence_lengths.values()) <= max_length and all(
        n == len(ids) for _, n, ids in documents
    )
    return [(doc_id, ids) for doc_id, _, ids in documents]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *" \n\r\t\xa0\x85\x1c\x00.1é中\u0301\U0001f600",
        "'s",
        "the",
        "<|endoftext|>",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    texts += [generate_text(1), "ab" * 20_000, " " * 100_000 + "x"]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoded = Vocabulary(get_vocabulary_path(name)).encoder()(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_splits_minimize_total_cost(seed):
    rng, max_length = random.Random(seed), 20
    positions = [0, *accumulate(rng.randint(1, 12) for _ in range(60))]
    penalties = {position: rng.choice([0, 3, 25]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        steps = (
            min_cost[start] + max_length - (end - start)
            for start in min_cost
            if end - start <= max_length
        )
        min_cost[end] = min(steps) + penalties[end]
    steps = list(
        pairwise(find_optimal_splits(positions, list(penalties.values()), max_length))
    )
    assert all(0 < end - start <= max_length for start, end in steps)
    assert (
        sum(max_length - (end - start) + penalties[end] for start, end in steps)
        == min_cost[positions[-1]]
    )


def test_penalty_trades_off_document_splits_against_padding(spark, vocabulary):
    docs = make_documents(spark, ["One two three. Four five six. Seven eight nine"] * 8)
    split_df, unsplit_df = (
        pack_documents(docs, vocabulary, 1, PackingConfig(16, penalty))
        for penalty in (1, 100)
    )
    assert rows(unsplit_df.select("sequence_id", "length")) == [
        (n, 12) for n in range(8)
    ]
    pieces = split_df.collect()
    assert {p.sequence_id for p in pieces} == set(range(6))
    assert {p.start for p in pieces} == {0, 4, 8}


def test_preserves_order_and_token_ids_regardless_of_partitioning(
    spark, vocabulary, ids_of, configure
):
    texts = [generate_text(n, 5 + n * n % 300) for n in range(150)]
    docs = make_documents(spark, texts).withColumn("rank", -col("doc_id") * 10**12)
    pieces = pack_documents(
        docs, vocabulary, 1, PackingConfig(256), "rank", shard_bytes=20_000
    )
    assert unpack_sequences(pieces, 256) == [
        (n, ids_of(texts[n])) for n in reversed(range(150))
    ]
    expected = rows(pieces)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        rows(
            pack_documents(
                docs.repartition(5), vocabulary, 1, PackingConfig(256), "rank", 20_000
            )
        )
        == expected
    )


def test_hot_key_spans_multiple_shards_and_shard_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARDS", 20)
    key = greatest(col("id"), lit(5_000))
    df = spark.range(10_000)
    boundaries = shards.compute_shard_boundaries(df, key, lit(1), 100)
    shard_sizes = dict(
        rows(df.groupBy(shards.assign_shard(boundaries, key, xxhash64("id"))).count())
    )
    assert shard_sizes.keys() == set(range(20)) and max(shard_sizes.values()) < 1_100


def test_pads_sequences_unless_length_is_power_of_two(spark, vocabulary):
    pieces = pack_documents(
        make_documents(spark, ["a b c", "d", "e f g"]), vocabulary, 1, PackingConfig(7)
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces, 7, 9).collect()
    }
    assert (
        sequences[0].tolist() == [64, 275, 269, 1, 67, 1, 9] and len(sequences[1]) == 4
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary, ids_of):
    docs = make_edge_case_documents(spark)
    unpacked = unpack_sequences(pack_documents(docs, vocabulary, 1), 2048)
    assert sorted(unpacked, key=repr) == sorted(
        ((r[0], ids_of(r[1])) for r in make_edge_case_rows()), key=repr
    )
    assert [doc_id for doc_id, _ in unpacked] == [
        row[0] for row in make_edge_case_rows()
    ]
    assert pack_documents(docs.limit(0), vocabulary, 1).collect() == []


def test_job_packs_all_tokens_with_low_padding(spark, small_dir, ids_of):
    texts = collect_by_id(read_table(spark, small_dir, "documents"), "text")
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, small_dir).collect()
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start :][: p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.97 * 2048 * len({piece.sequence_id for piece in pieces})
