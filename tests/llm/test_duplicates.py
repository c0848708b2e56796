"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from starmart.llm import duplicates
from starmart.llm.arrays import GOLDEN_GAMMA, mix64
from starmart.llm.duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starmart.llm.jobs import duplicate_classes
from starmart.llm.prefixes import assign_prefix_buckets
from starmart.llm.probminhash import (
    SimilarityVerifier,
    probability_jaccard,
    compute_signatures,
)
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_phrase(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(num_words))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile verified during the test."""
    sizes, original_verify = [], duplicates._verify

    def verify_spy(tiles, *args):
        sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_verify(tiles, *args)

    monkeypatch.setattr(duplicates, "_verify", verify_spy)
    return sizes


def test_register_match_rate_approximates_probability_jaccard():
    rng = np.random.default_rng(1)
    x, y = (
        dict(zip(range(start, start + 30), rng.random(30) ** 3 + 0.01))
        for start in (0, 6)
    )
    expected = brute_force.probability_jaccard(x, y)
    normalized_weights = (
        np.array([w[key] for key in range(6, 30)]) / sum(w.values()) for w in (x, y)
    )
    assert probability_jaccard(*normalized_weights) == pytest.approx(expected)

    weights = np.array([*x.values(), *(7 * weight for weight in y.values())])
    a, b = compute_signatures(
        mix64(np.array([*x, *y])), weights, np.array([30, 30]), 8_192
    )
    assert np.mean(a == b) == pytest.approx(expected, abs=0.02)


def test_early_stopping_does_not_change_signatures():
    hashes = mix64(np.arange(1, 41))
    weights = np.linspace(1, 5, 40)
    num_registers = 16
    bits = mix64(hashes + GOLDEN_GAMMA * np.arange(1, 2_000, dtype=np.uint64)[:, None])
    arrivals = np.cumsum(-np.log(((bits >> 24) + 0.5) / 2.0**40), axis=0) / weights
    targets = (bits & 0xFFFFFF) * num_registers >> 24
    first_arrivals = np.array(
        [np.where(targets == n, arrivals, np.inf).min(0) for n in range(num_registers)]
    )
    expected = [
        hashes[doc_slice][first_arrivals[:, doc_slice].argmin(axis=1)]
        for doc_slice in (slice(2), slice(2, 40))
    ]
    assert np.array_equal(
        compute_signatures(hashes, weights, np.array([2, 38]), num_registers), expected
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(15)]
    verifier = SimilarityVerifier([" ".join(words[:n]) for n in (12, 14, 15)], 5, 0.8)
    assert list(verifier.similar(0, np.array([1, 2]))) == [1]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("block_bytes", [5_000, 1 << 20])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(0), rng.randrange(7), rng) for _ in range(90)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(n, rng.randrange(2, 40))}"
        for n in range(10, 50)
    ]
    texts += [
        generate_text(2, 60) + "\nthe same line over and over" * n
        for n in (0, 1, 3, 9, 200)
    ]
    edit_chain = [generate_text(3)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts += [
        *edit_chain,
        generate_text(4),
        generate_text(4).upper(),
        "a b",
        "a  b",
        "a b c",
    ]
    rng.shuffle(texts)

    expected = brute_force.classes(dict(enumerate(texts)))
    cluster_sizes = Counter(expected.values())
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_bytes=block_bytes)
    )
    assert rows(clusters) == [
        (doc_id, label, cluster_sizes[label]) for doc_id, label in expected.items()
    ]


def test_large_cluster_uses_small_tiles_and_scales_linearly(spark, tile_sizes):
    suffix = when(col("id") % 2 == 0, col("id"))
    text = concat_ws(" ", lit(generate_text(0, 80)), suffix).alias("text")
    docs = spark.range(6_000).select(col("id").alias("doc_id"), text)
    clusters = cluster_near_duplicates(docs, SimilarityConfig(block_bytes=50_000))
    assert rows(clusters.drop("doc_id").distinct()) == [(0, 6_000)]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3 * 3_000


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, tile_sizes):
    texts = [
        f"{make_phrase('template', 100)} {make_phrase(f'page{n // 2}', 22)} {n}"
        for n in range(3_000)
    ]
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_bytes=50_000)
    )
    assert rows(clusters) == [(n, n - n % 2, 2) for n in range(3_000)]
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 4 * 3_000


def test_prefix_buckets_cover_every_similar_pair_with_an_anchor(spark):
    rng = random.Random(5)
    template = make_phrase("template", 44)
    texts = [
        f"{template} {make_phrase(f'page{n % 25}', rng.randrange(16))}"
        for n in range(60)
    ]
    texts += [template + " again and again and" * n for n in range(8)]
    texts += [f"{template} {make_phrase('borderline', 10)}", "", None]
    nodes = make_documents(spark, texts).withColumns(
        dict.fromkeys(("node", "class"), col("doc_id"))
    )
    bucket_members = assign_prefix_buckets(nodes, 5, 0.8).collect()
    candidate_pairs = {
        frozenset([a.node, b.node])
        for a, b in combinations(bucket_members, 2)
        if a.bucket == b.bucket and (a.anchor or b.anchor)
    }
    weights = [brute_force.compute_shingle_weights(text) for text in texts]
    similar_pairs = {
        frozenset([a, b])
        for a, b in combinations(range(len(texts)), 2)
        if brute_force.probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9
    }
    assert frozenset([60, 68]) in similar_pairs <= candidate_pairs


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    singletons = [(n, n, 1) for n in range(3, 8)]
    duplicate_id_rows = [(20, 20, 1), (20, 20, 2), (20, 20, 2)]
    expected = [
        (0, 0, 4),
        (1, 0, 4),
        (2, 0, 4),
        *singletons,
        *duplicate_id_rows,
        (None, 0, 4),
        (None, None, 1),
    ]
    assert rows(cluster_near_duplicates(docs)) == expected

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in rows(deduplicated)] == [0, 3, 4, 5, 6, 7, 20, 20, None]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    texts = collect_by_id(read_table(spark, small_dir, "documents"), "text")
    assert collect_by_id(
        duplicate_classes(spark, small_dir), "class_id"
    ) == brute_force.classes(texts)
