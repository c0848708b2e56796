"""Test text statistics against brute force and boosted trees on held-out labels.

All low-quality sample text is synthetic.
"""

import random

import numpy as np

from starmart.llm.boosting import fit_forest
from starmart.llm.jobs import document_quality
from starmart.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm.brute_force import compute_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.marketplace import get_dataset_dir

LABEL_SCHEMA = "doc_id long, quality int"


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "É", "#|", " ", " ", "\n", "\r", "\x0b", "\xa0", "\x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    half_repeated = " ".join(map(str, [*range(20), *range(20), *range(100, 140)]))
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        half_repeated[:-4],
    ]
    docs = make_documents(spark, texts)
    scored = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    )

    def build_expected_row(text: str | None) -> tuple:
        counts = compute_text_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        return *counts, failed, not failed

    actual = rows(scored.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"))
    assert actual == [
        (doc_id, *build_expected_row(text)) for doc_id, text in enumerate(texts)
    ]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((2_000, 3))
    labels = (np.sin(9 * features).sum(axis=1) > 0).astype(float)
    forest = fit_forest(features, labels, np.array([1, -1, 0]), trees=30)

    def compute_deltas(feature_index: int) -> np.ndarray:
        sweeps = np.repeat(features[:50, None], 40, axis=1)
        sweeps[:, :, feature_index] = np.linspace(0, 1, 40)
        return np.diff(forest.probability(sweeps.reshape(-1, 3)).reshape(50, 40))

    assert compute_deltas(0).min() >= -1e-12 < 0.01 < compute_deltas(0).max()
    assert compute_deltas(1).max() <= 1e-12 and compute_deltas(1).min() < -0.01
    assert compute_deltas(2).min() < -0.01 and compute_deltas(2).max() > 0.01


def test_unconstrained_trees_learn_feature_interaction():
    features = np.random.default_rng(3).random((3_000, 2))
    labels = ((features[:, 0] > 0.4) ^ (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(features[:2_000], labels[:2_000], np.zeros(2, int))
    assert (
        np.mean((forest.probability(features[2_000:]) > 0.5) == labels[2_000:]) > 0.96
    )


def test_predicts_held_out_quality_labels(spark):
    docs, labels = (
        read_table(spark, get_dataset_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, fit_quality_model(docs, labels.where("doc_id % 3 > 0"))
    )
    true_labels = collect_by_id(labels.where("doc_id % 3 = 0"), "quality")
    scores = collect_by_id(scored, "quality_score")
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in true_labels.items()]
        )
        > 0.96
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    edge_case_labels = [(20, 1), (20, 1), (20, 0), (None, 1), (0, 0), (1, None)]
    labels = spark.createDataFrame(edge_case_labels, LABEL_SCHEMA)
    scored = score_quality(docs, fit_quality_model(docs, labels))
    assert_only_adds_columns(
        docs, scored, *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )
    assert (
        rows(scored.where("doc_id < 3").select("n_words", "kept")) == [(0, False)] * 3
    )
    empty_docs = docs.limit(0)
    assert (
        score_quality(empty_docs, fit_quality_model(empty_docs, labels)).collect() == []
    )


def test_job_computes_counts_for_every_document(spark, small_dir):
    texts = collect_by_id(read_table(spark, small_dir, "documents"), "text")
    actual = rows(document_quality(spark, small_dir).select("doc_id", *COUNT_COLUMNS))
    assert actual == [
        (doc_id, *compute_text_counts(text)) for doc_id, text in sorted(texts.items())
    ]
