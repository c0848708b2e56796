"""Test ordinal regression against known parameters and toxicity scoring on held-out labels.

All insults are made-up words.
"""

import numpy as np
import pytest

from starmart.llm.jobs import document_toxicity
from starmart.llm.ordinal import SparseRows, fit_ordinal
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm.corpus import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.marketplace import get_dataset_dir

LABEL_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-0.5, 1.0, 2.5]
    dense = rng.poisson(0.6, (20_000, 3)).astype(float)
    grades = 2 * np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense[dense > 0], dense.shape)
    model = fit_ordinal(features, grades, ridge=0.01, lasso=0.01)
    assert model.grades.tolist() == [0, 2, 4, 6]
    assert [*model.weights, *model.thresholds] == pytest.approx(
        weights + thresholds, abs=0.1
    )
    probabilities = model.probabilities(features)
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_expected_severity_matches_grades_of_unseen_texts(spark):
    insults = ["", "grubbo", "vilpox", "Zorgak"]
    docs = make_documents(
        spark, [f"{generate_text(n, 30)} {insults[n % 4]}" for n in range(240)]
    )
    labels = spark.createDataFrame([(n, n % 4) for n in range(200)], LABEL_SCHEMA)
    scored = score_toxicity(
        docs.where("doc_id >= 200"), fit_toxicity_model(docs, labels)
    )
    expected = {n: n % 4 for n in range(200, 240)}
    assert collect_by_id(scored, "severity") == pytest.approx(expected, abs=0.3)


def test_predicts_held_out_toxicity_labels(spark):
    docs, labels = (
        read_table(spark, get_dataset_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(
        docs, labels.where("doc_id % 5 > 0"), "toxic", split_flags=2
    )
    predictions = collect_by_id(
        score_toxicity(docs.where("doc_id % 5 = 0"), model), "toxic"
    )
    true_labels = collect_by_id(labels.where("doc_id % 5 = 0"), "toxic")
    assert model.regression.grades.tolist() == [0, 1, 2]
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, is_toxic in true_labels.items()
                if is_toxic
            ]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id, is_toxic in true_labels.items()
                if not is_toxic
            ]
        )
        < 0.01
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    edge_case_labels = [(20, 1), (20, 1), (20, 0), (None, 1), (0, 0), (1, None)]
    labels = spark.createDataFrame(edge_case_labels, LABEL_SCHEMA)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels, split_flags=2))
    assert_only_adds_columns(docs, scored, "toxic", "toxic_probability", "severity")
    assert rows(scored.where("doc_id < 3").select("toxic")) == [(False,)] * 3

    untrained_model = fit_toxicity_model(docs.limit(0), labels, split_flags=2)
    assert set(
        collect_by_id(score_toxicity(docs, untrained_model), "severity").values()
    ) == {0}
    assert score_toxicity(docs.limit(0), untrained_model).collect() == []


def test_job_scores_every_document(spark, small_dir):
    scored = document_toxicity(spark, small_dir).collect()
    assert len(scored) == read_table(spark, small_dir, "documents").count()
    assert all(0 <= row.toxic_probability <= row.severity <= 2 for row in scored)
