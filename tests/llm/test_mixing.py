"""Test that source mixing meets the entropy target, epoch limit and per-source token budgets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm.jobs import source_mix
from starmart.llm.mixing import MixtureConfig, mix_sources
from tests.compare import rows
from tests.llm.corpus import assert_only_adds_columns, make_edge_case_documents

SIZES = np.array([8_000.0, 1_500.0, 400.0, 100.0])
ONE_EACH = np.ones(4)


def weights(exponent: float, sizes: np.ndarray = SIZES) -> np.ndarray:
    return sizes**exponent / np.sum(sizes**exponent)


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 4000 THEN 'web' WHEN id < 4800 THEN 'books' END AS source"
    )
    text_expr = "repeat('a ', int(id % 20)) AS text"
    return spark.range(5_000).selectExpr("id AS doc_id", text_expr, source_expr)


def test_uses_largest_exponent_that_meets_entropy_target():
    proportions = weights(
        MixtureConfig(entropy=0.9, max_epochs=100).exponent(SIZES, ONE_EACH)
    )
    assert -np.sum(proportions * np.log(proportions)) / np.log(4) == pytest.approx(0.9)
    assert MixtureConfig(entropy=0.2).exponent(SIZES, ONE_EACH) == 1
    assert MixtureConfig().exponent(SIZES[:1], ONE_EACH[:1]) == 1


def test_max_epochs_takes_precedence_over_entropy_target():
    proportions = weights(
        MixtureConfig(budget=2, entropy=1, max_epochs=5).exponent(SIZES, ONE_EACH)
    )
    assert np.max(2 * SIZES.sum() * proportions / SIZES) == pytest.approx(5)
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)


@pytest.mark.usefixtures("many_tasks")
def test_sources_meet_budgets_in_epoch_order_and_interleave_evenly(docs):
    samples = mix_sources(docs, MixtureConfig(max_epochs=3.5), block_rows=16).collect()
    by_source = defaultdict(list)
    for row in samples:
        by_source[row.source].append(row)
    doc_counts = {"web": 4_000, "books": 800, None: 200}
    token_counts = 10.5 * np.array(list(doc_counts.values()))
    for (source, doc_count), weight in zip(
        doc_counts.items(), weights(samples[0].exponent, token_counts)
    ):
        source_rows = sorted(by_source[source], key=lambda row: row.position)
        assert source_rows[0].source_weight == pytest.approx(weight)
        assert sum(row.tokens for row in source_rows) == pytest.approx(
            weight * token_counts.sum(), abs=10
        )
        first_decile_tokens = sum(
            row.tokens for row in source_rows if row.position < token_counts.sum() / 10
        )
        assert first_decile_tokens == pytest.approx(
            weight * token_counts.sum() / 10, abs=11
        )
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert [row.epoch for row in source_rows] == [
            n // doc_count for n in range(len(source_rows))
        ]
    first_epoch, second_epoch = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and source_rows[-1].epoch == 3


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    mixed = rows(mix_sources(docs))
    assert (
        rows(mix_sources(docs.repartition(3)))
        == mixed
        != rows(mix_sources(docs, seed=1))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(docs, MixtureConfig(entropy=0))
    assert_only_adds_columns(
        docs, mixed, "tokens", "epoch", "position", "source_weight", "exponent"
    )
    assert mix_sources(docs.limit(0)).collect() == []


def test_job_meets_entropy_target(spark, small_dir):
    token_counts = Counter()
    for row in source_mix(spark, small_dir).collect():
        token_counts[row.source] += row.tokens
    proportions = weights(1, np.array(list(token_counts.values())))
    assert -np.sum(proportions * np.log(proportions)) / np.log(len(proportions)) > 0.985
