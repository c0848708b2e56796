"""Test language identification on held-out texts and Viterbi against an exhaustive search."""

import zlib
from itertools import product

import numpy as np
import pytest

from starmart.llm.jobs import document_languages
from starmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    viterbi,
)
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.marketplace import get_dataset_dir


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    return fit_language_model(
        table(spark, [*training_rows, (0, "我们在学校学习中文" * 9, "zh")])
    )


def test_viterbi_finds_optimal_path():
    lengths = np.array([3, 0, 7, 1, 7, 5])
    penalty = 0.8
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    states = viterbi(scores, lengths, penalty)
    for doc_scores, actual_path in zip(
        np.hsplit(scores, offsets), np.split(states, offsets)
    ):
        word_indices = np.arange(len(actual_path))
        paths = (
            np.array(path, int) for path in product(range(3), repeat=len(actual_path))
        )
        best_path = max(
            paths,
            key=lambda p: doc_scores[p, word_indices].sum()
            - penalty * np.sum(p[1:] != p[:-1]),
        )
        assert actual_path.tolist() == best_path.tolist()


@pytest.mark.parametrize("penalty", [0.0, 2.0, 25.0, 1e4])
@pytest.mark.parametrize("piece_words", [1, 7, 64])
def test_chunking_does_not_change_viterbi_path(penalty, piece_words):
    def decode_sequentially(scores: np.ndarray) -> list[int]:
        totals = [np.zeros(len(scores))]
        for word_scores in scores.T:
            totals.append(
                word_scores + np.maximum(totals[-1], totals[-1].max() - penalty)
            )
        path = []
        for total in totals[:0:-1]:
            keep_state = path and total[path[-1]] >= total.max() - penalty
            path.append(path[-1] if keep_state else total.argmax())
        return path[::-1]

    lengths = np.array([0, 300, 1, 64, 0, 65, 128, 0])
    scores = (
        np.random.default_rng(2).integers(-2, 3, (4, lengths.sum())).astype(np.float32)
    )
    scores_per_doc = np.hsplit(scores, np.cumsum(lengths)[:-1])
    expected = [
        state
        for doc_scores in scores_per_doc
        for state in decode_sequentially(doc_scores)
    ]
    assert viterbi(scores, lengths, penalty, piece_words).tolist() == expected


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [
        generate_text(50, 20, "en"),
        generate_text(51, 60, "de"),
        generate_text(52, 15, "ru"),
        "学习中文我们在学校",
    ]
    text = "\U0001f600 " + " 12 ".join(parts)
    (prediction,) = identify_language(make_documents(spark, [text]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in prediction.lang_spans]
    assert spans == list(
        zip(["en", "de", "ru", "zh"], (part.rstrip(".") for part in parts))
    )
    assert prediction.lang_pred == "de" and 0.5 < prediction.score < 0.8


def test_penalty_prevents_language_switch_on_short_foreign_word(spark, model):
    docs = make_documents(spark, [f"{generate_text(1, 9)} ung {generate_text(2, 9)}"])
    for penalty, expected in ((25, ["en"]), (1, ["en", "de", "en"])):
        spans = identify_language(docs, model, penalty).first().lang_spans
        assert [span.lang for span in spans] == expected


def test_rejects_gibberish_unknown_scripts_and_texts_without_letters(spark, model):
    docs = make_documents(
        spark,
        [generate_text(60), "xqzv jjkq vvxz " * 9, "καλημέρα κόσμε", "12 + 3", None],
    )
    labels = collect_by_id(identify_language(docs, model), "lang_pred")
    assert {labels[1], labels[2]} <= set(model.languages) and labels[3] == labels[
        4
    ] == "und"
    assert filter_by_language_score(docs, model).collect() == docs.head(1)


def test_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [generate_text(1), "中文", "12 + 3", "", None])
    assert filter_by_language_score(
        docs, fit_language_model(docs)
    ).collect() == docs.head(2)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs)
    predictions = identify_language(docs, model)
    assert_only_adds_columns(docs, predictions, "lang_pred", "score", "lang_spans")
    undetermined = predictions.where("lang_pred = 'und'").select(
        "doc_id", "score", "lang_spans"
    )
    assert rows(undetermined) == [(doc_id, 0, []) for doc_id in (0, 1, 2, 4, None)]
    assert predictions.where("lang != lang_pred").isEmpty()
    assert filter_by_language_score(docs, model).dtypes == docs.dtypes

    untrained_model = fit_language_model(docs.limit(0))
    assert set(
        collect_by_id(identify_language(docs, untrained_model), "lang_pred").values()
    ) == {"und"}
    assert identify_language(docs.limit(0), model).collect() == []
    assert (
        identify_language(make_documents(spark, [None]), model).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(docs, max_languages=1)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = collect_by_id(
        read_table(spark, get_dataset_dir("sf0.01"), "documents"), "lang"
    )
    predictions = document_languages(spark, get_dataset_dir("sf0.01")).collect()
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
