"""Test the corpus pipeline, feeding each stage the previous one's output. The token is fake."""

from collections import Counter

from pyspark.sql.functions import length, lit

from corpus_pipeline import PIPELINE_STAGES, run
from starmart.sources.parquet import overwrite_table
from starmart.sources.scratch import materialize
from tests.llm.corpus import make_edge_case_documents, generate_text, table


def test_each_stage_applies_its_transformation(spark):
    clean_rows = [
        (n, generate_text(n), "en", "web" if n < 80 else "books") for n in range(100)
    ]
    text_with_secret = f'{generate_text(200)} token = "0123456789abcdef0123"'
    dirty_texts = [
        None,
        "1 2 3",
        generate_text(7),
        generate_text(8) + " ly",
        text_with_secret,
    ]
    docs = table(
        spark,
        clean_rows
        + [(n, text, "en", "books") for n, text in enumerate(dirty_texts, 100)],
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    results = {}
    for name, stage in PIPELINE_STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = materialize(stage(spark, docs, "unused"), name)
        results[name] = docs.collect()

    ids_by_stage = {
        name: sorted(row.doc_id for row in output_rows)
        for name, output_rows in results.items()
    }
    assert ids_by_stage["language"] == [*range(100), 102, 103, 104]
    assert ids_by_stage["near_duplicates"] == [*range(100), 104]
    expected_texts = {row[0]: row[1] for row in clean_rows} | {
        104: f'{generate_text(200)} token = "[SECRET]"'
    }
    assert {row.doc_id: row.text for row in results["secrets"]} == expected_texts
    assert all(row.n_chars == len(row.text) for row in results["secrets"])

    source_counts = Counter(row.source for row in results["mixing"])
    assert source_counts["books"] == 21 and 58 <= source_counts["web"] <= 61
    assert set(results["mixing"]) <= set(results["secrets"])
    assert sorted(set(ids_by_stage["packing"])) == ids_by_stage["mixing"]


def test_each_stage_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).withColumn("n_chars", lit(None).cast("long"))
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, "unused")
        output_rows = result.collect()
        assert output_rows
        if name != "packing":
            assert result.dtypes == docs.dtypes
            assert {value for row in output_rows for value in row[4:-1]} == {"extra"}


def test_empty_input_produces_no_pieces(spark, tmp_path):
    overwrite_table(table(spark, []), str(tmp_path), "documents")
    pieces = run(spark, str(tmp_path))
    assert "ids_crc32" in pieces.columns and pieces.collect() == []
