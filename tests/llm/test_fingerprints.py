"""Test sketch estimates against exact shingle overlap."""

import pytest
from pyspark.sql.functions import lit, size

from starmart.llm.fingerprints import (
    sketch_to_hex,
    containment,
    estimate_containment,
    merge,
    sketch,
)
from tests.compare import rows
from tests.llm.brute_force import compute_shingle_weights
from tests.llm.corpus import (
    LONG_TEXT,
    assert_only_adds_columns,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text = generate_text(1, 4_000) + " over and over" * 9
    full, scaled = (
        make_documents(spark, [text])
        .select(sketch("text", 1), sketch("text", 8))
        .first()
    )
    assert len(full) == len(compute_shingle_weights(text)) and full == sorted(full)
    assert scaled == [value for value in full if value < 2**63 // 8]
    assert len(scaled) == pytest.approx(len(full) / 8, rel=0.15)


@pytest.mark.parametrize("own_words", [0, 500, 3_000])
def test_estimates_containment_of_excerpt_in_long_text(spark, own_words):
    text = (
        " ".join(LONG_TEXT.upper().split()[9_000:10_000])
        + " "
        + generate_text(5, own_words, "de")
    )
    shingles = compute_shingle_weights(text).keys()
    source_shingles = compute_shingle_weights(LONG_TEXT).keys()
    a, b = sketch("text"), sketch(lit(LONG_TEXT))
    a_in_b, b_in_a = (
        make_documents(spark, [text])
        .select(containment(a, b), containment(b, a))
        .first()
    )
    assert a_in_b == pytest.approx(
        len(shingles & source_shingles) / len(shingles), abs=0.08
    )
    assert b_in_a == pytest.approx(
        len(shingles & source_shingles) / len(source_shingles), abs=0.005
    )


def test_merged_sketch_represents_union_of_texts(spark):
    a, b, c = (generate_text(n, 2_000) for n in (1, 2, 3))
    docs = make_documents(spark, [a, b, f"{a} {b}", f"{b} {c}", c]).withColumn(
        "sketch", sketch("text")
    )
    merged = merge(sketch(lit(a)), sketch(lit(b)))
    pairwise = rows(
        docs.select("doc_id", size("sketch"), containment("sketch", merged))
    )
    assert rows(estimate_containment(docs, docs.where("doc_id < 2"))) == pairwise
    assert [row[2] for row in pairwise] == pytest.approx([1, 1, 1, 0.5, 0], abs=0.06)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    sketched = docs.withColumn("sketch", sketch("text"))
    assert_only_adds_columns(docs, sketched, "sketch")
    blank_results = sketched.where("doc_id < 3").select(
        sketch_to_hex("sketch"), containment("sketch", "sketch")
    )
    assert rows(blank_results) == [("", None)] * 3
    assert (
        len(set(rows(sketched.where("doc_id = 20").select(sketch_to_hex("sketch")))))
        == 2
    )
    containment_by_id = {
        row[0]: row[2]
        for row in rows(estimate_containment(sketched, sketched.limit(0)))
    }
    assert (containment_by_id[0], containment_by_id[20], containment_by_id[None]) == (
        None,
        0,
        0,
    )
    assert estimate_containment(sketched.limit(0), sketched).collect() == []
