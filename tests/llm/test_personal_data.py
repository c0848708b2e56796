"""Test detection and masking of plain and obfuscated PII. All addresses and numbers are fake."""

import hashlib
import random
import time

import pytest

from starmart.llm.jobs import personal_data_report
from starmart.llm.personal_data import (
    PERSONAL_KINDS,
    find_personal_data,
    mask_personal_data,
    scan_text,
)
from starmart.sources.parquet import read_table
from tests.compare import rows
from tests.llm.brute_force import find_plain_pii
from tests.llm.corpus import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)

OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(at)mail.example(.)org"),
    ("email", "jane dot doe AT example DOT com"),
    ("email", "jane.doe at example.com"),
    ("email", "juan arroba example punto com"),
    ("email", "j\u0430ne@ex\u0430mple.c\u043em"),
    ("email", "jane\uff20example\uff0ecom"),
    ("email", "ja\u200bne@exam\u00adple.com"),
    ("email", "o\ufb03ce @ example . com"),
    ("email", "jane&#64;example&#x2E;com"),
    ("email", "jane&commat;example&period;com"),
    ("email", "jane%40example.com"),
    ("email", "jane -at- example -dot- com"),
    ("email", "jane AT example.com"),
    ("email", "jane@ example.com"),
    ("email", "jane at mail dot example dot it"),
    ("email", "j a n e @ e x a m p l e . c o m"),
    ("email", "rené.müller@exämple.com"),
    ("email", "rene\u0301@example.com"),
    ("card", "4111 1l11 llI1 111l"),
    ("phone", "+1 2O2 555 O147"),
    ("phone", "plus double four double seven oh oh nine double oh triple one"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "four one one one 1111 one one one one 1 1 1 1"),
    ("card", "\U0001d7d2111\u20131111\u00a01111-111\u0661"),
    ("phone", "plus one 202 five five five zero one four seven"),
    ("phone", "+vier neun drei null fünf fünf fünf null eins zwei"),
]


@pytest.mark.parametrize("kind, disguised", OBFUSCATED_PII)
def test_obfuscated_span_maps_to_original_offsets(kind, disguised):
    prefix = "\U0001f600 \ufb01ve or\u200b six; write: "
    spans = [span for span in scan_text(f"{prefix}{disguised}; thanks") if span.hidden]
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com now",
        "meet @ 5.30 or at nine",
        "at this point one or two",
        "v1.2.3.400",
        "we are at this point in time",
        "but at some point it's over",
        "and at that point nobody knew",
        "look at the dot on the map",
        "we stayed at home . then it rained",
        "SHOP AT EXAMPLE.COM",
        "oh, a double one &amp; 50%25 off",
    ],
)
def test_ordinary_phrases_are_not_flagged(text):
    assert scan_text(text) == []


def test_complete_phone_number_excludes_trailing_number_word():
    assert scan_text("+1 202 555 0147 one more time") == [("phone", 0, 15, False)]


def test_plain_spans_match_brute_force_and_no_text_is_skipped(spark):
    rng = random.Random(1)
    fragments = [
        *"a.@+-_ (é",
        "0",
        "25",
        "256",
        "1.2",
        "4111 1111",
        "11111111",
        "+1 (202) 555",
        "b.c",
    ]
    words = [
        "one",
        "zwei",
        " ",
        " ",
        ".",
        " dot ",
        " at ",
        "a.b",
        "com",
        "plus ",
        "\u0430",
        " . ",
    ]
    texts = [text for _, text in OBFUSCATED_PII]
    for alphabet in (fragments, words, fragments + words):
        texts += [
            "".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(1_500)
        ]
    spans_by_id = collect_by_id(
        find_personal_data(make_documents(spark, texts)), "personal_data"
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_id[doc_id] if not span.hidden
        ] == find_plain_pii(text)
        assert list(map(tuple, spans_by_id[doc_id])) == scan_text(text)
    assert {span.kind for spans in spans_by_id.values() for span in spans} == set(
        PERSONAL_KINDS
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        " ",
        "1 ",
        "a.",
        "a@",
        "+1(",
        "one ",
        "a at ",
        "é",
        "oh ",
        "&#",
        "%41",
        "1l",
    ],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start = time.process_time()
    assert scan_text(unit * 60_000 + "; x@example.com")[-1].kind == "email"
    assert time.process_time() - start < 10


def test_masks_overlapping_spans_once(spark):
    texts = [None, "to j\u0430ne@example.com, +1 202 555 0147.", "nothing"]
    masked = collect_by_id(mask_personal_data(make_documents(spark, texts)), "text")
    assert masked == {0: None, 1: "to [EMAIL], [PHONE].", 2: "nothing"}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result = find_personal_data(docs)
    assert_only_adds_columns(docs, result, "personal_data")
    assert rows(result.select("personal_data").distinct()) == [([],)]
    assert find_personal_data(docs.limit(0)).collect() == []


def test_report_counts_and_hashes_plain_spans(spark, small_dir):
    def build_expected_row(text: str) -> tuple:
        spans = find_plain_pii(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PERSONAL_KINDS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    texts = sorted(
        collect_by_id(read_table(spark, small_dir, "documents"), "text").items()
    )
    assert rows(personal_data_report(spark, small_dir)) == [
        (doc_id, *build_expected_row(text)) for doc_id, text in texts
    ]
