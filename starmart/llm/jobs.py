"""Jobs that run each operator on a full table in a data directory, with our standard settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `pages` (page_id, url).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from starmart.llm.credentials import (
    find_secrets,
    fit_randomness_model,
    build_seed_samples,
)
from starmart.llm.duplicates import cluster_near_duplicates
from starmart.llm.fingerprints import sketch
from starmart.llm.language import fit_language_model, identify_language
from starmart.llm.mixing import mix_sources
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import PERSONAL_KINDS, find_personal_data
from starmart.llm.quality import COUNT_COLUMNS, fit_quality_model, score_quality
from starmart.llm.tokens import Vocabulary
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from starmart.llm.urls import ALLOW, BLOCK, filter_urls, fit_url_model, build_seed_urls
from starmart.sources.parquet import read_table

END_OF_DOCUMENT = 1

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and tree model."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document. The counts and digest exclude obfuscated spans."""
    detections = find_personal_data(read_table(spark, data_dir, "documents"))
    unobfuscated = F.filter("personal_data", lambda span: ~span["hidden"])
    return detections.select(
        "doc_id",
        *_span_report_columns(col("personal_data"), unobfuscated, PERSONAL_KINDS),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed training sequences, with a checksum."""
    segments = pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(), END_OF_DOCUMENT
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document. The counts and digest cover the three fixed patterns."""
    docs = read_table(spark, data_dir, "documents")
    detections = find_secrets(docs, fit_randomness_model(build_seed_samples(docs)))
    kinds = ("assign", "access", "hex")
    pattern_spans = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
    return detections.select(
        "doc_id", *_span_report_columns(col("secrets"), pattern_spans, kinds)
    )


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint for later containment checks."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", sketch("text").alias("sketch"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its matching rule, falling back to the classifier."""
    pages = read_table(spark, data_dir, "pages")
    classified = filter_urls(pages, URL_RULES, fit_url_model(build_seed_urls(spark)))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(docs["doc_id"].cast("string")) % 3).eqNullSafe(1)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.where(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity: 0 is non-toxic, 1 mildly toxic, 2 severely toxic."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels, "toxic", split_flags=2)
    )
    return scored.select("doc_id", "toxic", "toxic_probability", "severity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the sources into a corpus-sized mixture, with one row per document occurrence."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "tokens", "epoch", "position", "source_weight", "exponent"
    )


JOBS = {
    "quality": document_quality,
    "duplicates": duplicate_classes,
    "personal-data": personal_data_report,
    "packing": packed_pieces,
    "secrets": secret_report,
    "fingerprints": document_sketches,
    "urls": url_verdicts,
    "languages": document_languages,
    "toxicity": document_toxicity,
    "mixing": source_mix,
}


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def format_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
