"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return documents and preserve extra columns, regardless of their names.
Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from starmart.llm.credentials import (
    fit_randomness_model,
    mask_secrets,
    build_seed_samples,
)
from starmart.llm.duplicates import drop_near_duplicates
from starmart.llm.jobs import END_OF_DOCUMENT
from starmart.llm.language import fit_language_model, filter_by_language_score
from starmart.llm.mixing import MixtureConfig, mix_sources
from starmart.llm.packing import pack_documents
from starmart.llm.tokens import Vocabulary
from starmart.sources.parquet import read_table
from starmart.sources.scratch import materialize

# Balance the sources as evenly as an 80% token budget allows. Do not upsample: packing is
# ordered by ID, so copies of a document would end up in the same sequence.
MIXTURE = MixtureConfig(budget=0.8, entropy=1.0, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are mostly in languages absent from `lang`.

    Rows with a null `lang` are scored but excluded from training. If no row is labelled, all
    texts containing letters are kept. Duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster.

    Null IDs sort last. Null and blank texts form one cluster, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, passwords and random tokens, then recompute `n_chars`.

    All rows are kept, including duplicates. Null text stays null and gets a null `n_chars`.
    """
    masked_df = mask_secrets(docs, fit_randomness_model(build_seed_samples(docs)))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources according to `MIXTURE`.

    Null is treated as a separate source. Null or empty text counts as one token, and duplicate
    rows are counted individually.
    """
    nested_df = docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("rest")
    )
    columns = (
        col(name) if name == "text" else col("rest")[name].alias(name)
        for name in docs.columns
    )
    return mix_sources(nested_df, MIXTURE).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the chunks with their token IDs.

    Null or empty text yields only the end-of-document token. Duplicate rows are packed
    individually, and null IDs sort last.
    """
    return pack_documents(docs, Vocabulary(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


PIPELINE_STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
