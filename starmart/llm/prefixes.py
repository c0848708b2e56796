"""Exact candidate generation for heavily overlapping texts using prefix filtering.

Shingles are ordered globally, rarest first (Xiao et al., WWW 2008). Two texts have no overlap
before their first shared shingle, so their remaining weights from that point bound their
similarity. Pages with the same template are thus paired on their content, not their boilerplate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline_outer, lit

from starmart.llm.arrays import to_list_array, records
from starmart.llm.probminhash import can_reach_threshold, compute_normalized_weights
from starmart.llm.texts import map_text_chunks, shingles
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize


def assign_prefix_buckets(
    texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each node's candidate `bucket`s, given texts with a unique `node` and a known `class`.

    Any two nodes of different classes whose similarity meets the threshold share a bucket in
    which at least one of them is an `anchor`.
    """
    prefixes = materialize(
        _extract_prefix_shingles(texts, shingle_size, threshold), "prefixes"
    )
    multi_class_buckets = (
        prefixes.groupBy("bucket")
        .agg(
            F.max("rest").alias("most"),
            (F.min("class") < F.max("class")).alias("contested"),
        )
        .where("contested")
    )
    suffix_weight = col("rest")
    return (
        lookup_join(prefixes, multi_class_buckets, "bucket", "inner")
        .where(can_reach_threshold(suffix_weight, col("most"), threshold))
        .select(
            "node",
            "bucket",
            can_reach_threshold(suffix_weight, suffix_weight, threshold).alias(
                "anchor"
            ),
        )
    )


def _extract_prefix_shingles(
    texts: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each text's possible first shared shingles, with the remaining weight as `rest`."""

    def build_weighted_shingles(chunk: list[str]) -> pa.Array:
        bags = shingles(chunk, shingle_size)
        entries = records(
            bucket=bags.hashes.view(np.int64), share=compute_normalized_weights(bags)
        )
        return to_list_array(entries, bags.sizes)

    entries = map_text_chunks(
        "text", build_weighted_shingles, "array<struct<bucket: long, share: double>>"
    )
    shingles_df = texts.select("node", "class", inline_outer(entries))
    shared_df = materialize(
        shingles_df.groupBy("bucket").count().where(col("count") > 1), "shingles"
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    return (
        lookup_join(shingles_df, shared_df, "bucket", "inner")
        .select(
            "node",
            "class",
            "bucket",
            F.sum("share").over(by_frequency_desc).alias("rest"),
        )
        .where(can_reach_threshold(col("rest"), lit(1.0), threshold))
    )
