"""Threshold-scaled sketches of documents (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest 1 / `scale` of the hash range. Its size grows with
the text, and all texts use the same part of the range. So a short quotation can be found in a long
book, and the sketch of a collection is the union of its documents' sketches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    count,
    explode,
    explode_outer,
    lit,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from starmart.llm.arrays import to_list_array, lengths_to_offsets
from starmart.llm.texts import SHINGLE_WORDS, map_text_chunks, shingles
from starmart.operators.joins import lookup_join


def sketch(
    text: Column | str, scale: int = 8, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the fingerprint of the full text as an ascending array of 63-bit hashes.

    Case and whitespace are ignored. Identical texts get identical sketches, and null is treated as
    an empty string. A short text may have an empty sketch. This column expression does not depend
    on or affect any other row or column.
    """

    def compute_sketches(texts: list[str]) -> pa.Array:
        bags = shingles(texts, shingle_words)
        is_sampled = bags.hashes <= (2**64 - 1) // scale
        sizes = np.diff(lengths_to_offsets(is_sampled)[lengths_to_offsets(bags.sizes)])
        return to_list_array((bags.hashes[is_sampled] >> 1).view(np.int64), sizes)

    return map_text_chunks(text, compute_sketches, "array<long>")


def merge(a: Column | str, b: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(a, b))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles found in `reference`; null if `query` is empty."""
    return try_divide(array_size(array_intersect(query, reference)), array_size(query))


def sketch_to_hex(fingerprint: Column | str) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    digits = transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0"))
    return array_join(digits, "")


def estimate_containment(docs: DataFrame, collection: DataFrame) -> DataFrame:
    """Return the number of `hashes` per `doc_id` and their `containment` in the collection.

    Both inputs need a `sketch` column; extra columns are ignored. The collection's merged sketch
    stays distributed, so it can be any size. Rows with the same id, including null, are merged.
    Containment is null for an id without hashes, and no hash matches an empty collection.
    """
    collection_hashes = collection.select(
        explode("sketch").alias("hash"), lit(1).alias("found")
    )
    doc_hashes = docs.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    return (
        lookup_join(doc_hashes, collection_hashes.distinct(), "hash")
        .groupBy("doc_id")
        .agg(
            count("hash").alias("hashes"),
            try_divide(count("found"), count("hash")).alias("containment"),
        )
    )
