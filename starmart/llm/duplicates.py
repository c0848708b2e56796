"""Cluster exact and near-duplicate documents.

1. Identical texts are deduplicated into one node, with one LSH bucket per ProbMinHash band.
2. Nodes that share a bucket are candidates. They are partitioned into blocks of bounded size, with
   likely matches co-located. A tile covers one or two blocks and receives only the texts that have
   a candidate in it. A task verifies a tile exactly and returns a spanning forest, never all pairs.
3. Large buckets are first linked within random tiles. Most of their members then share a cluster,
   and only the outliers need step 2, so a huge group of near duplicates costs linear work.
4. A bucket that still has many outliers holds related texts below the similarity threshold, such
   as pages from one template. Prefix filtering splits it into small buckets without losing edges.
5. Clusters are the connected components of the similarity graph.

No bucket is capped: every candidate pair is verified, is pruned by an exact bound, or is
already known to share a cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha1,
    shiftright,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starmart.functions.parsing import named
from starmart.llm.arrays import to_list_array
from starmart.llm.prefixes import assign_prefix_buckets
from starmart.llm.probminhash import SimilarityVerifier, compute_lsh_buckets
from starmart.llm.texts import SHINGLE_WORDS, map_text_chunks, text_or_empty
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import sort_within_groups, running_sum
from starmart.operators.rows import top_n_per_key
from starmart.sources.scratch import materialize

_ROW_BYTES = 512
_LARGE_BUCKET_BLOCKS = 4
_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands: by
    default 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. `block_bytes` only affects how the
    work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 1 << 20

    @property
    def crowd_bytes(self) -> int:
        """Bucket size in bytes above which comparing all pairs is too expensive."""
        return _LARGE_BUCKET_BLOCKS * self.block_bytes


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the minimum id in its cluster) and `class_size`.

    Texts are linked if the probability Jaccard similarity of their word shingles is at least the
    threshold, ignoring case and whitespace; a cluster is a connected component. Texts are never
    truncated. A text too short for a shingle matches only texts with the same words, and null,
    empty and blank texts form one cluster. Duplicate rows each get a result and each count toward
    the size. `class_id` is null only if all ids in the cluster are null. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = _cluster_distinct_texts(docs, likeness)
    clusters = lookup_join(
        texts.select("digest", "class"), _summarize_clusters(texts), "class"
    )
    rows = lookup_join(
        docs.select("doc_id", _text_digest().alias("digest")), clusters, "digest"
    )
    return rows.select("doc_id", col("first.doc_id").alias("class_id"), "class_size")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster from `cluster_near_duplicates`, with all its columns.

    The row with the minimum id is kept, nulls last; ties are broken by the text digest, then by
    the other columns. Identical rows are deduplicated too.
    """
    representative_keys = _summarize_clusters(
        _cluster_distinct_texts(docs, likeness)
    ).select("first")
    other_columns = struct(*(named(name) for name in docs.columns if name != "text"))
    rows = docs.select(
        _dedup_sort_key(_text_digest()).alias("first"),
        struct("*").alias("doc"),
        to_json(other_columns).alias("others"),
    )
    grouped = rows.join(representative_keys, "first", "left_semi").groupBy("first")
    return grouped.agg(min_by("doc", "others").alias("doc")).select("doc.*")


def _text_digest() -> Column:
    return substring(unhex(sha1(text_or_empty("text"))), 1, 16)


def _dedup_sort_key(digest: Column) -> Column:
    return struct(isnull("doc_id").alias("nameless"), "doc_id", digest.alias("digest"))


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    return texts.groupBy("class").agg(
        F.min(_dedup_sort_key(col("digest"))).alias("first"),
        F.sum("copies").alias("class_size"),
    )


def _cluster_distinct_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each distinct text's `digest`, minimum `doc_id`, `copies` and cluster (`class`)."""
    rows = docs.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty("text").alias("text")
    )
    nodes = _build_sketched_nodes(rows, likeness)
    members = _find_shared_buckets(nodes)
    candidates = _with_texts(
        lookup_join(nodes, members.select("node").distinct(), "node", "semi"), rows
    )

    initial_edges = materialize(
        _verify(_assign_large_bucket_tiles(members, likeness), candidates, likeness),
        "links",
    )
    known = connected_components(initial_edges)
    tiles = _assign_remaining_tiles(
        _split_large_buckets(members, known, candidates, likeness), known, likeness
    )
    components = connected_components(
        initial_edges.union(_verify(tiles, candidates, likeness))
    )
    return lookup_join(nodes, components, "node").withColumn(
        "class", coalesce("component", "node")
    )


def _build_sketched_nodes(rows: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_buckets(texts: list[str]) -> pa.Array:
        keys = compute_lsh_buckets(
            texts, likeness.shingle_words, likeness.bands, likeness.band_rows
        )
        return to_list_array(keys.ravel(), np.full(len(texts), likeness.bands))

    sketched = rows.select(
        "doc_id",
        "digest",
        (octet_length("text") + _ROW_BYTES).alias("bytes"),
        map_text_chunks("text", compute_buckets, "array<long>").alias("buckets"),
    )
    nodes = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("bytes", "buckets")),
    )
    # Sort first so that node ids are deterministic across task retries.
    sorted_nodes = nodes.sortWithinPartitions("digest")
    return materialize(
        sorted_nodes.withColumn("node", monotonically_increasing_id()), "sketches"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and `bucket`, for buckets with more than one member."""
    members = nodes.select("node", "bytes", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("members"), F.sum("bytes").alias("bucket_bytes")
    )
    shared_buckets = bucket_stats.where(col("members") > 1).drop("members")
    return materialize(
        lookup_join(members, shared_buckets, "bucket", "inner"), "buckets"
    )


def _with_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Join nodes to their texts. A fixed-size bitmap keeps most other texts out of the shuffle."""
    bit = pmod(xxhash64("doc_id"), lit(_FILTER_BITS))
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    bitmap = nodes.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    is_set = (col("word") == word) & (col("bits").bitwiseAND(mask) != 0)
    prefiltered = rows.join(broadcast(bitmap), is_set, "left_semi")

    join_key = _dedup_sort_key(col("digest")).alias("name")
    texts = prefiltered.select(join_key, "text").dropDuplicates(["name"])
    return materialize(
        nodes.select(join_key, "node", "buckets").join(texts, "name"), "candidates"
    )


def _assign_large_bucket_tiles(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Hash each member of a large bucket into up to two tiles; the overlap connects the tiles."""
    large_buckets = members.where(col("bucket_bytes") > likeness.crowd_bytes)
    top_buckets = top_n_per_key(
        large_buckets, ["node"], [desc("bucket_bytes"), "bucket"], 2, "rank"
    )
    salt = pmod(
        xxhash64("bucket", "node"),
        ceil(top_buckets.bucket_bytes / likeness.block_bytes),
    )
    return top_buckets.select(
        array("bucket", salt).alias("tile"),
        "node",
        salt.alias("block"),
        col("node").alias("class"),
    )


def _split_large_buckets(
    members: DataFrame,
    known: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Replace buckets that have too much text outside their largest cluster with prefix buckets."""
    large_buckets = lookup_join(
        members.where(col("bucket_bytes") > likeness.crowd_bytes), known, "node"
    )
    large_buckets = large_buckets.withColumn("class", coalesce("component", "node"))
    cluster_sizes = large_buckets.groupBy("bucket", "class").agg(
        F.sum("bytes").alias("bytes")
    )
    outliers = cluster_sizes.groupBy("bucket").agg(
        (F.sum("bytes") - F.max("bytes")).alias("bytes")
    )
    buckets_to_split = materialize(
        outliers.where(outliers.bytes > likeness.crowd_bytes).drop("bytes"), "crowds"
    )

    lsh_members = members.select("node", "bytes", "bucket", lit(True).alias("anchor"))
    if buckets_to_split.isEmpty():
        return lsh_members
    nodes = (
        lookup_join(large_buckets, buckets_to_split, "bucket", "semi")
        .select("node", "bytes", "class")
        .distinct()
    )
    texts = materialize(
        nodes.join(candidates.select("node", "text"), "node"), "crowd-texts"
    )
    prefix_members = assign_prefix_buckets(
        texts, likeness.shingle_words, likeness.threshold
    )
    prefix_members = lookup_join(prefix_members, texts.select("node", "bytes"), "node")
    return materialize(
        lookup_join(lsh_members, buckets_to_split, "bucket", "anti").unionByName(
            prefix_members
        ),
        "buckets",
    )


def _assign_remaining_tiles(
    members: DataFrame, known: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each node to the tiles needed to compare it with candidates outside its known cluster.

    A missing edge involves at least one outlier (a node outside the bucket's largest cluster) and
    at least one anchor. So only the smaller of these two sets is needed as the probe side: probes
    are paired with all blocks of the bucket, and all members are paired with the probes' blocks.
    """
    sized_components = lookup_join(
        known, known.groupBy("component").count(), "component"
    )
    cluster_rank = struct(
        coalesce("count", lit(1)).alias("size"),
        coalesce("component", "node").alias("class"),
    )
    ranked = lookup_join(members, sized_components, "node").withColumn(
        "standing", cluster_rank
    )
    cluster_stats = ranked.groupBy("bucket", "standing").agg(
        count("*").alias("members"), count_if("anchor").alias("anchors")
    )
    outlier_count = F.sum("members") - max_by("members", "standing")
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max("standing").alias("leader"),
        (F.sum("anchors") < outlier_count).alias("few_anchors"),
    )
    enriched = lookup_join(ranked, bucket_stats, "bucket")
    is_probe = when(enriched.few_anchors, enriched.anchor).otherwise(
        enriched.standing != enriched.leader
    )

    nodes = enriched.groupBy("node", "bytes", col("standing.class").alias("class")).agg(
        F.max("leader").alias("home"),
        collect_list(struct("bucket", is_probe.alias("roams"))).alias("in"),
    )
    sorted_nodes = sort_within_groups(
        nodes, [], ["home", "class", "node"]
    ).with_columns(end=running_sum("bytes"))
    block = floor(col("end") / likeness.block_bytes).alias("block")
    assignments = sorted_nodes.rows().select("node", "class", block, inline("in"))

    def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
        blocks = right.select("bucket", col("block").alias("other")).distinct()
        tile = array(least("block", "other"), greatest("block", "other")).alias("tile")
        return lookup_join(left, blocks, "bucket", "inner").select(
            tile, "node", "block", "class"
        )

    probes = assignments.where("roams")
    return (
        assign_tiles(probes, assignments)
        .union(assign_tiles(assignments.where("NOT roams"), probes))
        .distinct()
    )


def _verify(
    tiles: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) that connect the similar nodes within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = tile["node"].to_numpy()[_build_spanning_forest(tile, likeness)]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_texts = lookup_join(tiles, candidates.drop("name"), "node", "inner")
    return tile_texts.groupBy("tile").applyInArrow(find_edges, "a long, b long")


def _build_spanning_forest(tile: pa.Table, likeness: SimilarityConfig) -> np.ndarray:
    """Return edges as row index pairs. In a two-block tile, only cross-block pairs are compared."""
    verifier = SimilarityVerifier(
        tile["text"].to_pylist(), likeness.shingle_words, likeness.threshold
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    blocks = tile["block"].to_numpy()
    clusters = tile["class"].to_numpy().copy()
    sides = blocks if np.ptp(blocks) else np.arange(len(tile))
    edges = []
    for row in range(len(tile)):
        pending = np.flatnonzero(
            (sides[:row] != sides[row]) & (clusters[:row] != clusters[row])
        )
        pending = verifier.plausible(row, pending)
        pending = pending[(buckets[pending] == buckets[row]).any(axis=1)]
        # One match lets us skip the rest of its cluster, so verify candidates in growing batches.
        batch_size = 2
        while len(pending):
            for other in verifier.similar(row, pending[:batch_size]):
                if clusters[other] != clusters[row]:
                    edges.append((row, other))
                    clusters[clusters == clusters[other]] = clusters[row]
            pending = pending[batch_size:]
            pending = pending[clusters[pending] != clusters[row]]
            batch_size = batch_size * 8
    return np.array(edges, np.intp).reshape(-1, 2)
