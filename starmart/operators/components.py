"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Minimum-label propagation needs as many iterations as the graph's diameter. Merging each node
into a randomly ranked neighbour instead shrinks every component by a constant factor, so the
number of iterations is logarithmic and each runs on a smaller graph than the last.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize


def connected_components(edges: DataFrame, max_task_edges: int = 200_000) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    Nodes with no edge to another node are omitted. Contraction stops once at most `max_task_edges`
    edges remain, when a single-task union-find is faster than scheduling more iterations.
    """
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edges.count() > max_task_edges:
        contractions.append(_choose_leaders(edges, seed=len(contractions)))
        edges = _normalize_edges(
            _follow_pointers(
                _follow_pointers(edges, "a", contractions[-1]), "b", contractions[-1]
            )
        )

    components = _union_find(edges)
    while contractions:
        components = _follow_pointers(contractions.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(undirected.where(col("a") != col("b")).distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then pointer-jump once."""
    ranked = (
        struct(xxhash64(lit(seed), side), col(side).alias("node")) for side in "ab"
    )
    pointers = (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )
    return materialize(_follow_pointers(pointers, "component", pointers), "leaders")


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            for a, b in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted([find_root(a), find_root(b)])
                parents[max_root] = min_root
        if parents:
            nodes = list(parents)
            yield pa.record_batch(
                [nodes, [find_root(node) for node in nodes]], schema=batch.schema
            )

    pairs = edges.toDF("node", "component")
    return materialize(
        pairs.coalesce(1).mapInArrow(label_components, pairs.schema), "components"
    )


def _follow_pointers(df: DataFrame, node_col: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its target in `pointers`, if it has one."""
    joined = lookup_join(df, pointers.toDF(node_col, "_next"), node_col)
    return joined.withColumn(node_col, coalesce("_next", node_col)).drop("_next")
