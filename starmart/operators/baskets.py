"""Exact item co-occurrence statistics that tolerate heavily skewed basket sizes.

Generating a basket's item pairs is quadratic in its size. To limit that cost, each item is
excluded from pair generation in its largest basket, if that basket is large. The excluded
basket's contribution is derived from its size and from membership lookups instead.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.functions.measures import zero_if_null, sum_columns, total
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_surrogate_key
from starmart.operators.rows import union_by_name, count_by, top_n_per_key
from starmart.sources.scratch import materialize


class Baskets:
    """Co-occurrence statistics over the distinct (`basket`, `item`) pairs in a table.

    A basket is large if it has more than `block_size` items. `block_size` does not affect results.
    """

    def __init__(
        self, rows: DataFrame, basket_col: str, item_col: str, block_size: int = 32
    ):
        self._block_size = block_size
        members = rows.select(basket_col, item_col).toDF("basket", "item").distinct()
        basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        self._members = materialize(
            lookup_join(members, basket_sizes, "basket"), "basket-members"
        )

        is_large = col("size") > block_size
        self._large_members = self._members.where(is_large).select("basket", "item")
        item_stats = self._members.groupBy("item").agg(
            F.count("*").alias("baskets"),
            count_if(col("size") > 1).alias("shared_baskets"),
            F.sum(col("size") - 1).alias("weight"),
            F.max(when(is_large, struct("size", "basket"))).alias("largest"),
            _set_fingerprint(when(is_large, col("basket"))).alias("circle"),
        )
        self._items = materialize(item_stats, "basket-items")

    def count(self) -> int:
        """Return the number of distinct baskets."""
        return self._members.select("basket").distinct().count()

    def repeated_pairs(self) -> DataFrame:
        """Return the item pairs `a` < `b` that co-occur in at least two baskets.

        `shared` counts their common baskets; `baskets_a` and `baskets_b` are the per-item totals.
        No pair is missed, because neither item excludes the smaller of two common baskets.
        """
        members = self._paired_members().where(col("baskets") > 1)
        left, right = (
            members.select("basket", "size", "item", "baskets", "aside").toDF(
                "basket", "size", side, f"baskets_{side}", f"aside_{side}"
            )
            for side in "ab"
        )
        pairs = (
            self._pair_up(left, right, "b")
            .where(col("a") < col("b"))
            .groupBy("a", "b", "baskets_a", "baskets_b", "aside_a", "aside_b")
            .count()
            .where((col("count") > 1) | isnotnull(coalesce("aside_a", "aside_b")))
            .withColumn("aside_b", nullif("aside_b", "aside_a"))
        )
        pairs = self._test_membership(pairs, "aside_a", "b", "b_is_aside")
        pairs = self._test_membership(pairs, "aside_b", "a", "a_is_aside")
        shared_count = (
            col("count") + zero_if_null("a_is_aside") + zero_if_null("b_is_aside")
        )
        pair_counts = pairs.select(
            "a", "b", shared_count.alias("shared"), "baskets_a", "baskets_b"
        )
        return pair_counts.where(col("shared") > 1)

    def neighbour_counts(self, top_n: int = 32) -> DataFrame:
        """Return each `item` and its `neighbour_count`, the number of items it co-occurs with.

        Items with the same set of large baskets have the same neighbours in those baskets, so they
        are processed as one group (`circle`). A group's `top_n` largest baskets need no pair
        generation. Groups are paired only in their other large baskets, and items only in small ones.
        """
        groups, members = self._circles(top_n)
        group_pairs = self._pairs_in_unlisted(members)
        by_group = union_by_name([self._met_in_listed(members), group_pairs]).groupBy(
            "circle"
        )
        large_counts = lookup_join(
            self._items, by_group.agg((F.sum("met") - 1).alias("met")), "circle"
        )

        join_keys = ["circle", "other_circle"]
        item_pairs = lookup_join(
            self._pairs_in_small(groups), group_pairs, join_keys, "left_anti"
        )
        counts = [large_counts, item_pairs.withColumn("met", lit(1))]
        return (
            union_by_name(counts)
            .groupBy("item")
            .agg(total("met").alias("neighbour_count"))
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank `score` of each `item` that has at least one neighbour.

        Edges are weighted by the number of common baskets but are never materialized. Each item
        contributes equally to each of its baskets, then receives those baskets' totals minus its
        own contributions. An iteration is therefore linear in the number of memberships.
        """
        connected = self._items.where(col("weight") > 0).select(
            "item", "weight", "shared_baskets"
        )
        nodes = materialize(with_surrogate_key(connected, "node"), "nodes")
        node_count = max(nodes.count(), 1)
        links = self._numbered_links(nodes)

        contribution = col("score") / col("weight")
        new_score = (1 - damping) / node_count + damping * F.sum("amount")
        scores = nodes.drop("item").withColumn("score", lit(1 / node_count))
        for _ in range(iterations):
            outgoing = lookup_join(
                links, scores.select("node", contribution.alias("amount")), "node"
            )
            incoming = lookup_join(
                links, outgoing.groupBy("pool").agg(*sum_columns("amount")), "pool"
            )
            self_correction = scores.withColumn(
                "amount", -contribution * col("shared_baskets")
            )
            by_node = union_by_name([incoming, self_correction]).groupBy("node")
            updated = by_node.agg(
                *sum_columns("weight", "shared_baskets"), new_score.alias("score")
            )
            scores = materialize(updated, "scores")
        return nodes.join(scores.select("node", "score"), "node").select(
            "item", "score"
        )

    def _numbered_links(self, nodes: DataFrame) -> DataFrame:
        """Encode memberships as surrogate keys: `node` for the item and `pool` for the basket.

        Numeric keys are much cheaper to process than the original ids. Rows are clustered by
        basket, so most basket totals are aggregated before any shuffle.
        """
        members = self._members.where(col("size") > 1)
        baskets = materialize(
            with_surrogate_key(members.select("basket").distinct(), "pool"), "pools"
        )
        links = lookup_join(
            lookup_join(members, nodes, "item"), baskets, "basket"
        ).select("node", "pool")
        return materialize(
            links.hint("rebalance", "pool").sortWithinPartitions("pool"), "links"
        )

    def _paired_members(self) -> DataFrame:
        """Return the memberships used for pairing, with each item's excluded basket as `aside`."""
        excluded_basket = col("largest.basket").alias("aside")
        items = self._items.select("item", "baskets", excluded_basket)
        members = lookup_join(self._members.where(col("size") > 1), items, "item")
        return members.where(~col("basket").eqNullSafe(col("aside")))

    def _circles(self, top_n: int) -> tuple[DataFrame, DataFrame]:
        """Group items by their set of large baskets.

        Returns one DataFrame with a row per group (`circle`), and one with a row per group and
        large basket. Both include its item count (`weight`) and `top_n` largest baskets (`list`).
        """
        representatives = (
            self._items.where(isnotnull("largest"))
            .groupBy("circle")
            .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
        )
        large = self._members.where(col("size") > self._block_size)
        members = materialize(
            lookup_join(large, representatives, "item", "inner").drop("item"), "members"
        )
        top_baskets = top_n_per_key(
            members, ["circle"], [desc("size"), "basket"], top_n, "rank"
        )
        basket_list = sort_array(collect_list(struct("rank", "basket")))[
            "basket"
        ].alias("list")
        groups = materialize(
            top_baskets.groupBy("circle", "weight").agg(basket_list), "circles"
        )
        return groups, lookup_join(members, groups.drop("weight"), "circle")

    def _met_in_listed(self, members: DataFrame) -> DataFrame:
        """Count the items first seen in each top basket of a group (`met`), including its own.

        Two groups first co-occur in a basket if their list prefixes before it are disjoint. Only
        distinct prefixes need to be compared, and a very large basket has few of them.
        """
        position = array_position("list", col("basket")).cast("int")
        prefix = when(position > 0, F.slice("list", 1, position - 1))
        top_members = members.where(position > 0).withColumn("earlier", prefix)
        prefixes = top_members.groupBy("basket", "earlier").agg(*sum_columns("weight"))
        prefix_counts = count_by(prefixes, "basket").withColumnRenamed(
            "row_count", "size"
        )
        prefixes = materialize(
            lookup_join(prefixes, prefix_counts, "basket"), "list-starts"
        )
        other_prefixes = prefixes.withColumnRenamed("earlier", "other_earlier")
        counts = (
            self._pair_up(prefixes.drop("weight"), other_prefixes, "other_earlier")
            .where(~arrays_overlap("earlier", "other_earlier"))
            .groupBy("basket", "earlier")
            .agg(F.sum("weight").alias("met"))
        )
        return lookup_join(top_members, counts, ["basket", "earlier"], "inner").select(
            "circle", "met"
        )

    def _pairs_in_unlisted(self, members: DataFrame) -> DataFrame:
        """Return co-occurring group pairs with disjoint top-basket lists, in both directions."""
        remaining_members = members.where(~array_contains("list", col("basket")))
        pairs = self._pair_strangers(remaining_members, members, "circle")
        forward = pairs.select(
            "circle", "other_circle", col("other_weight").alias("met")
        )
        reverse = pairs.select("other_circle", "circle", "weight")
        return materialize(forward.union(reverse).distinct(), "circle-pairs")

    def _pairs_in_small(self, groups: DataFrame) -> DataFrame:
        """Return item pairs that share a small basket but no top basket, with their groups."""
        item_groups = lookup_join(
            self._items.select("item", "circle"), groups, "circle"
        )
        small = self._members.where(col("size").between(2, self._block_size))
        members = lookup_join(small, item_groups, "item")
        pairs = self._pair_strangers(members, members, "item")
        return pairs.select("item", "other_item", "circle", "other_circle").distinct()

    def _pair_strangers(
        self, left: DataFrame, right: DataFrame, id_col: str
    ) -> DataFrame:
        """Pair distinct members of the same basket whose top-basket lists are disjoint."""
        renames = {
            name: f"other_{name}"
            for name in right.columns
            if name not in ("basket", "size")
        }
        pairs = self._pair_up(
            left, right.withColumnsRenamed(renames), f"other_{id_col}"
        )
        lists_overlap = coalesce(arrays_overlap("list", "other_list"), lit(False))
        return pairs.where(~lists_overlap & (col(id_col) != col(f"other_{id_col}")))

    def _pair_up(self, left: DataFrame, right: DataFrame, hash_col: str) -> DataFrame:
        """Join on a salted basket key to spread large baskets across multiple tasks."""
        num_blocks = ceil(col("size") / self._block_size)
        replicated_left = left.withColumn(
            "block", explode(sequence(lit(0), num_blocks - 1))
        )
        salted_right = right.withColumn("block", pmod(xxhash64(hash_col), num_blocks))
        return replicated_left.join(salted_right.drop("size"), ["basket", "block"])

    def _test_membership(
        self, df: DataFrame, basket_col: str, item_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col`: 1 if the basket is large and contains the item, otherwise null."""
        members = self._large_members.toDF(basket_col, item_col).withColumn(
            output_col, lit(1)
        )
        return lookup_join(df, members, [basket_col, item_col])


def _set_fingerprint(value: Column) -> Column:
    """Aggregate any number of distinct values into an order-independent 128-bit hash."""
    hashes = (
        bit_xor(when(value.isNotNull(), xxhash64(lit(seed), value)))
        for seed in range(2)
    )
    return concat_ws(":", *map(F.hex, hashes))


def frequent_sets(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    max_size: int,
    min_support: float,
    min_baskets: int,
) -> DataFrame:
    """Return frequent itemsets as sorted `items` arrays, with their `baskets` count and `support`.

    Uses Apriori: each pass extends only the frequent itemsets by one item. MLlib's FP-growth has
    no itemset size limit, so it enumerates every subset of the items a few large baskets share.
    """
    members = materialize(
        rows.select(basket_col, item_col).toDF("basket", "item").distinct(), "members"
    )
    basket_count = members.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    is_frequent = col("baskets") >= min_count

    frequent_items = (
        members.groupBy("item").agg(F.count("*").alias("baskets")).where(is_frequent)
    )
    # Prune baskets to frequent items, whose number is bounded by the mean basket size divided
    # by `min_support`. Identical baskets are then grouped and processed once.
    pruned_baskets = (
        lookup_join(members, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .groupBy("rest")
        .count()
    )
    prefixes = materialize(pruned_baskets, "contents").withColumn(
        "items", F.slice("rest", 1, 0)
    )
    itemsets = []
    for _ in range(max_size):
        candidates = prefixes.select(
            "*", posexplode("rest").alias("position", "item")
        ).select(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
            "count",
        )
        counts = candidates.groupBy("items").agg(F.sum("count").alias("baskets"))
        itemsets.append(materialize(counts.where(is_frequent), "frequent-sets"))
        prefixes = lookup_join(candidates, itemsets[-1], "items", "left_semi")
    return union_by_name(itemsets).withColumn(
        "support", try_divide("baskets", lit(basket_count))
    )
