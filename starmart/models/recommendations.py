"""Recommend popular products based on each buyer's category affinity.

A product's score is the probability that the buyer's next purchase is in its category, times its
share of that category. Scores therefore follow popularity within a category, and across all
categories new to the buyer. So the best candidates are at the top of a few popularity rankings
(keyed by `shelf`): one per purchased category, plus a global one. Reading each ranking just deep
enough to skip already purchased products gives the exact top N without scoring every product.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starmart.catalog import job
from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.measures import zero_if_null
from starmart.models import DEFAULT_SPLIT
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import group_sum, sort_within_groups, running_sum
from starmart.operators.rows import union_by_name, top_n_per_key
from starmart.operators.skew import get_shuffle_partitions
from starmart.plans.entities import (
    current_orders,
    get_product_categories,
    get_sold_items,
    with_buyer,
    with_category,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"

# Prior weight, in products, for smoothing a buyer's affinity towards the global distribution.
PRIOR_PRODUCTS = 4

_GLOBAL_RANKING = "all"
_CHUNK_SIZE = 10_000


@job
def recommend_products(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT, count: int = 10
) -> DataFrame:
    """Recommend products each buyer has not yet bought, based on purchases before `split`."""
    purchases = materialize(
        _get_purchased_products(SilverTables.open(spark, data_dir), split), "purchases"
    )
    totals = purchases.groupBy(BUYER_KEY).agg(F.count("*").alias("bought_in_all"))
    candidates = _exclude_purchased(
        _generate_candidates(purchases, totals, count),
        lookup_join(purchases, totals, BUYER_KEY),
    )
    top_n = top_n_per_key(
        candidates, [BUYER_KEY], [desc("score"), "product_id"], count, "rank_no"
    )
    return top_n.select(BUYER_KEY, "rank_no", "product_id", "score")


def _get_purchased_products(silver: SilverTables, split: str) -> DataFrame:
    """Return the distinct products each buyer purchased before `split`, with their categories."""
    orders = current_orders(silver, "customer_id", "purchased_at")
    history = with_buyer(
        orders.where(col("purchased_at") < timestamp_ntz_literal(split)), silver
    )
    purchases = get_sold_items(silver, history.where(isnotnull(BUYER_KEY))).select(
        BUYER_KEY, "product_id"
    )
    return with_category(purchases.distinct(), get_product_categories(silver))


def _generate_candidates(
    purchases: DataFrame, totals: DataFrame, count: int
) -> DataFrame:
    """Return the top products from each buyer's category and global rankings, with a `score`."""
    ranking_keys = array(concat(lit("in "), "product_category"), lit(_GLOBAL_RANKING))
    exploded = purchases.withColumn("shelf", explode(ranking_keys))
    purchase_counts = exploded.groupBy(BUYER_KEY, "shelf").agg(
        F.count("*").alias("bought")
    )
    profiles = materialize(lookup_join(purchase_counts, totals, BUYER_KEY), "tastes")

    raw_affinity = when(
        col("shelf") != _GLOBAL_RANKING, col("bought") / col("shelf_buyers")
    )
    affinity = zero_if_null(raw_affinity) + PRIOR_PRODUCTS / max(purchases.count(), 1)
    score = col("buyers") * affinity / (col("bought_in_all") + PRIOR_PRODUCTS)
    slots = _generate_rank_slots(profiles, count)
    rankings = _build_popularity_rankings(exploded, profiles, count)
    return lookup_join(slots, rankings, ["shelf", "slot"], "inner").withColumn(
        "score", score
    )


def _exclude_purchased(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Deduplicate candidates and drop products the buyer has already purchased.

    A product in both its category and global rankings keeps the category score, which is higher.
    A typical buyer's rows share one salt (`lane`), so they can be pruned to the top N before the
    next shuffle; buyers with very many purchases are spread over multiple salts to avoid skew.
    """
    salt = pmod(xxhash64("product_id"), ceil(col("bought_in_all") / _CHUNK_SIZE))
    return (
        union_by_name([candidates, purchases])
        .select(BUYER_KEY, salt.alias("lane"), "product_id", "score")
        .repartition(BUYER_KEY, "lane")
        .groupBy(BUYER_KEY, "lane", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .where(~col("is_owned"))
    )


def _build_popularity_rankings(
    purchases: DataFrame, profiles: DataFrame, count: int
) -> DataFrame:
    """Rank products by popularity per `shelf`, truncated to the maximum depth any buyer needs."""
    popularity = purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    ranked = sort_within_groups(
        popularity, ["shelf"], [desc("buyers"), "product_id"]
    ).with_columns(slot=running_sum(lit(1)), shelf_buyers=group_sum("buyers"))
    depths = profiles.groupBy("shelf").agg((F.max("bought") + count).alias("depth"))
    return materialize(
        lookup_join(ranked.rows(), depths, "shelf").where("slot <= depth"), "shelves"
    )


def _generate_rank_slots(profiles: DataFrame, count: int) -> DataFrame:
    """Generate the ranks to look up per buyer and ranking: `count`, plus one per purchased product.

    Ranks are generated in repartitioned chunks, since one buyer may have purchased most products.
    """
    last_slot = col("bought") + count
    chunk_start = col("first_slot")
    chunk_end = least(chunk_start + _CHUNK_SIZE - 1, last_slot)
    return (
        profiles.withColumn(
            "first_slot", explode(sequence(lit(1), last_slot, lit(_CHUNK_SIZE)))
        )
        .repartition(get_shuffle_partitions(profiles), BUYER_KEY, chunk_start)
        .withColumn("slot", explode(sequence(chunk_start, chunk_end)))
    )
