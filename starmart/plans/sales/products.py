"""Product sales rankings and price distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

from starmart.catalog import job
from starmart.functions.measures import total
from starmart.operators.ordered import group_sum, sort_within_groups, running_sum
from starmart.operators.rows import top_n_per_key
from starmart.plans.entities import (
    current_orders,
    get_product_categories,
    get_sold_items,
    with_category,
)
from starmart.plans.silver.tables import SilverTables

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

PRICE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products per category, ranked by units sold and then order count."""
    silver = SilverTables.open(spark, data_dir)
    products = (
        get_sold_items(silver, current_orders(silver))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("unit_count"),
            count_distinct("order_id").alias("order_count"),
            total("price").alias("revenue"),
        )
    )
    sort_order = [desc("unit_count"), desc("order_count"), "product_id"]
    categorised = with_category(products, get_product_categories(silver))
    return top_n_per_key(
        categorised, ["product_category"], sort_order, count, "sales_rank"
    ).select("product_category", "sales_rank", *products.columns)


@job
def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    items = SilverTables.open(spark, data_dir)["order_items"].where(col("price") > 0)
    # Whole cents sum exactly in any order, so shares and classes are independent of partitioning.
    products = (
        items.groupBy("product_id")
        .agg(F.round(F.sum("price"), 2).alias("revenue"))
        .withColumn("cents", rint(col("revenue") * 100))
    )
    ranked = sort_within_groups(
        products, [], [desc("revenue"), "product_id"]
    ).with_columns(
        revenue_rank=running_sum(lit(1)),
        through=running_sum("cents"),
        overall=group_sum("cents"),
    )
    preceding_cents = col("through") - col("cents")
    total_cents = col("overall")
    abc_class = (
        when(100 * preceding_cents < CLASS_A_PERCENT * total_cents, "A")
        .when(100 * preceding_cents < CLASS_B_PERCENT * total_cents, "B")
        .otherwise("C")
    )
    return ranked.rows().select(
        "product_id",
        "revenue",
        "revenue_rank",
        try_divide("through", total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


@job
def price_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each category's median and upper price percentiles using mergeable sketches."""
    silver = SilverTables.open(spark, data_dir)
    items = silver["order_items"].where(isnotnull("price"))
    percentiles = percentile_approx(
        "price", list(PRICE_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        with_category(items, get_product_categories(silver))
        .groupBy("product_category")
        .agg(
            F.count("*").alias("unit_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(PRICE_PERCENTILES)
            ),
        )
    )
