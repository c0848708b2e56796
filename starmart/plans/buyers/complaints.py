"""Find terms associated with low review scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    size,
    zip_with,
)

from starmart.catalog import job
from starmart.functions.text import words
from starmart.plans.entities import HIGHEST_LOW_SCORE, get_valid_reviews
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize


@job
def complaint_terms(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Compute odds ratios of comment unigrams and bigrams in low-score versus other reviews."""
    comment = col("review_comment_message")
    score = col("review_score")
    commented = get_valid_reviews(SilverTables.open(spark, data_dir)).where(
        comment.isNotNull()
    )
    reviews = materialize(
        commented.select(score, words(comment).alias("words")), "comments"
    )
    reviews = reviews.where(size("words") > 0)

    is_low = score <= HIGHEST_LOW_SCORE
    counts = count_if(is_low).alias("low_reviews"), count_if(~is_low).alias(
        "other_reviews"
    )
    totals = reviews.agg(*counts).first()

    def smoothed_odds(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (totals[count_col] - col(count_col) + 0.5)

    # The last word has no successor, so it yields a duplicate unigram that array_union removes.
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda first, second: concat_ws(" ", first, second)
    )
    return (
        reviews.select(score, explode(array_union("words", bigrams)).alias("term"))
        .groupBy("term")
        .agg(*counts, avg(score).alias("avg_score"))
        .where(col("low_reviews") + col("other_reviews") >= min_reviews)
        .withColumn(
            "odds_ratio", smoothed_odds("low_reviews") / smoothed_odds("other_reviews")
        )
    )
