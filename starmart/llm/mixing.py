"""Mix sources by temperature sampling: each is weighted by its token share raised to an exponent.

Exponent 1 keeps the original proportions, and 0 makes them uniform.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from starmart.llm.texts import text_or_empty
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import sort_within_groups, running_sum
from starmart.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Constraints on a source mixture.

    `budget` is its size as a multiple of the corpus token count. `entropy` is the target normalised
    entropy of the weights, from 0 to 1 (uniform); the exponent is lowered only enough to reach it.
    `max_epochs` caps the number of passes over any source, and takes precedence over `entropy`.
    """

    budget: float = 1.0
    entropy: float = 0.995
    max_epochs: float = 4.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and within max_epochs")

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Return the sampling exponent for `counts[i]` sources of `sizes[i]` tokens each."""

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (counts @ sizes**exponent)

        def meets_entropy_target(exponent: float) -> bool:
            weights = compute_weights(exponent)
            return -counts @ (weights * np.log(weights)) >= self.entropy * np.log(
                counts.sum()
            )

        def is_within_epoch_limit(exponent: float) -> bool:
            sampled_tokens = self.budget * (counts @ sizes) * compute_weights(exponent)
            return bool(np.all(sampled_tokens <= self.max_epochs * sizes))

        if not len(sizes):
            return 1.0
        return max(
            _bisect(meets_entropy_target, 0.0, 1.0),
            _bisect(is_within_epoch_limit, 1.0, 0.0),
        )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    block_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample each `source` to its share of the token budget, with one row per document occurrence.

    A source's documents are hashed into blocks of about `block_rows`. Each epoch reads the blocks
    in a new order, until the source's budget is met to within half a document. No document is
    repeated until every document in its source has been sampled once.

    Adds `tokens`, `epoch` (zero-based), `position`, `source_weight` and `exponent`. Sorting by
    `position`, a token offset in the mixture, interleaves the sources evenly. `token_count`
    defaults to the word count plus an end-of-document token; every row counts as at least 1, so
    null and empty texts are sampled like any other. Long texts are never truncated. Null is treated
    as a separate source. Duplicate rows and rows with null ids are separate documents; ties are
    broken by a hash of id and text. Other columns pass through; existing columns with the same name
    as an output column are replaced. Empty input returns no rows.
    """
    if token_count is None:
        token_count = regexp_count(text_or_empty("text"), lit(r"\S+")) + 1
    rows = docs.select(
        struct("*").alias("doc"),
        struct("source").alias("source"),
        greatest(token_count.cast("long"), lit(1)).alias("tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    block_counts = rows.groupBy("source").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    rows = lookup_join(rows, materialize(block_counts, "sources"), "source")
    rows = rows.withColumn("block", pmod("draw", "blocks"))
    blocks = rows.groupBy("source", "block").agg(F.sum("tokens").alias("block_tokens"))

    block_window = Window.partitionBy("source", "block").orderBy("draw")
    cumulative_tokens = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    progress = (col("block_start") + col("middle")) / col("source_budget")
    sampled = (
        rows.withColumn("middle", cumulative_tokens - col("tokens") / 2)
        .join(
            _schedule_blocks(materialize(blocks, "blocks"), config, seed),
            ["source", "block"],
        )
        .where(progress <= 1)
        .withColumn("position", floor(progress * col("budget")))
    )
    added_columns = ("tokens", "epoch", "position", "source_weight", "exponent")
    passthrough_columns = (
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    )
    return sampled.select(*passthrough_columns, *added_columns)


def _schedule_blocks(blocks: DataFrame, config: MixtureConfig, seed: int) -> DataFrame:
    """Return one row per block occurrence, with its per-source token offset as `block_start`."""
    last_epoch = (ceil(col("source_budget") / col("source_tokens")) - 1).cast("int")
    block_epochs = lookup_join(
        blocks, _compute_source_budgets(blocks, config), "source"
    ).withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    return (
        sort_within_groups(block_epochs, ["source"], ["epoch", sort_key, "block"])
        .with_columns(block_end=running_sum("block_tokens"))
        .rows()
        .withColumn("block_start", col("block_end") - col("block_tokens"))
        .where(col("block_start") < col("source_budget"))
    )


def _compute_source_budgets(blocks: DataFrame, config: MixtureConfig) -> DataFrame:
    sources = blocks.groupBy("source").agg(F.sum("block_tokens").alias("source_tokens"))
    # Safe to collect: any number of sources totalling T tokens have fewer than sqrt(2 T) distinct sizes.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = config.exponent(sizes, counts)
    budget = config.budget * float(counts @ sizes)
    weight = F.pow("source_tokens", lit(exponent)) / max(
        float(counts @ sizes**exponent), 1.0
    )
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "budget": lit(budget),
            "source_weight": weight,
            "source_budget": weight * budget,
        }
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to `target` that satisfies `predicate`, assuming `feasible` does."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
