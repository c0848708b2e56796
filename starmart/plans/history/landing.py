"""Split tables into incremental loads by ingestion time (`landed_at`)."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from starmart.functions.dates import timestamp_ntz_literal


def landed(since: str | None = None, before: str | None = None) -> Column:
    """Match `landed_at` in [since, before). Bounds are ISO timestamps, or None for unbounded."""
    condition = lit(True)
    if since:
        condition &= col("landed_at") >= timestamp_ntz_literal(since)
    if before:
        condition &= col("landed_at") < timestamp_ntz_literal(before)
    return condition


def build_load_filters(cutoffs: Sequence[str]) -> list[Column]:
    """Return one filter per load, covering the intervals before, between and after the cutoffs."""
    return [landed(since, before) for since, before in pairwise([None, *cutoffs, None])]
