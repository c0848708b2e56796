"""A merge-on-read table for frequent small upserts, with cost roughly proportional to their size."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmart.operators.joins import lookup_join
from starmart.operators.screening import KeyBloomFilter
from starmart.sources.versioned import VersionedTable

# Sequence number of the upsert that wrote a row, or 0 once the row is part of the base.
CHANGE_NO = "change_no"

_BASE, _CHANGES = "base", "changes"


class MergeOnReadTable:
    """A table stored as a compacted base plus subsequent changes, merged at read time.

    `resolve` receives all stored rows for the changed keys and returns the rows to keep. Once the
    changes exceed `max_change_share` of the base's size in bytes, they are compacted into it, so
    amortized write amplification is constant. See `VersionedTable` for `rebalance_appends`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        resolve: Callable[[DataFrame], DataFrame],
        max_change_share: float = 0.5,
        rebalance_appends: bool = True,
    ):
        partition_label = when(col(CHANGE_NO) == 0, _BASE).otherwise(_CHANGES)
        self.versions = VersionedTable(
            spark, root, partition_label, rebalance_appends=rebalance_appends
        )
        self._key = key
        self._resolve = resolve
        self._max_change_share = max_change_share

    def read(self) -> DataFrame:
        """Return the current snapshot. Only rows with changed keys are passed to `resolve`."""
        base = self.versions.read([_BASE])
        changes = self.versions.read([_CHANGES])
        changed_keys = changes.select(self._key).distinct()
        candidates, non_candidates = KeyBloomFilter.of(changes, self._key).split(base)
        rows_to_resolve = lookup_join(
            candidates, changed_keys, self._key, "left_semi"
        ).unionByName(changes)
        unchanged_rows = non_candidates.unionByName(
            lookup_join(candidates, changed_keys, self._key, "left_anti")
        )
        return unchanged_rows.unionByName(self._resolve(rows_to_resolve)).drop(
            CHANGE_NO
        )

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert rows with `notes` as commit metadata. Rows must be resolved, with non-null keys."""
        change_no = self.versions.notes().get(CHANGE_NO, -1) + 1
        notes[CHANGE_NO] = change_no
        self.versions.append(rows.withColumn(CHANGE_NO, lit(change_no)), **notes)
        sizes = self.versions.sizes()
        if sizes.get(_CHANGES, 0) > self._max_change_share * sizes.get(_BASE, 0):
            self.versions.overwrite(self.read().withColumn(CHANGE_NO, lit(0)), **notes)
