"""A partitioned, copy-on-write Parquet table with atomic upserts.

Overwriting partitions in place can lose rows if a job fails mid-write. Instead, each commit
writes new folders and then appends one journal record listing the folders that make up the
table. Only partitions that contain changed keys are rewritten.
"""

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

from starmart.sources.compression import get_compressed_writer
from starmart.sources.files import (
    Journal,
    get_folder_size,
    list_folder,
    escape_glob,
    resolve_hadoop_path,
)
from starmart.sources.scratch import materialized

_PARTITION, _WHOLE = "part", "all"
_MAX_FOLDERS_PER_PARTITION = 32


class VersionedTable:
    """A single-writer versioned table stored under `root`.

    `partition` must produce a non-null, low-cardinality value that is safe as a folder name,
    such as the row's month. Commit metadata (`notes`) is stored atomically with each commit, so
    a job's progress is always consistent with its data. Folders that this instance wrote and
    later replaced are deleted after `kept_versions` more commits, which gives readers of those
    versions time to finish.

    Writes are rebalanced to produce evenly sized files. If `rebalance_appends` is False, appends
    skip this shuffle, which suits already shuffled rows that belong to a single table partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition: Column | None = None,
        kept_versions: int = 60,
        rebalance_appends: bool = True,
    ):
        self._spark = spark
        self._root = root
        self._partition = partition
        self._journal = Journal(spark, f"{root}/_versions")
        self._kept_versions = kept_versions
        self._rebalance_appends = rebalance_appends
        self._own_folders: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._journal.latest() is not None

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        version = self._journal.latest()
        return version["notes"] if version else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        version = self._journal.latest()
        if version is None:
            raise FileNotFoundError(f"no table at {self._root}")
        paths = [
            escape_glob(f"{self._root}/{folder}")
            for label, folders in version["partitions"].items()
            if partitions is None or label in partitions
            for folder in folders
        ]
        schema = StructType.fromJson(version["schema"])
        if not paths:
            return self._spark.range(0).select(
                inline(lit(None).cast(ArrayType(schema)))
            )
        return self._spark.read.schema(schema).parquet(*paths)

    def partitions(self) -> set[str]:
        """Return the labels of all non-empty partitions."""
        return set(self._folders())

    def sizes(self) -> dict[str, int]:
        """Return the size of each partition in bytes."""
        return {
            label: sum(
                get_folder_size(self._spark, f"{self._root}/{folder}")
                for folder in folders
            )
            for label, folders in self._folders().items()
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of `rows`."""
        return {label for (label,) in rows.select(self._label()).distinct().collect()}

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows and compact any partitions fragmented by earlier appends."""
        folders = self._folders()
        fragmented = {
            label
            for label in folders
            if len(folders[label]) >= _MAX_FOLDERS_PER_PARTITION
        }
        if fragmented:
            rows = rows.unionByName(self.read(fragmented))
        self._commit(
            rows,
            fragmented,
            notes,
            rebalance=self._rebalance_appends or bool(fragmented),
        )

    def overwrite(self, rows: DataFrame, **notes: Any) -> None:
        """Replace all rows."""
        self._commit(rows, self.partitions(), notes)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Upsert by non-null keys. `merge_fn` reduces new and existing rows to one per key."""
        if not self.exists():
            self._commit(merge_fn(changes), set(), notes)
        elif self._partition is None:
            self._commit(merge_fn(changes.unionByName(self.read())), {_WHOLE}, notes)
        else:
            with materialized(changes, "changes") as source_df:
                matched_df = self.read().join(
                    source_df.select(*keys).distinct(), list(keys), "left_semi"
                )
                affected = self.partitions_of(matched_df)
                self._commit(
                    merge_fn(source_df.unionByName(self.read(affected))),
                    affected,
                    notes,
                )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted writes, for a retention job to delete.

        A run deletes only folders it wrote itself, and retains its last `kept_versions` versions.
        """
        active_folders = {
            folder for folders in self._folders().values() for folder in folders
        }
        return [
            partition.path
            for commit_dir in list_folder(self._spark, self._root)
            if commit_dir.name.startswith("data-")
            for partition in list_folder(self._spark, commit_dir.path)
            if partition.is_folder
            and f"{commit_dir.name}/{partition.name}" not in active_folders
        ]

    def _folders(self) -> dict[str, list[str]]:
        version = self._journal.latest()
        return version["partitions"] if version else {}

    def _label(self) -> Column:
        return lit(_WHOLE) if self._partition is None else self._partition

    def _commit(
        self,
        rows: DataFrame,
        replaced_labels: set[str],
        notes: dict[str, Any],
        rebalance: bool = True,
    ) -> None:
        commit_dir = f"data-{uuid.uuid4().hex}"
        output_df = rows.withColumn(_PARTITION, self._label())
        if rebalance:
            output_df = output_df.hint("rebalance", _PARTITION)
        get_compressed_writer(output_df).partitionBy(_PARTITION).parquet(
            f"{self._root}/{commit_dir}"
        )

        old_partitions = self._folders()
        partitions = {
            label: folders
            for label, folders in old_partitions.items()
            if label not in replaced_labels
        }
        for entry in list_folder(self._spark, f"{self._root}/{commit_dir}"):
            if entry.name.startswith(f"{_PARTITION}="):
                label = entry.name.removeprefix(f"{_PARTITION}=")
                partitions.setdefault(label, []).append(f"{commit_dir}/{entry.name}")
                self._own_folders.add(f"{commit_dir}/{entry.name}")
        schema = rows.schema.toNullable().jsonValue()
        self._journal.append(
            {"schema": schema, "partitions": partitions, "notes": notes}
        )
        self._retire(
            {
                folder
                for label in replaced_labels
                for folder in old_partitions.get(label, ())
            }
        )

    def _retire(self, folders: set[str]) -> None:
        self._replaced.append(
            {folder for folder in self._own_folders if folder in folders}
        )
        self._own_folders -= folders
        if len(self._replaced) > self._kept_versions:
            for folder in self._replaced.popleft():
                fs, hadoop_path = resolve_hadoop_path(
                    self._spark, f"{self._root}/{folder}"
                )
                fs.delete(hadoop_path, True)
