"""Shared streaming job infrastructure: folder layout, triggers and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.functions.measures import sum_columns
from starmart.plans.extracts import get_declared_schema
from starmart.sources.files import escape_glob, make_folder
from starmart.sources.parquet import read_table, table_path
from starmart.sources.versioned import VersionedTable

# State grows with the data, so store it on disk with RocksDB unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """Base class for jobs that ingest files arriving in `<landing_dir>/<extract>/`.

    Output tables and the checkpoint are both stored under `out_dir`. A job can be stopped at any
    time and restarted with the same folders, with exactly-once semantics.
    `max_batch_bytes` splits a backlog into micro-batches of approximately that size.
    """

    spark: SparkSession
    landing_dir: str
    out_dir: str
    max_batch_bytes: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    def catch_up(self) -> StreamingQuery:
        """Process all available files, then stop and return the terminated query."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return query

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that processes new files at the given trigger interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = self._writer().trigger(**trigger)
        with _use_default_conf(self.spark, _STATE_STORE_CONF):
            return writer.start(checkpointLocation=f"{self.out_dir}/_progress")

    def _arrivals(self, *extracts: str, schema: StructType | None = None) -> DataFrame:
        """Stream the files of one extract, or of several with a shared schema, oldest first."""
        for extract in extracts:
            make_folder(self.spark, f"{self.landing_dir}/{extract}")
        source_glob = f"{escape_glob(self.landing_dir)}/{{{','.join(extracts)}}}"
        # By default, Spark ignores files more than a week older than the newest it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.schema(schema or get_declared_schema(*extracts)).parquet(
            source_glob
        )

    def _write_batch(self, table_name: str, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently by overwriting its own `batch_id` partition."""
        batch_df.write.parquet(
            f"{table_path(self.out_dir, table_name)}/batch_id={batch_id}", "overwrite"
        )

    def _read_batches(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.out_dir, table_name).drop("batch_id")


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the table already has the batch, which Spark may replay after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def add_to_totals(
    table: VersionedTable, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments to the running totals for each key, exactly once."""
    if is_batch_applied(table, batch_id):
        return
    measures = [name for name in increments.columns if name not in keys]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_columns(*measures))

    table.merge(increments, keys, sum_by_key, batch_id=batch_id)


@contextmanager
def _use_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings unless any is already set. Streams copy them at startup."""
    if any(spark.conf.get(key, None) for key in settings):
        settings = {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
