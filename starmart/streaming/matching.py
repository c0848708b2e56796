"""Match incoming orders with incoming payments.

A stream-stream join would need a watermark, which drops rows whenever files overlap in time,
and it would process all rows of an order in one task. Instead, incoming rows are stored in a
table, and each batch is matched against the surrounding days using batch joins, which can split
a skewed order across tasks.
"""

from datetime import timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    split_part,
    unix_date,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import truncate_to_day, month_label, timestamp_ntz_literal
from starmart.operators.joins import lookup_join
from starmart.operators.rows import union_by_name
from starmart.plans.extracts import get_declared_schema
from starmart.plans.silver.cleaners import clean_orders, clean_payments
from starmart.sources.versioned import VersionedTable
from starmart.streaming.base import StreamJob, is_batch_applied

# Maximum difference between the landing times of an order and its payment.
MATCH_WINDOW = timedelta(hours=48)

_ORDERS = "raw_orders"
_PAYMENTS = "raw_payments"
_HEARTBEATS = "heartbeats"
_PAYMENT_COLUMNS = ("payment_sequence", "payment_type", "payment_value")
_ORDER_KEY = ("order_id", "order_landed_at")
_PERIOD_DAYS = 14
_MIN_DATE = "0001-01-01"


class OrderPayments(StreamJob):
    """Join each order row to the payments that land within 48 hours before or after it.

    Files may arrive out of order and overlap in time; a match is emitted as soon as both rows
    are available. An unpaid order is emitted with null payment columns once the watermark set by
    `heartbeat` reaches the end of its 48-hour window. Rows that arrive at or behind this watermark
    are still matched, and are reported by `late_rows`.
    """

    def result(self) -> DataFrame:
        df = self._read_batches("order_payments")
        is_matched = isnotnull("payment_landed_at")
        late_paid_keys = df.where("paid_late").select(*_ORDER_KEY).distinct()
        unpaid = lookup_join(
            df.where(~is_matched), late_paid_keys, _ORDER_KEY, "left_anti"
        )
        return df.where(is_matched).unionByName(unpaid).drop("paid_late")

    def late_rows(self) -> DataFrame:
        """Return the orders and payments that arrived at or behind the heartbeat watermark."""
        return self._seen.read().where("is_late").drop("is_late", "batch_id")

    def heartbeat(self, landed_through: str) -> None:
        """Signal that all rows that landed by this ISO timestamp have been delivered."""
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(landed_through)
        )
        heartbeat_df.toDF("landed_at").write.parquet(
            f"{self.landing_dir}/{_HEARTBEATS}", mode="append"
        )

    @cached_property
    def _seen(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.out_dir}/arrivals", month_label("landed_at")
        )

    def _writer(self) -> DataStreamWriter:
        fields = {
            f.name: f
            for extract in (_ORDERS, _PAYMENTS)
            for f in get_declared_schema(extract)
        }
        schema = StructType(list(fields.values()))
        # Read all folders as one source so a heartbeat is never processed before an earlier file.
        stream_df = self._arrivals(_ORDERS, _PAYMENTS, _HEARTBEATS, schema=schema)
        extract = split_part("_metadata.file_path", lit("/"), lit(-2))
        return stream_df.withColumn("extract", extract).writeStream.foreachBatch(
            self._match
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self._seen, batch_id):
            self._record(batch_df, batch_id)
        progress = self._seen.notes()
        is_new = col("batch_id") == batch_id
        candidates = self._near(progress["first"], progress["last"])
        matches = [
            _join_orders_to_payments(candidates.where(is_new), candidates),
            _join_orders_to_payments(
                candidates.where(~is_new), candidates.where(is_new)
            ),
        ]
        self._write_batch(
            "order_payments", union_by_name(matches + self._unpaid(progress)), batch_id
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch with its landing time range and the previous and updated watermarks."""
        extract = col("extract")
        landed_at = col("landed_at")
        prev_watermark = self._seen.notes().get("closed")
        record_time = when(extract != _HEARTBEATS, landed_at)
        watermark = greatest(
            F.max(when(extract == _HEARTBEATS, landed_at)), _time(prev_watermark)
        )
        agg_exprs = {
            "first": F.min(record_time),
            "last": F.max(record_time),
            "closed": watermark,
        }
        bounds = batch_df.agg(
            *(expr.cast("string").alias(name) for name, expr in agg_exprs.items())
        ).first()

        orders = clean_orders(batch_df.where(extract == _ORDERS))
        payments = clean_payments(batch_df.where(extract == _PAYMENTS))
        common_cols = ("extract", "order_id", "landed_at", "customer_id")
        arrivals = union_by_name(
            [
                orders.select(*common_cols),
                payments.select(*common_cols, *_PAYMENT_COLUMNS),
            ]
        )
        is_late = coalesce(landed_at <= _time(prev_watermark), lit(False))
        arrivals = arrivals.withColumns({"batch_id": lit(batch_id), "is_late": is_late})
        self._seen.append(
            arrivals, batch_id=batch_id, was_closed=prev_watermark, **bounds.asDict()
        )

    def _unpaid(self, progress: dict[str, Any]) -> list[DataFrame]:
        """Return unpaid orders whose window expires in this batch or had expired on arrival."""
        watermark, prev_watermark, batch_start = (
            progress[name] for name in ("closed", "was_closed", "first")
        )
        if (
            not watermark
            or watermark == prev_watermark
            and not (batch_start and batch_start <= watermark)
        ):
            return []
        candidates = self._near(
            min(batch_start or watermark, prev_watermark or _MIN_DATE),
            watermark,
            2 * MATCH_WINDOW,
        )
        deadline = col("landed_at") + MATCH_WINDOW
        was_pending = deadline > _time(prev_watermark or _MIN_DATE)
        is_new = col("batch_id") == progress["batch_id"]
        expired = candidates.where(
            (deadline <= _time(watermark)) & (was_pending | is_new)
        )

        deduplicated = candidates.dropDuplicates(["extract", "order_id", "landed_at"])
        paid_keys = (
            _join_orders_to_payments(deduplicated, deduplicated)
            .select(*_ORDER_KEY)
            .distinct()
        )
        return [
            lookup_join(_select_orders(expired), paid_keys, _ORDER_KEY, "left_anti")
        ]

    def _near(
        self, start: str | None, end: str | None, margin: timedelta = MATCH_WINDOW
    ) -> DataFrame:
        """Read the stored rows within `margin` of a time range, pruning partitions by month."""
        months = range(_month_index(start) - 1, _month_index(end) + 2) if start else ()
        arrivals = self._seen.read(
            [m for m in self._seen.partitions() if _month_index(m) in months]
        )
        return arrivals.where(
            col("landed_at").between(_time(start) - margin, _time(end) + margin)
        )


def _select_orders(df: DataFrame) -> DataFrame:
    landed_at = col("landed_at").alias("order_landed_at")
    return df.where(col("extract") == _ORDERS).select(
        "order_id", "customer_id", landed_at
    )


def _join_orders_to_payments(
    order_rows: DataFrame, payment_rows: DataFrame
) -> DataFrame:
    """Join the orders in `order_rows` to the payments in `payment_rows` within the match window.

    The join key includes a time bucket to avoid comparing rows of a hot key that are weeks apart.
    """
    paid_at = col("payment_landed_at")
    ordered_at = col("order_landed_at")
    periods = sequence(
        _period_index(paid_at - MATCH_WINDOW), _period_index(paid_at + MATCH_WINDOW)
    )
    payments = (
        payment_rows.where(col("extract") == _PAYMENTS)
        .select("order_id", *_PAYMENT_COLUMNS, "landed_at", "is_late")
        .withColumnsRenamed({"landed_at": "payment_landed_at", "is_late": "paid_late"})
        .withColumn("period", explode(periods))
    )
    orders = _select_orders(order_rows).withColumn("period", _period_index(ordered_at))
    joined_df = lookup_join(orders, payments, ["order_id", "period"], "inner").drop(
        "period"
    )
    return joined_df.where(
        paid_at.between(ordered_at - MATCH_WINDOW, ordered_at + MATCH_WINDOW)
    )


def _period_index(timestamp: Column) -> Column:
    return floor(unix_date(truncate_to_day(timestamp)) / _PERIOD_DAYS)


def _month_index(iso_time: str) -> int:
    return 12 * int(iso_time[:4]) + int(iso_time[5:7])


def _time(iso_time: str | None) -> Column:
    return lit(iso_time).cast("timestamp_ntz")
