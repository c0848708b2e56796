"""Profile the raw bronze tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    dayofweek,
    isnotnull,
    lit,
    percentile,
    sqrt,
    when,
)

from starmart.catalog import job
from starmart.functions.dates import truncate_to_day, days_between
from starmart.functions.parsing import (
    TEXT,
    TIMESTAMP,
    to_date,
    to_double,
    to_int,
    to_timestamp,
    parse_column,
)
from starmart.operators.quality import (
    count_missing_values,
    union_reports,
    repeated_keys,
    count_table_rows,
    count_cast_failures,
)
from starmart.operators.rows import count_by
from starmart.operators.skew import find_heavy_hitters
from starmart.operators.timeline import fill_missing_dates
from starmart.plans.extracts import (
    TYPE_CONVERSIONS,
    DATED_EXTRACTS,
    EXTRACTS,
    SOURCE_KEYS,
)
from starmart.session import run_concurrently
from starmart.sources.parquet import read_table

# Column -> extract mappings for profiling numeric formats and skew in join or grouping keys.
NUMERIC_COLUMNS = {
    "customer_zip_code_prefix": "raw_customers",
    "price": "raw_order_items",
    "payment_installments": "raw_payments",
    "review_score": "raw_reviews",
}
JOIN_KEYS = {
    "seller_id": "raw_order_items",
    "product_id": "raw_order_items",
    "customer_unique_id": "raw_customers",
    "geolocation_zip_code_prefix": "raw_geolocation",
}

# A row is exported after the latest of these events.
EVENT_TIME_COLUMNS = {
    "raw_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "raw_reviews": ("review_answer_timestamp",),
}

# Daily counts are roughly Poisson, with a standard deviation of about sqrt(count).
# Differences within this many standard deviations are treated as noise.
Z_SCORE_THRESHOLD = 4


@job
def count_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the rows in each extract."""
    return count_table_rows(
        run_concurrently(
            spark, EXTRACTS, lambda name: read_table(spark, bronze_dir, name)
        )
    )


@job
def check_nulls(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the nulls and empty strings in every column of the extracts."""

    def check_extract(extract: str) -> DataFrame:
        return count_missing_values(read_table(spark, bronze_dir, extract))

    return union_reports(run_concurrently(spark, EXTRACTS, check_extract))


@job
def check_types(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Count the values that the silver cleaners would silently cast to null."""

    def check_extract(extract: str) -> DataFrame:
        return count_cast_failures(
            read_table(spark, bronze_dir, extract), TYPE_CONVERSIONS[extract]
        )

    return union_reports(run_concurrently(spark, TYPE_CONVERSIONS, check_extract))


@job
def check_duplicates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List duplicate keys per extract; a `version_count` above 1 indicates conflicting rows."""

    def check_extract(extract: str) -> DataFrame:
        key, *sequence_keys = SOURCE_KEYS[extract]
        df = read_table(spark, bronze_dir, extract).drop("landed_at")
        return repeated_keys(df, SOURCE_KEYS[extract]).select(
            col(key).cast(TEXT).alias("key_value"),
            (col(*sequence_keys) if sequence_keys else lit(None))
            .try_cast("int")
            .alias("key_sequence"),
            "row_count",
            "version_count",
        )

    return union_reports(run_concurrently(spark, SOURCE_KEYS, check_extract))


@job
def number_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Show how each distinct raw numeric value parses as an integer and as a double."""
    value_counts = {
        column: _count_raw_values(read_table(spark, bronze_dir, extract), column)
        for column, extract in NUMERIC_COLUMNS.items()
    }
    raw_value = col("raw_value")
    parsed_columns = {"as_int": to_int(raw_value), "as_double": to_double(raw_value)}
    return union_reports(value_counts, "column_name").withColumns(parsed_columns)


@job
def time_spellings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Show how each distinct raw purchase time parses as a timestamp and as a date."""
    value_counts = _count_raw_values(
        read_table(spark, bronze_dir, "raw_orders"), "order_purchase_timestamp"
    )
    raw_value = col("raw_value")
    return value_counts.withColumns(
        {"as_timestamp": to_timestamp(raw_value), "as_date": to_date(raw_value)}
    )


@job
def heavy_keys(
    spark: SparkSession, bronze_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find skewed seller, product, buyer and zip prefix keys in the extracts."""

    def find_skewed_keys(column: str) -> DataFrame:
        df = read_table(spark, bronze_dir, JOIN_KEYS[column])
        heavy_hitters = find_heavy_hitters(
            df, parse_column(df, column, TEXT), min_share
        )
        return heavy_hitters.toDF("key_value", "approx_rows", "value_count")

    return union_reports(
        run_concurrently(spark, JOIN_KEYS, find_skewed_keys), "column_name"
    )


@job
def late_arrivals(
    spark: SparkSession, bronze_dir: str, grace_days: int = 1
) -> DataFrame:
    """Report ingestion lag in days per extract and ingestion date, to help size reload windows."""

    def compute_ingestion_lag(extract: str) -> DataFrame:
        df = read_table(spark, bronze_dir, extract)
        event_times = array(
            *(parse_column(df, name, TIMESTAMP) for name in EVENT_TIME_COLUMNS[extract])
        )
        return df.select(
            truncate_to_day("landed_at").alias("landed_date"),
            days_between(array_max(event_times), "landed_at").alias("lag"),
        )

    lag = col("lag")
    return (
        union_reports(
            {extract: compute_ingestion_lag(extract) for extract in EVENT_TIME_COLUMNS}
        )
        .groupBy("table_name", "landed_date")
        .agg(
            count("*").alias("row_count"),
            count_if(lag.isNull()).alias("undated_rows"),
            count_if(lag > grace_days).alias("late_rows"),
            avg(lag).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


@job
def volume_alerts(
    spark: SparkSession, bronze_dir: str, weeks: int = 5, factor: float = 2.0
) -> DataFrame:
    """Flag anomalies in each extract's daily ingestion volume, including days with no rows.

    The baseline, `usual_rows`, is the median for the same weekday over the preceding `weeks`.
    A day is 'low' or 'high' if it deviates by more than a factor of `factor` and by more than
    `Z_SCORE_THRESHOLD` standard deviations, which suppresses noise at low volumes.
    """
    tables = run_concurrently(
        spark, DATED_EXTRACTS, lambda name: read_table(spark, bronze_dir, name)
    )
    ingestion_times = union_reports(
        {name: df.select("landed_at") for name, df in tables.items()}
    )
    daily_counts = count_by(
        ingestion_times, "table_name", truncate_to_day("landed_at").alias("landed_date")
    )

    weekday_window = Window.partitionBy("table_name", dayofweek("landed_date"))
    baseline_window = weekday_window.orderBy("landed_date").rowsBetween(-weeks, -1)
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = (
        when(baseline.isNull(), "new")
        .when(
            F.abs(row_count - baseline) <= Z_SCORE_THRESHOLD * sqrt(baseline + 1),
            "normal",
        )
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        fill_missing_dates(daily_counts, ["table_name"], "landed_date")
        .withColumn("usual_rows", percentile(row_count, 0.5).over(baseline_window))
        .withColumn("status", status)
    )


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    """Count rows per distinct non-null raw value, so callers parse each value only once."""
    return count_by(
        df.where(isnotnull(column)), col(column).cast(TEXT).alias("raw_value")
    )
