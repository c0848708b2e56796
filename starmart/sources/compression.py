"""Compression settings for stored tables."""

from pyspark.sql import DataFrame, DataFrameWriter


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for Parquet that uses Zstandard, unless the session configures a codec.

    Ids make up much of every table, and Spark's default, Snappy, compresses them poorly.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)
