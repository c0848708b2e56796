"""Cluster locations into delivery zones and buyers into segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, log1p, stddev_pop

from starmart.catalog import job
from starmart.functions.geo import is_valid_coordinate
from starmart.models.clustering import cluster
from starmart.plans.buyers.activity import compute_buyer_rfm
from starmart.plans.gold.model import dim_customers
from starmart.plans.silver.tables import SilverTables
from starmart.sources.scratch import materialize


@job
def delivery_zones(spark: SparkSession, data_dir: str, zones: int = 12) -> DataFrame:
    """Cluster customer zip prefixes into compact zones, weighted by customer count."""
    locations = materialize(
        dim_customers(SilverTables.open(spark, data_dir))
        .where(is_valid_coordinate())
        .groupBy("zip_code", "latitude", "longitude")
        .agg(count("*").alias("customer_count")),
        "places",
    )
    return cluster(
        locations, ["latitude", "longitude"], zones, "customer_count"
    ).select(
        *locations.columns,
        col("cluster").alias("zone_id"),
        col("centre")[0].alias("zone_latitude"),
        col("centre")[1].alias("zone_longitude"),
    )


@job
def buyer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM).

    Features are log-transformed and standardised so that no single feature or large buyer
    dominates the clustering.
    """
    buyers = compute_buyer_rfm(SilverTables.open(spark, data_dir))
    log_features = {
        f"log_{name}": log1p(greatest(name, lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    }
    points = materialize(buyers.withColumns(log_features), "buyer-points")
    # Centring does not affect distances, so scaling to unit variance is enough.
    stddevs = points.agg(*map(stddev_pop, log_features)).first()
    scaled = points.withColumns(
        {n: col(n) / (std or 1) for n, std in zip(log_features, stddevs)}
    )
    clustered = cluster(scaled, list(log_features), segments)
    return clustered.select(*buyers.columns, col("cluster").alias("segment_id"))
