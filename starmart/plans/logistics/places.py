"""Geospatial analysis of customer and seller locations and distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, isnotnull, when

from starmart.catalog import job
from starmart.functions.geo import distance_km, location, is_valid_coordinate
from starmart.functions.parsing import DOUBLE, INT, parse_column
from starmart.operators.joins import lookup_join
from starmart.operators.nearest import find_nearest_sites
from starmart.operators.quantiles import exact_medians
from starmart.plans.entities import (
    current_orders,
    get_customer_locations,
    is_late,
    get_seller_locations,
    get_items_with_distance,
)
from starmart.plans.silver.tables import SilverTables
from starmart.sources.parquet import read_table
from starmart.sources.scratch import materialize


@job
def freight_by_distance(
    spark: SparkSession, data_dir: str, band_km: int = 250
) -> DataFrame:
    """Aggregate freight cost and late units by seller-to-customer distance band."""
    silver = SilverTables.open(spark, data_dir)
    distance_band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return (
        get_items_with_distance(
            silver, current_orders(silver, "customer_id", "delivery_delay")
        )
        .groupBy(distance_band.alias("band_km"))
        .agg(
            count("*").alias("unit_count"),
            count_if(is_late()).alias("late_units"),
            avg("distance_km").alias("avg_distance_km"),
            avg("freight_value").alias("avg_freight"),
        )
    )


@job
def zip_centroids(
    spark: SparkSession, bronze_dir: str, stray_km: float = 50.0
) -> DataFrame:
    """Compute each zip prefix's centroid, distinct point count and outlier count.

    Centroids use median coordinates for robustness to outliers (points over `stray_km` away).
    """
    raw = read_table(spark, bronze_dir, "raw_geolocation")
    axes = ["latitude", "longitude"]
    is_placeholder = (col("latitude") == 0) & (col("longitude") == 0)
    valid_points = raw.select(
        parse_column(raw, "geolocation_zip_code_prefix", INT).alias("zip_prefix"),
        parse_column(raw, "geolocation_lat", DOUBLE).alias("latitude"),
        parse_column(raw, "geolocation_lng", DOUBLE).alias("longitude"),
    ).where(isnotnull("zip_prefix") & is_valid_coordinate() & ~is_placeholder)
    points = materialize(valid_points.distinct(), "points")

    coordinates = points.unpivot("zip_prefix", axes, "axis", "degrees")
    medians = (
        F.max(when(col("axis") == axis, col("median"))).alias(axis) for axis in axes
    )
    centroids = (
        exact_medians(coordinates, ["zip_prefix", "axis"], "degrees")
        .groupBy("zip_prefix")
        .agg(*medians)
    )
    is_outlier = distance_km(col("point"), location()) > stray_km
    return (
        lookup_join(
            points.select("zip_prefix", location().alias("point")),
            centroids,
            "zip_prefix",
        )
        .groupBy("zip_prefix")
        .agg(
            count("*").alias("point_count"),
            *(F.max(axis).alias(axis) for axis in axes),
            count_if(is_outlier).alias("stray_points"),
        )
    )


@job
def nearest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's nearest seller at any distance; null if the customer has no location."""
    silver = SilverTables.open(spark, data_dir)
    customers = materialize(
        get_customer_locations(silver).toDF("customer_key", "location"), "places"
    )
    nearest_sites = find_nearest_sites(
        customers, get_seller_locations(silver).toDF("site", "location")
    )
    return lookup_join(customers, nearest_sites, "location").select(
        "customer_key", col("site").alias("seller_key"), "distance_km"
    )
