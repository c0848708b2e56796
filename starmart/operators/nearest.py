"""An exact nearest-neighbour join on the sphere, without comparing all pairs.

No single grid resolution suits both dense and sparse regions, so sites are indexed in a hierarchy
of grids, each four times finer than the last. Each query descends the hierarchy and prunes the
bounding boxes that cannot contain its nearest site, leaving only a few candidates per level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    sqrt,
    when,
)

from starmart.functions.geo import EARTH_RADIUS_KM, distance_km, to_unit_vector
from starmart.operators.joins import lookup_join
from starmart.operators.rows import deduplicate_by_key
from starmart.sources.scratch import materialize

_AXES = "xyz"
# Ten levels of two bits per axis: the finest cells are 12 m wide, and a cell id takes 60 bits.
_LEVELS, _BITS_PER_LEVEL = 10, 2
_BITS = _LEVELS * _BITS_PER_LEVEL
# Sites within a metre of the nearest can tie with it, so pruning needs a small tolerance.
_DISTANCE_TOLERANCE = 0.002 / EARTH_RADIUS_KM


def find_nearest_sites(
    queries: DataFrame, sites: DataFrame, max_sites_per_cell: int = 32
) -> DataFrame:
    """Return the nearest `site` and its `distance_km` for each distinct `location` in `queries`.

    `sites` has the columns `site` and `location`; rows with a null are ignored. Distances are
    compared in whole metres, with ties broken by the lowest `site`. The grid is refined until no
    cell contains more than `max_sites_per_cell` locations or the finest level is reached.
    """
    unit_vector = to_unit_vector(col("location"))
    distinct_sites = deduplicate_by_key(
        sites.select("location", "site").dropna(), ["location"]
    )
    sites = materialize(distinct_sites.withColumns(unit_vector), "sites")
    boxes = materialize(_build_bounding_boxes(sites), "boxes")
    level = col("level")
    is_dense = col("sites") > max_sites_per_cell
    # Safe to collect: the first level has at most 64 cells.
    top_cells, max_dense_level = boxes.agg(
        collect_list(when(level == 1, col("child"))), F.max(when(is_dense, level))
    ).first()
    depth = min((max_dense_level or 0) + 1, _LEVELS)

    start_cell = explode(lit(top_cells).cast("array<bigint>"))
    frontier = queries.select("location").dropna().distinct().withColumns(unit_vector)
    frontier = frontier.withColumn("cell", start_cell)
    distance_bounds = _distances_to_box()
    is_candidate = (
        col("near")
        <= F.min("far").over(Window.partitionBy("location")) + _DISTANCE_TOLERANCE
    )
    for current_level in range(2, depth + 1):
        frontier = (
            lookup_join(frontier, boxes.where(level == current_level), "cell", "inner")
            .withColumns(distance_bounds)
            .withColumn("could_win", is_candidate)
            .where("could_win")
            .select("location", *_AXES, col("child").alias("cell"))
        )

    leaves = sites.select(
        _cell(lit(depth)).alias("cell"), "site", col("location").alias("at")
    )
    candidates = lookup_join(frontier, leaves, "cell", "inner").select(
        "location", "site", distance_km(col("location"), col("at")).alias("distance_km")
    )
    return deduplicate_by_key(
        candidates, ["location"], [floor(col("distance_km") * 1000 + 0.5)]
    )


def _cell(level: Column) -> Column:
    """Return the id of the grid cell containing (x, y, z) at `level`."""
    cells_per_axis = F.pow(lit(2), level * _BITS_PER_LEVEL)
    # Dividing by a little more than 2 keeps a coordinate of exactly 1 inside the grid.
    x, y, z = (floor((col(axis) + 1) / 2.000001 * cells_per_axis) for axis in _AXES)
    return shiftleft(x, 2 * _BITS) + shiftleft(y, _BITS) + z


def _build_bounding_boxes(sites: DataFrame) -> DataFrame:
    """Return each non-empty `child` cell per level, with its parent `cell` and sites' bounding box."""
    level = col("level")
    return (
        sites.withColumn("level", explode(sequence(lit(1), lit(_LEVELS))))
        .groupBy(level, _cell(level - 1).alias("cell"), _cell(level).alias("child"))
        .agg(
            count("*").alias("sites"),
            *(F.min(axis).alias(f"{axis}_min") for axis in _AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in _AXES),
        )
    )


def _distances_to_box() -> dict[str, Column]:
    """Return the min (`near`) and max (`far`) Euclidean distances from (x, y, z) to a box."""
    min_squared = max_squared = lit(0.0)
    for axis in _AXES:
        below = col(f"{axis}_min") - col(axis)
        above = col(axis) - col(f"{axis}_max")
        min_squared = min_squared + greatest(below, above, lit(0.0)) ** 2
        max_squared = max_squared + least(below, above) ** 2
    return {"near": sqrt(min_squared), "far": sqrt(max_squared)}
