"""Exact geospatial k-nearest-neighbour search using a multi-resolution grid.

Each point is assigned to one cube per grid level, with the cube size halving at each level. A cube
with enough neighbours bounds the search radius of its points, so each point only searches a few
nearby cubes of about that size. Dense areas use finer levels, which keeps the cost linear in the
number of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.geo import cartesian_m, haversine_m
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import top_k
from playlake.storage.workspace import materialize

_POSITION_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CUBE_KEYS = ["level", *(f"cube_{axis}" for axis in _AXES)]
# Distances are rounded to metres, so a point this much farther away can still tie.
_TOLERANCE_M = 1.0


def nearest_neighbours(points: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Find the `k` nearest neighbours of each point within `radius_m`.

    `points` must have `id`, `latitude` and `longitude`. Returns `id`, `place` (the rank),
    `neighbour_id` and `distance_m` in whole metres. Ties are broken by the smaller neighbour ID.
    """
    max_radius_m = radius_m + _TOLERANCE_M
    # Keep k + 1 rows throughout, because each point also matches itself.
    eligible = top_k(points, _POSITION_COLUMNS, ["id"], k + 1).withColumns(
        cartesian_m(*_POSITION_COLUMNS)
    )
    eligible = materialize(eligible, "points")
    levels = F.sequence(F.lit(0), F.lit(int(math.log2(max_radius_m / _TOLERANCE_M))))
    indexed_points = eligible.withColumn("level", F.explode(levels)).withColumns(
        {f"cube_{axis}": _cube_index(F.col(axis), max_radius_m) for axis in _AXES}
    )

    neighbours = indexed_points.select(
        *_CUBE_KEYS, F.struct("id", *_POSITION_COLUMNS).alias("other")
    )
    distance = haversine_m(
        *map(F.col, [*_POSITION_COLUMNS, "other.latitude", "other.longitude"])
    )
    candidates = lookup_join(
        _cubes_to_search(indexed_points, k + 1, max_radius_m), neighbours, _CUBE_KEYS
    ).select(
        *_POSITION_COLUMNS,
        F.col("other.id").alias("neighbour_id"),
        F.floor(distance + 0.5).alias("distance_m"),
    )
    by_distance = ["distance_m", "neighbour_id"]
    in_range = candidates.filter(F.col("distance_m") <= radius_m)
    nearest = top_k(in_range, _POSITION_COLUMNS, by_distance, k + 1)
    pairs = lookup_join(points, nearest.drop("place"), _POSITION_COLUMNS).filter(
        "id != neighbour_id"
    )
    return top_k(pairs, ["id"], by_distance, k).select(
        "id", "place", *reversed(by_distance)
    )


def _cube_index(coordinate: Column, max_radius_m: float) -> Column:
    return F.floor(coordinate / max_radius_m * F.pow(2.0, "level"))


def _cubes_to_search(
    indexed_points: DataFrame, k: int, max_radius_m: float
) -> DataFrame:
    """Return the cubes (at most 27) containing the `k` nearest points to each distinct position."""
    bounding_boxes = indexed_points.groupBy(*_CUBE_KEYS).agg(
        F.count("*").alias("n_points"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    extents = (
        F.expr(f"greatest({axis} - low_{axis}, high_{axis} - {axis})") for axis in _AXES
    )
    max_corner_distance = F.sqrt(sum(extent * extent for extent in extents))
    positions = indexed_points.filter(F.col("place") == 1)
    radius = F.col("reach")
    search_cubes = (
        lookup_join(
            positions, bounding_boxes.filter(F.col("n_points") >= k), _CUBE_KEYS, "left"
        )
        .groupBy(*_POSITION_COLUMNS, *_AXES)
        .agg(
            F.least(
                F.min(max_corner_distance) + _TOLERANCE_M, F.lit(max_radius_m)
            ).alias("reach")
        )
        .withColumn("level", F.floor(F.log2(max_radius_m / radius)).cast("int"))
    )
    for axis in _AXES:
        first = _cube_index(F.col(axis) - radius, max_radius_m)
        last = _cube_index(F.col(axis) + radius, max_radius_m)
        search_cubes = search_cubes.withColumn(
            f"cube_{axis}", F.explode(F.sequence(first, last))
        )
    return search_cubes.select(*_POSITION_COLUMNS, *_CUBE_KEYS)
