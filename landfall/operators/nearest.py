"""Exact geospatial nearest-neighbour search over a hierarchical tile grid, with no distance limit."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct

from landfall.functions.geo import chord_to_km, unit_vector
from landfall.runtime.scratch import materialize

# Tile sizes in degrees. Powers of two ensure that tiles nest without rounding errors.
_TILE_SIZES = (32.0, 2.0, 0.125)
_AXES = ("x", "y", "z")
# Decimal places used to compare chord lengths (a tolerance of a few micrometres on the ground).
_DIGITS = 12


def _tile_id(size: float) -> Column:
    return expr(
        f"floor((latitude + 90) / {size}D) * {_tile_count(360, size)} + floor((longitude + 180) / {size}D)"
    )


def _tile_count(degrees: int, size: float) -> int:
    return math.floor(degrees / size) + 1


def _unit_vector_struct() -> Column:
    vector = unit_vector(col("latitude"), col("longitude"))
    return struct(*(value.alias(axis) for axis, value in zip(_AXES, vector)))


def _euclidean_norm(components: Iterable[str]) -> Column:
    return expr(
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    )


def _summarize_tiles(places: DataFrame, size: float, parent_size: float) -> DataFrame:
    """Return each non-empty tile's parent, the bounding box of its places and one ``sample`` position."""
    return places.groupBy(
        _tile_id(parent_size).alias("tile"), _tile_id(size).alias("child")
    ).agg(
        struct(*(F.min(f"position.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"position.{axis}").alias(axis) for axis in _AXES)).alias(
            "high"
        ),
        F.min("position").alias("sample"),
    )


def _search_child_tiles(candidates: DataFrame, tiles: DataFrame) -> DataFrame:
    """Expand candidates to child tiles, pruning those whose bounding box is farther than the nearest sample."""
    bbox_dist = _euclidean_norm(
        f"greatest(low.{ax} - origin.{ax}, origin.{ax} - high.{ax}, 0)" for ax in _AXES
    )
    sample_dist = _euclidean_norm(f"sample.{ax} - origin.{ax}" for ax in _AXES)
    return (
        candidates.join(tiles, "tile")
        .withColumn(
            "seen", F.min(sample_dist).over(Window.partitionBy("latitude", "longitude"))
        )
        .filter(bbox_dist <= col("seen") + 10.0**-_DIGITS)
        .select("latitude", "longitude", "origin", col("child").alias("tile"))
    )


def join_nearest(points: DataFrame, places: DataFrame, name_col: str) -> DataFrame:
    """Add the nearest place's ``name_col`` and ``distance_km`` to each point; both are null if there are no places.

    Both tables have ``latitude`` and ``longitude`` in degrees. Ties are broken by name in ascending order.
    Both sides are deduplicated by coordinates first, so each location is searched only once.
    """
    places = places.groupBy("latitude", "longitude").agg(F.min(name_col).alias("place"))
    places = materialize(places.withColumn("position", _unit_vector_struct()))

    max_size = _TILE_SIZES[0]
    min_size = _TILE_SIZES[-1]
    root_tiles = sequence(
        lit(0), lit(_tile_count(180, max_size) * _tile_count(360, max_size) - 1)
    )
    candidates = (
        points.select("latitude", "longitude")
        .distinct()
        .withColumn("origin", _unit_vector_struct())
    )
    candidates = candidates.withColumn("tile", explode(root_tiles))
    for size, parent_size in zip(_TILE_SIZES, (max_size, *_TILE_SIZES)):
        candidates = _search_child_tiles(
            candidates, _summarize_tiles(places, size, parent_size)
        )

    chord = _euclidean_norm(f"position.{axis} - origin.{axis}" for axis in _AXES)
    nearest = (
        candidates.join(
            places.select(_tile_id(min_size).alias("tile"), "place", "position"), "tile"
        )
        .groupBy("latitude", "longitude")
        .agg(
            F.min(
                struct(F.round(chord, _DIGITS), "place", chord_to_km(chord).alias("km"))
            ).alias("best")
        )
        .select(
            "latitude",
            "longitude",
            col("best.place").alias(name_col),
            col("best.km").alias("distance_km"),
        )
    )
    return points.join(nearest, ["latitude", "longitude"], "left")
