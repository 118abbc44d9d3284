"""Exact nearest-neighbor search within a radius, using hierarchical grid refinement.

Each origin starts with its surrounding cells as candidates. While any cell has too many points,
cells are subdivided, and subcells that cannot contain the origin's nearest point are pruned. This
leaves few points for the final distance comparison, even near a dense cluster.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from molinete.functions.geo import to_cartesian_km, haversine_km, is_valid_coordinate
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import POINT
from molinete.sources.scratch import materialize

POINTS_PER_CELL = 128

_AXES = "xyz"
_SPLIT_FACTOR = 4
_MIN_CELL_KM = 1e-6
# Tolerance for floating-point error, so that pruning never discards a tied candidate.
_TOLERANCE_KM = 1e-8


def find_nearest_points(
    places: DataFrame,
    points: DataFrame,
    radius_km: float,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add near_lat, near_lon and distance_km to each place; nulls if no point is in the radius.

    Both tables have `lat` and `lon`. Ties are broken by smallest latitude, then longitude.
    """
    position = to_cartesian_km(col("lat"), col("lon"))
    valid_points = (
        points.filter(is_valid_coordinate(col("lat"), col("lon")))
        .select(*POINT)
        .distinct()
    )
    targets = materialize(
        valid_points.select(*POINT, position).toDF("near_lat", "near_lon", "at")
    )
    places = materialize(places)
    origins = places.select(*POINT).dropna().distinct().withColumn("origin", position)
    origins = repartition_for_parallelism(
        origins.withColumn("shard", F.hash(*POINT)), "shard"
    )

    cell_km = radius_km + _TOLERANCE_KM
    neighbor_cells = [
        _cell_id("origin", cell_km, offset)
        for offset in product((-1, 0, 1), repeat=len(_AXES))
    ]
    candidates = origins.withColumn("cell", explode(array(*neighbor_cells)))
    while (
        cell_km > _MIN_CELL_KM and _max_cell_count(targets, cell_km) > points_per_cell
    ):
        candidates = _refine_cells(candidates, targets, cell_km)
        cell_km /= _SPLIT_FACTOR

    distance = haversine_km(*map(col, [*POINT, "near_lat", "near_lon"]))
    nearest = (
        candidates.join(targets.withColumn("cell", _cell_id("at", cell_km)), "cell")
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= radius_km)
        .groupBy(*POINT)
        .agg(F.min(struct("distance_km", "near_lat", "near_lon")).alias("best"))
    )
    return places.join(nearest, POINT, "left").select(
        *places.columns, "best.near_lat", "best.near_lon", "best.distance_km"
    )


def _cell_id(
    position_col: str, cell_km: float, offset: tuple[int, ...] = (0, 0, 0)
) -> Column:
    """Return the ID of a position's cubic cell of edge `cell_km`, shifted by `offset` cells."""
    indexes = (
        floor(col(position_col)[axis] / cell_km) + delta
        for axis, delta in zip(_AXES, offset)
    )
    return xxhash64(*indexes)


def _max_cell_count(targets: DataFrame, cell_km: float) -> int:
    return (
        targets.groupBy(_cell_id("at", cell_km)).count().agg(F.max("count")).first()[0]
        or 0
    )


def _refine_cells(
    candidates: DataFrame, targets: DataFrame, cell_km: float
) -> DataFrame:
    """Replace each candidate cell with the subcells that may contain the origin's nearest point."""

    def bbox_corner(agg_func: Callable[[str], Column]) -> Column:
        return struct(*(agg_func(f"at.{axis}").alias(axis) for axis in _AXES))

    def norm(components: list[Column]) -> Column:
        return sqrt(sum(component * component for component in components))

    def axis_diff(left_col: str, right_col: str, axis: str) -> Column:
        return col(left_col)[axis] - col(right_col)[axis]

    cell_ids = _cell_id("at", cell_km).alias("cell"), _cell_id(
        "at", cell_km / _SPLIT_FACTOR
    ).alias("part")
    subcells = targets.groupBy(*cell_ids).agg(
        bbox_corner(F.min).alias("low"),
        bbox_corner(F.max).alias("high"),
        F.min("at").alias("witness"),
    )
    lower_bound_km = norm(
        [
            greatest(
                axis_diff("low", "origin", a), axis_diff("origin", "high", a), lit(0.0)
            )
            for a in _AXES
        ]
    )
    upper_bound_km = norm([axis_diff("origin", "witness", axis) for axis in _AXES])
    return (
        candidates.join(materialize(subcells), "cell")
        .withColumns({"at_least": lower_bound_km, "at_most": upper_bound_km})
        .withColumn("bound", F.min("at_most").over(Window.partitionBy("shard", *POINT)))
        .filter(col("at_least") <= col("bound") + _TOLERANCE_KM)
        .select("shard", *POINT, "origin", col("part").alias("cell"))
    )
