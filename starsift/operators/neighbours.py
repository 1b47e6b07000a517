"""Exact geospatial k-nearest-neighbour search that scales to dense areas.

Points are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the
date line, and indexed on a hierarchical grid whose cell size halves at each level. If a location's
cell holds enough points, its neighbours are within one cell diagonal, so only the surrounding
cells one level up are searched. Dense areas therefore use small cells, and each point is compared
with a bounded number of locations per level.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import expanding_join, lookup_join
from starsift.operators.ranking import top_k_per_group
from starsift.scratch import materialize

EARTH_RADIUS_KM = 6371.0

# Distances are ranked at millimetre precision, so the minimum cell size is well above that.
_DECIMALS = 6
_SMALLEST_CELL_KM = 1e-5
_NEIGHBOUR_OFFSETS_SQL = ", ".join(
    f"array{offset}" for offset in product((-1, 0, 1), repeat=3)
)


def nearest_neighbours(points: DataFrame, key: str, k: int, max_km: float) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_km``.

    ``points`` must have a unique ``key``, a ``latitude`` and a ``longitude``. Rows with invalid
    coordinates are dropped. Returns ``key``, ``rank``, ``neighbour`` and ``distance_km``, with
    ties at millimetre precision broken by key.
    """
    if k < 1 or max_km < _SMALLEST_CELL_KM:
        raise ValueError("k must be positive, and max_km at least a centimetre")
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    valid_points = points.filter(has_valid_coords).select(
        key, F.struct("latitude", "longitude").alias("place")
    )
    # Among points with identical coordinates, only the first k + 1 can be nearest neighbours.
    candidates = top_k_per_group(valid_points, ["place"], [key], k + 1)
    candidates = materialize(
        candidates.toDF("neighbour", "there", "rank"), "candidates"
    )
    locations = materialize(_search_levels(candidates, k + 1, max_km), "places")

    levels = F.lit(
        [level for (level,) in locations.select("level").distinct().collect()]
    )
    cells = candidates.withColumn("level", F.explode(levels.cast("array<int>")))
    cells = cells.select("neighbour", "there", _grid_cell("there", max_km))
    probes = locations.withColumn(
        "step", F.explode(F.expr(f"array({_NEIGHBOUR_OFFSETS_SQL})"))
    )
    probes = probes.select("place", _grid_cell("place", max_km, F.col("step")))
    pairs = expanding_join(cells, probes, "cell").select(
        "place",
        "neighbour",
        great_circle_km(F.col("place"), F.col("there")).alias("distance_km"),
    )
    order_by = [F.round("distance_km", _DECIMALS), "neighbour"]
    nearest = top_k_per_group(
        pairs.filter(F.col("distance_km") <= max_km), ["place"], order_by, k + 1
    )
    neighbours = lookup_join(valid_points, nearest, "place").filter(
        F.col(key) != F.col("neighbour")
    )
    return top_k_per_group(neighbours, [key], order_by, k).select(
        key, "rank", "neighbour", "distance_km"
    )


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two ``latitude``/``longitude`` structs."""

    def haversine(field: str) -> Column:
        return F.sin(F.radians(destination[field] - origin[field]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(origin["latitude"])) * F.cos(
        F.radians(destination["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def _search_levels(candidates: DataFrame, min_points: int, max_km: float) -> DataFrame:
    """Return the grid ``level`` to search for each ``place``.

    This is one level coarser than the finest at which its cell has at least ``min_points`` points,
    or 0 if there is no such level.
    """
    max_level = int(max_km / _SMALLEST_CELL_KM).bit_length() - 1
    cells = candidates.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    cells = cells.select("there", "rank", "level", _grid_cell("there", max_km))
    dense_cells = cells.groupBy("cell").count().filter(F.col("count") >= min_points)
    search_level = F.max(F.when(F.col("count").isNotNull(), F.col("level") - 1))
    return (
        lookup_join(cells.filter(F.col("rank") == 1), dense_cells, "cell", "left")
        .groupBy(F.col("there").alias("place"))
        .agg(F.greatest(search_level, F.lit(0)).alias("level"))
    )


def _grid_cell(
    location_col: str, max_km: float, offset: Column | tuple = (0, 0, 0)
) -> Column:
    latitude, longitude = (
        F.radians(F.col(location_col)[field]) for field in ("latitude", "longitude")
    )
    cos_lat = F.cos(latitude)
    coords = {
        "x": cos_lat * F.cos(longitude),
        "y": cos_lat * F.sin(longitude),
        "z": F.sin(latitude),
    }
    cells_per_radius = F.pow(2, "level") * (EARTH_RADIUS_KM / max_km)
    indices = (
        (F.floor(coord * cells_per_radius) + offset[i]).alias(axis)
        for i, (axis, coord) in enumerate(coords.items())
    )
    return F.struct("level", *indices).alias("cell")
