"""Tests comparing grid-based nearest-neighbour search with brute-force pairwise distances."""

import math
import random

from starsift.operators.neighbours import nearest_neighbours
from tests.event_log import logged
from tests.support import assert_same_rows, make_df

POINTS_SCHEMA = "id int, latitude double, longitude double"


def _haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, point) for point in (point1, point2)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term), 1))
    )


def test_neighbours_match_brute_force_across_densities(spark):
    rng = random.Random(0)
    coords = [(40.0, -80.0)] * 30 + [(90.0, 0.0), (90.0, 77.0)]
    for latitude, longitude in [(40, -80), (0, 180), (89.97, 0), (-33, 0)]:
        for stddev in (1e-7, 1e-4, 1e-2, 0.3):
            for _ in range(35):
                wrapped_lon = (rng.gauss(longitude, stddev) + 180) % 360 - 180
                coords.append((min(rng.gauss(latitude, stddev), 90.0), wrapped_lon))
    expected = []
    for point_id, point in enumerate(coords):
        distances = (
            (other_id, _haversine_km(point, other))
            for other_id, other in enumerate(coords)
            if other_id != point_id
        )
        nearest = sorted(
            (round(km, 6), other_id) for other_id, km in distances if km <= 10
        )[:5]
        expected += [
            (point_id, rank, other_id, km)
            for rank, (km, other_id) in enumerate(nearest, 1)
        ]
    invalid_coords = [(None, -80.0), (40.0, math.nan), (40.0, 280.0), (90.01, 0.0)]
    points = make_df(
        spark,
        POINTS_SCHEMA,
        [(n, *point) for n, point in enumerate(coords + invalid_coords)],
    )
    actual = nearest_neighbours(points, "id", 5, 10).collect()
    assert_same_rows([(*fields, round(km, 6)) for *fields, km in actual], expected)


def test_dense_cluster_avoids_all_pairs_join(spark):
    """All 20,000 points are within the search radius, so a naive join would yield 400 million pairs."""
    points = spark.range(20_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, rand(1) / 100) AS latitude",
        "id % 3 * rand(2) / 100 AS longitude",
    )
    with logged(spark) as metrics:
        assert nearest_neighbours(points, "id", 5, 10).count() == 100_000
    assert metrics.most_rows_written_by_a_task() < 500_000


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(make_df(spark, POINTS_SCHEMA, []), "id", 5, 10).collect()
        == []
    )
