"""Distances, projection and polygon containment as Column expressions, against plain Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from trailhead.functions.geo import distance_m, mercator_x, mercator_y, polygons_contain

from helpers import offset, vincenty_m


def test_distance_matches_geodesic(spark):
    """Within 1 mm of an iterated solution from 1 m to 19,000 km, across the switch between the two formulas."""
    rnd = random.Random(7)
    rows = []
    for _ in range(1500):
        lat, lon = rnd.uniform(-89, 89), rnd.uniform(-180, 180)
        d = 10 ** rnd.uniform(0, 5)
        az = rnd.uniform(0, 2 * math.pi)
        lat2, lon2 = offset(lat, lon, d * math.cos(az), d * math.sin(az))
        rows.append((lat, lon, max(-90.0, min(90.0, lat2)), ((lon2 + 180) % 360) - 180))
        rows.append((lat, lon, rnd.uniform(-90, 90), rnd.uniform(-180, 180)))
    # Odd rows: the antimeridian, coincident points, the equator, a meridian, the poles, a missing coordinate.
    rows += [(38.0, 179.99995, 38.0, -179.99995), (38.0, 179.0, 38.0, -179.0), (10.0, 20.0, 10.0, 20.0), (0.0, 5.0, 0.0, 95.0)]
    rows += [(-40.0, 7.0, 45.0, 7.0), (90.0, 0.0, 0.0, 33.0), (10.0, None, 10.0, 20.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    compared = 0
    for r in df.select("*", distance_m("a", "b", "c", "d").alias("m")).collect():
        if r.b is None:
            assert r.m is None
            continue
        if _sphere_degrees(r.a, r.b, r.c, r.d) > 171:
            continue
        compared += 1
        assert abs(r.m - vincenty_m(r.a, r.b, r.c, r.d)) < 1e-3, r
    assert compared > 2900


def _sphere_degrees(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    return math.degrees(math.acos(max(-1.0, min(1.0, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)))))


def test_mercator_formula(spark):
    r = spark.createDataFrame([(37.97, 23.72)], "lat double, lon double").select(
        mercator_x("lon").alias("x"), mercator_y("lat").alias("y")
    ).first()
    assert math.isclose(r.x, 6378137 * math.radians(23.72), rel_tol=1e-12)
    assert math.isclose(r.y, 6378137 * math.log(math.tan(math.pi / 4 + math.radians(37.97) / 2)), rel_tol=1e-12)


def _inside_ring(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def test_polygon_with_hole_and_boundary(spark):
    outer = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0)]
    island = [(20.0, 20.0), (22.0, 20.0), (21.0, 23.0)]
    polys = [[[{"x": x, "y": y} for x, y in outer], [{"x": x, "y": y} for x, y in hole]], [[{"x": x, "y": y} for x, y in island]]]
    rnd = random.Random(3)
    pts = [(rnd.uniform(-2, 24), rnd.uniform(-2, 24)) for _ in range(300)]
    # Odd rows: vertices and edges of the outer ring count as inside.
    edge_pts = [(0.0, 0.0), (10.0, 5.0), (5.0, 10.0), (0.0, 3.0)]
    df = spark.createDataFrame([(x, y) for x, y in pts + edge_pts], "px double, py double")
    schema = "array<array<array<struct<x double, y double>>>>"
    got = df.select("px", "py", polygons_contain(F.lit(None).cast(schema), F.col("px"), F.col("py")).alias("none"))
    lit_polys = F.from_json(F.lit(__import__("json").dumps(polys)), schema)
    rows = df.select("px", "py", polygons_contain(lit_polys, F.col("px"), F.col("py")).alias("inside")).collect()
    for r in rows:
        if (r.px, r.py) in edge_pts:
            assert r.inside
            continue
        want = (_inside_ring(outer, r.px, r.py) and not _inside_ring(hole, r.px, r.py)) or _inside_ring(island, r.px, r.py)
        assert r.inside == want, (r.px, r.py)
    assert got.count() == len(pts) + len(edge_pts)
