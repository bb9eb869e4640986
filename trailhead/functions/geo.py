"""Geodesy as native Column expressions: projection, distance, grid snapping, containment.

Everything here compiles to JVM expressions (no Python per row), so it stays in
whole-stage code generation wherever the surrounding plan allows it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (metres) and flattening; the Web Mercator sphere uses the same radius.
EARTH_A = 6378137.0
EARTH_F = 1.0 / 298.257223563


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mercator_x(lon) -> Column:
    """Web Mercator easting in metres: ``a * lon_rad``."""
    return F.radians(_c(lon)) * F.lit(EARTH_A)


def mercator_y(lat) -> Column:
    """Web Mercator northing in metres: ``a * ln(tan(pi/4 + lat_rad/2))``."""
    return F.log(F.tan(F.lit(math.pi / 4) + F.radians(_c(lat)) / 2)) * F.lit(EARTH_A)


def lon_from_mercator(x) -> Column:
    return F.degrees(_c(x) / F.lit(EARTH_A))


def lat_from_mercator(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_c(y) / F.lit(EARTH_A))) - F.lit(math.pi / 2))


def snap_index(v, res) -> Column:
    """Grid index ``floor(v / res)``, rounding toward minus infinity for negative values."""
    return F.floor(_c(v) / (res if isinstance(res, Column) else F.lit(float(res)))).cast("bigint")


def cell_centre(index, res) -> Column:
    """Centre of grid cell ``index`` of size ``res``."""
    r = res if isinstance(res, Column) else F.lit(float(res))
    return _c(index) * r + r / 2


def is_finite(v) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    v = _c(v)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


# Up to this length an arc over the chord is within 0.1 mm of the geodesic and costs a few operations.
SHORT_LINE_M = 20_000.0
# Each step of the longitude on the auxiliary sphere gains a factor of about 300.
LONGITUDE_STEPS = 8
# Mean Earth radius (metres), used only in the tiny chord-to-arc correction.
MEAN_RADIUS_M = 6371008.8


def _ellipsoid_xyz(p: Column, l_: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a point on the WGS84 surface (radians in)."""
    e2 = EARTH_F * (2 - EARTH_F)
    n_radius = F.lit(EARTH_A) / F.sqrt(F.lit(1.0) - F.lit(e2) * F.pow(F.sin(p), 2))
    return (
        n_radius * F.cos(p) * F.cos(l_),
        n_radius * F.cos(p) * F.sin(l_),
        n_radius * F.lit(1 - e2) * F.sin(p),
    )


def _chord_arc_m(p1: Column, l1: Column, p2: Column, l2: Column) -> Column:
    """Short-line ellipsoidal distance: the straight 3-D chord between the surface points, lengthened to an arc.

    Arguments in radians. A geodesic of length d exceeds its chord by about
    d^3 / (24 R^2), 8 mm at 20 km, of which the correction leaves about a hundredth. Nothing depends on the latitude or on the longitude's wrap, so the
    formula holds near the poles and across the antimeridian.
    """
    x1, y1, z1 = _ellipsoid_xyz(p1, l1)
    x2, y2, z2 = _ellipsoid_xyz(p2, l2)
    chord = F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2) + F.pow(z2 - z1, 2))
    return chord * (F.lit(1.0) + F.pow(chord, 2) / F.lit(24.0 * MEAN_RADIUS_M**2))


def surface_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a WGS84 surface point given in degrees."""
    return _ellipsoid_xyz(F.radians(_c(lat)), F.radians(_c(lon)))


def distance_m_xyz(a: tuple, b: tuple, lat1, lon1, lat2, lon2) -> Column:
    """``distance_m`` when both points' :func:`surface_xyz` are already columns.

    Steps along a track compute each point's coordinates once and carry them to the
    next point, so the short-line case is a handful of subtractions and the
    generated code of a stage stays small.
    """
    chord = F.sqrt(F.pow(_c(b[0]) - _c(a[0]), 2) + F.pow(_c(b[1]) - _c(a[1]), 2) + F.pow(_c(b[2]) - _c(a[2]), 2))
    short = chord * (F.lit(1.0) + F.pow(chord, 2) / F.lit(24.0 * MEAN_RADIUS_M**2))
    p1, l1, p2, l2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    return F.when(short < F.lit(SHORT_LINE_M), short).otherwise(_geodesic_m(p1, l1, p2, l2))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sphere_arc(u: Column, lam: Column, use) -> Column:
    """``use`` of the great-circle arc over longitude ``lam`` between the reduced latitudes in ``u``.

    The arc has its length ``s``, ``sin_s`` and ``cos_s``, the azimuth at the equator as ``sin_a`` and
    ``cos2_a`` (squared), and ``mid``, the cosine of twice the angle from the equator to its middle.
    """

    def sides(t: Column) -> Column:
        across = u["c2"] * t["sin"]
        along = u["c1"] * u["s2"] - u["s1"] * u["c2"] * t["cos"]
        return F.struct(
            F.sqrt(across * across + along * along).alias("sin_s"),
            (u["s1"] * u["s2"] + u["c1"] * u["c2"] * t["cos"]).alias("cos_s"),
            (u["c1"] * across).alias("turn"),
        )

    def azimuth(d: Column) -> Column:
        sin_a = F.coalesce(F.try_divide(d["turn"], d["sin_s"]), F.lit(0.0))
        return F.struct(d["sin_s"], d["cos_s"], F.atan2(d["sin_s"], d["cos_s"]).alias("s"), sin_a.alias("sin_a"))

    def middle(d: Column) -> Column:
        cos2_a = F.lit(1.0) - d["sin_a"] * d["sin_a"]
        # On the equator itself the middle has no angle, and its terms vanish.
        mid = F.when(cos2_a > 1e-14, d["cos_s"] - F.lit(2.0) * u["s1"] * u["s2"] / cos2_a).otherwise(0.0)
        return F.struct(d["sin_s"], d["cos_s"], d["s"], d["sin_a"], cos2_a.alias("cos2_a"), mid.alias("mid"))

    trig = F.struct(F.sin(lam).alias("sin"), F.cos(lam).alias("cos"))
    return _let(trig, lambda t: _let(sides(t), lambda d: _let(azimuth(d), lambda e: _let(middle(e), use))))


def _geodesic_m(p1: Column, l1: Column, p2: Column, l2: Column) -> Column:
    """Geodesic length by Vincenty's series on the auxiliary sphere (radians in)."""
    f, b = EARTH_F, EARTH_A * (1 - EARTH_F)
    reduced = lambda p: F.atan(F.lit(1 - f) * F.tan(p))
    turn = F.abs(l2 - l1)
    ends = F.struct(reduced(p1).alias("u1"), reduced(p2).alias("u2"), F.least(turn, F.lit(2 * math.pi) - turn).alias("turn"))
    trig = lambda e: F.struct(
        F.sin(e["u1"]).alias("s1"), F.cos(e["u1"]).alias("c1"), F.sin(e["u2"]).alias("s2"), F.cos(e["u2"]).alias("c2"), e["turn"]
    )

    def longitude(u: Column, arc: Column) -> Column:
        c = F.lit(f / 16) * arc["cos2_a"] * (F.lit(4 + 4 * f) - F.lit(3 * f) * arc["cos2_a"])
        series = lambda c: arc["s"] + c * arc["sin_s"] * (arc["mid"] + c * arc["cos_s"] * (2 * arc["mid"] * arc["mid"] - 1))
        return u["turn"] + _let(c, lambda c: (F.lit(1.0) - c) * F.lit(f) * arc["sin_a"] * series(c))

    def length(arc: Column) -> Column:
        # Helmert's expansion parameter k1 gives both coefficients of the series.
        root = F.sqrt(F.lit(1.0) + arc["cos2_a"] * F.lit((EARTH_A**2 - b**2) / b**2))

        def series(k: Column) -> Column:
            scale = (F.lit(1.0) + k * k / 4) / (F.lit(1.0) - k)
            coef = k * (F.lit(1.0) - F.lit(0.375) * k * k)
            m, sin_s = arc["mid"], arc["sin_s"]
            third = coef / 6 * m * (4 * sin_s * sin_s - 3) * (4 * m * m - 3)
            return F.lit(b) * scale * (arc["s"] - coef * sin_s * (m + coef / 4 * (arc["cos_s"] * (2 * m * m - 1) - third)))

        return _let(_let(root, lambda r: (r - 1) / (r + 1)), series)

    def solve(u: Column) -> Column:
        step = lambda lam, _: _sphere_arc(u, lam, lambda arc: longitude(u, arc))
        lam = F.aggregate(F.array(*[F.lit(i) for i in range(LONGITUDE_STEPS)]), u["turn"], step)
        return _let(lam, lambda lam: _sphere_arc(u, lam, length))

    return _let(ends, lambda e: _let(trig(e), solve))


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Surface distance on the WGS84 ellipsoid in metres; null if any coordinate is null.

    Within 1 mm of the geodesic at any length up to 19,000 km. Lines under ``SHORT_LINE_M`` (GPS steps,
    waypoint neighbours) use the 3-D chord lengthened to an arc, longer ones a series on the auxiliary
    sphere, which does not settle where the two points lie almost opposite each other on the globe.
    """
    p1, l1, p2, l2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    short = _chord_arc_m(p1, l1, p2, l2)
    return F.when(short < F.lit(SHORT_LINE_M), short).otherwise(_geodesic_m(p1, l1, p2, l2))


def ecef_unit_cube(lat, lon, side_m: float) -> tuple[Column, Column, Column]:
    """Integer cube indexes of a point on a sphere of radius ``EARTH_A``.

    Cubes of side ``side_m`` give an equi-join key for radius searches that needs
    no special case at the poles or at the antimeridian.
    """
    p, l_ = F.radians(_c(lat)), F.radians(_c(lon))
    a = F.lit(EARTH_A)
    x = a * F.cos(p) * F.cos(l_)
    y = a * F.cos(p) * F.sin(l_)
    z = a * F.sin(p)
    s = F.lit(float(side_m))
    return (F.floor(x / s).cast("bigint"), F.floor(y / s).cast("bigint"), F.floor(z / s).cast("bigint"))


# --- planar containment over nested ring arrays -------------------------------------------
# A polygon set is array<array<array<struct<x double, y double>>>>: polygon, ring, vertex.
# The first ring of a polygon is its outer boundary, later rings are holes. Every ring is
# closed from its last vertex back to its first.

_EDGE_EPS = 1e-6  # metres: a point this close to an edge lies on it


def _edges(ring: Column) -> Column:
    """Pairs (a, b) of consecutive vertices, the closing edge last->first included."""
    rotated = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), rotated.alias("b"))


def _crossings(ring: Column, px: Column, py: Column) -> Column:
    def step(acc, e):
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        straddles = (ay > py) != (by > py)
        xcross = F.try_divide((bx - ax) * (py - ay), by - ay) + ax
        return acc + F.when(straddles & (px < xcross), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(_edges(ring), F.lit(0), step)


def _on_boundary(ring: Column, px: Column, py: Column) -> Column:
    def near(e):
        ax, ay, bx, by = e["a"]["x"], e["a"]["y"], e["b"]["x"], e["b"]["y"]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        length = F.sqrt(F.pow(bx - ax, 2) + F.pow(by - ay, 2))
        eps = F.lit(_EDGE_EPS)
        within = (
            (px >= F.least(ax, bx) - eps)
            & (px <= F.greatest(ax, bx) + eps)
            & (py >= F.least(ay, by) - eps)
            & (py <= F.greatest(ay, by) + eps)
        )
        return within & (F.abs(cross) <= eps * F.greatest(length, F.lit(1e-12)))

    return F.exists(_edges(ring), near)


def ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd test: strictly inside the ring (boundary not included)."""
    return (_crossings(ring, px, py) % 2) == 1


def polygons_contain(polygons: Column, px: Column, py: Column) -> Column:
    """True if the point lies in any polygon: inside or on its outer ring and not inside a hole.

    A point on a hole's boundary still belongs to the polygon (closed polygons).
    """

    def in_polygon(poly):
        outer = F.element_at(poly, 1)
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
        in_outer = ring_contains(outer, px, py) | _on_boundary(outer, px, py)
        in_hole = F.exists(holes, lambda h: ring_contains(h, px, py) & ~_on_boundary(h, px, py))
        return in_outer & ~in_hole

    return F.exists(polygons, in_polygon)
