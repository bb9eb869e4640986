"""Row normalisation and a reference geodesic used by several tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def norm(v):
    """A hashable, comparable form of a result value: floats to 9 significant digits, times as UTC text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") if math.isfinite(v) and v != 0 else (0.0 if v == 0 else str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def vincenty_m(lat1, lon1, lat2, lon2) -> float:
    """Geodesic distance on WGS84 by Vincenty's inverse method, iterated to convergence."""
    a, f = WGS84_A, WGS84_F
    b = a * (1 - f)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    big_l = math.radians(((lon2 - lon1 + 180) % 360) - 180)
    lam = big_l
    for _ in range(500):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sg = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * f * sa * (sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-14:
            break
    u2_ = c2a * (a * a - b * b) / (b * b)
    ka = 1 + u2_ / 16384 * (4096 + u2_ * (-768 + u2_ * (320 - 175 * u2_)))
    kb = u2_ / 1024 * (256 + u2_ * (-128 + u2_ * (74 - 47 * u2_)))
    ds = kb * ss * (c2m + kb / 4 * (cs * (-1 + 2 * c2m * c2m) - kb / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * ka * (sg - ds)


def offset(lat, lon, north_m, east_m):
    """A point about ``north_m`` and ``east_m`` metres from (lat, lon), on a local sphere."""
    r = 6371008.8
    return lat + math.degrees(north_m / r), lon + math.degrees(east_m / (r * math.cos(math.radians(lat))))


def mercator(lat, lon):
    """Web Mercator metres of a WGS84 point."""
    return WGS84_A * math.radians(lon), WGS84_A * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def _crosses(ring, x, y):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _on_edge(ring, x, y, eps=1e-6):
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        length = math.hypot(bx - ax, by - ay)
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if (min(ax, bx) - eps <= x <= max(ax, bx) + eps and min(ay, by) - eps <= y <= max(ay, by) + eps
                and abs(cross) <= eps * max(length, 1e-12)):
            return True
    return False


def load_regions(path: str):
    """(region_idx, name, polygons in Mercator metres) of a regions table, in priority order."""
    import pandas as pd

    rg = pd.read_parquet(path).sort_values("region_idx")
    return [
        (int(r.region_idx), r.name, [[[mercator(v["lat"], v["lon"]) for v in ring] for ring in poly] for poly in r.polygons])
        for r in rg.itertuples()
    ]


def region_of(regions, lat, lon):
    """(region_idx, name) of the highest-priority region containing the point, boundary inside, holes outside."""
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return None, None
    x, y = mercator(lat, lon)
    best = (None, None)
    for idx, name, polys in regions:
        for poly in polys:
            outer, holes = poly[0], poly[1:]
            if (_crosses(outer, x, y) or _on_edge(outer, x, y)) and not any(
                _crosses(hh, x, y) and not _on_edge(hh, x, y) for hh in holes
            ):
                best = (idx, name)
                break
    return best
