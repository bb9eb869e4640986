"""Close waypoint pairs and track simplification against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from trailhead.operators.edit import simplify_tracks
from trailhead.operators.waypoints import close_pair_file_counts, close_pairs

from helpers import offset, vincenty_m

WPT_SCHEMA = "file string, seq bigint, name string, time timestamp, ele double, lat double, lon double"


def _waypoints():
    rnd = random.Random(11)
    rows = []
    base = (38.05, 23.75)
    # Neighbours at the distances the archive shows, plus points near 10 m on both sides.
    for k, d in enumerate([0.0, 3.3, 6.7, 9.99, 10.02, 13.3, 9.999]):
        lat, lon = offset(*base, d * math.cos(k), d * math.sin(k))
        rows.append((f"/w/f{k % 3}.gpx", k, f"p{k % 4}", dt.datetime(2020, 1, 1, 0, k), float(k), lat, lon))
    for k in range(60):
        lat, lon = offset(*base, rnd.uniform(-25, 25), rnd.uniform(-25, 25))
        rows.append((f"/w/g{k % 4}.gpx", 100 + k, None if k % 7 == 0 else f"n{k % 5}", None, None, lat, lon))
    # Odd rows: a missing coordinate and an exact repeat position under another name.
    rows.append(("/w/f0.gpx", 500, "nowhere", None, None, None, 23.75))
    rows.append(("/w/f1.gpx", 501, "home copy", None, None, base[0], base[1]))
    # Points across the antimeridian, 4 m apart.
    rows.append(("/w/z.gpx", 0, "east", None, None, 10.0, 179.99998))
    rows.append(("/w/z.gpx", 1, "west", None, None, 10.0, -179.99998))
    return rows


def _brute_pairs(rows, radius=10.0):
    located = [r for r in rows if r[5] is not None and r[6] is not None]
    out = {}
    for i, a in enumerate(located):
        for b in located[i + 1:]:
            a_, b_ = sorted([a, b], key=lambda r: (r[0], r[1]))
            d = vincenty_m(a_[5], a_[6], b_[5], b_[6])
            if d < radius:
                out[(a_[0], a_[1], b_[0], b_[1])] = (a_[2], b_[2], d)
    return out


def test_close_pairs_match_all_pairs_search(spark):
    rows = _waypoints()
    got = close_pairs(spark.createDataFrame(rows, WPT_SCHEMA)).collect()
    want = _brute_pairs(rows)
    assert {(r.file_a, r.seq_a, r.file_b, r.seq_b) for r in got} == set(want)
    for r in got:
        assert abs(r.dist_m - round(want[(r.file_a, r.seq_a, r.file_b, r.seq_b)][2], 3)) <= 0.0011


def test_close_pair_file_counts_skip_equal_and_missing_names(spark):
    rows = _waypoints()
    pairs = close_pairs(spark.createDataFrame(rows, WPT_SCHEMA))
    got = {(r.file_a, r.file_b): r.n_pairs for r in close_pair_file_counts(pairs).collect()}
    want = {}
    for (fa, _, fb, _), (na, nb, _) in _brute_pairs(rows).items():
        if na is not None and nb is not None and na != nb:
            want[(fa, fb)] = want.get((fa, fb), 0) + 1
    assert got == want


SPHERE_KM = 6371.0


def _xtrack_km(p, a, b):
    def unit(lat, lon):
        la, lo = math.radians(lat), math.radians(lon)
        return np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])

    va, vp, vb = unit(*a), unit(*p), unit(*b)
    n = np.cross(va, vb)
    if np.linalg.norm(n) < 1e-15:
        return math.acos(max(-1.0, min(1.0, float(va @ vp)))) * SPHERE_KM
    return abs(math.asin(max(-1.0, min(1.0, float(n @ vp) / np.linalg.norm(n))))) * SPHERE_KM


def _brute_simplify(pts, tol):
    """Recompute every inner point's distance after each removal; remove the smallest, lowest index on a tie."""
    idx = list(range(len(pts)))
    while len(idx) > 2:
        best = None
        for k in range(1, len(idx) - 1):
            d = _xtrack_km(pts[idx[k]], pts[idx[k - 1]], pts[idx[k + 1]])
            if best is None or d < best[0] or (d == best[0] and idx[k] < idx[best[1]]):
                best = (d, k)
        if best[0] > tol:
            break
        idx.pop(best[1])
    return idx


def test_simplify_matches_brute_force_and_laws(spark):
    rnd = random.Random(5)
    rows, tracks = [], {}
    for f in range(6):
        lat, lon = 39.0 + f * 0.01, 22.0
        pts = []
        for s in range(40 + f * 5):
            lat, lon = offset(lat, lon, rnd.uniform(-3, 6), rnd.uniform(0, 8))
            pts.append((lat, lon))
        tracks[f"/t/{f}.gpx"] = pts
        rows += [(f"/t/{f}.gpx", s, p[0], p[1], None) for s, p in enumerate(pts)]
    # Odd rows: a repeated row, a point without position, a one-point file.
    rows.append(("/t/0.gpx", 3, tracks["/t/0.gpx"][3][0], tracks["/t/0.gpx"][3][1], None))
    rows.append(("/t/0.gpx", 999, None, None, None))
    rows.append(("/t/single.gpx", 0, 40.0, 21.0, None))
    df = spark.createDataFrame(rows, "file string, seq bigint, lat double, lon double, time timestamp")
    got = simplify_tracks(df, 0.002).collect()
    kept = {}
    for r in got:
        kept.setdefault(r.file, set()).add(r.seq)
    for f, pts in tracks.items():
        want = set(_brute_simplify(pts, 0.002))
        assert kept[f] == want, f
        assert 0 in kept[f] and len(pts) - 1 in kept[f]
    assert kept["/t/single.gpx"] == {0}
    looser = simplify_tracks(df, 0.01).groupBy("file").count().collect()
    for r in looser:
        assert r["count"] <= len(kept[r.file])


def test_simplify_is_the_same_in_chunks(spark):
    """Cutting a file into parts changes nothing, also where smooth curves give cuts that don't hold."""
    rnd = random.Random(11)
    tracks = {}
    for f, (wobble, bend) in enumerate([(6.0, 0.0), (1.0, 0.0), (2.5, 0.3), (0.0, 0.02), (3.0, 0.1), (0.2, 0.0)]):
        lat, lon, course, pts = 39.0, 22.0 + f * 0.1, 0.0, []
        for _ in range(150):
            course += rnd.uniform(0, 2) * bend
            north, east = 8 * math.cos(course) + rnd.uniform(-1, 1) * wobble, 8 * math.sin(course) + rnd.uniform(-1, 1) * wobble
            lat, lon = offset(lat, lon, north, east)
            pts.append((lat, lon))
        tracks[f"/t/{f}.gpx"] = pts
    rows = [(f, s, *p, None) for f, pts in tracks.items() for s, p in enumerate(pts)]
    df = spark.createDataFrame(rows + rows[:40], "file string, seq bigint, lat double, lon double, time timestamp")
    got = simplify_tracks(df, 0.002, chunk=12).collect()
    assert len(got) == len({(r.file, r.seq) for r in got})
    for f, pts in tracks.items():
        assert sorted(r.seq for r in got if r.file == f) == _brute_simplify(pts, 0.002), f
