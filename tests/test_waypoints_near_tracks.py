"""Waypoints visited by recorded tracks, against an all-pairs search with geodesic distances."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import offset, vincenty_m

RADIUS_M = 50.0
FLOOR = pd.Timestamp("1971-01-01")


def _located(df: pd.DataFrame) -> pd.DataFrame:
    ok = [all(v is not None and math.isfinite(v) for v in (a, b)) for a, b in zip(df["lat"], df["lon"])]
    return df[ok].drop_duplicates(["file", "seq"])


def _brute(wp: pd.DataFrame, tp: pd.DataFrame):
    wp, tp = _located(wp), _located(tp)
    tp = tp.assign(time=pd.to_datetime(tp["time"], utc=True).dt.tz_localize(None))
    tp.loc[tp["time"] < FLOOR, "time"] = pd.NaT
    want, borderline = {}, set()
    for w in wp.itertuples():
        hits = []
        for p in tp.itertuples():
            if abs(p.lat - w.lat) > 0.01:
                continue
            d = vincenty_m(w.lat, w.lon, p.lat, p.lon)
            if abs(d - RADIUS_M) < 1e-3:
                borderline.add((w.file, w.seq))
            if d <= RADIUS_M:
                hits.append((d, p.file, p.seq, p.time))
        if hits:
            d, f, s, t = min(hits, key=lambda h: h[:3])
            times = [h[3] for h in hits if not pd.isna(h[3])]
            want[(w.file, w.seq)] = (
                len(hits), len({h[1] for h in hits}), d, f, s,
                None if pd.isna(t) else t.to_pydatetime(),
                min(times).to_pydatetime() if times else None,
                max(times).to_pydatetime() if times else None,
            )
    return want, borderline


def _check(got_df, want, borderline):
    got = {
        (r.file, r.seq): (r.n_points, r.n_files, r.nearest_m, r.nearest_file, r.nearest_seq, r.nearest_time, r.first_time, r.last_time)
        for r in got_df.collect()
    }
    assert set(got) - borderline == set(want) - borderline
    for k, w in want.items():
        if k in borderline:
            continue
        g = got[k]
        assert g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-3 and g[3:] == w[3:], k


def test_waypoints_near_tracks_on_built_rows(spark):
    import datetime as dt

    from trailhead.operators.waypoints import waypoints_near_tracks

    t0 = dt.datetime(2021, 6, 1, 8, 0, 0)
    wps, pts = [], []
    spots = [(39.0, 22.0), (89.999, 10.0), (10.0, 179.99990), (-33.9, 151.2)]
    for i, (lat, lon) in enumerate(spots):
        wps.append(("/w/a.gpx", i, f"spot {i}", lat, lon))
        # Track points at known offsets: well inside, just inside, just outside, far.
        for k, (n, e) in enumerate([(0.0, 10.0), (-30.0, -35.0), (0.0, 49.9), (0.0, 50.1), (-400.0, 0.0)]):
            plat, plon = offset(lat, lon, n, e)
            plon = (plon + 540.0) % 360.0 - 180.0
            pts.append((f"/t/{k % 2}.gpx", i * 10 + k, t0 + dt.timedelta(minutes=i * 10 + k), plat, plon))
    # Odd rows, made up for the test: a copied waypoint and track point, positions missing,
    # a fake 1970 time, and a waypoint with no track nearby.
    wps.append(wps[0])
    wps.append(("/w/a.gpx", 90, "nowhere", None, None))
    wps.append(("/w/b.gpx", 0, None, 0.0, 0.0))
    pts.append(pts[0])
    pts.append(("/t/0.gpx", 900, t0, None, 22.0))
    plat, plon = offset(39.0, 22.0, -5.0, 0.0)
    pts.append(("/t/2.gpx", 901, dt.datetime(1970, 1, 1, 0, 0, 5), plat, plon))
    wdf = pd.DataFrame(wps, columns=["file", "seq", "name", "lat", "lon"])
    tdf = pd.DataFrame(pts, columns=["file", "seq", "time", "lat", "lon"])
    want, borderline = _brute(wdf, tdf)
    assert len(want) == len(spots)
    w = spark.createDataFrame(wps, "file string, seq bigint, name string, lat double, lon double")
    t = spark.createDataFrame(pts, "file string, seq bigint, time timestamp, lat double, lon double")
    _check(waypoints_near_tracks(w, t, RADIUS_M), want, borderline)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waypoints_near_tracks_on_tables(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    want, borderline = _brute(
        pd.read_parquet(os.path.join(path, "waypoints.parquet")), pd.read_parquet(os.path.join(path, "track_points.parquet"))
    )
    _check(jobs.waypoints_near_tracks(spark, path), want, borderline)
