"""Daily track totals and time spent per region, against a plain walk over each file's timed points."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import load_regions, region_of, vincenty_m

FLOOR = pd.Timestamp("1971-01-01")
PAUSE_S = 600.0
JUMP_M = 100_000.0


def _finite(*vals) -> bool:
    return all(v is not None and not (isinstance(v, float) and not math.isfinite(v)) for v in vals)


def _timed_points(folder: str) -> pd.DataFrame:
    tp = pd.read_parquet(os.path.join(folder, "track_points.parquet")).drop_duplicates(["file", "seq"]).copy()
    tp["time"] = pd.to_datetime(tp["time"]).dt.tz_localize(None)
    tp = tp[tp["time"].notna() & (tp["time"] >= FLOOR)]
    return tp.sort_values(["file", "time", "seq"])


def _close(a: float, b: float) -> bool:
    return abs(a - b) <= 1e-3 + 1e-5 * abs(b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_track_totals(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    want = {}
    for f, g in _timed_points(path).groupby("file"):
        prev = None
        for r in g.itertuples():
            day = r.time.date()
            row = want.setdefault((f, day), {"n": 0, "first": r.time, "last": r.time, "dist": 0.0, "mov_s": 0.0, "mov_m": 0.0})
            row["n"] += 1
            row["first"], row["last"] = min(row["first"], r.time), max(row["last"], r.time)
            if prev is not None and prev.time.date() == day:
                dts = (r.time - prev.time).total_seconds()
                d = vincenty_m(prev.lat, prev.lon, r.lat, r.lon) if _finite(prev.lat, prev.lon, r.lat, r.lon) else None
                counted = d if d is not None and d <= JUMP_M else None
                if counted is not None:
                    row["dist"] += counted
                if 0 < dts <= PAUSE_S:
                    row["mov_s"] += dts
                    if counted is not None:
                        row["mov_m"] += counted
            prev = r
    got = {(r.file, r.day): r for r in jobs.daily_track_totals(spark, path).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.n_points == w["n"]
        assert (g.first_time, g.last_time) == (w["first"].to_pydatetime(), w["last"].to_pydatetime())
        assert _close(g.dist_m, w["dist"]) and _close(g.moving_s, w["mov_s"]) and _close(g.moving_m, w["mov_m"]), k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_region_time_spent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    regions = load_regions(os.path.join(path, "regions.parquet"))
    tp = _timed_points(path)
    tp = tp[[_finite(a, b) for a, b in zip(tp["lat"], tp["lon"])]]
    seconds = defaultdict(float)
    files = defaultdict(set)
    for f, g in tp.groupby("file"):
        prev = None
        for r in g.itertuples():
            name = region_of(regions, r.lat, r.lon)[1] or "Other"
            if prev is not None:
                p, pname = prev
                dts = (r.time - p.time).total_seconds()
                if pname == name and p.time.date() == r.time.date() and 0 < dts <= PAUSE_S:
                    seconds[(name, r.time.date())] += dts
                    files[(name, r.time.date())].add(f)
            prev = (r, name)
    got = {(r.region, r.day): (r.seconds, r.n_files) for r in jobs.region_time_spent(spark, path).collect()}
    assert set(got) == set(seconds)
    for k, s in seconds.items():
        assert _close(got[k][0], s) and got[k][1] == len(files[k]), k
