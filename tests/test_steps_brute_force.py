"""Step metrics and the audits built on them, against a plain pandas walk over each file."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import vincenty_m

FLOOR = pd.Timestamp("1971-01-01")


@pytest.fixture(scope="module")
def points(data_dir):
    tp = pd.read_parquet(os.path.join(data_dir, "sf0.001", "track_points.parquet"))
    tp = tp.drop_duplicates(["file", "seq"]).copy()
    tp["time"] = pd.to_datetime(tp["time"]).dt.tz_localize(None)
    tp.loc[tp["time"] < FLOOR, "time"] = pd.NaT
    return tp


def _walk(points: pd.DataFrame, timed_only: bool):
    p = points[points["time"].notna()] if timed_only else points
    out = {}
    for f, g in p.groupby("file"):
        g = g.assign(_t=g["time"].isna()).sort_values(["_t", "time", "seq"], ascending=[False, True, True])
        prev = None
        for r in g.itertuples():
            if prev is None:
                dist, dts = 0.0, 0.0
            else:
                if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (prev.lat, prev.lon, r.lat, r.lon)):
                    dist = None
                else:
                    dist = vincenty_m(prev.lat, prev.lon, r.lat, r.lon)
                dts = None if pd.isna(prev.time) or pd.isna(r.time) else (r.time - prev.time).total_seconds()
            speed = None if dist is None or not dts else dist * 3.6 / dts
            out[(f, r.seq)] = (r.time, dist, dts, speed)
            prev = r
    return out


def test_track_steps(spark, data_dir, points):
    want = _walk(points, timed_only=False)
    got = jobs.track_steps(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(got) == len(want)
    for r in got:
        t, dist, dts, speed = want[(r.file, r.seq)]
        assert (r.dt_s is None) == (dts is None) and (dts is None or abs(r.dt_s - dts) < 1e-6)
        assert (r.dist_m is None) == (dist is None)
        if dist is not None:
            assert abs(r.dist_m - dist) <= max(1e-4, 2e-5 * dist)
        assert (r.speed_kph is None) == (speed is None)
        if speed is not None:
            assert abs(r.speed_kph - speed) <= max(1e-3, 2e-5 * abs(speed))


def test_outliers_and_gaps(spark, data_dir, points):
    steps = _walk(points, timed_only=True)
    folder = os.path.join(data_dir, "sf0.001")
    jumps, fast, gaps = {}, {}, {}
    for (f, seq), (t, dist, dts, speed) in steps.items():
        if dist is not None and dist > 100_000:
            jumps.setdefault(f, []).append(dist)
        if speed is not None and math.isfinite(speed) and speed > 500_000:
            fast.setdefault(f, []).append((speed, t, seq))
        if dts is not None and dts > 600:
            gaps.setdefault(f, []).append((dts, t, seq))
    got = {r.file: (r.n_steps, r.max_m) for r in jobs.distance_outliers(spark, folder).collect()}
    assert set(got) == set(jumps)
    for f, v in jumps.items():
        assert got[f][0] == len(v) and abs(got[f][1] - max(v)) <= 2e-5 * max(v)
    got = {r.file: r for r in jobs.speed_outliers(spark, folder).collect()}
    assert set(got) == set(fast)
    for f, v in fast.items():
        best = min(v, key=lambda x: (-x[0], x[1], x[2]))
        assert got[f].n_steps == len(v) and got[f].max_time == best[1].to_pydatetime()
    got = {r.file: r for r in jobs.time_gaps(spark, folder).collect()}
    assert set(got) == set(gaps)
    for f, v in gaps.items():
        best = min(v, key=lambda x: (-x[0], x[1], x[2]))
        assert got[f].n_gaps == len(v) and got[f].max_gap_s == best[0]
        assert got[f].max_time == best[1].to_pydatetime()


def test_track_quality_report(spark, data_dir, points):
    folder = os.path.join(data_dir, "sf0.001")
    raw = pd.read_parquet(os.path.join(folder, "track_points.parquet")).drop_duplicates(["file", "seq"])
    raw["time"] = pd.to_datetime(raw["time"]).dt.tz_localize(None)
    steps = _walk(points, timed_only=True)
    got = {r.file: r for r in jobs.track_quality_report(spark, folder).collect()}
    assert set(got) == set(raw["file"])
    for f, g in raw.groupby("file"):
        timed = g[g["time"] >= FLOOR].sort_values("seq")
        r = got[f]
        assert r.n_points == len(g)
        assert r.n_untimed == len(g) - len(timed)
        assert r.decreasing == bool((timed["time"].diff().dt.total_seconds() < 0).any())
        mine = [v for (ff, _), v in steps.items() if ff == f]
        assert r.n_jumps == sum(1 for _, d, _, _ in mine if d is not None and d > 100_000)
        assert r.n_gaps == sum(1 for _, _, s, _ in mine if s is not None and s > 600)
        assert r.n_fast == sum(1 for _, _, _, v in mine if v is not None and math.isfinite(v) and v > 500_000)
        if len(timed) < 2:
            assert r.max_gap_s is None
        else:
            assert r.max_gap_s == max(s for _, _, s, _ in mine if s is not None)


def test_step_histograms(spark, data_dir, points):
    steps = _walk(points, timed_only=True)
    want = {}
    for t, dist, dts, speed in steps.values():
        for metric, v, w in (("dt_s", dts, 5.0), ("dist_m", dist, 1000.0), ("speed_kph", None if not dts else speed, 200.0)):
            if v is None or not math.isfinite(v):
                continue
            v = abs(v) if metric == "speed_kph" else v
            b = math.floor(v / w) * w
            want[(metric, b)] = want.get((metric, b), 0) + 1
    got = {(r.metric, r.bin): r.n for r in jobs.step_histograms(spark, os.path.join(data_dir, "sf0.001")).collect()}
    diff = {k for k in set(got) | set(want) if got.get(k) != want.get(k)}
    # A step within a few micrometres of a bin edge may fall either side; allow only such rare moves.
    assert len(diff) <= 4, sorted(diff)[:10]
    assert sum(got.values()) == sum(want.values())
