"""Best efforts and progress along planned routes against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from trailhead.operators.training import planned_routes_progress, training_best_efforts

from helpers import offset, vincenty_m

SCHEMA = "file string, seq bigint, time timestamp, lat double, lon double"
START = dt.datetime(2020, 5, 1, 8)


def _fastest(points, metres):
    """Shortest time over all stretches that start or end at a point, by looking through the whole recording."""
    runs, best = [[]], None
    for i, (t, lat, lon) in enumerate(points):
        step = vincenty_m(*points[i - 1][1:], lat, lon) if i else 0.0
        if step > 100_000:
            runs.append([])
        gone = runs[-1][-1][1] + step if runs[-1] else 0.0
        runs[-1].append((t, gone))
    for run in runs:
        def at(d, last):
            hits = [t for t, g in run if g == d]
            if hits:
                return hits[-1] if last else hits[0]
            for (t0, g0), (t1, g1) in zip(run, run[1:]):
                if g0 < d < g1:
                    return t0 + (t1 - t0) * (d - g0) / (g1 - g0)
        for t, g in run:
            for span in (at(g + metres, False), at(g - metres, True)):
                if span is not None:
                    best = min(abs(span - t), best if best is not None else float("inf"))
    return best


def test_best_efforts(spark):
    rnd = random.Random(3)
    rows, files = [], {}
    for f in range(5):
        t, lat, lon, pts = 0, 38.0 + f, 23.0, []
        for s in range(180):
            # Pauses, equal times and one jump of more than 100 km.
            t += rnd.choice([0, 5, 20, 60, 900])
            move = rnd.choice([0, 40, 90, 150, 400])
            lat, lon = offset(lat, lon, 150_000 if (f, s) == (2, 70) else move, move / 2)
            pts.append((t, lat, lon))
            rows.append((f"/TRAIN/2020/{f}.gpx", s, START + dt.timedelta(seconds=t), lat, lon))
        files[f"/TRAIN/2020/{f}.gpx"] = pts
    rows += rows[:30] + [("/GPX/other.gpx", r[1], *r[2:]) for r in rows[:180]]
    rows += [("/TRAIN/2020/0.gpx", 500, None, 38.0, 23.0), ("/TRAIN/2020/0.gpx", 501, START, None, 23.0), ("/TRAIN/one.gpx", 0, START, 1.0, 1.0)]
    got = {(r.file, r.distance_m): r for r in training_best_efforts(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {(f, m): _fastest(p, m) for f, p in files.items() for m in (1000, 5000, 10_000)}
    want = {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want) and len(want) > 10
    for k, seconds in want.items():
        assert got[k].seconds == pytest.approx(seconds, abs=1e-3), k


def test_planned_routes(spark):
    rnd = random.Random(4)
    day = lambda d: START + dt.timedelta(days=d)
    plans = {f"/GPX/Plans/{f}.gpx": [offset(38.0, 23.0, 60 * s, 40 * f) for s in range(30)] for f in range(3)}
    plans["/GPX/Plans/far.gpx"] = [(10.0, 10.0), (10.0, 10.0)]
    rows = [(f, s, None, *p) for f, pts in plans.items() for s, p in enumerate(pts)]
    walked = [(day(rnd.randrange(4)), *offset(38.0, 23.0, rnd.uniform(0, 1800), rnd.uniform(-60, 120))) for _ in range(60)]
    rows += [("/GPX/walk.gpx", s, *w) for s, w in enumerate(walked)]
    # Neither other plans' points, untimed ones nor fake times count as travelled.
    rows += [("/ROUT/r.gpx", 0, day(9), 10.0, 10.0), ("/GPX/x.gpx", 0, None, 10.0, 10.0), ("/GPX/x.gpx", 1, dt.datetime(1970, 1, 1), 10.0, 10.0)]
    got = {r.file: r for r in planned_routes_progress(spark.createDataFrame(rows + rows[:9], SCHEMA)).collect()}
    assert set(got) == set(plans)
    for f, pts in plans.items():
        hits = {(s, t.date()) for s, p in enumerate(pts) for t, *w in walked if vincenty_m(*p, *w) <= 50}
        days = {d: sum(x == d for _, x in hits) for _, d in hits}
        best = min(days, key=lambda d: (-days[d], d), default=None)
        r = got[f]
        assert (r.n_points, r.n_reached, r.n_days) == (len(pts), len({s for s, _ in hits}), len(days))
        assert (r.first_day, r.last_day, r.best_day) == (min(days, default=None), max(days, default=None), best)
        assert r.share == r.n_reached / len(pts) and r.best_share == days.get(best, 0) / len(pts)
