"""Filled gaps, merged waypoints, grid refreshes and stored layers against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from trailhead.operators import edit, waypoints

START = datetime(2021, 5, 1, tzinfo=UTC)


def plain_fill(rows):
    """Rows of one file in order; places lie on the equator, so degrees tell distances."""
    def gaps(known):
        spots = [i for i, x in enumerate(known) if x is not None]
        return {i: (a, b) for a, b in pairwise(spots) for i in range(a + 1, b)}

    times, lons = [t for _, t, _ in rows], [x for _, _, x in rows]
    out = [[s, t, x, False, False] for s, t, x in rows]
    for i, (a, b) in gaps(times).items():
        span = (times[b] - times[a]) // timedelta(microseconds=1)
        if 0 <= span <= 600_000_000:
            out[i][1], out[i][3] = times[a] + timedelta(microseconds=span * (i - a) // (b - a)), True
    for i, (a, b) in gaps(lons).items():
        turn = (lons[b] - lons[a] + 540) % 360 - 180
        if abs(turn) < 0.85:  # 0.9 degrees are just over 100 km
            out[i][2], out[i][4] = (lons[a] + turn * (i - a) / (b - a) + 180) % 360 - 180, True
    return out


def test_gaps_are_filled_as_by_hand(spark):
    r = random.Random(4)
    files, rows = {}, []
    for f in range(30):
        t, x, seq, points = START, 179.5 if f % 2 else 10.0, 0, []
        for _ in range(r.randint(1, 40)):
            t, x, seq = t + timedelta(seconds=r.choice([1, 7, 200, -3])), x + r.choice([0.1, 0.3]), seq + r.choice([1, 60_000])
            points.append((seq, t if r.random() < 0.6 else None, (x + 180) % 360 - 180 if r.random() < 0.6 else None))
        files[str(f)] = points
        rows += [(str(f), s, a or r.choice([None, datetime(1970, 1, 1, tzinfo=UTC)]), b and 0.0, b) for s, a, b in points]
    table = spark.createDataFrame(rows, "file string, seq long, time timestamp, lat double, lon double").repartition(4)
    turn = lambda x: x if x is None else round(x % 360, 6) % 360  # 180 degrees east and west are one meridian
    found = defaultdict(list)
    for row in edit.fill_missing_points(table).orderBy("file", "seq").collect():
        t = row.time and row.time.astimezone(UTC)
        found[row.file].append((row.seq, t, turn(row.lon), row.time_filled, row.position_filled))
    assert found == {f: [(s, t, turn(x), a, b) for s, t, x, a, b in plain_fill(p)] for f, p in files.items()}


def test_waypoints_merge_through_neighbours(spark):
    metre, r = 1 / 110_574, random.Random(5)
    at, rows = 0.0, []
    for i in range(200):  # along a meridian; steps of 11 m part places
        at += r.choice([0, 0, 4, 9.5, 11]) * metre
        rows.append((f"f{r.randint(0, 5)}", i, at, 5.0, r.choice(["Home", "home", None, "é"]), START + timedelta(days=r.randint(0, 9))))
    places = [[rows[0]]]
    for a, b in pairwise(rows):
        places.append([b]) if b[2] - a[2] > 10 * metre else places[-1].append(b)
    expected = set()
    for p in places:
        names = Counter(x[4] for x in p if x[4])
        top = min(names, key=lambda n: (-names[n], n.encode()), default=None)
        times = [x[5] for x in p]
        expected.add((*min(p)[:4], top, tuple(sorted(names)), len(p), len({x[0] for x in p}), min(times), max(times)))
    table = spark.createDataFrame([*rows, ("x", 0, None, 1.0, "no", None)], "file string, seq long, lat double, lon double, name string, time timestamp")
    found = waypoints.merge_repeated(table.withColumn("ele", F.lit(None).cast("double"))).collect()
    assert {(*r[:5], tuple(r.names), *r[6:8], *(t.astimezone(UTC) for t in r[8:])) for r in found} == expected
    assert len(found) == len(places)
