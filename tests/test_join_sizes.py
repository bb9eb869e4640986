"""Joins whose one side holds many copies of each row: these are shuffled, whatever the size of their files."""

from __future__ import annotations

import datetime as dt
import re

from trailhead.operators import waypoints

T0 = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
ATTRIBUTES = "magvar double, geoidheight double, cmt string, desc string, src string, sym string, type string, ageofdgpsdata double, dgpsid int"


def _waypoints(spark):
    rows = [("a.gpx", i, 38.0 + i * 5e-5, 23.5, f"place {i % 3}", T0, 1.0) for i in range(6)]
    w = spark.createDataFrame(rows, "file string, seq bigint, lat double, lon double, name string, time timestamp, ele double")
    return w.selectExpr("*", *[f"cast(null AS {c.split()[1]}) AS {c.split()[0]}" for c in ATTRIBUTES.split(", ")])


def _broadcast_cubes(df) -> list[str]:
    """Joins on cubes that the plan of ``df`` does by broadcast."""
    return re.findall(r"BroadcastHashJoin \[kx.*", df._jdf.queryExecution().executedPlan().toString())


def test_counts_of_close_pairs_broadcast_no_copies(spark):
    counts = waypoints.close_pair_file_counts(waypoints.close_pairs(_waypoints(spark), round_to=None))
    assert not _broadcast_cubes(counts)
    assert [tuple(r) for r in counts.collect()] == [("a.gpx", "a.gpx", 5, 10.0)]


def test_close_pairs_broadcast_no_copies(spark):
    pairs = waypoints.close_pairs(_waypoints(spark))
    assert not _broadcast_cubes(pairs)
    assert sorted((r.seq_a, r.seq_b, r.dist_m) for r in pairs.collect()) == [(i, i + 1, 5.55) for i in range(5)]


def test_pairs_of_cleaned_waypoints_broadcast_no_copies(spark):
    kept = waypoints.clean_waypoints(_waypoints(spark), waypoints.PROXIMITY_JUNK_NAMES, waypoints.PROXIMITY_JUNK_PATTERNS)
    pairs = waypoints.close_pairs(kept, round_to=None)
    assert not _broadcast_cubes(pairs)
    assert pairs.count() == 5


def test_waypoints_near_tracks_broadcast_no_copies(spark):
    w = _waypoints(spark)
    near = waypoints.waypoints_near_tracks(w, w.limit(1).select("file", "seq", "time", "lat", "lon"))
    assert not _broadcast_cubes(near)
    assert near.count() == 6


def test_surviving_waypoints_are_not_broadcast(spark):
    kept = waypoints.keep_first_copies(_waypoints(spark))
    assert kept.count() == 6
    assert "BroadcastHashJoin" not in kept._jdf.queryExecution().executedPlan().toString()
