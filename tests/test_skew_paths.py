"""Paths that split hot groups: repeat flags in slices, activity labels across minute buckets, track numbers across ranges."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from trailhead.operators import history
from trailhead.operators.edit import combine_tracks
from trailhead.operators.ordered import flag_repeats

from helpers import multiset, norm

DAY0 = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)


def test_flag_repeats_slices_large_groups(spark):
    rows = [("a", 1.0)] * 10 + [("b", None)] * 4 + [("c", float("nan"))] * 2 + [(None, 2.0)] + [("d", -0.0), ("d", 0.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = flag_repeats(df, "rep", slice_rows=3).collect()
    want = Counter()
    for key, n in Counter(tuple(norm(x) for x in r) for r in rows).items():
        want[(*key, False)] += 1
        want[(*key, True)] += n - 1
    assert multiset(got) == want


def _ms(t: dt.datetime) -> str:
    return str(int(t.timestamp() * 1000))


def _raw_rows(seed: int):
    """Made-up location records: fixes a few seconds to minutes apart, some carrying activity observations."""
    rnd = random.Random(seed)
    rows = []
    for subject in ("s1", "s2"):
        t = DAY0 + dt.timedelta(hours=23, minutes=40)
        for _ in range(120):
            t += dt.timedelta(seconds=rnd.choice([1, 7, 30, 59, 60, 61, 150, 181, 400]))
            acts = []
            if rnd.random() < 0.3:
                ot = t + dt.timedelta(seconds=rnd.choice([-200, -180, -61, -1, 0, 2, 90, 179, 181]))
                acts.append((_ms(ot), [(rnd.choice(["WALKING", "STILL", "IN_VEHICLE"]), 50)]))
            rows.append((subject, _ms(t), 379_000_000, 237_000_000, 10, 100, 3, acts))
    return rows


def _brute_labels(rows):
    obs = {}
    for subject, _, _, _, _, _, _, acts in rows:
        for ts, cands in acts:
            key = (subject, int(ts))
            obs[key] = min(obs.get(key, cands[0][0]), cands[0][0])
    out = Counter()
    for subject, ts, *_ in set((r[0], r[1]) + tuple(r[2:7]) for r in rows):
        t = int(ts)
        day = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).date()
        best = None
        for (s, ot), label in obs.items():
            if s != subject or dt.datetime.fromtimestamp(ot / 1000, dt.timezone.utc).date() != day:
                continue
            cand = (abs(t - ot), ot, label)
            if best is None or cand < best:
                best = cand
        if best is None:
            out[(subject, norm(dt.datetime.fromtimestamp(t / 1000)), "UNKNOWN", None)] += 1
        else:
            gap = best[0] / 1000
            label = best[2] if gap <= 180 else "UNKNOWN"
            out[(subject, norm(dt.datetime.fromtimestamp(t / 1000)), label, norm(float(gap)))] += 1
    return out


def test_label_activity_across_minute_buckets(spark):
    schema = (
        "subject string, timestampMs string, latitudeE7 bigint, longitudeE7 bigint, accuracy bigint, "
        "altitude bigint, verticalAccuracy bigint, "
        "activity array<struct<timestampMs:string, activity:array<struct<type:string, confidence:int>>>>"
    )
    for seed in (1, 2, 3):
        rows = _raw_rows(seed)
        raw = spark.createDataFrame(rows, schema)
        got = history.label_activity(history.normalize_history(raw))
        got = got.select("subject", "time", "main_activity", "gap_s")
        want = _brute_labels(rows)
        got_rows = Counter((r[0], norm(r[1]), r[2], norm(r[3])) for r in got.collect())
        assert got_rows == want, seed


POINTS_SCHEMA = (
    "file string, seq bigint, track_idx int, segment_idx int, time timestamp, lat double, lon double, ele double"
)


def test_combine_tracks_numbers_one_large_group_across_ranges(spark):
    # Made-up archive paths: one year holds most tracks; a repeated row and a path outside any year.
    rnd = random.Random(5)
    rows = []
    for f in range(40):
        year = "2019" if f < 35 else "2020"
        for track in range(rnd.randint(1, 4)):
            for seq in range(3):
                rows.append((f"/gps/TRAIN/{year}/f{f:02d}.gpx", track * 10 + seq, track, 0, DAY0, 40.0, 23.0, None))
    rows.append(rows[0])
    rows.append(("/gps/other/x.gpx", 0, 0, 0, DAY0, 40.0, 23.0, None))
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = combine_tracks(spark.createDataFrame(rows, POINTS_SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    tracks = {}
    for r in set(rows):
        if "/TRAIN/" in r[0]:
            tracks.setdefault(r[0].split("/")[3], set()).add((r[0], r[2]))
    want_track = {
        (grp, f, t): i for grp, ts in tracks.items() for i, (f, t) in enumerate(sorted(ts))
    }
    assert len(got) == len(set(r for r in rows if "/TRAIN/" in r[0]))
    for r in got:
        assert r.out_track == want_track[(r.grp, r.file, _track_of(rows, r.file, r.seq))]


def _track_of(rows, file, seq):
    return next(r[2] for r in rows if r[0] == file and r[1] == seq)
