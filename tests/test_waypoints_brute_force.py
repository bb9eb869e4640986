"""Waypoint pairs, cleaning and per-region exports on the archive's waypoints, against pandas and Vincenty."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import load_regions, region_of, vincenty_m

ATTRS = ["lat", "lon", "ele", "time", "magvar", "geoidheight", "name", "cmt", "desc", "src", "sym", "type",
         "ageofdgpsdata", "dgpsid"]
JUNK = ["Start", "End", "Finish", "left", "right", "Turn left", "Turn right", "U-turn", "keep straight",
        "Αρχή", "Τέλος", "Στροφή αριστερά"]
JUNK_RE = re.compile(r"(?:WPT\d+|GC\d+|Waypoint \d+|Point \d+|\d+)", re.I)
SHORT_JUNK = ["Start", "End", "Finish", "left", "right", "Turn left", "Turn right"]


@pytest.fixture(scope="module")
def regions(data_dir):
    return load_regions(os.path.join(data_dir, "sf0.001", "regions.parquet"))


@pytest.fixture(scope="module")
def wp(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "waypoints.parquet"))


def _located(w):
    return w[w.lat.notna() & w.lon.notna()]


def _pairs(w):
    rows = list(_located(w).sort_values(["file", "seq"]).itertuples())
    out = {}
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if abs(a.lat - b.lat) > 2e-4 or abs(a.lon - b.lon) > 2e-4 / max(math.cos(math.radians(a.lat)), 1e-6):
                continue
            d = vincenty_m(a.lat, a.lon, b.lat, b.lon)
            if d < 10:
                out[(a.file, a.seq, b.file, b.seq)] = (a.name, b.name, d)
    return out


def _named_counts(pairs):
    c = {}
    for (fa, _, fb, _), (na, nb, _) in pairs.items():
        if na is not None and nb is not None and na != nb:
            c[(fa, fb)] = c.get((fa, fb), 0) + 1
    return c


def _first_copies(w):
    w = w.sort_values(["file", "seq"])
    return w[~w.duplicated(ATTRS, keep="first")]


def _no_orig(w):
    return w[~w.file.map(lambda f: "orig" in f.rsplit("/", 1)[-1].lower())]


def _junk(name, names=JUNK, pattern=JUNK_RE):
    if name is None:
        return False
    t = name.strip()
    return t.lower() in {n.lower() for n in names} or bool(pattern.fullmatch(t))


def test_close_pairs_on_archive(spark, data_dir, wp):
    want = _pairs(wp)
    got = jobs.close_pairs(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {(r.file_a, r.seq_a, r.file_b, r.seq_b) for r in got} == set(want)
    for r in got:
        assert abs(r.dist_m - round(want[(r.file_a, r.seq_a, r.file_b, r.seq_b)][2], 3)) <= 0.0011
    counts = {(r.file_a, r.file_b): r.n_pairs for r in jobs.close_pair_file_counts(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert counts == _named_counts(want)


def test_proximity_report_stages(spark, data_dir, wp):
    raw = _named_counts(_pairs(wp))
    clean_w = _first_copies(_no_orig(_located(wp)))
    clean_w = clean_w[~clean_w.name.map(lambda n: _junk(n, SHORT_JUNK, re.compile(r"\d+")))]
    clean = _named_counts(_pairs(clean_w))
    want = {("raw",) + k: v for k, v in raw.items()} | {("clean",) + k: v for k, v in clean.items()}
    got = {(r.stage, r.file_a, r.file_b): r.n_pairs for r in jobs.waypoint_proximity_report(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == want


def test_prepare_and_exports(spark, data_dir, wp, regions):
    folder = os.path.join(data_dir, "sf0.01")
    located = _located(wp)
    region = {(r.file, r.seq): (region_of(regions, r.lat, r.lon)[1] or "Other") for r in located.itertuples()}
    got = {(r.file, r.seq): (r.desc, r.region) for r in jobs.prepare_waypoints(spark, folder).collect()}
    assert got == {k: (k[0], v) for k, v in region.items()}

    kept = _no_orig(_first_copies(located))
    ranked = {}
    for reg, g in kept.assign(region=[region[(r.file, r.seq)] for r in kept.itertuples()]).groupby("region"):
        g = g.assign(_null=g.name.isna(), _n=g.name.fillna("")).sort_values(["_null", "_n", "file", "seq"])
        for k, r in enumerate(g.itertuples(), start=1):
            ranked[(reg, k)] = (r.file, r.seq)
    got = {(r.region, r.rank): (r.file, r.seq) for r in jobs.export_waypoints_by_region(spark, folder).collect()}
    assert got == ranked

    cleaned = _first_copies(_no_orig(located))
    cleaned = cleaned[~cleaned.name.map(_junk)]
    want = {(r.file, r.seq): (region[(r.file, r.seq)], r.file) for r in cleaned.itertuples()}
    got = {(r.file, r.seq): (r.region, r.desc) for r in jobs.waypoint_cleanup_export(spark, folder).collect()}
    assert got == want
