"""Region tagging, counts, memberships and link targets against plain-Python polygon tests."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import load_regions, region_of

@pytest.fixture(scope="module")
def regions(data_dir):
    return load_regions(os.path.join(data_dir, "sf0.001", "regions.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_assign_regions_and_counts(spark, data_dir, regions, folder):
    path = os.path.join(data_dir, folder)
    wp = pd.read_parquet(os.path.join(path, "waypoints.parquet"))
    want = {(r.file, r.seq): region_of(regions, r.lat, r.lon) for r in wp.itertuples()}
    got = {(r.file, r.seq): (r.region_idx, r.region) for r in jobs.assign_regions(spark, path).collect()}
    assert got == want
    counts = {}
    for (f, s), (idx, name) in want.items():
        row = wp[(wp.file == f) & (wp.seq == s)].iloc[0]
        if pd.isna(row.lat) or pd.isna(row.lon):
            continue
        counts[name or "Other"] = counts.get(name or "Other", 0) + 1
    assert {r.region: r.n_waypoints for r in jobs.region_counts(spark, path).collect()} == counts


def test_region_membership_and_link_targets(spark, data_dir, regions):
    path = os.path.join(data_dir, "sf0.001")
    tp = pd.read_parquet(os.path.join(path, "track_points.parquet")).drop_duplicates(["file", "seq"])
    tp = tp[tp.lat.notna() & tp.lon.notna()]
    tally = {}
    for r in tp.itertuples():
        name = region_of(regions, r.lat, r.lon)[1] or "Other"
        tally[(r.file, name)] = tally.get((r.file, name), 0) + 1
    totals = tp.groupby("file").size().to_dict()
    got = {(r.file, r.region): r for r in jobs.region_membership(spark, path).collect()}
    assert set(got) == set(tally)
    for k, n in tally.items():
        r = got[k]
        assert (r.n_in_region, r.n_total, r.few, r.major) == (n, totals[k[0]], n < 2, n / totals[k[0]] > 0.1)
    # Link targets: region folder with runs of spaces as '_', clashing base names get _c, _c2, ...
    want = {}
    by_target = {}
    for f, region in sorted(tally, key=lambda k: (k[1], k[0])):
        folder = re.sub(" +", "_", region)
        base = f.rsplit("/", 1)[-1]
        by_target.setdefault((folder, base), []).append(f)
    for (folder, base), files in by_target.items():
        for k, f in enumerate(sorted(files), start=1):
            stem, dot, ext = base.rpartition(".")
            tag = "" if k == 1 else ("_c" if k == 2 else f"_c{k - 1}")
            name = f"{stem}{tag}.{ext}" if dot else f"{base}{tag}"
            region = next(r for (ff, r) in tally if ff == f and re.sub(" +", "_", r) == folder)
            want[(f, region)] = f"{folder}/{name}"
    got = {(r.file, r.region): r.target for r in jobs.region_link_manifest(spark, path).collect()}
    assert got == want
