"""Document readers over the archive's raw documents, against Python's own XML parser."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from trailhead.plans import jobs

from helpers import vincenty_m

FLOOR = dt.datetime(1971, 1, 1)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _text(el, name):
    c = _child(el, name)
    return None if c is None or c.text is None else c.text


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def _time(s):
    if s is None:
        return None
    s = s.strip()
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", s)
    if not m:
        return None
    t = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    if m.group(2):
        t += dt.timedelta(microseconds=round(float("0" + m.group(2)) * 1e6))
    z = m.group(3)
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


def _parse(content):
    if not content or not content.strip():
        return None
    try:
        return ET.fromstring(content)
    except ET.ParseError:
        return None


@pytest.fixture(scope="module")
def docs(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "gpx_documents.parquet"))


def _gpx_trkpts(docs):
    out = {}
    for d in docs.itertuples():
        if not d.path.lower().endswith(".gpx"):
            continue
        root = _parse(d.content)
        if root is None or _local(root.tag) != "gpx":
            continue
        seq = 0
        for ti, trk in enumerate(c for c in root if _local(c.tag) == "trk"):
            for si, seg in enumerate(c for c in trk if _local(c.tag) == "trkseg"):
                for pt in (c for c in seg if _local(c.tag) == "trkpt"):
                    out[(d.path, seq)] = (ti, si, _time(_text(pt, "time")), _num(pt.get("lat")), _num(pt.get("lon")),
                                          _num(_text(pt, "ele")), d.mtime)
                    seq += 1
    return out


def test_read_document_track_points(spark, data_dir, docs):
    want = _gpx_trkpts(docs)
    got = {(r.file, r.seq): (r.track_idx, r.segment_idx, r.time, r.lat, r.lon, r.ele)
           for r in jobs.read_document_track_points(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == {k: v[:6] for k, v in want.items()}


def test_read_document_waypoints_and_routes(spark, data_dir, docs):
    wpts, rtes = {}, {}
    for d in docs.itertuples():
        root = _parse(d.content) if d.path.lower().endswith(".gpx") else None
        if root is None or _local(root.tag) != "gpx":
            continue
        for i, w in enumerate(c for c in root if _local(c.tag) == "wpt"):
            wpts[(d.path, i)] = (_num(w.get("lat")), _num(w.get("lon")), _num(_text(w, "ele")), _time(_text(w, "time")),
                                 _text(w, "name"))
        seq = 0
        for ri, rte in enumerate(c for c in root if _local(c.tag) == "rte"):
            for p in (c for c in rte if _local(c.tag) == "rtept"):
                rtes[(d.path, seq)] = (ri, _text(rte, "name"), _time(_text(p, "time")), _num(p.get("lat")),
                                       _num(p.get("lon")), _num(_text(p, "ele")))
                seq += 1
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.file, r.seq): (r.lat, r.lon, r.ele, r.time, r.name) for r in jobs.read_document_waypoints(spark, folder).collect()}
    assert got == wpts
    got = {(r.file, r.seq): (r.route_idx, r.name, r.time, r.lat, r.lon, r.ele) for r in jobs.read_route_points(spark, folder).collect()}
    assert got == rtes


def test_corrupt_documents(spark, data_dir, docs):
    roots = {".gpx": "gpx", ".kml": "kml", ".tcx": "TrainingCenterDatabase"}
    want = {}
    for d in docs.itertuples():
        ext = os.path.splitext(d.path)[1].lower()
        if ext not in roots:
            want[d.path] = "unknown_format"
        elif not d.content or not d.content.strip():
            want[d.path] = "empty"
        elif (root := _parse(d.content)) is None:
            want[d.path] = "malformed"
        elif _local(root.tag) != roots[ext]:
            want[d.path] = "wrong_root"
    got = {r.path: r.reason for r in jobs.corrupt_documents(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert got == want


def test_build_point_store_steps(spark, data_dir, docs):
    pts = _gpx_trkpts(docs)
    files = {}
    for (f, seq), v in pts.items():
        files.setdefault(f, []).append((seq, v))
    want = {}
    for f, rows in files.items():
        if len(rows) < 2:
            continue
        rows = [(s, (ti, si, t if t is not None and t >= FLOOR else None, la, lo, e, m)) for s, (ti, si, t, la, lo, e, m) in rows]
        rows.sort(key=lambda r: (r[1][2] is not None, r[1][2] or FLOOR, r[0]))
        prev = None
        for s, (ti, si, t, la, lo, e, m) in rows:
            if prev is None:
                dist, dts = 0.0, 0.0
            else:
                dist = vincenty_m(prev[3], prev[4], la, lo)
                dts = None if t is None or prev[2] is None else (t - prev[2]).total_seconds()
            want[(f, s)] = (t, la, lo, dist, dts)
            prev = (ti, si, t, la, lo)
    got = jobs.build_point_store(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {(r.file, r.seq) for r in got} == set(want)
    for r in got:
        t, la, lo, dist, dts = want[(r.file, r.seq)]
        assert (r.time, r.lat, r.lon) == (t, la, lo)
        assert abs(r.dist_m - dist) <= max(1e-4, 2e-5 * dist)
        assert (r.dt_s is None and dts is None) or abs(r.dt_s - dts) < 1e-6
        assert math.isclose(r.x, 6378137 * math.radians(lo), rel_tol=1e-12)
