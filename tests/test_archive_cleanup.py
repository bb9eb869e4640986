"""Contained recordings, revisited areas, overlap reports and the waypoint store against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

from trailhead.operators import areas
from trailhead.operators.copies import redundant_recordings
from trailhead.operators.incremental import refresh_waypoints, waypoint_documents
from trailhead.plans import jobs
from trailhead.tables import read_table

SCHEMA = "file string, seq long, track_idx int, segment_idx int, time timestamp, lat double, lon double, ele double"
DAY = datetime(2020, 1, 1, tzinfo=UTC)


def points(spark, rows):
    return spark.createDataFrame([(f, s, 0, 0, t, lat, lon, None) for f, s, t, lat, lon in rows], SCHEMA).repartition(5)


def plain_redundant(rows):
    files = defaultdict(dict)
    for f, s, t, lat, lon in rows:
        if t is not None:
            files[f][s] = (t, lat, lon)
    order, kept, out = sorted(files, key=lambda f: (-len(files[f]), f.encode())), [], {}
    for f in order:
        own = list(files[f].values())
        for k in kept:
            there = {p for p in files[k].values() if None not in p}
            cover = sum(p in there for p in own) / len(own)
            if cover >= 0.95:
                out[f] = (len(own), False, k, cover)
                break
        else:
            kept.append(f)
            out[f] = (len(own), True, None, None)
    return out


def test_contained_recordings_equal_a_plain_loop(spark):
    r = random.Random(1)
    base = [(DAY + timedelta(seconds=i), 38 + i / 1e4, 23.0) for i in range(400)]
    rows, cuts = [], [(0, 400), (0, 400), (0, 390), (3, 385), (10, 370), (15, 360), (100, 200), (101, 199), (95, 195), (0, 21), (0, 20)]
    for k, (a, b) in enumerate(cuts):  # each barely contained in the one before
        rows += [(f"c{k}", i, *p) for i, p in enumerate(base[a:b])]
    for k in range(40):
        own = [base[i] if r.random() < 0.96 else (DAY + timedelta(days=k, seconds=i), 1.0, 1.0) for i in range(r.choice([40, 60]))]
        own = [(t, None, lon) if r.random() < 0.01 else (t, lat, lon) for t, lat, lon in own]
        rows += [(f"near {k}", i, *p) for i, p in enumerate([*own, own[0]])]
    rows += [("untimed", 0, None, 1.0, 1.0), ("nowhere", 0, DAY, None, 1.0), ("nowhere too", 0, DAY, None, 1.0), *rows[:50]]
    found = {r.file: (r.n_timed, r.kept, r.covered_by, r.cover) for r in redundant_recordings(points(spark, rows)).collect()}
    expected = plain_redundant(rows)
    assert sum(not v[1] for v in expected.values()) > 10
    assert found == expected
    assert redundant_recordings(points(spark, [])).count() == 0


def test_areas_equal_a_flood_fill(spark, monkeypatch):
    monkeypatch.setattr(areas, "TILE", 4)
    r, radius = random.Random(2), 6378137
    cells = {(r.randint(-20, 20), r.randint(-20, 20)) for _ in range(500)} | {(i, 40) for i in range(-60, 60)}
    once = {c for c in cells if r.random() < 0.15}
    rows = []
    for x, y in cells:
        for day in range(1 if (x, y) in once else r.choice([2, 3])):
            lon = math.degrees((x + 0.5) * 500 / radius)
            lat = math.degrees(2 * math.atan(math.exp((y + 0.5) * 500 / radius)) - math.pi / 2)
            rows.append((f"f{r.randint(0, 9)}", len(rows), DAY + timedelta(days=day + abs(x), seconds=r.randint(0, 99)), lat, lon))
    held = defaultdict(list)
    for f, _, t, lat, lon in rows:
        x, y = radius * math.radians(lon), radius * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
        held[math.floor(x / 500), math.floor(y / 500)].append((f, t, lat, lon))
    todo, expected = cells - once, set()
    while todo:
        area, edge = set(), [todo.pop()]
        while edge:
            x, y = edge.pop()
            area.add((x, y))
            near = {(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & todo
            todo -= near
            edge += near
        p = [q for c in area for q in held[c]]
        files, times, lats, lons = zip(*p)
        days = {t.date() for t in times}
        expected.add((*min(area), len(area), len(p), len(set(files)), len(days), min(lats), max(lats), min(lons), max(lons)))
    found = areas.revisited_areas(points(spark, rows)).drop("first_time", "last_time").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert areas.revisited_areas(points(spark, [])).count() == 0


def test_overlap_reports_are_in_order(spark, data_dir):
    rows = jobs.recording_overlap_reports(spark, f"{data_dir}/odd").collect()
    full = sorted((r for r in rows if r.report == "full"), key=lambda r: r.line)
    totals = sorted((r for r in rows if r.report == "totals"), key=lambda r: r.line)
    assert [r.line for r in full] == list(range(1, len(full) + 1)) and [r.line for r in totals] == list(range(1, len(totals) + 1))
    assert full == sorted(full, key=lambda r: (r.files.encode(), r.slot))
    assert totals == sorted(totals, key=lambda r: (r.n_cells, r.files.encode()))
    sums = defaultdict(int)
    for r in full:
        sums[r.files] += r.n_cells
    assert sums == {r.files: r.n_cells for r in totals} and len(full) > len(totals) > 0


WPT = '<gpx><wpt lat="1" lon="2"><name>{}</name><ele>x</ele><cmt></cmt></wpt></gpx>'


def test_waypoints_of_changed_documents_are_replaced(spark, data_dir):
    store = read_table(spark, f"{data_dir}/sf0.001", "waypoints").limit(0)
    row = lambda f, n: tuple({"file": f, "seq": 0, "mtime": DAY, "name": n}.get(c) for c in store.columns)
    store = spark.createDataFrame([row("a.gpx", "old"), row("B.gpx", "old"), row("c.gpx", "stays"), row("d.gpx", "old")], store.schema)
    texts = {"a.gpx": WPT.format(" new "), "B.gpx": "<gpx></gpx>", "d.gpx": "<gpx><wpt", "x/My ORIG.gpx": WPT.format("no"), "c.kml": "<kml/>", "e.GPX": WPT.format("")}
    docs = spark.createDataFrame([(p, DAY, t) for p, t in texts.items()], "path string, mtime timestamp, content string")
    found = refresh_waypoints(store, waypoint_documents(docs)).collect()
    assert sorted((r.file, r["name"] or "", r.lat or 0, r.cmt) for r in found) == [("a.gpx", " new ", 1.0, None), ("c.gpx", "stays", 0, None), ("e.GPX", "", 1.0, None)]


def test_waypoint_store_keeps_its_columns(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = jobs.refresh_waypoint_store(spark, root)
    assert found.columns == [*"file seq mtime lat lon ele time magvar geoidheight name cmt desc src sym type ageofdgpsdata dgpsid region".split()]
    assert found.dropDuplicates(["file", "seq"]).count() == found.count() > 0
