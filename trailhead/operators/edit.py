"""Edits of recorded tracks: time-order audit, cadence, timestamp repair, combining, merging, simplifying."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.geo import distance_m, is_finite
from trailhead.functions.timefn import epoch_hour, floor_time, is_timed, seconds_between
from trailhead.operators.ordered import global_rank, seq_bucket, tasks_for, time_order_bucket, with_known, with_position
from trailhead.operators.points import unique_points
from trailhead.operators.steps import with_document_steps
from trailhead.session import save

WATCH_FOLDER = "/Running/Polar/"


def audit_time_order(points: DataFrame) -> DataFrame:
    """Per file with timed points: whether time ever decreases by seq, and positions off the sorted order."""
    timed = points.filter(F.col("time").isNotNull()).select("file", "seq", "time")
    n = tasks_for(timed)
    p = timed.repartition(n, "file", "seq").dropDuplicates(["file", "seq"])
    dec = with_document_steps(timed, n).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.max(F.coalesce(F.col("time") < F.col("prev_time"), F.lit(False))).alias("decreasing"),
    )
    by_seq = with_position(p, ["file"], [F.col("seq")], seq_bucket("seq"), "pos", n).select("file", "pos", F.col("time").alias("t_seq"))
    by_time = with_position(
        p, ["file"], [F.unix_micros("time"), F.col("seq")], time_order_bucket("time", "seq"), "pos", n
    ).select("file", "pos", F.col("time").alias("t_sorted"))
    by_place = [df.repartition(n, "file", "pos") for df in (by_seq, by_time)]
    off = by_place[0].join(by_place[1], ["file", "pos"]).groupBy("file").agg(
        F.count_if(F.col("t_seq") != F.col("t_sorted")).alias("n_out_of_place")
    )
    return dec.join(off, "file", "left").select(
        "file", "n_timed", "decreasing", F.coalesce("n_out_of_place", F.lit(0)).cast("bigint").alias("n_out_of_place")
    )


def track_cadence(points: DataFrame) -> DataFrame:
    """Per file: point count, first time step and median time step between seq-consecutive timed pairs."""
    p = points.select("file", "seq", "time")
    s = with_document_steps(p, tasks_for(p)).withColumn("step", seconds_between("time", "prev_time"))
    return s.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min_by("step", F.when(F.col("step").isNotNull(), F.col("seq"))).alias("first_step_s"),
        F.median("step").alias("median_step_s"),
    )


def repair_timestamps(points: DataFrame, folder: str = WATCH_FOLDER) -> DataFrame:
    """Per point of watch files: rebuilt time ``t0 + i * median step`` for unsorted regular files.

    ``status`` is ``repaired`` when time decreases somewhere by seq, the first step
    equals the median step and point 0 is timed; ``skipped`` when unsorted but
    irregular; ``ok`` when sorted. Only repaired files get new times.
    """
    p = unique_points(points.filter(F.col("file").contains(folder))).select("file", "seq", "time")
    p = with_position(p, ["file"], [F.col("seq")], seq_bucket("seq"), name="i")
    s = with_document_steps(p).withColumn("step", seconds_between("time", "prev_time"))
    dec = (
        with_document_steps(p.filter(F.col("time").isNotNull()).select("file", "seq", "time"))
        .groupBy("file")
        .agg(F.max(F.coalesce(F.col("time") < F.col("prev_time"), F.lit(False))).alias("_dec"))
    )
    stats = s.groupBy("file").agg(
        F.min_by("step", F.when(F.col("step").isNotNull(), F.col("seq"))).alias("_first"),
        F.median("step").alias("_median"),
        F.max(F.when(F.col("i") == 0, F.col("time"))).alias("_t0"),
        F.max(F.when(F.col("i") == 0, F.col("time").isNotNull())).alias("_t0_ok"),
    )
    stats = stats.join(dec, "file", "left").withColumn("_dec", F.coalesce("_dec", F.lit(False)))
    ok_repair = F.col("_dec") &(F.col("_first") == F.col("_median")) & F.coalesce(F.col("_t0_ok"), F.lit(False))
    stats = stats.withColumn(
        "status", F.when(~F.col("_dec"), "ok").when(F.coalesce(ok_repair, F.lit(False)), "repaired").otherwise("skipped")
    )
    j = s.join(stats, "file")
    rebuilt = F.timestamp_micros(
        F.unix_micros("_t0") + F.round(F.col("i") * F.col("_median") * F.lit(1e6)).cast("bigint")
    )
    new_time = F.when(F.col("status") == "repaired", rebuilt).otherwise(F.col("time"))
    return j.select(
        "file", "seq", "time", new_time.alias("new_time"), "status",
        (~new_time.eqNullSafe(F.col("time"))).alias("changed"),
    )


TRAIN_YEAR = r"/TRAIN/(\d{4})/"


def combine_tracks(points: DataFrame, group_pattern: str = TRAIN_YEAR) -> DataFrame:
    """Union the tracks of matching files per group, numbering (file, track) pairs 0, 1, ... by file, track.

    The distinct tracks are numbered by a range-partitioned rank, so a group holding
    most of the archive's tracks is still numbered over many tasks.
    """
    p = unique_points(points).withColumn("grp", F.regexp_extract("file", group_pattern, 1)).filter(F.col("grp") != "")
    tracks = p.select("grp", "file", "track_idx").distinct()
    tracks = global_rank(tracks, ["grp"], ["file", "track_idx"], name="_rank").select(
        "grp", "file", "track_idx", (F.col("_rank") - 1).cast("int").alias("out_track")
    )
    return p.join(tracks, ["grp", "file", "track_idx"]).select(
        "grp", "out_track", "file", "seq", "segment_idx", "time", "lat", "lon"
    )


def merge_tracks(points: DataFrame) -> DataFrame:
    """Per UTC day one time-ordered track: one point per distinct time (least file, seq), renumbered."""
    p = unique_points(points.filter(is_timed("time") & F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    p = p.withColumn("day", F.to_date("time"))
    kept = p.groupBy("day", "time").agg(F.min(F.struct("file", "seq", "lat", "lon")).alias("_k"))
    kept = kept.select("day", "time", "_k.file", "_k.seq", "_k.lat", "_k.lon")
    out = with_position(kept, ["day"], [F.unix_micros("time")], epoch_hour("time"), name="out_seq")
    return out.select("day", "out_seq", "time", "file", "seq", "lat", "lon")


# --- greedy cross-track simplification ------------------------------------------------------

SPHERE_KM = 6371.0


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, l_ = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(p) * np.cos(l_), np.cos(p) * np.sin(l_), np.sin(p)], axis=1)


def _cross_track_all(v: np.ndarray) -> np.ndarray:
    """Cross-track km of every inner point against its two original neighbours, vectorised."""
    a, p, b = v[:-2], v[1:-1], v[2:]
    n = np.cross(a, b)
    norm = np.sqrt((n * n).sum(axis=1))
    with np.errstate(invalid="ignore", divide="ignore"):
        side = np.abs(np.arcsin(np.clip((n * p).sum(axis=1) / norm, -1.0, 1.0)))
    along = np.arccos(np.clip((a * p).sum(axis=1), -1.0, 1.0))
    return np.where(norm < 1e-15, along, side) * SPHERE_KM


def _cross_track_km(v: list, a: int, p: int, b: int) -> float:
    """Cross-track km of point ``p`` against the great circle through ``a`` and ``b`` (unit vectors as tuples)."""
    ax, ay, az = v[a]
    bx, by, bz = v[b]
    px, py, pz = v[p]
    nx, ny, nz = ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx
    norm = math.sqrt(nx * nx + ny * ny + nz * nz)
    if norm < 1e-15:
        return math.acos(min(1.0, max(-1.0, ax * px + ay * py + az * pz))) * SPHERE_KM
    return abs(math.asin(min(1.0, max(-1.0, (nx * px + ny * py + nz * pz) / norm)))) * SPHERE_KM


def simplify_polyline(lat: np.ndarray, lon: np.ndarray, error_km: float) -> tuple[np.ndarray, list, list]:
    """Greedy cross-track removal: a keep-mask, then the points that were next to the first and to the last one.

    The point with the smallest distance to the great circle through its current
    neighbours goes first (lower index on a tie); endpoints always stay. A heap with
    lazy invalidation holds the current distances, so each removal costs two updates.

    A neighbour is ``(distance, removed, index)``: the largest ``(distance, removed)`` up to the removal that
    brought it there. By these, the removals of two lines with a common end fall in the order of the whole line.
    """
    n = len(lat)
    keep = np.ones(n, dtype=bool)
    after, before = [(-1.0, -1, min(1, n - 1))], [(-1.0, -1, max(n - 2, 0))]
    if n <= 2:
        return keep, after, before
    arr = _unit_vectors(lat, lon)
    v = [tuple(r) for r in arr.tolist()]
    prev = list(range(-1, n - 1))
    nxt = list(range(1, n + 1))
    version = [0] * n
    alive = [True] * n
    heap = [(d, i + 1, 0) for i, d in enumerate(_cross_track_all(arr).tolist())]
    heapq.heapify(heap)
    level = (-1.0, -1)
    while heap:
        d, i, ver = heapq.heappop(heap)
        if not alive[i] or ver != version[i]:
            continue
        if d > error_km:
            break
        alive[i] = False
        level = max(level, (d, i))
        a, b = prev[i], nxt[i]
        nxt[a], prev[b] = b, a
        if a == 0:
            after.append((*level, b))
        if b == n - 1:
            before.append((*level, a))
        for j in (a, b):
            if 0 < j < n - 1 and alive[j]:
                version[j] += 1
                heapq.heappush(heap, (_cross_track_km(v, prev[j], j, nxt[j]), j, version[j]))
    keep[:] = alive
    return keep, after, before


def _may_go(lat: float, lon: float, before: np.ndarray, after: np.ndarray, error_km: float) -> bool:
    """Whether a cut point ever comes within the tolerance while the lines on both sides are simplified."""
    steps = [(*r[:2], 0, *r[2:]) for r in before.reshape(-1, 4)] + [(*r[:2], 1, *r[2:]) for r in after.reshape(-1, 4)]
    steps.sort(key=lambda r: r[:3])
    ends = [steps[0][3:], steps[1][3:]]
    for _, _, side, *place in steps[1:]:
        ends[side] = place
        (la, lo), (lb, lp) = ends
        v = [tuple(r) for r in _unit_vectors(np.array([la, lat, lb]), np.array([lo, lon, lp])).tolist()]
        if _cross_track_km(v, 0, 1, 2) <= error_km:
            return True
    return False


# Positions of a file between two cuts: a chunk's points fit a task many times over.
SIMPLIFY_CHUNK = 20_000


def _corners(points: DataFrame, error_km: float, chunk: int) -> DataFrame:
    """``file, chunk, cut``: in each run of positions of a long file the point furthest off its neighbours' line."""
    spans = points.groupBy("file").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    long = spans.filter(F.floor(F.col("lo") / chunk) != F.floor(F.col("hi") / chunk)).select("file")
    p = points.join(long, "file", "left_semi").select("file", seq_bucket("seq", chunk).alias("chunk"), "seq", "lat", "lon")

    def corner(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("seq").sort_values("seq")
        off = np.nan_to_num(_cross_track_all(_unit_vectors(pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float))))
        cut = int(pdf["seq"].iloc[int(off.argmax()) + 1]) if len(off) and off.max() > error_km else None
        return pd.DataFrame({"file": [key[0]], "chunk": [key[1]], "cut": pd.Series([cut], dtype="Int64")})

    return p.groupBy("file", "chunk").applyInPandas(corner, "file string, chunk bigint, cut bigint")


def _simplify_parts(points: DataFrame, cuts: DataFrame, error_km: float, chunk: int) -> DataFrame:
    """Kept points of each part between cuts; a cut point belongs to both parts, and ``part`` is the cut it starts at.

    ``before`` and ``after`` hold, for a part's last and first point, the neighbours it had inside the part.
    """
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts.withColumn("last_cut", F.last("cut", ignorenulls=True).over(earlier))
    p = points.withColumn("chunk", seq_bucket("seq", chunk)).join(cuts, ["file", "chunk"], "left")
    own, last = F.col("cut"), F.coalesce("last_cut", F.lit(-1))
    parts = F.when(F.col("seq") == own, F.array(last, own)).when(F.col("seq") > own, F.array(own)).otherwise(F.array(last))
    p = p.select("file", F.explode(parts).alias("part"), "seq", "lat", "lon", "time")

    def simplify(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        seq, lat, lon = pdf["seq"].to_numpy(), pdf["lat"].to_numpy(float), pdf["lon"].to_numpy(float)
        keep, after, before = simplify_polyline(lat, lon, error_km)
        flat = lambda rows: [float(x) for d, i, j in rows for x in (d, seq[i] if i >= 0 else -1, lat[j], lon[j])]
        none = [None] * (len(pdf) - 1)
        return pdf.assign(before=[*none, flat(before)], after=[flat(after), *none])[keep]

    schema = "file string, part bigint, seq bigint, lat double, lon double, time timestamp, before array<double>, after array<double>"
    return p.groupBy("file", "part").applyInPandas(simplify, schema)


def simplify_tracks(points: DataFrame, error_km: float = 0.002, chunk: int = SIMPLIFY_CHUNK) -> DataFrame:
    """Simplify every file's polyline (seq order, located points) by greedy cross-track removal.

    The order of removal is global within a polyline, yet a long file is spread over many tasks: it is cut at
    sharp corners, and the parts between are simplified on their own. While the cut points stay, no part
    affects another. So a cut is right if its point stays out of the tolerance beside all neighbours it has on the way.
    Files with a cut that doesn't hold are done again without it.
    """
    columns = ["file", "seq", "lat", "lon", "time"]
    located = points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*columns)
    cuts = save(_corners(located, error_km, chunk), "track_cuts")
    rest, done = unique_points(located), None

    @F.pandas_udf("boolean")
    def may_go(lat: pd.Series, lon: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([_may_go(*x, error_km) for x in zip(lat, lon, before, after)], dtype=bool)

    while True:
        kept = save(_simplify_parts(rest, cuts, error_km, chunk), "simplified_parts")
        starts = kept.filter("seq = part").select("file", "seq", "lat", "lon", "after")
        both = starts.join(kept.filter("seq != part AND before IS NOT NULL").select("file", "seq", "before"), ["file", "seq"])
        weak = save(both.filter(may_go("lat", "lon", "before", "after")).select("file", F.col("seq").alias("cut")), "weak_cuts")
        again = weak.select("file").distinct()
        # A cut point is in two parts; the row of the part before it counts.
        sure = kept.filter("seq != part").join(again, "file", "left_anti").select(*columns)
        done = sure if done is None else done.unionByName(sure)
        if weak.isEmpty():
            return done
        rest = unique_points(located.join(again, "file", "left_semi"))
        cuts = save(cuts.join(again, "file", "left_semi").join(weak, ["file", "cut"], "left_anti").select("file", "chunk", "cut"), "track_cuts")


FILL_SECONDS = 600
FILL_METRES = 100_000


def fill_missing_points(points: DataFrame, seconds: int = FILL_SECONDS, metres: float = FILL_METRES) -> DataFrame:
    """``file, seq, time, lat, lon, time_filled, position_filled``: gaps filled evenly between the known neighbours.

    ``points`` has each ``(file, seq)`` once. Times are filled where the known ones around lie up to ``seconds`` apart
    and not in reverse, places where they lie up to ``metres`` apart. What can't be filled is null.
    """
    located = is_finite("lat") & is_finite("lon")
    p = points.select(
        "file", "seq", floor_time("time").alias("time"), F.when(located, F.col("lat")).alias("lat"), F.when(located, F.col("lon")).alias("lon")
    )
    order = [F.col("seq")]
    p = with_position(p, ["file"], order, seq_bucket("seq"))
    a, b = F.col("before"), F.col("after")
    k, n = F.col("pos") - a["pos"], b["pos"] - a["pos"]

    p = with_known(p, ["file"], order, seq_bucket("seq"), F.col("time").isNotNull(), ["pos", "time"])
    start, span = F.unix_micros(a["time"]), F.unix_micros(b["time"]) - F.unix_micros(a["time"])
    between = F.when(span.between(0, seconds * 1_000_000), F.timestamp_micros(start + F.call_function("div", span * k, n)))
    p = p.withColumn("filled", F.when(F.col("time").isNull(), between))
    p = p.withColumn("time_filled", F.col("filled").isNotNull()).withColumn("time", F.coalesce("time", "filled")).drop("before", "after", "filled")

    p = with_known(p, ["file"], order, seq_bucket("seq"), F.col("lat").isNotNull(), ["pos", "lat", "lon"])
    near = F.col("lat").isNull() & (distance_m(a["lat"], a["lon"], b["lat"], b["lon"]) <= metres)
    turn = b["lon"] - a["lon"]
    turn = F.when(turn > 180, turn - 360).when(turn < -180, turn + 360).otherwise(turn)
    lon = a["lon"] + turn * k / n
    lon = F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    place = F.when(near, F.struct((a["lat"] + (b["lat"] - a["lat"]) * k / n).alias("lat"), lon.alias("lon")))
    p = p.withColumn("place", place)
    return p.select(
        "file", "seq", "time", F.coalesce("lat", "place.lat").alias("lat"), F.coalesce("lon", "place.lon").alias("lon"),
        "time_filled", F.col("place").isNotNull().alias("position_filled"),
    )
