"""Waypoint cleaning, deduplication, radius pairs and per-region export ordering."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import distance_m, ecef_unit_cube, is_finite
from trailhead.functions.paths import base_name
from trailhead.functions.timefn import floor_time
from trailhead.operators.graph import connected_parts
from trailhead.operators.ordered import global_rank
from trailhead.operators.regions import OTHER, assign_regions
from trailhead.session import save

# The GPX attributes that make two saved waypoints the same waypoint.
WAYPOINT_ATTRIBUTES = [
    "lat", "lon", "ele", "time", "magvar", "geoidheight", "name",
    "cmt", "desc", "src", "sym", "type", "ageofdgpsdata", "dgpsid",
]

# Names that carry no place information, compared after trimming and ignoring case.
JUNK_NAMES = [
    "Start", "End", "Finish", "left", "right", "Turn left", "Turn right", "U-turn", "keep straight",
    "Αρχή", "Τέλος", "Στροφή αριστερά",
]
# Whole-name patterns of device counters and bare numbers.
JUNK_PATTERNS = [r"WPT\d+", r"GC\d+", r"Waypoint \d+", r"Point \d+", r"\d+"]

# The shorter list used when looking for waypoints saved twice under different names.
PROXIMITY_JUNK_NAMES = ["Start", "End", "Finish", "left", "right", "Turn left", "Turn right"]
PROXIMITY_JUNK_PATTERNS = [r"\d+"]


def _trimmed(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_junk_name(name: Column, names: Sequence[str] = JUNK_NAMES, patterns: Sequence[str] = JUNK_PATTERNS) -> Column:
    """True for a junk name; null names are never junk."""
    t = F.lower(_trimmed(name))
    cond = t.isin([n.lower() for n in names])
    if patterns:
        cond = cond | t.rlike("(?iu)^(?:" + "|".join(patterns) + ")$")
    return F.coalesce(cond, F.lit(False))


def drop_junk_names(waypoints: DataFrame, names: Sequence[str] = JUNK_NAMES, patterns: Sequence[str] = JUNK_PATTERNS) -> DataFrame:
    return waypoints.filter(~is_junk_name(F.col("name"), names, patterns))


def dedupe_waypoints(waypoints: DataFrame, attributes: Sequence[str] = WAYPOINT_ATTRIBUTES) -> DataFrame:
    """One row per group of equal attributes (nulls equal): the least (file, seq) and the group size."""
    g = waypoints.groupBy(*attributes).agg(F.min(F.struct("file", "seq")).alias("_k"), F.count(F.lit(1)).alias("n_copies"))
    return g.select("_k.file", "_k.seq", *attributes, "n_copies")


def keep_first_copies(waypoints: DataFrame, attributes: Sequence[str] = WAYPOINT_ATTRIBUTES) -> DataFrame:
    """The waypoint rows that survive deduplication, all columns kept.

    Most rows survive, so their keys are never broadcast: packed they pass for few, but their paths are long.
    """
    first = dedupe_waypoints(waypoints, attributes).select("file", "seq")
    return waypoints.join(first.hint("merge"), ["file", "seq"], "left_semi")


def drop_source_files(waypoints: DataFrame, fragment: str = "orig") -> DataFrame:
    """Leave out waypoints from files whose base name contains ``fragment`` in any case."""
    return waypoints.filter(~F.lower(base_name("file")).contains(fragment.lower()))


def with_coordinates(waypoints: DataFrame) -> DataFrame:
    return waypoints.filter(is_finite("lat") & is_finite("lon"))


def prepare_waypoints(waypoints: DataFrame, regions: DataFrame) -> DataFrame:
    """Located waypoints with ``desc`` set to the source path, ``mtime`` dropped and a region name."""
    w = with_coordinates(waypoints).drop("mtime").withColumn("desc", F.col("file"))
    return assign_regions(w, regions, other=OTHER).drop("region_idx")


NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))
# The own cube and the 13 neighbours whose offset is lexicographically positive: every
# pair of adjacent cubes is then met from exactly one side.
_FORWARD = [o for o in NEIGHBOURS if o >= (0, 0, 0)]
_PAIR_COLS = ["file", "seq", "name", "time", "ele", "lat", "lon"]


def close_pairs(waypoints: DataFrame, radius_m: float = 10.0, round_to: int | None = 3) -> DataFrame:
    """Unordered waypoint pairs (a < b by file, seq) strictly closer than ``radius_m`` on the ellipsoid.

    Points are bucketed in cubes of side 1.01 x radius on a sphere. One side is
    copied to its own cube and the 13 forward neighbours only and equi-joined to the
    other, so each pair of nearby points meets once (no cross product, and half
    the copies of a full 27-cube neighbourhood). A match inside one cube keeps the
    ordered half; a match across cubes is oriented so ``a`` is the smaller point.
    Both join sides are keyed on the cube, so a crowded cube is a skewed partition
    that adaptive execution splits on either side. The copies are always shuffled: sizes
    are estimated from the files, so 14 copies of a large table would pass for a small
    one and be broadcast through the driver.
    """
    side = radius_m * 1.01
    p = with_coordinates(waypoints).select(*_PAIR_COLS)
    kx, ky, kz = ecef_unit_cube(F.col("lat"), F.col("lon"), side)
    p = p.withColumn("kx", kx).withColumn("ky", ky).withColumn("kz", kz)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in _FORWARD])
    b = (
        p.withColumn("_o", F.explode(offsets))
        .withColumn("kx", F.col("kx") + F.col("_o.dx"))
        .withColumn("ky", F.col("ky") + F.col("_o.dy"))
        .withColumn("kz", F.col("kz") + F.col("_o.dz"))
        .withColumn("_same", (F.col("_o.dx") == 0) & (F.col("_o.dy") == 0) & (F.col("_o.dz") == 0))
        .drop("_o")
    )
    left = p.select(*[F.col(c).alias(f"{c}_l") for c in _PAIR_COLS], "kx", "ky", "kz")
    right = b.select(*[F.col(c).alias(f"{c}_r") for c in _PAIR_COLS], "kx", "ky", "kz", "_same")
    j = left.join(right.hint("merge"), ["kx", "ky", "kz"])
    l_first = (F.col("file_l") < F.col("file_r")) | ((F.col("file_l") == F.col("file_r")) & (F.col("seq_l") < F.col("seq_r")))
    r_first = (F.col("file_r") < F.col("file_l")) | ((F.col("file_r") == F.col("file_l")) & (F.col("seq_r") < F.col("seq_l")))
    j = j.filter(l_first | (~F.col("_same") & r_first))
    j = j.select(
        *[F.when(l_first, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_a") for c in _PAIR_COLS],
        *[F.when(l_first, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_b") for c in _PAIR_COLS],
    )
    d = distance_m("lat_a", "lon_a", "lat_b", "lon_b")
    j = j.withColumn("_d", d).filter(F.col("_d") < radius_m)
    dist = F.round("_d", round_to) if round_to is not None else F.col("_d")
    return j.select(
        "file_a", "seq_a", "file_b", "seq_b", "name_a", "name_b", "time_a", "time_b", "ele_a", "ele_b",
        dist.alias("dist_m"),
    )


def merge_repeated(waypoints: DataFrame, radius_m: float = 10.0) -> DataFrame:
    """One row per place: waypoints closer than ``radius_m`` to one another, directly or through others.

    ``file, seq, lat, lon`` are those of the member with the least file, then ``seq``; ``name`` is the most
    frequent one, on a tie the least; ``names`` has all. Waypoints without coordinates are left out. Equal
    coordinates count as one spot before distances are taken, so a place saved very often is no more work.
    """
    w = with_coordinates(waypoints)
    spots = save(global_rank(w.select("lat", "lon").distinct(), [], ["lat", "lon"], name="spot"), "waypoint_spots")
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("name", "string"), ("time", "timestamp"), ("ele", "double"))]
    pairs = close_pairs(spots.select(F.lit("").alias("file"), F.col("spot").alias("seq"), *empty, "lat", "lon"), radius_m, None)
    places = connected_parts(pairs.select(F.col("seq_a").alias("a"), F.col("seq_b").alias("b"))).withColumnRenamed("node", "spot")
    spots = spots.join(places, "spot", "left").select("lat", "lon", F.coalesce("part", "spot").alias("place"))
    w = save(w.join(spots, ["lat", "lon"]).select("place", "file", "seq", "lat", "lon", "name", "time"), "waypoint_places")
    names = w.filter("name IS NOT NULL").groupBy("place", "name").agg(F.count(F.lit(1)).alias("n"))
    names = names.groupBy("place").agg(F.min(F.struct(-F.col("n"), "name")).alias("top"), F.array_sort(F.collect_list("name")).alias("names"))
    files = w.select("place", "file").distinct().groupBy("place").agg(F.count(F.lit(1)).alias("n_files"))
    places = w.groupBy("place").agg(
        F.min(F.struct("file", "seq", "lat", "lon")).alias("first"), F.count(F.lit(1)).alias("n_waypoints"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
    )
    return places.join(files, "place").join(names, "place", "left").select(
        "first.*", F.col("top.name").alias("name"), F.coalesce("names", F.array().cast("array<string>")).alias("names"),
        "n_waypoints", "n_files", "first_time", "last_time",
    )


VISIT_RADIUS_M = 50.0


def waypoints_near_tracks(waypoints: DataFrame, points: DataFrame, radius_m: float = VISIT_RADIUS_M) -> DataFrame:
    """Waypoints with a recorded track point within ``radius_m`` metres, and where and when they were visited.

    Per located waypoint (each ``(file, seq)`` once): ``n_points`` and ``n_files`` of
    located track points within the radius (inclusive, on the ellipsoid), the
    nearest one's distance, file, seq and time (nearest first, then file and seq),
    and the first and last time among them (times before 1971 count as missing).

    Only the waypoint side is copied to its 27 neighbouring cubes; track points keep
    their own cube, so a cube holding a large share of all points is one skewed
    join partition that adaptive execution splits. The copies are never broadcast, as
    their number is not in the size estimated from the files. Candidate pairs are reduced
    by a partial aggregation inside the join's tasks and are never shuffled.
    """
    side = radius_m * 1.01
    w = with_coordinates(waypoints).dropDuplicates(["file", "seq"]).select("file", "seq", "name", "lat", "lon")
    kx, ky, kz = ecef_unit_cube(F.col("lat"), F.col("lon"), side)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in NEIGHBOURS])
    w = w.withColumn("_o", F.explode(offsets)).select(
        F.col("file").alias("w_file"),
        F.col("seq").alias("w_seq"),
        F.col("name").alias("w_name"),
        F.col("lat").alias("w_lat"),
        F.col("lon").alias("w_lon"),
        (kx + F.col("_o.dx")).alias("kx"),
        (ky + F.col("_o.dy")).alias("ky"),
        (kz + F.col("_o.dz")).alias("kz"),
    )
    p = points.filter(is_finite("lat") & is_finite("lon")).dropDuplicates(["file", "seq"])
    p = p.select("file", "seq", floor_time("time").alias("time"), "lat", "lon")
    p = p.withColumn("kx", kx).withColumn("ky", ky).withColumn("kz", kz)
    j = w.hint("merge").join(p, ["kx", "ky", "kz"]).withColumn("_d", distance_m("w_lat", "w_lon", "lat", "lon"))
    j = j.filter(F.col("_d") <= F.lit(float(radius_m)))
    nearest = F.min_by(F.struct("_d", "file", "seq", "time"), F.struct("_d", "file", "seq"))
    g = j.groupBy("w_file", "w_seq", "w_name", "w_lat", "w_lon").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("file").alias("n_files"),
        nearest.alias("_n"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return g.select(
        F.col("w_file").alias("file"),
        F.col("w_seq").alias("seq"),
        F.col("w_name").alias("name"),
        F.col("w_lat").alias("lat"),
        F.col("w_lon").alias("lon"),
        "n_points",
        "n_files",
        F.col("_n._d").alias("nearest_m"),
        F.col("_n.file").alias("nearest_file"),
        F.col("_n.seq").alias("nearest_seq"),
        F.col("_n.time").alias("nearest_time"),
        "first_time",
        "last_time",
    )


def close_pair_file_counts(pairs: DataFrame, radius_m: float = 10.0, cross_file_only: bool = False) -> DataFrame:
    """Pairs whose names are both present and differ, counted per (file_a, file_b)."""
    kept = pairs.filter(F.col("name_a").isNotNull() & F.col("name_b").isNotNull() & (F.col("name_a") != F.col("name_b")))
    if cross_file_only:
        kept = kept.filter(F.col("file_a") != F.col("file_b"))
    return kept.groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("n_pairs")).withColumn("radius_m", F.lit(float(radius_m)))


def clean_waypoints(waypoints: DataFrame, names=JUNK_NAMES, patterns=JUNK_PATTERNS) -> DataFrame:
    """Located waypoints without ``orig`` source files, exact copies or junk names."""
    w = drop_source_files(with_coordinates(waypoints))
    return drop_junk_names(keep_first_copies(w), names, patterns)


def export_ranks(waypoints: DataFrame, regions: DataFrame) -> DataFrame:
    """Per-region export order: deduplicated first, ``orig`` files removed, ranked by name (nulls last), file, seq."""
    w = keep_first_copies(with_coordinates(waypoints))
    w = drop_source_files(w)
    w = assign_regions(w, regions, other=OTHER)
    ranked = global_rank(
        w, ["region"], [F.col("name").isNull(), F.coalesce("name", F.lit("")), F.col("file"), F.col("seq")], name="rank"
    )
    return ranked
