"""Cleaning and tagging of track points: validity, paths, cohorts, short files, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite, mercator_x, mercator_y
from trailhead.functions.timefn import TIME_FLOOR, floor_time, is_timed
from trailhead.operators.ordered import flag_repeats, tasks_for

TRACK_COLUMNS = ["file", "seq", "track_idx", "segment_idx", "time", "lat", "lon", "ele"]

# Path fragments of planned or derived routes, left out of density grids.
GRID_EXCLUDE = ("/Plans/", "/E_paths/", "/ROUT/")

# Cohort rules: name -> (substrings of which one must occur, substrings none of which may occur).
DEFAULT_COHORTS = {
    "all": ((), ()),
    "train": (("/TRAIN/", "/Running/Polar/"), ()),
    "rest": ((), ("/Running/Polar/",)),
}


def unique_points(points: DataFrame, keys: Sequence[str] = ("file", "seq")) -> DataFrame:
    """One row per ``(file, seq)``: rows equal in those keys are whole copies.

    Rows are dealt to tasks first, as many as the table needs: looking for copies takes memory for every distinct
    row, and the parts in which a table is read are few and large.
    """
    return points.repartition(tasks_for(points), *keys).dropDuplicates(list(keys))


def contains_any(col: Column, parts: Sequence[str]) -> Column:
    """Case-sensitive substring test against any of ``parts`` (false for an empty list)."""
    cond = F.lit(False)
    for p in parts:
        cond = cond | col.contains(p)
    return cond


def filter_paths(df: DataFrame, exclude: Sequence[str] = GRID_EXCLUDE, include: Sequence[str] = (), column: str = "file") -> DataFrame:
    """Keep rows whose path contains none of ``exclude`` (and one of ``include`` if given)."""
    c = F.col(column)
    cond = ~contains_any(c, exclude)
    if include:
        cond = cond & contains_any(c, include)
    return df.filter(cond)


def clean_times(points: DataFrame, floor=TIME_FLOOR) -> DataFrame:
    """Times before ``floor`` become null; rows that are then untimed are dropped."""
    return points.withColumn("time", floor_time("time", floor)).filter(F.col("time").isNotNull())


def untimed_report(points: DataFrame, floor=TIME_FLOOR) -> DataFrame:
    """Per file with an untimed point: ``n_missing``, ``n_total`` and ``first_seq`` of them."""
    p = unique_points(points)
    untimed = ~is_timed("time", floor)
    return (
        p.groupBy("file")
        .agg(
            F.count_if(untimed).alias("n_missing"),
            F.count(F.lit(1)).alias("n_total"),
            F.min(F.when(untimed, F.col("seq"))).alias("first_seq"),
        )
        .filter(F.col("n_missing") > 0)
    )


def drop_short_tracks(points: DataFrame, min_points: int = 2) -> DataFrame:
    """Drop files holding fewer than ``min_points`` distinct points (after removing copies)."""
    p = unique_points(points)
    big = p.groupBy("file").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_points).select("file")
    return p.join(big, "file", "left_semi")


def located(df: DataFrame) -> Column:
    return is_finite("lat") & is_finite("lon")


def assign_cohorts(points: DataFrame, rules: dict = DEFAULT_COHORTS) -> DataFrame:
    """One row per point and cohort it belongs to, in a ``cohort`` column; cohorts overlap."""
    f = F.col("file")
    tags = []
    for name, (need_any, need_none) in rules.items():
        cond = F.lit(True)
        if need_any:
            cond = cond & contains_any(f, need_any)
        if need_none:
            cond = cond & ~contains_any(f, need_none)
        tags.append(F.when(cond, F.lit(name)))
    return points.withColumn("cohort", F.explode(F.array_compact(F.array(*tags))))


def with_mercator(df: DataFrame) -> DataFrame:
    return df.withColumn("x", mercator_x("lon")).withColumn("y", mercator_y("lat"))


def coordinate_problems(points: DataFrame, waypoints: DataFrame) -> DataFrame:
    """Per kind and file with a point lacking a finite lat or lon: ``n_bad`` and ``n_total``."""

    def per_file(df: DataFrame, kind: str) -> DataFrame:
        bad = ~(is_finite("lat") & is_finite("lon"))
        return df.groupBy("file").agg(
            F.lit(kind).alias("kind"), F.count_if(bad).alias("n_bad"), F.count(F.lit(1)).alias("n_total")
        )

    both = per_file(unique_points(points), "track").unionByName(per_file(waypoints, "waypoint"))
    return both.filter(F.col("n_bad") > 0).select("kind", "file", "n_bad", "n_total")


def quarantine_points(points: DataFrame, min_points: int = 2, floor=TIME_FLOOR) -> DataFrame:
    """Every row with ``reason``: the first of repeat, no_position, no_time, fake_time, short_file; null if clean."""
    per_file = points.groupBy("file").agg(F.countDistinct("seq").alias("_nseq"))
    tagged = flag_repeats(points, "_copy").join(per_file, "file", "left")
    reason = (
        F.when(F.col("_copy"), "repeat")
        .when(~(is_finite("lat") & is_finite("lon")), "no_position")
        .when(F.col("time").isNull(), "no_time")
        .when(F.col("time") < F.lit(floor), "fake_time")
        .when(F.col("_nseq") < min_points, "short_file")
    )
    return tagged.withColumn("reason", reason).drop("_copy", "_nseq")
