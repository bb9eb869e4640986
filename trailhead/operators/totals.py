"""Daily totals of recorded movement: per track file and day, and per region and day.

Both build on the time-ordered steps of each file (:func:`with_steps`), so a file
holding a large share of the store is still split into hourly buckets. A step
belongs to a UTC day only when both of its points fall on that day. A step longer
in time than the pause threshold is a pause: it adds no moving time. A step longer
than the jump threshold is a position fault (see ``distance_outliers``): it adds
no distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite
from trailhead.functions.timefn import is_timed
from trailhead.operators.quality import GAP_S, JUMP_M
from trailhead.operators.regions import OTHER, assign_regions
from trailhead.operators.steps import with_steps


def _same_day() -> Column:
    return F.col("prev_time").isNotNull() & (F.to_date("prev_time") == F.to_date("time"))


def _moving(pause_s: float) -> Column:
    return _same_day() & (F.col("dt_s") > 0) & (F.col("dt_s") <= F.lit(float(pause_s)))


def daily_track_totals(points: DataFrame, pause_s: float = GAP_S, jump_m: float = JUMP_M) -> DataFrame:
    """Per file and UTC day: points, first and last time, distance, moving time and moving distance.

    Points before 1971 or without a time are left out. ``dist_m`` sums same-day
    steps of at most ``jump_m`` metres (a step to or from a point without
    coordinates adds nothing); ``moving_s`` sums same-day steps of more than zero
    and at most ``pause_s`` seconds, and ``moving_m`` their distance.
    """
    s = with_steps(points, timed_only=True)
    dist = F.when(_same_day() & (F.col("dist_m") <= F.lit(float(jump_m))), F.col("dist_m"))
    moving = _moving(pause_s)
    return s.groupBy("file", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.coalesce(F.sum(dist), F.lit(0.0)).alias("dist_m"),
        F.coalesce(F.sum(F.when(moving, F.col("dt_s"))), F.lit(0.0)).alias("moving_s"),
        F.coalesce(F.sum(F.when(moving, dist)), F.lit(0.0)).alias("moving_m"),
    )


def region_time_spent(points: DataFrame, regions: DataFrame, pause_s: float = GAP_S) -> DataFrame:
    """Per region and UTC day: recorded seconds inside the region and how many files recorded them.

    Timed points with finite coordinates are tagged with their region (the highest
    index where regions overlap, ``Other`` outside every region) and ordered in
    time per file. A step counts for a region when both of its points carry that
    region, both fall on the same UTC day, and it lasts more than zero and at
    most ``pause_s`` seconds.
    """
    located = points.filter(is_finite("lat") & is_finite("lon") & is_timed("time"))
    tagged = assign_regions(located, regions, other=OTHER)
    s = with_steps(tagged, timed_only=True, carry=("region",))
    inside = _moving(pause_s) & (F.col("prev_region") == F.col("region"))
    return (
        s.filter(inside)
        .groupBy("region", F.to_date("time").alias("day"))
        .agg(F.sum("dt_s").alias("seconds"), F.count_distinct("file").alias("n_files"))
    )
