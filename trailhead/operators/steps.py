"""Step metrics between consecutive points of a file: distance, elapsed time, speed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import distance_m_xyz, surface_xyz
from trailhead.functions.timefn import TIME_FLOOR, floor_time, seconds_between
from trailhead.operators.ordered import seq_bucket, time_order_bucket, time_order_keys, with_previous


def with_steps(
    points: DataFrame,
    timed_only: bool = False,
    floor=TIME_FLOOR,
    bucket_seconds: int = 3600,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``dist_m``, ``dt_s`` and ``speed_kph`` from the previous point in time order.

    Copies of a ``(file, seq)`` collapse to one row; times before ``floor`` count as
    missing. Order is time ascending with missing times first, then ``seq``; steps
    run across tracks and segments of a file. The first point has ``dist_m = 0`` and
    ``dt_s = 0``; ``dt_s`` is null when either time is missing and ``speed_kph`` is
    null when ``dt_s`` is 0 or null. With ``timed_only`` untimed points are dropped first.
    Each column named in ``carry`` is also copied from the previous point as ``prev_<name>``.
    """
    p = points.withColumn("time", floor_time("time", floor))
    if timed_only:
        p = p.filter(F.col("time").isNotNull())
    # Each point's surface coordinates are computed once, before the shuffle, and
    # carried to the next point with its position.
    x, y, z = surface_xyz("lat", "lon")
    p = p.withColumns({"_sx": x, "_sy": y, "_sz": z})
    out = with_previous(
        p,
        ["file"],
        time_order_keys("time", "seq"),
        time_order_bucket("time", "seq", seconds=bucket_seconds),
        carry=["lat", "lon", "time", "_sx", "_sy", "_sz", *carry],
        dedupe=["seq"],
    )
    prev = F.col("prev")
    step = distance_m_xyz(
        (prev["_sx"], prev["_sy"], prev["_sz"]), ("_sx", "_sy", "_sz"), prev["lat"], prev["lon"], "lat", "lon"
    )
    dist = F.when(prev.isNull(), F.lit(0.0)).otherwise(step)
    dt = F.when(prev.isNull(), F.lit(0.0)).otherwise(seconds_between("time", prev["time"]))
    return (
        out.withColumn("dist_m", dist)
        .withColumn("dt_s", dt)
        .withColumn("speed_kph", F.try_divide(F.col("dist_m") * F.lit(3.6), F.col("dt_s")))
        .withColumn("prev_time", prev["time"])
        .withColumns({f"prev_{c}": prev[c] for c in carry})
        .drop("prev", "_sx", "_sy", "_sz")
    )


def with_document_steps(points: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``prev_time``: the time of the previous point of the file in ``seq`` order, among rows given.

    With ``partitions``, the number of tasks that order the points, copies of a ``(file, seq)`` collapse to one row
    in the same shuffle; without it, points must be unique.
    """
    order, dedupe = [F.col("seq")], ["seq"] if partitions else None
    out = with_previous(points, ["file"], order, seq_bucket("seq"), carry=["time", "seq"], dedupe=dedupe, partitions=partitions)
    return out.withColumn("prev_time", F.col("prev")["time"]).withColumn("prev_seq", F.col("prev")["seq"]).drop("prev")
