"""Progress along planned routes and best efforts of training recordings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import distance_m, ecef_unit_cube, is_finite
from trailhead.functions.timefn import is_timed
from trailhead.operators.ordered import time_order_bucket, time_order_keys, with_known, with_running_totals
from trailhead.operators.points import DEFAULT_COHORTS, GRID_EXCLUDE, filter_paths, unique_points
from trailhead.operators.steps import with_steps
from trailhead.operators.waypoints import NEIGHBOURS
from trailhead.session import save

PLANS = ("/Plans/",)
EFFORT_METRES = (1000, 5000, 10_000)
JUMP_METRES = 100_000
# Distances are looked up within stretches of this length, so that one long recording is many tasks.
STRETCH_METRES = 20_000


def planned_routes_progress(points: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Per plan file: how many of its points were passed within ``radius_m``, on which days, and on which day most.

    Each place of a plan is looked up once, however many plans hold it. Only plans are copied to the cubes around
    them, so a cube where much was recorded is a skewed join partition that adaptive execution splits. Recorded
    points count once a place and day.
    """
    located = points.filter(is_finite("lat") & is_finite("lon"))
    plans = unique_points(filter_paths(located, (), PLANS)).select("file", "seq", "lat", "lon")
    cube = ecef_unit_cube(F.col("lat"), F.col("lon"), radius_m * 1.01)
    cube = dict(zip(("kx", "ky", "kz"), cube))
    around = F.explode(F.array(*[F.struct(*[F.lit(x).alias(k) for k, x in zip(cube, o)]) for o in NEIGHBOURS]))
    places = plans.select("lat", "lon").distinct().select(F.col("lat").alias("plan_lat"), F.col("lon").alias("plan_lon"), *cube.values(), around.alias("o"))
    places = places.toDF("plan_lat", "plan_lon", *cube, "o").withColumns({k: F.col(k) + F.col("o")[k] for k in cube}).drop("o")
    travelled = filter_paths(located.filter(is_timed("time")), GRID_EXCLUDE).select("lat", "lon", F.to_date("time").alias("day")).distinct()
    near = places.join(travelled.withColumns(cube), list(cube)).filter(distance_m("plan_lat", "plan_lon", "lat", "lon") <= radius_m)
    near = near.select(F.col("plan_lat").alias("lat"), F.col("plan_lon").alias("lon"), "day").distinct()

    reached = plans.join(near, ["lat", "lon"])
    days = reached.groupBy("file", "day").agg(F.count(F.lit(1)).alias("n"))
    days = days.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.min(F.struct((-F.col("n")).alias("n"), "day")).alias("best"),
    )
    passed = plans.join(near.select("lat", "lon").distinct(), ["lat", "lon"]).groupBy("file").agg(F.count(F.lit(1)).alias("n_reached"))
    sizes = plans.groupBy("file").agg(F.count(F.lit(1)).alias("n_points"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    return sizes.join(passed, "file", "left").join(days, "file", "left").select(
        "file", "n_points", n("n_reached").alias("n_reached"), (n("n_reached") / F.col("n_points")).alias("share"),
        n("n_days").alias("n_days"), "first_day", "last_day", F.col("best.day").alias("best_day"),
        (-F.coalesce("best.n", F.lit(0)) / F.col("n_points")).alias("best_share"),
    )


def training_best_efforts(points: DataFrame, metres: Sequence[int] = EFFORT_METRES) -> DataFrame:
    """``file, distance_m, seconds, start_time``: the shortest time in which a training recording covers each distance.

    Speed is constant between two points, so a fastest stretch starts or ends at a point. Each point asks when the
    recording was ``distance_m`` further on and when it was that far back; the answers lie between the two known
    points around that distance. A step above 100 km is an error, which no stretch may include.
    """
    p = filter_paths(points.filter(is_finite("lat") & is_finite("lon")), (), DEFAULT_COHORTS["train"][0])
    p = with_steps(p, timed_only=True).select("file", "seq", "time", "dist_m")
    jump = F.col("dist_m") > JUMP_METRES
    sums = {"run": jump.cast("long"), "gone": F.when(jump, 0.0).otherwise(F.col("dist_m"))}
    p = with_running_totals(save(p, "training_steps"), ["file"], time_order_keys(), time_order_bucket("time"), sums)

    # At equal distance, arrivals are looked up before the points there and departures after them.
    arrival, point, departure = 0, 1, 2
    ask = lambda kind, m, at: F.struct(F.lit(kind).alias("kind"), F.lit(m).cast("long").alias("distance_m"), at.alias("at"))
    gone = F.col("gone")
    asked = [ask(point, None, gone)] + [q for m in metres for q in (ask(arrival, m, gone + m), ask(departure, m, gone - m))]
    p = p.select("file", "run", "seq", F.unix_micros("time").alias("t"), F.explode(F.array(*asked)).alias("q"))
    p = p.select("file", "run", "seq", "t", "q.*").filter("at >= 0")
    p = save(p, "training_distances")
    order = [F.col(c) for c in ("at", "kind", "t", "seq")]
    stretch = F.floor(F.col("at") / STRETCH_METRES)
    p = with_known(p, ["file", "run"], order, stretch, F.col("kind") == point, ["at", "t"])
    p = p.filter(F.col("kind") != point).filter("before IS NOT NULL AND after IS NOT NULL")
    a, b = F.col("before"), F.col("after")
    met = a["t"] + (b["t"] - a["t"]) * ((F.col("at") - a["at"]) / (b["at"] - a["at"]))
    p = p.withColumn("met", met)
    start = F.when(F.col("kind") == arrival, F.col("t")).otherwise(F.col("met"))
    best = p.groupBy("file", "distance_m").agg(F.min(F.struct(F.abs(F.col("met") - F.col("t")).alias("span"), start.alias("start"))).alias("best"))
    return best.select(
        "file", "distance_m", (F.col("best.span") / 1e6).alias("seconds"), F.timestamp_micros(F.round("best.start").cast("long")).alias("start_time")
    )
