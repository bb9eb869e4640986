"""Phone location history: validation, activity observations, nearest-in-time labelling, summaries.

The nearest-observation match is an as-of join in both directions. Fixes and
observations of one subject and UTC day are unioned and ordered by time; a
running ``last(ignorenulls)`` finds the latest observation at or before each fix,
a running ``first(ignorenulls)`` the earliest at or after it. The window is keyed
by subject, day *and minute*, so even one subject-day holding most rows is spread
over many tasks; a table with one row per non-empty minute carries the nearest
observations across minute edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.timefn import epoch_millis_text
from trailhead.operators.ordered import flag_repeats

MAX_LAT = 89.9999
MAX_LON = 179.9999
TOLERANCE_S = 180.0
# Width of the time buckets that split one subject-day across tasks.
BUCKET_S = 60
UNKNOWN = "UNKNOWN"


def normalize_history(raw: DataFrame, max_lat: float = MAX_LAT, max_lon: float = MAX_LON) -> DataFrame:
    """Valid fixes: whole repeats once, epoch-ms digits, degrees, zero and out-of-range positions dropped.

    Keeps ``activity`` for labelling; ``day`` is the UTC date of ``time``.
    """
    d = raw.distinct()
    d = d.withColumn("time", epoch_millis_text("timestampMs")).filter(F.col("time").isNotNull())
    d = d.withColumn("lat", F.col("latitudeE7") / F.lit(1e7)).withColumn("lon", F.col("longitudeE7") / F.lit(1e7))
    d = d.filter((F.col("lat") != 0) & (F.col("lon") != 0) & (F.abs("lat") < max_lat) & (F.abs("lon") < max_lon))
    return d.withColumn("day", F.to_date("time"))


def fix_columns(fixes: DataFrame) -> DataFrame:
    return fixes.select(
        "subject", "time", "day", "lat", "lon", "accuracy", "altitude", F.col("verticalAccuracy").alias("vertical_accuracy")
    )


def activity_observations(rows: DataFrame) -> DataFrame:
    """One row per nested observation with a digit time and a candidate: its own time and first candidate."""
    o = rows.select("subject", F.explode("activity").alias("o"))
    o = o.select(
        "subject",
        epoch_millis_text(F.col("o.timestampMs")).alias("obs_time"),
        F.get(F.col("o.activity"), 0).alias("_c"),
    )
    o = o.filter(F.col("obs_time").isNotNull() & F.col("_c").isNotNull())
    return o.select("subject", "obs_time", F.col("_c.type").alias("activity"), F.col("_c.confidence").alias("confidence"))


def label_activity(fixes: DataFrame, tolerance_s: float = TOLERANCE_S) -> DataFrame:
    """Each fix with ``main_activity`` (nearest same-day observation within tolerance) and ``gap_s``.

    Observations are those carried by the given fixes, one per subject and instant
    (the smallest label when several differ). The earlier observation wins a tie;
    exactly ``tolerance_s`` still matches; a day without observations gives
    ``UNKNOWN`` and a null gap.
    """
    obs = (
        activity_observations(fixes)
        .groupBy("subject", "obs_time")
        .agg(F.min("activity").alias("_label"))
        .select("subject", F.col("obs_time").alias("time"), F.to_date("obs_time").alias("day"), "_label")
    )
    f = fixes.withColumn("_kind", F.lit(1))
    o = obs.withColumn("_kind", F.lit(0))
    u = f.unionByName(o, allowMissingColumns=True)
    u = u.withColumn("_t", F.unix_micros("time"))
    u = u.withColumn("_bkt", F.floor(F.col("_t") / F.lit(BUCKET_S * 1_000_000)).cast("bigint"))
    obs_point = F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_label").alias("l")))
    # Nearest observations inside the fix's own bucket.
    w = Window.partitionBy("subject", "day", "_bkt").orderBy("_t", "_kind")
    u = u.withColumn("_b", F.last(obs_point, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    u = u.withColumn("_a", F.first(obs_point, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))
    # One row per non-empty bucket carries the nearest observations of earlier and later buckets.
    per_bucket = u.groupBy("subject", "day", "_bkt").agg(
        F.max(obs_point).alias("_last"), F.min(obs_point).alias("_first")
    )
    wb = Window.partitionBy("subject", "day").orderBy("_bkt")
    edges = per_bucket.select(
        "subject",
        "day",
        "_bkt",
        F.last("_last", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_pb"),
        F.first("_first", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_nb"),
    )
    u = u.filter(F.col("_kind") == 1).join(edges, ["subject", "day", "_bkt"], "left")
    u = u.withColumn("_b", F.coalesce("_b", "_pb")).withColumn("_a", F.coalesce("_a", "_nb"))
    gb = (F.col("_t") - F.col("_b.t")) / F.lit(1e6)
    ga = (F.col("_a.t") - F.col("_t")) / F.lit(1e6)
    use_before = F.col("_b").isNotNull() & (F.col("_a").isNull() | (gb <= ga))
    gap = F.when(use_before, gb).otherwise(ga)
    label = F.when(use_before, F.col("_b.l")).otherwise(F.col("_a.l"))
    u = u.withColumn("gap_s", gap.cast("double")).withColumn(
        "main_activity", F.when(F.col("gap_s") <= tolerance_s, label).otherwise(F.lit(UNKNOWN))
    )
    return u.drop("_kind", "_t", "_bkt", "_b", "_a", "_pb", "_nb", "_label")


def daily_activity_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("subject", "day", "main_activity").agg(F.count(F.lit(1)).alias("n_fixes"))


def daily_fix_counts(fixes: DataFrame) -> DataFrame:
    return fixes.groupBy("subject", "day").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )


def history_profile(fixes: DataFrame) -> DataFrame:
    """Per subject: min, quartiles (linear interpolation), mean and max of fix dates, and activity types.

    Fixes are first counted per (subject, day) with a map-side combine; the exact
    quantiles then run over those day counts as frequencies, so a subject holding
    most of the history costs one row per day, never one buffer entry per fix.
    """
    per_day = fixes.groupBy("subject", F.unix_date("day").cast("double").alias("dn")).agg(F.count(F.lit(1)).alias("n"))
    dn, n = F.col("dn"), F.col("n")
    per = per_day.groupBy("subject").agg(
        F.sum(n).alias("n_fixes"),
        F.min(dn).alias("min_day"),
        F.percentile(dn, F.lit(0.25), n).alias("q1_day"),
        F.percentile(dn, F.lit(0.5), n).alias("median_day"),
        F.percentile(dn, F.lit(0.75), n).alias("q3_day"),
        (F.sum(dn * n) / F.sum(n)).alias("mean_day"),
        F.max(dn).alias("max_day"),
    )
    first_types = fixes.select("subject", F.explode("activity").alias("o")).select(
        "subject", F.get(F.col("o.activity"), 0)["type"].alias("activity")
    )
    types = (
        first_types.filter(F.col("activity").isNotNull())
        .groupBy("subject")
        .agg(F.array_sort(F.collect_set("activity")).alias("activity_types"))
    )
    out = per.join(types, "subject", "left")
    return out.withColumn("activity_types", F.coalesce("activity_types", F.array().cast("array<string>")))


def date_quantiles_approx(fixes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per subject: exact fix count and sketch quartiles of fix dates (days since 1970).

    ``percentile_approx`` with ``accuracy`` 10,000 keeps the rank error near 1/10,000
    of the count, well inside 1%, and always returns a value that occurs in the data.
    """
    dn = F.unix_date("day")
    q = F.percentile_approx(dn, [0.25, 0.5, 0.75], accuracy)
    g = fixes.groupBy("subject").agg(F.count(F.lit(1)).alias("n_fixes"), q.alias("_q"))
    return g.select(
        "subject",
        "n_fixes",
        F.col("_q")[0].cast("bigint").alias("q1_day"),
        F.col("_q")[1].cast("bigint").alias("median_day"),
        F.col("_q")[2].cast("bigint").alias("q3_day"),
    )


def monthly_summary(labelled: DataFrame, anchor_lat: float = 39.95, anchor_lon: float = 23.5) -> DataFrame:
    """Per subject and month: fixes, days, activities and a padded box that includes the anchor."""
    g = labelled.groupBy("subject", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.countDistinct("day").alias("n_days"),
        F.countDistinct("main_activity").alias("n_activities"),
        F.least(F.min("lat"), F.lit(anchor_lat)).alias("_s"),
        F.greatest(F.max("lat"), F.lit(anchor_lat)).alias("_n"),
        F.least(F.min("lon"), F.lit(anchor_lon)).alias("_w"),
        F.greatest(F.max("lon"), F.lit(anchor_lon)).alias("_e"),
    )
    plat = F.lit(0.3) * (F.col("_n") - F.col("_s")) + F.lit(0.2)
    plon = F.lit(0.2) * (F.col("_e") - F.col("_w")) + F.lit(0.1)
    return g.select(
        "subject", "month", "n_fixes", "n_days", "n_activities",
        (F.col("_s") - plat).alias("south"), (F.col("_n") + plat).alias("north"),
        (F.col("_w") - plon).alias("west"), (F.col("_e") + plon).alias("east"),
    )


def quarantine_history(raw: DataFrame) -> DataFrame:
    """Every raw record with ``reason``: repeat, bad_time, zero_coordinate, out_of_range, or null."""
    t = epoch_millis_text("timestampMs")
    lat, lon = F.col("latitudeE7"), F.col("longitudeE7")
    reason = (
        F.when(F.col("_copy"), "repeat")
        .when(t.isNull(), "bad_time")
        .when((lat == 0) | (lon == 0), "zero_coordinate")
        .when((F.abs(lat) >= 899_999_000) | (F.abs(lon) >= 1_799_999_000), "out_of_range")
    )
    return flag_repeats(raw, "_copy").withColumn("time", t).withColumn("reason", reason).drop("_copy")
