"""Streams survive restarts without losing or double-counting; approximate and chunked outputs keep their laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from trailhead.operators import history
from trailhead.plans import jobs
from trailhead.sinks.writers import chunk_history
from trailhead.streaming import jobs as streams


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_history_stream_resumes_after_restart(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{_sf(data_dir)}/history_raw.parquet")
    landing = f"{scratch}/landing"
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    first.write.parquet(f"{landing}/a")
    out = f"{scratch}/out"
    # The stream reads a flat folder of arrival files, so each arrival is copied in as its own file.
    spark.read.parquet(f"{landing}/a").coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
    streams.history_daily_counts_stream(spark, f"{scratch}/arrivals", out)
    # A second arrival, with some first-arrival rows again, processed by a restarted stream.
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
    got = streams.history_daily_counts_stream(spark, f"{scratch}/arrivals", out)
    want = history.daily_fix_counts(history.normalize_history(raw))
    cols = ["subject", "day", "n_fixes", "first_time", "last_time"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_counts_stand_after_a_crash_before_the_commit(spark, data_dir, scratch):
    """A batch whose rows are written but not committed runs again and changes nothing; batches write only what changed."""
    raw = spark.read.parquet(f"{_sf(data_dir)}/history_raw.parquet").dropDuplicates()
    day = raw.orderBy("subject", "timestampMs")
    day.coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
    out = f"{scratch}/out"
    want = sorted(streams.history_daily_counts_stream(spark, f"{scratch}/arrivals", out).collect())
    os.rename(f"{out}/checkpoint/commits/0", f"{scratch}/commit")
    if os.path.exists(f"{out}/checkpoint/commits/.0.crc"):  # a batch without a commit has no checksum of one either
        os.rename(f"{out}/checkpoint/commits/.0.crc", f"{scratch}/checksum")
    assert sorted(streams.history_daily_counts_stream(spark, f"{scratch}/arrivals", out).collect()) == want
    valid = history.normalize_history(raw).limit(1).select((F.unix_millis("time") + 1).cast("string").alias("t"), "subject").first()
    late = raw.filter((F.col("latitudeE7") != 0) & (F.col("longitudeE7") != 0) & (F.abs("latitudeE7") < 800_000_000)).limit(1)
    late.withColumns({"timestampMs": F.lit(valid.t), "subject": F.lit(valid.subject)}).write.mode("append").parquet(f"{scratch}/arrivals")
    got = streams.history_daily_counts_stream(spark, f"{scratch}/arrivals", out)
    assert got.agg(F.sum("n_fixes")).first()[0] == sum(r.n_fixes for r in want) + 1
    assert spark.read.parquet(f"{out}/counts").groupBy("batch").count().orderBy(F.desc("batch")).first()["count"] <= 1


def test_grid_stream_counts_each_point_once(spark, data_dir, scratch):
    tp = spark.read.parquet(f"{_sf(data_dir)}/track_points.parquet")
    # The complete table arrives as four files, so the stream runs over several batches.
    tp.repartition(4, "file").write.parquet(f"{scratch}/landing")
    got = streams.grid_hour_counts_stream(spark, f"{scratch}/landing", f"{scratch}/out", files_per_batch=1)
    assert got.groupBy("ix", "iy", "hour").count().filter("count > 1").count() == 0
    total = got.agg(F.sum("n_points")).first()[0]
    want = jobs.grid_density(spark, _sf(data_dir))
    assert total >= want.agg(F.sum("n_points")).first()[0]


def test_chunk_history_laws(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{_sf(data_dir)}/history_raw.parquet")
    parts = chunk_history(raw, f"{scratch}/parts", n=100).collect()
    assert all(1 <= r.n_records <= 100 for r in parts)
    assert sum(r.n_records for r in parts) == raw.count()
    back = spark.read.schema(raw.schema).json(f"{scratch}/parts")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_approximate_quartiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fixes = history.normalize_history(spark.read.parquet(f"{folder}/history_raw.parquet"))
    days = {}
    for r in fixes.select("subject", F.unix_date("day").alias("d")).collect():
        days.setdefault(r.subject, []).append(r.d)
    for r in history.date_quantiles_approx(fixes).collect():
        values = sorted(days[r.subject])
        n = len(values)
        assert r.n_fixes == n
        for q, got in ((0.25, r.q1_day), (0.5, r.median_day), (0.75, r.q3_day)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
