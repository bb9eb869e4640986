"""Awkward inputs of the readers, the numbering and the writers, each built by the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailhead.functions.timefn import epoch_millis_text, parse_iso_time
from trailhead.operators.ordered import global_rank
from trailhead.sinks import writers
from trailhead.streaming import jobs as streams


def _docs(spark, name, content):
    rows = [(name, content)]
    return spark.createDataFrame(rows, "path string, content string").withColumn("mtime", F.lit("2020-01-01").cast("timestamp"))


def test_ranks_of_many_rows(spark):
    d = spark.range(50_000).select(F.xxhash64("id").alias("k"), (F.col("id") % 3).alias("g"), F.lit("x").alias("extra"))
    ranked = global_rank(d, ["g"], ["k"]).toPandas().sort_values(["g", "k"])
    assert (ranked["rank"] == ranked.groupby("g").cumcount() + 1).all()
    whole = global_rank(d, [], ["k"]).toPandas().sort_values("k")
    assert whole["rank"].tolist() == list(range(1, 50_001))


def test_unreadable_times(spark):
    d = spark.createDataFrame([("12:30:45", "9" * 18), ("2020-01-02T03:04:05Z", "1000"), ("x", "1000\n")], "t string, m string")
    rows = d.select(parse_iso_time("t").isNull(), epoch_millis_text("m").isNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False), (True, True)]


def test_daily_files_keep_subjects_as_text(spark, scratch):
    d = spark.sql("SELECT '007' AS subject, timestamp'2020-01-01 00:00:00' AS time, date'2020-01-01' AS day")
    assert [r.subject for r in writers.write_daily_history(d, scratch + "/days").collect()] == ["007"]


def test_exported_names_keep_quotes_and_line_breaks(spark, scratch):
    names = ['say "hi"', "two\nlines", " padded ; ", "plain", None, "back\\slash", "carriage\r\nreturn"]
    d = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    writers.verbatim_csv(d.write).option("header", True).option("sep", " ; ").csv(scratch + "/names")
    back = writers.verbatim_csv(spark.read.schema(d.schema)).option("header", True).option("sep", " ; ").csv(scratch + "/names")
    assert [r.name for r in back.orderBy("id").collect()] == names


def test_later_versions_replace_all_rows(spark, scratch):
    """Two versions in one batch; then one with a single point and one that is broken, in later batches."""
    gpx = lambda n: "<gpx><trk><trkseg>" + '<trkpt lat="1" lon="2"/>' * n + "</trkseg></trk></gpx>"
    arrivals = [
        [("a.gpx", 1, gpx(5)), ("a.gpx", 2, gpx(3)), ("b.gpx", 1, gpx(4)), ("c.gpx", 1, gpx(2))],
        [("b.gpx", 2, gpx(1)), ("c.gpx", 2, "<gpx><trk>")],
    ]
    counts = []
    for rows in arrivals:
        d = spark.createDataFrame(rows, "path string, day int, content string").selectExpr("path", "timestamp_seconds(day * 86400) AS mtime", "content")
        d.write.mode("append").parquet(scratch + "/landing")
        store = streams.ingest_new_files_stream(spark, scratch + "/landing", scratch + "/ingest")
        counts.append({r.file: r["count"] for r in store.groupBy("file").count().collect()})
    assert counts == [{"a.gpx": 3, "b.gpx": 4, "c.gpx": 2}, {"a.gpx": 3}]
