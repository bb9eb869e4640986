"""Structured Streaming forms of ingest and running counts.

Each stream keeps its progress in a checkpoint folder, so a restart resumes where
the last committed batch ended: nothing is lost and nothing is counted twice.
``run`` drives a stream to the end of the input that is there now
(``trigger(availableNow=True)``); a deployment would use a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite, mercator_x, mercator_y, snap_index
from trailhead.functions.paths import has_extension
from trailhead.functions.timefn import epoch_millis_text, is_timed
from trailhead.operators.history import MAX_LAT, MAX_LON
from trailhead.operators.incremental import read_track_documents
from trailhead.operators.points import GRID_EXCLUDE, contains_any
from trailhead.operators.steps import with_steps
from trailhead.session import configure
from trailhead.sinks.writers import write_report
from trailhead.sources.documents import corrupt_documents


# New files taken into one micro-batch: large enough that a backlog of arrivals is read in few
# batches, each a normal-sized Spark job, rather than one batch per file.
FILES_PER_BATCH = 1000


def _stream_table(spark: SparkSession, path: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over the Parquet folder ``path``, at most ``max_files`` new files per batch."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def grid_hour_counts_stream(
    spark: SparkSession, source: str, out: str, res: float = 500, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Points per cell and epoch hour, kept up to date as track points arrive.

    Repeated ``(file, seq)`` rows are dropped by streaming deduplication (its state
    holds the keys seen); the counts live in streaming aggregation state, and each batch
    writes those it changed under ``out/counts/batch=<id>``.
    """
    configure(spark)
    s = _stream_table(spark, source, files_per_batch)
    s = s.filter(
        is_timed("time") & is_finite("lat") & is_finite("lon") & ~contains_any(F.col("file"), GRID_EXCLUDE)
    ).dropDuplicates(["file", "seq"])
    counts = s.groupBy(
        snap_index(mercator_x("lon"), res).alias("ix"),
        snap_index(mercator_y("lat"), res).alias("iy"),
        F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_points"))
    return _kept_counts(counts, out, ["ix", "iy", "hour"])


def history_daily_counts_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Valid fixes per subject and UTC day as history records arrive, late ones included.

    No watermark is set, so a record is counted whenever it arrives; whole repeats
    are dropped by streaming deduplication.
    """
    configure(spark)
    s = _stream_table(spark, source, files_per_batch).dropDuplicates()
    s = s.withColumn("time", epoch_millis_text("timestampMs")).filter(F.col("time").isNotNull())
    lat, lon = F.col("latitudeE7") / F.lit(1e7), F.col("longitudeE7") / F.lit(1e7)
    s = s.filter((lat != 0) & (lon != 0) & (F.abs(lat) < MAX_LAT) & (F.abs(lon) < MAX_LON))
    counts = s.groupBy("subject", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    return _kept_counts(counts, out, ["subject", "day"])


def _kept_counts(counts: DataFrame, out: str, keys: list[str]) -> DataFrame:
    """Run a stream of counts, each batch writing only the rows it changed; returns every key's latest row.

    A batch that is replayed after a crash writes its own folder again, so nothing is counted twice.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(save))
    t = counts.sparkSession.read.parquet(f"{out}/counts")
    latest = F.max_by(F.struct(*[c for c in counts.columns if c not in keys]), "batch").alias("latest")
    return t.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def ingest_new_files_stream(
    spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append track points of arriving GPX documents to the store, each document once.

    Every micro-batch parses its documents, derives steps and writes them under
    ``out/store/batch=<id>`` (overwritten if the batch is replayed, so a replay
    never doubles rows). Last, the batch logs every version it read under
    ``out/versions``, those without points included: a document whose path comes again
    later replaces all rows of the earlier one when the store is read
    (:func:`read_ingested_store`).
    """
    configure(spark)
    s = _stream_table(spark, source, files_per_batch)

    def save(batch: DataFrame, batch_id: int) -> None:
        gpx = batch.filter(has_extension("path", "gpx"))
        write_report(corrupt_documents(gpx), f"{out}/corrupt/batch={batch_id}", mode="overwrite")
        pts = with_steps(read_track_documents(gpx))
        pts.select("file", "seq", "time", "lat", "lon", "ele", "dist_m", "dt_s", "mtime").write.mode("overwrite").parquet(
            f"{out}/store/batch={batch_id}"
        )
        versions = gpx.groupBy(F.col("path").alias("file")).agg(F.max("mtime").alias("mtime"))
        versions.write.mode("overwrite").parquet(f"{out}/versions/batch={batch_id}")

    _run(s.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(save))
    return read_ingested_store(spark, out)


def read_ingested_store(spark: SparkSession, out: str) -> DataFrame:
    """The ingested store with, per path, only the rows of the version that arrived last."""
    versions = spark.read.parquet(f"{out}/versions")
    latest = versions.groupBy("file").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out}/store").join(latest, ["file", "batch"], "left_semi").drop("batch")

