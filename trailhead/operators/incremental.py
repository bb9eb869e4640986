"""Keeping the point store in step with the archive: changed, deleted and re-read files.

A file version is ``(path, mtime)``. Anti- and semi-joins against the store's
manifest decide what is kept; nothing is ever rewritten in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite, mercator_x, mercator_y, snap_index
from trailhead.functions.paths import base_name, has_extension
from trailhead.functions.timefn import floor_time
from trailhead.operators.grid import grid_density
from trailhead.operators.points import TRACK_COLUMNS, unique_points
from trailhead.session import save
from trailhead.sources.documents import gpx_documents, latest_documents, track_points, waypoints


def changed_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files absent from the manifest (``new``) or stored with another mtime (``changed``)."""
    diff = listing.join(manifest, ["path", "mtime"], "left_anti")
    known = manifest.select("path").distinct().withColumn("_known", F.lit(True))
    return diff.join(known, "path", "left").select(
        "path", "mtime", F.when(F.col("_known"), "changed").otherwise("new").alias("status")
    )


def deleted_files(manifest: DataFrame, listing: DataFrame, points: DataFrame) -> DataFrame:
    """Manifest rows whose path is gone from the listing, with the stored point count."""
    gone = manifest.join(listing.select("path"), "path", "left_anti")
    counts = points.groupBy(F.col("file").alias("path")).agg(F.countDistinct("seq").alias("n_points"))
    return gone.join(counts, "path", "left").select(
        "path", "mtime", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")
    )


def unchanged_paths(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    return manifest.join(listing, ["path", "mtime"], "left_semi").select("path")


def read_track_documents(docs: DataFrame, min_points: int = 2) -> DataFrame:
    """Track points of parsed ``.gpx`` documents with at least ``min_points`` points, ``mtime`` kept.

    Of several versions of a path the latest counts, also where it cannot be read.
    """
    return track_points(gpx_documents(latest_documents(docs)), min_points)


def refresh_store(points: DataFrame, manifest: DataFrame, listing: DataFrame, docs: DataFrame) -> DataFrame:
    """The store after a scan: unchanged files as stored plus the re-read new and changed documents."""
    keep = unchanged_paths(manifest, listing)
    kept = unique_points(points).join(keep.withColumnRenamed("path", "file"), "file", "left_semi").select(*TRACK_COLUMNS)
    todo = changed_files(listing, manifest).select("path")
    fresh_docs = docs.filter(has_extension("path", "gpx")).join(todo, "path", "left_semi")
    fresh = read_track_documents(fresh_docs).select(*TRACK_COLUMNS)
    return kept.unionByName(fresh)


def refreshed_manifest(manifest: DataFrame, listing: DataFrame, docs: DataFrame) -> DataFrame:
    """The manifest after a scan: unchanged stored files plus every new or changed document read."""
    keep = manifest.join(listing, ["path", "mtime"], "left_semi").select("path", "mtime")
    todo = changed_files(listing, manifest).select("path")
    read = docs.filter(has_extension("path", "gpx")).join(todo, "path", "left_semi").select("path", "mtime")
    return keep.unionByName(read)


def density_changes(points: DataFrame, manifest: DataFrame, listing: DataFrame, docs: DataFrame, res: float = 500) -> DataFrame:
    """Cells whose counts differ after a scan: ``ix, iy``, the old counts and the new ones, 0 for an empty cell.

    Files whose ``mtime`` is as stored keep their points, all others give way to what ``docs`` hold. Only cells
    with points of a changed, new or deleted file can differ, so only these are counted again.
    """
    keep = unchanged_paths(manifest, listing).distinct()
    by_file = keep.withColumnRenamed("path", "file")
    fresh = track_points(gpx_documents(docs.join(keep, "path", "left_anti")), 2).select(*TRACK_COLUMNS)
    fresh = save(fresh, "fresh_points")
    points = points.select(*TRACK_COLUMNS)
    cells = [snap_index(mercator_x("lon"), res).alias("ix"), snap_index(mercator_y("lat"), res).alias("iy")]
    moved = points.join(by_file, "file", "left_anti").unionByName(fresh)
    touched = save(moved.filter(is_finite("lat") & is_finite("lon")).select(*cells).distinct(), "touched_cells")
    there = lambda p: p.select("*", *cells).join(touched, ["ix", "iy"], "left_semi").select(*TRACK_COLUMNS)
    names = ["n_points", "n_days", "n_hours"]
    old = grid_density(there(points), res).toDF("ix", "iy", "old_points", "old_days", "old_hours")
    new = grid_density(there(points.join(by_file, "file", "left_semi").unionByName(fresh)), res)
    both = old.join(new, ["ix", "iy"], "full").fillna(0)
    same = F.struct("old_points", "old_days", "old_hours") == F.struct(*names)
    return both.filter(~same)


def waypoint_documents(docs: DataFrame, leave_out: str = "orig") -> DataFrame:
    """GPX documents whose base name lacks ``leave_out`` in any case."""
    return docs.filter(has_extension("path", "gpx") & ~F.lower(base_name("path")).contains(leave_out))


def refresh_waypoints(store: DataFrame, docs: DataFrame) -> DataFrame:
    """``store`` with all rows of each path in ``docs`` replaced by the waypoints of its latest document.

    A document without waypoints, or one that can't be read, leaves none of its path. Empty texts become null.
    """
    kept = store.join(docs.select(F.col("path").alias("file")), "file", "left_anti").select(*store.columns)
    new = waypoints(gpx_documents(latest_documents(docs)))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in new.schema if f.dataType.typeName() == "string" and f.name != "file"}
    return kept.unionByName(new.withColumns(texts).select(*store.columns))


def store_file_index(points: DataFrame, manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per stored file: counts, time span, extent, the manifest's mtime and the catalogue state."""
    p = unique_points(points).withColumn("time", floor_time("time"))
    g = p.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count("time").alias("n_timed"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )
    m = manifest.select(F.col("path").alias("file"), F.col("mtime").alias("manifest_mtime"))
    lst = listing.select(F.col("path").alias("file"), F.col("mtime").alias("_listed"))
    j = g.join(m, "file", "left").join(lst, "file", "left")
    state = (
        F.when(F.col("manifest_mtime").isNull(), F.lit(None).cast("string"))
        .when(F.col("_listed").isNull(), "deleted")
        .when(F.col("_listed") != F.col("manifest_mtime"), "changed")
        .otherwise("unchanged")
    )
    return j.withColumn("state", state).drop("_listed")
