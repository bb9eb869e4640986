"""End-to-end jobs over an archive folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the archive's tables as Parquet (``track_points``, ``waypoints``,
``regions``, ``history_raw``, ``gpx_documents``, ``file_listing``,
``store_manifest``). Jobs that must leave files behind (reports, documents, store
snapshots) write them under a fresh folder of the session's shared output folder
(see :mod:`trailhead.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.functions.geo import cell_centre, mercator_x, mercator_y
from trailhead.functions.paths import base_name, folder, has_extension, insert_before_extension, with_suffix
from trailhead.functions.timefn import floor_time, format_iso_utc
from trailhead.operators import (
    areas,
    copies,
    duplicates,
    edit,
    grid,
    history,
    incremental,
    points,
    quality,
    regions,
    timeline,
    totals,
    training,
    waypoints,
)
from trailhead.operators.ordered import global_rank
from trailhead.operators.steps import with_steps
from trailhead.session import configure, job_dir, save, shared_dir
from trailhead.sinks import documents as document_files
from trailhead.sinks import layers, writers
from trailhead.sources import documents as docs_src
from trailhead.tables import read_table

BOX = {"south": 37.9, "north": 38.1, "west": 23.6, "east": 23.9}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


# --- track point cleaning --------------------------------------------------------------------


def clean_times(spark: SparkSession, root: str) -> DataFrame:
    """Timed points only; the per-file report of missing and fake times is written first."""
    tp = _t(spark, root, "track_points")
    writers.write_report(points.untimed_report(tp), job_dir(spark, "clean_times_report"))
    return points.clean_times(points.unique_points(tp)).select(*points.TRACK_COLUMNS)


def drop_short_tracks(spark: SparkSession, root: str) -> DataFrame:
    tp = _t(spark, root, "track_points")
    return points.drop_short_tracks(tp).select("file", "seq", "time", "lat", "lon", "ele")


def coordinate_problems(spark: SparkSession, root: str) -> DataFrame:
    return points.coordinate_problems(_t(spark, root, "track_points"), _t(spark, root, "waypoints"))


def filter_paths(spark: SparkSession, root: str) -> DataFrame:
    return points.filter_paths(_t(spark, root, "track_points")).select(*points.TRACK_COLUMNS)


def assign_cohorts(spark: SparkSession, root: str) -> DataFrame:
    tp = points.unique_points(_t(spark, root, "track_points").select("file", "seq"))
    return points.assign_cohorts(tp).select("cohort", "file", "seq")


def quarantine_track_points(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with its first fault; clean rows and the quarantine are written apart."""
    tp = _t(spark, root, "track_points")
    out = job_dir(spark, "quarantine_track_points")
    q = points.quarantine_points(tp)
    q.filter(F.col("reason").isNull()).drop("reason").write.parquet(out + "/store")
    q.filter(F.col("reason").isNotNull()).write.parquet(out + "/quarantine")
    clean = spark.read.parquet(out + "/store").withColumn("reason", F.lit(None).cast("string"))
    back = clean.unionByName(spark.read.parquet(out + "/quarantine"))
    return back.select("file", "seq", "time", "lat", "lon", "reason")


def missing_time_report(spark: SparkSession, root: str) -> DataFrame:
    return points.untimed_report(_t(spark, root, "track_points"))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.corpus_summary(_t(spark, root, "track_points"))


# --- steps and audits ------------------------------------------------------------------------


def track_steps(spark: SparkSession, root: str) -> DataFrame:
    s = with_steps(_t(spark, root, "track_points"))
    return s.select("file", "seq", "time", "dist_m", "dt_s", "speed_kph")


def daily_track_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per track file and UTC day: points, time span, distance and moving time, the first summary a user reads."""
    return totals.daily_track_totals(_t(spark, root, "track_points"))


def region_time_spent(spark: SparkSession, root: str) -> DataFrame:
    """Per region and UTC day: seconds of recorded tracks inside the region and the files that recorded them."""
    return totals.region_time_spent(_t(spark, root, "track_points"), _t(spark, root, "regions"))


def waypoints_near_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Saved waypoints that a recorded track passed within 50 m, with the nearest point and the visit times."""
    return waypoints.waypoints_near_tracks(_t(spark, root, "waypoints"), _t(spark, root, "track_points"))


def distance_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.distance_outliers(_t(spark, root, "track_points"))


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.speed_outliers(_t(spark, root, "track_points"))


def time_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.time_gaps(_t(spark, root, "track_points"))


def step_histograms(spark: SparkSession, root: str) -> DataFrame:
    return quality.step_histograms(_t(spark, root, "track_points"))


def points_in_box(spark: SparkSession, root: str) -> DataFrame:
    return quality.points_in_box(_t(spark, root, "track_points"), **BOX).select("file", "seq", "time", "lat", "lon")


def files_in_box(spark: SparkSession, root: str) -> DataFrame:
    return quality.files_in_box(_t(spark, root, "track_points"), **BOX)


def compare_files(spark: SparkSession, root: str) -> DataFrame:
    return quality.compare_files(_t(spark, root, "track_points"), _t(spark, root, "waypoints"))


def track_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality lines per file, written as a ``' ; '``-delimited report and returned."""
    out = job_dir(spark, "track_quality_report")
    rep = quality.track_quality_report(_t(spark, root, "track_points"))
    rep.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    writers.write_report(back, out + "/report")
    return back


def track_cadence(spark: SparkSession, root: str) -> DataFrame:
    return edit.track_cadence(_t(spark, root, "track_points"))


def audit_time_order(spark: SparkSession, root: str) -> DataFrame:
    return edit.audit_time_order(_t(spark, root, "track_points"))


def repair_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Repaired times per watch-file point; changed rows go to a side report, inputs stay as they are."""
    out = job_dir(spark, "repair_timestamps")
    r = edit.repair_timestamps(_t(spark, root, "track_points"))
    r.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    writers.write_report(back.filter("changed"), out + "/changed")
    return back


def combine_tracks(spark: SparkSession, root: str) -> DataFrame:
    return edit.combine_tracks(_t(spark, root, "track_points"))


def merge_tracks(spark: SparkSession, root: str) -> DataFrame:
    return edit.merge_tracks(_t(spark, root, "track_points"))


def simplify_tracks(spark: SparkSession, root: str) -> DataFrame:
    return edit.simplify_tracks(_t(spark, root, "track_points"))


def planned_routes_progress(spark: SparkSession, root: str) -> DataFrame:
    return training.planned_routes_progress(_t(spark, root, "track_points"))


def training_best_efforts(spark: SparkSession, root: str) -> DataFrame:
    return training.training_best_efforts(_t(spark, root, "track_points"))


# --- grids -----------------------------------------------------------------------------------


def project_points(spark: SparkSession, root: str) -> DataFrame:
    return grid.project_points(_t(spark, root, "track_points"), res=50).select("file", "seq", "x", "y", "ix", "iy", "cx", "cy")


def dedupe_points(spark: SparkSession, root: str) -> DataFrame:
    """Whole repeated rows stay in, so ``n_copies`` counts every stored copy."""
    return grid.dedupe_points(_t(spark, root, "track_points"))


def grid_density(spark: SparkSession, root: str) -> DataFrame:
    return grid.grid_density(_t(spark, root, "track_points"), res=500)


def grid_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """The density pyramid, computed once, saved as a table and written as named layers."""
    out = job_dir(spark, "grid_pyramid")
    grid.grid_pyramid(_t(spark, root, "track_points")).write.parquet(out + "/grid")
    g = spark.read.parquet(out + "/grid")
    layers.write_grid_layers(g, layer_store(spark))
    return g


def layer_store(spark: SparkSession) -> str:
    """Where the archive's named grid layers lie, from run to run."""
    return f"{shared_dir(spark)}/grid_layers"


def refresh_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Cells of the 500 m grid that a new scan changes, before and after; the refreshed layers replace the old ones."""
    tables = [_t(spark, root, name) for name in ("track_points", "store_manifest", "file_listing", "gpx_documents")]
    changes = save(incremental.density_changes(*tables, res=500), "density_changes")
    old = grid.grid_density(tables[0], res=500).join(changes.select("ix", "iy"), ["ix", "iy"], "left_anti")
    new = old.unionByName(changes.filter("n_points > 0").select(*old.columns))
    new = new.select(
        F.lit("all").alias("cohort"), F.lit(None).cast("int").alias("year"), F.lit(500).alias("res"), "*",
        cell_centre("ix", 500).alias("x"), cell_centre("iy", 500).alias("y"),
    )
    layers.write_grid_layers(save(new, "density_grid"), layer_store(spark))
    return changes


def occupied_cells(spark: SparkSession, root: str) -> DataFrame:
    return grid.count_occupied_cells(_t(spark, root, "track_points"))


def grid_day_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    return grid.approx_grid_counts(_t(spark, root, "track_points"), res=500)


# --- duplicates ------------------------------------------------------------------------------


def same_day_sets(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.same_day_sets(_t(spark, root, "track_points")).withColumn("n_files", F.col("n_files").cast("int"))


def candidate_points(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.candidate_points(_t(spark, root, "track_points"))


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.mark_duplicates(_t(spark, root, "track_points")).select("set_id", "file", "seq", "dup")


def duplicate_coverage(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_coverage(_t(spark, root, "track_points"))


def duplicate_suspects(spark: SparkSession, root: str) -> DataFrame:
    cov = duplicates.duplicate_coverage(_t(spark, root, "track_points"))
    return duplicates.duplicate_suspects(cov).select("set_id", "file", "n_dup", "n_total", "cover")


def colocated_cells(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.colocated_cells(_t(spark, root, "track_points"))


def overlap_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.overlap_by_slot(duplicates.colocated_cells(_t(spark, root, "track_points")))


def overlap_totals(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.overlap_totals(duplicates.colocated_cells(_t(spark, root, "track_points")))


def duplicate_recording_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_recording_report(_t(spark, root, "track_points"))


def remove_duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Which files a kept file contains; the point store without them is written, untimed points included."""
    out = job_dir(spark, "remove_duplicate_recordings")
    tp = _t(spark, root, "track_points")
    copies.redundant_recordings(tp).write.parquet(out + "/files")
    files = spark.read.parquet(out + "/files")
    tp.join(files.filter("NOT kept").select("file"), "file", "left_anti").select(*tp.columns).write.parquet(out + "/store")
    return files


def recording_overlap_reports(spark: SparkSession, root: str) -> DataFrame:
    """Files recorded at the same place and time, as two sorted text reports: per slot and over all slots."""
    out = job_dir(spark, "recording_overlap_reports")
    cells = duplicates.colocated_cells(_t(spark, root, "track_points")).withColumn("files", F.array_join("files", " "))
    full = save(cells.groupBy("slot", "files").agg(F.count(F.lit(1)).alias("n_cells")), "overlaps_by_slot")
    totals = full.groupBy("files").agg(F.sum("n_cells").alias("n_cells")).withColumn("slot", F.lit(None).cast("timestamp"))
    found = []
    for name, rows, order in (("full", full, ["files", "slot"]), ("totals", totals, ["n_cells", "files"])):
        rows = save(global_rank(rows, [], order, name="line"), f"overlap_report_{name}")
        text = ["slot", "files", "n_cells"] if name == "full" else ["n_cells", "files"]
        # Part files follow one another in line order.
        writers.write_report(rows.orderBy("line").select(*text), f"{out}/{name}")
        found.append(rows.select(F.lit(name).alias("report"), "line", "slot", "files", "n_cells"))
    return found[0].unionByName(found[1])


def revisited_areas(spark: SparkSession, root: str) -> DataFrame:
    """Connected areas of 500 m cells that were visited on more than one day."""
    return areas.revisited_areas(_t(spark, root, "track_points"))


def fill_missing_points(spark: SparkSession, root: str) -> DataFrame:
    """Track points with missing times and places filled from their neighbours where these are near."""
    recorded = points.filter_paths(_t(spark, root, "track_points"), exclude=("/Plans/",))
    return edit.fill_missing_points(points.unique_points(recorded))


# --- regions and waypoints -------------------------------------------------------------------


def assign_regions(spark: SparkSession, root: str) -> DataFrame:
    w = _t(spark, root, "waypoints").select("file", "seq", "lat", "lon")
    return regions.assign_regions(w, _t(spark, root, "regions")).select("file", "seq", "region_idx", "region")


def region_counts(spark: SparkSession, root: str) -> DataFrame:
    return regions.region_counts(_t(spark, root, "waypoints"), _t(spark, root, "regions"))


def region_membership(spark: SparkSession, root: str) -> DataFrame:
    return regions.region_membership(_t(spark, root, "track_points"), _t(spark, root, "regions"))


def region_link_manifest(spark: SparkSession, root: str) -> DataFrame:
    m = regions.region_membership(_t(spark, root, "track_points"), _t(spark, root, "regions"))
    return regions.region_link_manifest(m)


def prepare_waypoints(spark: SparkSession, root: str) -> DataFrame:
    w = waypoints.prepare_waypoints(_t(spark, root, "waypoints"), _t(spark, root, "regions"))
    return w.select("file", "seq", "lat", "lon", "name", "desc", "region")


def dedupe_waypoints(spark: SparkSession, root: str) -> DataFrame:
    return waypoints.dedupe_waypoints(_t(spark, root, "waypoints")).select("file", "seq", "name", "lat", "lon", "n_copies")


def drop_junk_waypoint_names(spark: SparkSession, root: str) -> DataFrame:
    return waypoints.drop_junk_names(_t(spark, root, "waypoints")).select("file", "seq", "name", "lat", "lon")


def close_pairs(spark: SparkSession, root: str) -> DataFrame:
    return waypoints.close_pairs(_t(spark, root, "waypoints"), radius_m=10.0)


def merge_repeated_waypoints(spark: SparkSession, root: str) -> DataFrame:
    """One waypoint per place saved once or more; all places are written as one GPX document."""
    out = job_dir(spark, "merge_repeated_waypoints")
    places = save(waypoints.merge_repeated(_t(spark, root, "waypoints"), radius_m=10.0), "merged_waypoints")
    named = places.select(
        F.lit("places.gpx").alias("target"), F.xxhash64("file", "seq").alias("seq"), "lat", "lon", F.lit(None).cast("double").alias("ele"),
        F.col("first_time").alias("time"), "name",
    )
    document_files.write_line_documents(writers.gpx_lines(waypoints=named), out)
    return places


def close_pair_file_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = waypoints.close_pairs(_t(spark, root, "waypoints"), radius_m=10.0, round_to=None)
    return waypoints.close_pair_file_counts(pairs, radius_m=10.0)


def waypoint_proximity_report(spark: SparkSession, root: str) -> DataFrame:
    """Close pairs with differing names before and after cleaning; pair lists and counts are written."""
    out = job_dir(spark, "waypoint_proximity_report")
    w = _t(spark, root, "waypoints")
    raw = waypoints.with_coordinates(w)
    clean = waypoints.clean_waypoints(w, waypoints.PROXIMITY_JUNK_NAMES, waypoints.PROXIMITY_JUNK_PATTERNS)
    results = []
    for stage, df in (("raw", raw), ("clean", clean)):
        pairs = waypoints.close_pairs(df, radius_m=10.0, round_to=3 if stage == "raw" else None)
        pairs = pairs.filter(F.col("name_a").isNotNull() & F.col("name_b").isNotNull() & (F.col("name_a") != F.col("name_b")))
        pairs.write.parquet(f"{out}/{stage}_pairs_table")
        saved = spark.read.parquet(f"{out}/{stage}_pairs_table")
        writers.write_report(saved.orderBy(F.col("dist_m").desc(), "file_a", "seq_a", "file_b", "seq_b"), f"{out}/{stage}_pairs")
        counts = waypoints.close_pair_file_counts(saved, radius_m=10.0)
        writers.write_report(counts.orderBy(F.col("n_pairs").desc(), "file_a", "file_b"), f"{out}/{stage}_file_counts")
        results.append(counts.select(F.lit(stage).alias("stage"), "file_a", "file_b", "n_pairs"))
    return results[0].unionByName(results[1])


def export_waypoints_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per-region ranks by name; one GPX document per non-empty region is written."""
    out = job_dir(spark, "export_waypoints_by_region")
    ranked = waypoints.export_ranks(_t(spark, root, "waypoints"), _t(spark, root, "regions"))
    ranked.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    lines = writers.gpx_lines(waypoints=back.select(F.col("region").alias("target"), F.col("rank").alias("seq"), "lat", "lon", "ele", "time", "name"))
    document_files.write_line_documents(lines, out + "/gpx")
    return back.select("region", "rank", "file", "seq", "name", "lat", "lon")


def waypoint_cleanup_export(spark: SparkSession, root: str) -> DataFrame:
    """Region-tagged, deduplicated, junk-free waypoints; per-region, raw and device exports are written."""
    out = job_dir(spark, "waypoint_cleanup_export")
    w = _t(spark, root, "waypoints")
    rg = _t(spark, root, "regions")
    located = waypoints.with_coordinates(w)
    raw_tagged = regions.assign_regions(located, rg, other=regions.OTHER)
    document_files.write_line_documents(
        writers.gpx_lines(waypoints=raw_tagged.select(F.lit("raw").alias("target"), "seq", "lat", "lon", "ele", "time", "name", "cmt", "desc", "src", "sym")),
        out + "/raw_gpx",
    )
    kept = waypoints.clean_waypoints(w).withColumn("desc", F.col("file"))
    tagged = regions.assign_regions(kept, rg, other=regions.OTHER)
    tagged.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    ranked = back.select(F.col("region").alias("target"), "name", "file", "seq", "lat", "lon", "ele", "time", "cmt", "desc", "src", "sym")
    from trailhead.operators.ordered import global_rank

    ranked = global_rank(ranked, ["target"], [F.col("name").isNull(), F.coalesce("name", F.lit("")), F.col("file"), F.col("seq")], name="rank")
    document_files.write_line_documents(
        writers.gpx_lines(waypoints=ranked.drop("seq").withColumnRenamed("rank", "seq")), out + "/by_region_gpx"
    )
    device = ranked.withColumn("cmt", F.lit(None).cast("string")).withColumn("desc", F.lit(None).cast("string")).withColumn("src", F.lit(None).cast("string"))
    document_files.write_line_documents(writers.gpx_lines(waypoints=device.drop("seq").withColumnRenamed("rank", "seq")), out + "/device_gpx")
    writers.write_report(back.groupBy("region").agg(F.count(F.lit(1)).alias("n_waypoints")), out + "/region_counts")
    return back.select("region", "file", "seq", "name", "lat", "lon", "ele", "time", "desc", "sym")


# --- location history ------------------------------------------------------------------------


def _fixes(spark: SparkSession, root: str) -> DataFrame:
    return history.normalize_history(_t(spark, root, "history_raw"))


def normalize_history(spark: SparkSession, root: str) -> DataFrame:
    return history.fix_columns(_fixes(spark, root))


def history_activity_observations(spark: SparkSession, root: str) -> DataFrame:
    return history.activity_observations(_t(spark, root, "history_raw").distinct())


def label_activity(spark: SparkSession, root: str) -> DataFrame:
    lab = history.label_activity(_fixes(spark, root))
    return lab.select("subject", "time", "lat", "lon", "main_activity", "gap_s")


def daily_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_activity_counts(history.label_activity(_fixes(spark, root)))


def history_profile(spark: SparkSession, root: str) -> DataFrame:
    return history.history_profile(_fixes(spark, root))


def history_date_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return history.date_quantiles_approx(_fixes(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.monthly_summary(history.label_activity(_fixes(spark, root)))


def quarantine_history_records(spark: SparkSession, root: str) -> DataFrame:
    """Every raw record with its first fault; valid records and the quarantine are written apart."""
    out = job_dir(spark, "quarantine_history_records")
    q = history.quarantine_history(_t(spark, root, "history_raw"))
    q.filter(F.col("reason").isNull()).drop("reason").write.parquet(out + "/valid")
    q.filter(F.col("reason").isNotNull()).write.parquet(out + "/quarantine")
    v = spark.read.parquet(out + "/valid").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(out + "/quarantine")
    return v.unionByName(bad).select("subject", "timestampMs", "time", "latitudeE7", "longitudeE7", "reason")


def write_daily_history(spark: SparkSession, root: str) -> DataFrame:
    fixes = history.fix_columns(_fixes(spark, root))
    return writers.write_daily_history(fixes, job_dir(spark, "write_daily_history"))


def history_daily_export(spark: SparkSession, root: str) -> DataFrame:
    """Labelled fixes written one time-sorted file per subject and day, with a per-day activity report."""
    out = job_dir(spark, "history_daily_export")
    lab = history.label_activity(_fixes(spark, root))
    rows = lab.select(
        "subject", "time", "day", "lat", "lon", "altitude",
        F.col("verticalAccuracy").alias("vertical_accuracy"), "main_activity",
    )
    writers.write_daily_history(rows, out + "/days")
    back = spark.read.schema(rows.withColumn("year", F.year("day")).schema).parquet(out + "/days")
    writers.write_report(history.daily_activity_counts(back), out + "/activity_counts")
    return back.select("subject", "time", F.col("day").cast("date").alias("day"), "lat", "lon", "altitude", "vertical_accuracy", "main_activity")


def chunk_history(spark: SparkSession, root: str) -> DataFrame:
    return writers.chunk_history(_t(spark, root, "history_raw"), job_dir(spark, "chunk_history"), n=10_000)


# --- timeline --------------------------------------------------------------------------------


def file_name_dates(spark: SparkSession, root: str) -> DataFrame:
    return timeline.file_name_dates(_t(spark, root, "file_listing"))


def source_calendar(spark: SparkSession, root: str) -> DataFrame:
    return timeline.source_calendar(_t(spark, root, "file_listing"), _fixes(spark, root))


def daily_timeline(spark: SparkSession, root: str) -> DataFrame:
    lab = history.label_activity(_fixes(spark, root))
    return timeline.daily_timeline(lab, _t(spark, root, "track_points"))


def daily_extent(spark: SparkSession, root: str) -> DataFrame:
    return timeline.daily_extent(_fixes(spark, root), _t(spark, root, "track_points"))


# --- documents -------------------------------------------------------------------------------


def list_gpx_files(spark: SparkSession, root: str) -> DataFrame:
    lst = _t(spark, root, "file_listing").filter(has_extension("path", "gpx"))
    return lst.select("path", folder("path").alias("folder"), base_name("path").alias("base_name"), "mtime", "size_bytes")


def corrupt_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs_src.corrupt_documents(_t(spark, root, "gpx_documents"))


def _report_corrupt(spark: SparkSession, docs: DataFrame, name: str) -> None:
    writers.write_report(docs_src.corrupt_documents(docs), job_dir(spark, name))


def read_document_track_points(spark: SparkSession, root: str) -> DataFrame:
    d = _t(spark, root, "gpx_documents")
    _report_corrupt(spark, d.filter(has_extension("path", "gpx")), "read_document_track_points_corrupt")
    return docs_src.track_points(docs_src.gpx_documents(d)).drop("mtime")


def read_document_waypoints(spark: SparkSession, root: str) -> DataFrame:
    w = docs_src.waypoints(docs_src.gpx_documents(_t(spark, root, "gpx_documents")))
    return w.select("file", "seq", "mtime", "lat", "lon", "ele", "time", "name")


def read_route_points(spark: SparkSession, root: str) -> DataFrame:
    return docs_src.route_points(docs_src.gpx_documents(_t(spark, root, "gpx_documents")))


def read_kml_placemarks(spark: SparkSession, root: str) -> DataFrame:
    return docs_src.kml_placemarks(_t(spark, root, "gpx_documents"))


def read_tcx_points(spark: SparkSession, root: str) -> DataFrame:
    return docs_src.tcx_points(_t(spark, root, "gpx_documents"))


def convert_corpus_to_csv(spark: SparkSession, root: str) -> DataFrame:
    """All GPX elements as CSV rows, one CSV document with header per source at its ``.csv`` path."""
    out = job_dir(spark, "convert_corpus_to_csv")
    d = _t(spark, root, "gpx_documents")
    gpx = docs_src.gpx_documents(d)
    _report_corrupt(spark, d.filter(has_extension("path", "gpx")), "convert_corpus_to_csv_corrupt")
    rows = docs_src.gpx_elements(gpx).withColumn("target", with_suffix("path", ".csv")).drop("path")
    rows = rows.select("target", "kind", "seq", "group_idx", "lat", "lon", "ele", "time", "name")
    rows.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    order = F.create_map(F.lit("waypoint"), F.lit(0), F.lit("route"), F.lit(1), F.lit("track"), F.lit(2))[F.col("kind")]
    lines = writers.csv_lines(back.withColumn("time", format_iso_utc("time")), [order, F.col("seq")])
    document_files.write_line_documents(lines, out + "/csv")
    return back


def convert_corpus_to_kml(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed GPX document as KML at its ``.kml`` path; returns element counts per target."""
    out = job_dir(spark, "convert_corpus_to_kml")
    parsed = docs_src.gpx_elements(docs_src.gpx_documents(_t(spark, root, "gpx_documents"))).withColumn("target", with_suffix("path", ".kml"))
    # Parse once: the writer's range sample, the documents, their index and the counts all read this table.
    parsed.write.parquet(out + "/table")
    el = spark.read.parquet(out + "/table")
    pts = el.filter(F.col("kind") == "waypoint").select("target", "seq", "name", "lat", "lon", "ele")
    lines = el.filter(F.col("kind") != "waypoint").withColumn(
        "group_idx", F.col("group_idx") * 2 + F.when(F.col("kind") == "track", 1).otherwise(0)
    ).select("target", "group_idx", "seq", "lat", "lon", "ele")
    document_files.write_line_documents(writers.kml_lines(pts, lines), out + "/kml")
    return el.groupBy("target").agg(
        F.count_if(F.col("kind") == "waypoint").alias("n_placemarks"),
        F.count_if(F.col("kind") != "waypoint").alias("n_line_points"),
    )


def normalize_gpx_corpus(spark: SparkSession, root: str) -> DataFrame:
    """GPX, KML and TCX documents rewritten as GPX 1.1 at the same relative path (``.gpx``)."""
    out = job_dir(spark, "normalize_gpx_corpus")
    d = _t(spark, root, "gpx_documents")
    gpx = docs_src.gpx_documents(d)
    trk = docs_src.track_points(gpx).select(
        with_suffix("file", ".gpx").alias("target"), "track_idx", "segment_idx", "seq", "lat", "lon", "ele", "time"
    )
    wpt = docs_src.waypoints(gpx).select(with_suffix("file", ".gpx").alias("target"), "seq", "lat", "lon", "ele", "time", "name")
    rte = docs_src.route_points(gpx).select(
        with_suffix("file", ".gpx").alias("target"), "route_idx", "seq", "lat", "lon", "ele", "time", F.col("name").alias("rname")
    )
    kml = docs_src.kml_placemarks(d).withColumn("target", with_suffix("file", ".gpx"))
    kml_w = kml.filter(F.col("kind") == "waypoint").select(
        "target", (F.col("placemark_idx") * F.lit(1 << 20) + F.col("seq")).alias("seq"), "lat", "lon", "ele",
        F.lit(None).cast("timestamp").alias("time"), "name",
    )
    kml_t = kml.filter(F.col("kind") == "track").select(
        "target", F.col("placemark_idx").alias("track_idx"), F.lit(0).alias("segment_idx"), "seq", "lat", "lon", "ele",
        F.lit(None).cast("timestamp").alias("time"),
    )
    tcx = docs_src.tcx_points(d).select(
        with_suffix("file", ".gpx").alias("target"), F.lit(0).alias("track_idx"), F.lit(0).alias("segment_idx"), "seq", "lat", "lon", "ele", "time"
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    # Parse once: the writer's range sample, the documents, their index and the counts all read these tables.
    trk.unionByName(kml_t).unionByName(tcx).write.parquet(out + "/tracks")
    wpt.unionByName(kml_w).write.parquet(out + "/waypoints")
    rte.write.parquet(out + "/routes")
    tracks = spark.read.parquet(out + "/tracks")
    wpts = spark.read.parquet(out + "/waypoints")
    rte = spark.read.parquet(out + "/routes")
    document_files.write_line_documents(writers.gpx_lines(tracks=tracks, waypoints=wpts, routes=rte), out + "/gpx")
    counts = (
        tracks.select("target", F.lit("track").alias("k"))
        .unionByName(wpts.select("target", F.lit("waypoint").alias("k")))
        .unionByName(rte.select("target", F.lit("route").alias("k")))
    )
    return counts.groupBy("target").agg(
        F.count_if(F.col("k") == "waypoint").alias("n_waypoints"),
        F.count_if(F.col("k") == "route").alias("n_route_points"),
        F.count_if(F.col("k") == "track").alias("n_track_points"),
    )


def minify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each GPX document folded to one line at its ``_folded`` path, with bytes before and after."""
    out = job_dir(spark, "minify_documents")
    d = _t(spark, root, "gpx_documents").filter(has_extension("path", "gpx"))
    c = F.regexp_replace(F.regexp_replace(F.col("content"), "\r\n", "\n"), "\r", "\n")
    c = F.regexp_replace(c, r"(?m)^[ \t]+", "")
    c = F.regexp_replace(c, r"(?<=>)\n|\n(?=<)", "")
    c = F.regexp_replace(c, "\n", " ")
    folded = d.select(
        "path",
        insert_before_extension(F.col("path"), "_folded").alias("target"),
        F.octet_length("content").cast("bigint").alias("bytes_before"),
        c.alias("content"),
    ).withColumn("bytes_after", F.octet_length("content").cast("bigint"))
    folded.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    lines = back.select("target", F.struct(F.lit(0).alias("s")).alias("k"), F.col("content").alias("line"))
    document_files.write_line_documents(lines, out + "/folded")
    return back.select("path", "target", "bytes_before", "bytes_after", "content")


def locate_source_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of raw documents holding an in-box ``lat``/``lon`` attribute pair, with per-file counts written."""
    d = _t(spark, root, "gpx_documents")
    lines = d.select("path", F.posexplode(F.split("content", "\n")).alias("i", "text"))
    lines = lines.select("path", (F.col("i") + 1).cast("bigint").alias("line"), F.regexp_replace("text", "\r$", "").alias("text"))
    num = r'"\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*"'
    values = lambda name: F.transform(
        F.regexp_extract_all("text", F.lit(rf"\b{name}\s*=\s*{num}"), 1), lambda v: v.try_cast("double")
    )
    inside = F.filter(
        F.arrays_zip(values("lat").alias("lat"), values("lon").alias("lon")),
        lambda p: p["lat"].between(BOX["south"], BOX["north"]) & p["lon"].between(BOX["west"], BOX["east"]),
    )
    # A line may hold many points; the first one inside stands for it.
    m = lines.withColumn("_in", F.get(inside, F.lit(0))).filter(F.col("_in").isNotNull())
    m = m.select("path", "line", "text", F.col("_in.lat").alias("lat"), F.col("_in.lon").alias("lon"))
    out = job_dir(spark, "locate_source_lines")
    m.write.parquet(out + "/table")
    back = spark.read.parquet(out + "/table")
    writers.write_report(back.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines")), out + "/counts")
    return back


# --- the point store -------------------------------------------------------------------------


def build_point_store(spark: SparkSession, root: str) -> DataFrame:
    """Parse every GPX document, derive steps and Mercator coordinates, save the store and its manifest."""
    out = job_dir(spark, "build_point_store")
    d = _t(spark, root, "gpx_documents")
    gpx_docs = d.filter(has_extension("path", "gpx"))
    _report_corrupt(spark, gpx_docs, "build_point_store_corrupt")
    pts = incremental.read_track_documents(gpx_docs)
    s = with_steps(pts).withColumn("x", mercator_x("lon")).withColumn("y", mercator_y("lat"))
    store = s.select("file", "seq", "track_idx", "segment_idx", "time", "lat", "lon", "ele", "x", "y", "dist_m", "dt_s", "mtime")
    store.write.parquet(out + "/store")
    gpx_docs.select("path", "mtime").write.parquet(out + "/manifest")
    return spark.read.parquet(out + "/store")


def refresh_point_store(spark: SparkSession, root: str) -> DataFrame:
    """The store brought up to date with the scan, written as a new snapshot beside a new manifest."""
    out = job_dir(spark, "refresh_point_store")
    tp = _t(spark, root, "track_points")
    man = _t(spark, root, "store_manifest")
    lst = _t(spark, root, "file_listing")
    d = _t(spark, root, "gpx_documents")
    _report_corrupt(spark, d.join(incremental.changed_files(lst, man).select("path"), "path", "left_semi"), "refresh_point_store_corrupt")
    incremental.refresh_store(tp, man, lst, d).write.parquet(out + "/store")
    incremental.refreshed_manifest(man, lst, d).write.parquet(out + "/manifest")
    return spark.read.parquet(out + "/store")


def refresh_waypoint_store(spark: SparkSession, root: str) -> DataFrame:
    """The waypoint store with every changed document's waypoints replaced, tagged with regions, as a new snapshot."""
    out = job_dir(spark, "refresh_waypoint_store")
    docs = incremental.waypoint_documents(_t(spark, root, "gpx_documents"))
    _report_corrupt(spark, docs, "refresh_waypoint_store_corrupt")
    store = incremental.refresh_waypoints(_t(spark, root, "waypoints"), docs)
    tagged = regions.assign_regions(store, _t(spark, root, "regions"))
    tagged.select(*store.columns, "region").write.parquet(out + "/store")
    docs.select("path", "mtime").write.parquet(out + "/manifest")
    return spark.read.parquet(out + "/store")


def changed_files(spark: SparkSession, root: str) -> DataFrame:
    return incremental.changed_files(_t(spark, root, "file_listing"), _t(spark, root, "store_manifest"))


def deleted_files(spark: SparkSession, root: str) -> DataFrame:
    return incremental.deleted_files(_t(spark, root, "store_manifest"), _t(spark, root, "file_listing"), _t(spark, root, "track_points"))


def store_file_index(spark: SparkSession, root: str) -> DataFrame:
    return incremental.store_file_index(
        _t(spark, root, "track_points"), _t(spark, root, "store_manifest"), _t(spark, root, "file_listing")
    )


def write_gpx_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Each stored track file written back as one GPX document; returns its tracks, segments and points."""
    out = job_dir(spark, "write_gpx_per_file")
    tp = points.unique_points(_t(spark, root, "track_points")).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    tracks = tp.select(F.col("file").alias("target"), "track_idx", "segment_idx", "seq", "lat", "lon", "ele", floor_time("time").alias("time"))
    document_files.write_line_documents(writers.gpx_lines(tracks=tracks), out + "/gpx")
    # Points per (file, track, segment) first, so each count below runs over segments, not points.
    segs = tracks.groupBy("target", "track_idx", "segment_idx").agg(F.count(F.lit(1)).alias("_n"))
    return segs.groupBy(F.col("target").alias("file")).agg(
        F.countDistinct("track_idx").alias("n_tracks"),
        F.count(F.when(F.col("track_idx").isNotNull() & F.col("segment_idx").isNotNull(), F.lit(1))).alias("n_segments"),
        F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("n_points"),
    )


def points_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Track points and waypoints as one ``' ; '``-delimited table with a kind column and ISO times."""
    out = job_dir(spark, "points_csv_export")
    tp = points.unique_points(_t(spark, root, "track_points")).select(
        F.lit("track").alias("kind"), "file", "seq", "lat", "lon", "ele", "time", F.lit(None).cast("string").alias("name")
    )
    w = _t(spark, root, "waypoints").select(F.lit("waypoint").alias("kind"), "file", "seq", "lat", "lon", "ele", "time", "name")
    rows = tp.unionByName(w).withColumn("time", format_iso_utc("time"))
    writers.verbatim_csv(rows.write).option("header", True).option("sep", " ; ").csv(out)
    return writers.verbatim_csv(
        spark.read.schema("kind string, file string, seq bigint, lat double, lon double, ele double, time string, name string")
    ).option("header", True).option("sep", " ; ").csv(out)


