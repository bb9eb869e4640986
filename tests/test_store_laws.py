"""The refreshed store equals a rebuild, and streamed ingest equals the batch build."""

from __future__ import annotations

import os

import pandas as pd

from trailhead.plans import jobs
from trailhead.streaming import jobs as streams

from helpers import multiset
from test_documents_brute_force import _gpx_trkpts


def test_refresh_equals_rebuild(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    tp = pd.read_parquet(os.path.join(folder, "track_points.parquet")).drop_duplicates(["file", "seq"])
    manifest = pd.read_parquet(os.path.join(folder, "store_manifest.parquet"))
    listing = pd.read_parquet(os.path.join(folder, "file_listing.parquet"))
    docs = pd.read_parquet(os.path.join(folder, "gpx_documents.parquet"))
    m = manifest.merge(listing, on="path", suffixes=("_m", "_l"))
    unchanged = set(m[m.mtime_m == m.mtime_l].path)
    stale = set(manifest.path) - unchanged
    reread = docs[docs.path.isin(set(listing.path) - set(manifest.path) | stale & set(listing.path))]
    want = {(r.file, r.seq) for r in tp[tp.file.isin(unchanged)].itertuples()}
    counts = {}
    parsed = _gpx_trkpts(reread)
    for f, _ in parsed:
        counts[f] = counts.get(f, 0) + 1
    want |= {k for k in parsed if counts[k[0]] >= 2}
    got = {(r.file, r.seq) for r in jobs.refresh_point_store(spark, folder).select("file", "seq").collect()}
    assert got == want


def test_stream_ingest_equals_batch_build(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    cols = ["file", "seq", "time", "lat", "lon", "ele", "dist_m", "dt_s", "mtime"]
    # The scanned documents arrive as four files, so ingest runs over several batches.
    spark.read.parquet(f"{folder}/gpx_documents.parquet").repartition(4, "path").write.parquet(f"{scratch}/landing")
    streamed = multiset(
        streams.ingest_new_files_stream(spark, f"{scratch}/landing", f"{scratch}/out", files_per_batch=1).select(cols).collect()
    )
    built = multiset(jobs.build_point_store(spark, folder).select(cols).collect())
    assert streamed == built
