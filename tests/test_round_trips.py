"""Written GPX and KML documents read back to the points they were written from."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from trailhead.operators.points import unique_points


def test_written_gpx_summary_counts_tracks_segments_and_points(spark, data_dir):
    import pandas as pd

    from trailhead.plans import jobs

    folder = os.path.join(data_dir, "odd")
    tp = pd.read_parquet(os.path.join(folder, "track_points.parquet")).drop_duplicates(["file", "seq"])
    tp = tp[tp.lat.notna() & tp.lon.notna()]
    want = {}
    for f, g in tp.groupby("file"):
        pairs = g[g.track_idx.notna() & g.segment_idx.notna()][["track_idx", "segment_idx"]].drop_duplicates()
        want[f] = (g.track_idx.nunique(), len(pairs), len(g))
    got = {r.file: (r.n_tracks, r.n_segments, r.n_points) for r in jobs.write_gpx_per_file(spark, folder).collect()}
    assert got == want
