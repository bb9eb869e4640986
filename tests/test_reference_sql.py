"""Every job with a reference SQL statement returns exactly what DuckDB returns over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from trailhead.plans import jobs
from trailhead.plans.sql import reference_sql

from helpers import multiset

TABLES = ["track_points", "waypoints", "regions", "history_raw", "gpx_documents", "file_listing", "store_manifest"]
SQL = reference_sql()


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = getattr(jobs, name)(spark, path)
    rel = _duck(path).sql(SQL[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in got.columns]
    assert multiset(got.collect()) == multiset(rel.fetchall())
