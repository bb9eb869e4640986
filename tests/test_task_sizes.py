"""Points are dealt to as many tasks as their number needs, so that the memory of a task doesn't grow with the table."""

from __future__ import annotations

import re

import pytest

from trailhead.operators import ordered
from trailhead.operators.edit import audit_time_order, track_cadence
from trailhead.operators.points import unique_points


@pytest.fixture
def track(spark, monkeypatch):
    """5,000 points of one file, each stored twice, and tasks of 200 rows."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 200)
    rows = spark.range(10_000).selectExpr("'a.gpx' AS file", "id DIV 2 AS seq", "timestamp_seconds(1600000000 + (id DIV 2) * 5) AS time")
    return rows.cache()


def _dealt(df) -> set[int]:
    """Numbers of partitions by which the plan of ``df`` deals rows."""
    return {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())}


def test_copies_are_sought_in_tasks_of_bounded_size(track):
    p = unique_points(track)
    assert _dealt(p) == {50}
    assert p.count() == 5_000


def test_cadence_orders_points_in_tasks_of_bounded_size(track):
    found = track_cadence(track)
    assert _dealt(found) == {50}
    assert [tuple(r) for r in found.collect()] == [("a.gpx", 5_000, 5.0, 5.0)]


def test_time_order_is_audited_in_tasks_of_bounded_size(track):
    found = audit_time_order(track)
    assert _dealt(found) == {50}
    assert [tuple(r) for r in found.collect()] == [("a.gpx", 5_000, False, 0)]
