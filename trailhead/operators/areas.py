"""Areas of the map that were visited again: connected grid cells with points on several days.

Cells are first joined inside tiles, each a small piece of work. Only links between tiles remain for the search
over the whole map, so an area that crosses a continent is no more than a chain of tiles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import snap_index
from trailhead.operators.graph import connected_parts
from trailhead.operators.grid import grid_points
from trailhead.operators.points import GRID_EXCLUDE
from trailhead.session import save

TILE = 64  # cells along a side


def cell_id(ix: Column, iy: Column) -> Column:
    """One number per cell, in the order of ``ix``, then ``iy``."""
    return F.shiftleft(ix, 32) + iy


def _join_tile(cells: pa.Table) -> pa.Table:
    """``cell, spot``: each cell of a tile with the least cell it touches there, directly or through others."""
    ids = np.sort(cells["cell"].to_numpy())
    known = {int(c): int(c) for c in ids}

    def top(c: int) -> int:
        while known[c] != c:
            known[c] = known[known[c]]
            c = known[c]
        return c

    for c in known:
        for step in (1, (1 << 32) - 1, 1 << 32, (1 << 32) + 1):
            if c + step in known:
                a, b = top(c), top(c + step)
                known[max(a, b)] = min(a, b)
    return pa.table({"cell": ids, "spot": np.array([top(int(c)) for c in ids], np.int64)})


def connect_cells(cells: DataFrame) -> DataFrame:
    """``ix, iy, area``: cells that touch at a side or corner share ``area``, the ``cell_id`` of their first cell."""
    tile = [F.floor(F.col(c) / TILE) for c in ("ix", "iy")]
    own = cells.select(cell_id(F.col("ix"), F.col("iy")).alias("cell"), *(t.alias(n) for t, n in zip(tile, ("tx", "ty"))))
    spots = own.groupBy("tx", "ty").applyInArrow(_join_tile, "cell long, spot long")
    ix, iy = F.shiftright(F.col("cell") + F.lit(1 << 31), 32), F.col("cell")
    spots = spots.withColumn("ix", ix).withColumn("iy", iy - F.shiftleft("ix", 32))
    spots = save(spots, "tile_spots")
    # Only cells at a tile's rim can touch those of another one.
    inner = lambda c: F.pmod(F.col(c), F.lit(TILE)).between(1, TILE - 2)
    rim = spots.filter(~(inner("ix") & inner("iy")))
    steps = [(0, 1), (1, -1), (1, 0), (1, 1)]
    near = F.explode(F.array(*[cell_id(F.col("ix") + x, F.col("iy") + y) for x, y in steps])).alias("cell")
    links = rim.select(F.col("spot").alias("a"), near).join(rim.select("cell", F.col("spot").alias("b")), "cell")
    parts = connected_parts(links.select("a", "b"))
    joined = spots.join(parts.withColumnRenamed("node", "spot"), "spot", "left")
    return joined.select("ix", "iy", F.coalesce("part", "spot").alias("area"))


def revisited_areas(points: DataFrame, res: float = 500, days: int = 2, exclude: Sequence[str] = GRID_EXCLUDE) -> DataFrame:
    """One row per connected area of cells with points on ``days`` UTC days or more, with its visits and extent.

    Only timed and located points outside the ``exclude`` folders count, each once. ``ix, iy`` name the area by
    its cell with the least ``ix``, then least ``iy``. The map doesn't wrap at 180 degrees.
    """
    p = grid_points(points, exclude)
    cell = [snap_index("x", res).alias("ix"), snap_index("y", res).alias("iy"), F.to_date("time").alias("day"), "file"]
    visits = p.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"),
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east"),
    )
    visits = save(visits, "cell_visits")
    cells = visits.groupBy("ix", "iy").agg(F.countDistinct("day").alias("n_days")).filter(F.col("n_days") >= days)
    v = visits.join(connect_cells(cells), ["ix", "iy"])
    keys = lambda c: v.select("area", c).distinct().groupBy("area").agg(F.count(F.lit(1)).alias("n"))
    areas = v.groupBy("area").agg(
        F.min(F.struct("ix", "iy")).alias("cell"), F.sum("n").alias("n_points"),
        F.min("first").alias("first_time"), F.max("last").alias("last_time"),
        F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"), F.max("east").alias("east"),
    )
    v = v.withColumn("cell", F.struct("ix", "iy"))
    for column, name in (("cell", "n_cells"), ("file", "n_files"), ("day", "n_days")):
        areas = areas.join(keys(column).withColumnRenamed("n", name), "area")
    return areas.select(
        "cell.ix", "cell.iy", "n_cells", "n_points", "n_files", "n_days", "first_time", "last_time", "south", "north", "west", "east"
    )
