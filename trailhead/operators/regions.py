"""Tagging points with named regions (planar containment in Web Mercator).

Regions are few but can be large, so each region is spread over the coarse degree
cells its bounding box covers. A point looks up its own cell with an equi-join
and tests only the regions listed there. The cell table is broadcast only after
its row and vertex counts are checked; otherwise it is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite, mercator_x, mercator_y, polygons_contain
from trailhead.functions.paths import base_name, insert_before_extension, slug
from trailhead.operators.points import unique_points

OTHER = "Other"
CELL_DEG = 0.5
BROADCAST_MAX_CELLS = 200_000
BROADCAST_MAX_VERTICES = 5_000_000


def region_cells(regions: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """One row per coarse cell touched by a region's bounding box, listing those regions."""
    verts = F.flatten(F.flatten("polygons"))
    lons = F.transform(verts, lambda v: v["lon"])
    lats = F.transform(verts, lambda v: v["lat"])
    c = F.lit(float(cell_deg))
    merc = F.transform(
        "polygons",
        lambda poly: F.transform(
            poly,
            lambda ring: F.transform(
                ring, lambda v: F.struct(mercator_x(v["lon"]).alias("x"), mercator_y(v["lat"]).alias("y"))
            ),
        ),
    )
    mx = F.flatten(F.flatten(F.transform(merc, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda v: v["x"])))))
    my = F.flatten(F.flatten(F.transform(merc, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda v: v["y"])))))
    r = regions.select(
        "region_idx",
        "name",
        merc.alias("polys"),
        F.array_min(mx).alias("bx0"),
        F.array_max(mx).alias("bx1"),
        F.array_min(my).alias("by0"),
        F.array_max(my).alias("by1"),
        F.size(verts).alias("n_vertices"),
        F.floor(F.array_min(lons) / c).cast("bigint").alias("x0"),
        F.floor(F.array_max(lons) / c).cast("bigint").alias("x1"),
        F.floor(F.array_min(lats) / c).cast("bigint").alias("y0"),
        F.floor(F.array_max(lats) / c).cast("bigint").alias("y1"),
    )
    r = r.withColumn("_cx", F.explode(F.sequence("x0", "x1"))).withColumn("_cy", F.explode(F.sequence("y0", "y1")))
    return r.groupBy("_cx", "_cy").agg(
        F.collect_list(F.struct("region_idx", "name", "polys", "bx0", "bx1", "by0", "by1")).alias("_cands"),
        F.sum("n_vertices").alias("_nv"),
    )


def assign_regions(df: DataFrame, regions: DataFrame, cell_deg: float = CELL_DEG, other: str | None = None) -> DataFrame:
    """Add ``region_idx`` and ``region``: the containing region with the highest ``region_idx``.

    The boundary of an outer ring counts as inside, holes as outside. Points without
    coordinates, or outside every region, get null (or ``other`` as the name if given).
    """
    cells = region_cells(regions, cell_deg)
    stats = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("_nv").alias("v")).first()
    small = stats is not None and (stats["n"] or 0) <= BROADCAST_MAX_CELLS and (stats["v"] or 0) <= BROADCAST_MAX_VERTICES
    c = F.lit(float(cell_deg))
    pts = (
        df.withColumn("_cx", F.when(is_finite("lon") & is_finite("lat"), F.floor(F.col("lon") / c).cast("bigint")))
        .withColumn("_cy", F.floor(F.col("lat") / c).cast("bigint"))
        .withColumn("_px", mercator_x("lon"))
        .withColumn("_py", mercator_y("lat"))
    )
    j = pts.join(F.broadcast(cells) if small else cells, ["_cx", "_cy"], "left")
    px, py = F.col("_px"), F.col("_py")
    hits = F.filter("_cands", lambda r: _in_box(r, px, py) & polygons_contain(r["polys"], px, py))
    best = F.array_max(F.transform(hits, lambda r: F.struct(r["region_idx"].alias("i"), r["name"].alias("n"))))
    out = j.withColumn("_best", best).withColumn("region_idx", F.col("_best")["i"]).withColumn("region", F.col("_best")["n"])
    if other is not None:
        out = out.withColumn("region", F.coalesce("region", F.lit(other)))
    return out.drop("_cx", "_cy", "_px", "_py", "_cands", "_nv", "_best")


def _in_box(r, px, py):
    """Cheap bounding-box test that short-circuits the ring walk for most non-members."""
    return (px >= r["bx0"]) & (px <= r["bx1"]) & (py >= r["by0"]) & (py <= r["by1"])


def region_counts(waypoints: DataFrame, regions: DataFrame) -> DataFrame:
    """Waypoints with coordinates per region name, ``Other`` outside every region."""
    w = waypoints.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return assign_regions(w, regions, other=OTHER).groupBy("region").agg(F.count(F.lit(1)).alias("n_waypoints"))


def region_membership(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Per file and region: located points in the region, the file's located points, and share flags."""
    p = unique_points(points.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    tagged = assign_regions(p.select("file", "lat", "lon"), regions, other=OTHER)
    g = tagged.groupBy("file", "region").agg(F.count(F.lit(1)).alias("n_in_region"))
    g = g.withColumn("n_total", F.sum("n_in_region").over(Window.partitionBy("file")))
    return g.select(
        "file",
        "region",
        "n_in_region",
        F.col("n_total").cast("bigint").alias("n_total"),
        (F.col("n_in_region") < 2).alias("few"),
        ((F.col("n_in_region") / F.col("n_total")) > 0.1).alias("major"),
    )


def region_link_manifest(membership: DataFrame) -> DataFrame:
    """Target ``folder/base_name`` per file and region; clashing names get ``_c``, ``_c2``, ..."""
    m = membership.select("file", "region").withColumn("_folder", slug("region")).withColumn("_base", base_name("file"))
    k = F.row_number().over(Window.partitionBy("_folder", "_base").orderBy("file"))
    m = m.withColumn("_k", k)
    tag = F.when(F.col("_k") == 1, F.lit("")).when(F.col("_k") == 2, F.lit("_c")).otherwise(
        F.concat(F.lit("_c"), (F.col("_k") - 1).cast("string"))
    )
    name = insert_before_extension(F.col("_base"), tag)
    return m.select("file", "region", F.concat(F.col("_folder"), F.lit("/"), name).alias("target"))
