"""Which track files another file contains, decided in order of size.

Files are gone through from large to small, and one that a kept file covers is redundant. That order needs no
loop over files: a file is certain to stay if too many of its points have no earlier undecided file, and what the
newly kept ones cover is certain to go. Each round decides at least the first file left and as a rule nearly all.
Points meet the first file that has them and the kept ones, never all pairs of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.functions.geo import is_finite
from trailhead.operators.duplicates import timed_points
from trailhead.operators.ordered import global_rank
from trailhead.session import save

PLACE = ["time", "lat", "lon"]


def _covers(points: DataFrame, kept: DataFrame, share: float) -> DataFrame:
    """``nth, by, cover``: how much of each file in ``points`` earlier files in ``kept`` have, from ``share`` up."""
    other = kept.select(*PLACE, F.col("nth").alias("by"))
    both = points.join(other, PLACE).filter("by < nth").groupBy("nth", "by").agg(F.sum("n").alias("n"), F.first("n_timed").alias("n_timed"))
    return both.select("nth", "by", (F.col("n") / F.col("n_timed")).alias("cover")).filter(F.col("cover") >= share)


def redundant_recordings(points: DataFrame, share: float = 0.95) -> DataFrame:
    """``file, n_timed, kept, covered_by, cover`` for every file with a timed point.

    ``cover`` is the share of a file's timed points that ``covered_by`` has at the same time and place. A file
    is redundant if a kept file with more timed points, or as many and an earlier path, covers it to ``share``;
    the first such file is named. Points without a place match nothing.
    """
    timed = timed_points(points)
    files = timed.groupBy("file").agg(F.count(F.lit(1)).alias("n_timed"))
    files = save(global_rank(files, [], [-F.col("n_timed"), "file"], name="nth"), "ranked_files")
    places = timed.filter(is_finite("lat") & is_finite("lon")).groupBy("file", *PLACE).agg(F.count(F.lit(1)).alias("n"))
    places = save(places.join(files, "file").select("nth", "n_timed", *PLACE, "n"), "file_places")

    left, kept, gone = files.select("nth", "n_timed"), None, None
    while not left.isEmpty():
        live = places.join(left.select("nth"), "nth", "left_semi")
        first = live.groupBy(*PLACE).agg(F.min(F.struct("nth", "n")).alias("f"))
        own = first.groupBy(F.col("f.nth").alias("nth")).agg(F.sum("f.n").alias("own"))
        placed = live.groupBy("nth").agg(F.sum("n").alias("placed"))
        known = left.join(own, "nth", "left").join(placed, "nth", "left").fillna(0)
        stays = save(known.filter((F.col("placed") - F.col("own")) / F.col("n_timed") < share).select("nth"), "kept_files")
        rest = live.join(stays, "nth", "left_anti")
        covered = save(_covers(rest, live.join(stays, "nth", "left_semi"), share).select("nth").distinct(), "covered_files")
        kept = stays if kept is None else kept.unionByName(stays)
        gone = covered if gone is None else gone.unionByName(covered)
        left = save(left.join(stays, "nth", "left_anti").join(covered, "nth", "left_anti"), "undecided_files")
    if kept is None:
        kept = gone = files.select("nth")
    by = _covers(places.join(gone, "nth", "left_semi"), places.join(kept, "nth", "left_semi"), share)
    by = by.groupBy("nth").agg(F.min(F.struct("by", "cover")).alias("b")).select("nth", "b.by", "b.cover")
    names = files.select(F.col("nth").alias("by"), F.col("file").alias("covered_by"))
    out = files.join(by.join(names, "by"), "nth", "left")
    return out.select("file", "n_timed", F.col("covered_by").isNull().alias("kept"), "covered_by", "cover")
