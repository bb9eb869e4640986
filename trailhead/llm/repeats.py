"""Passages that occur more than once, found with a sparse suffix array over words.

Of every ``WINDOW`` neighbouring runs of ``KEY`` words the one with the smallest hash is retained, so a
passage of ``KEY + WINDOW - 1`` words keeps the same suffix wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.similar_sets import ODD, WordHashes, scramble

KEY, WINDOW = 30, 21
SIDE = WINDOW - 1  # words kept on each side: enough to tell whether a match reaches the full length


def minimisers(h: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbours, the first of equal ones."""
    if len(h) <= window:
        return np.array([int(np.argmin(h))]) if len(h) else np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(h, window)
    return np.unique(np.arange(len(view)) + view.argmin(axis=1))


def retained_suffixes(docs: DataFrame) -> DataFrame:
    """``key, doc_id, place, left, right``: selected suffixes with short word hashes of their surroundings."""

    def emit(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        powers = np.cumprod(np.full(KEY, ODD[1]), dtype=np.uint64)
        for t in tables:
            keys, ids, places, lefts, rights = [], [], [], [], []
            for doc, text in zip(t.column("doc_id").to_pylist(), t.column("text").to_pylist()):
                parts = (text or "").encode("utf-8", "surrogatepass").split()
                n = len(parts)
                if n < KEY:
                    continue
                w = np.fromiter(map(words.__getitem__, parts), np.uint64, n)
                h = np.zeros(n - KEY + 1, np.uint64)
                for k in range(KEY):
                    h += w[k : n - KEY + 1 + k] * powers[k]
                h = scramble(h)
                at = minimisers(h, WINDOW)
                # Beyond the text's ends stand marks that differ between documents and sides.
                edge = scramble(np.arange(2 * SIDE, dtype=np.uint64) + np.uint64(hash((doc, n)) & (2**62 - 1)))
                around = np.concatenate([edge[:SIDE], w, edge[SIDE:]]).astype(np.uint16)
                span = np.arange(SIDE)
                keys.append(h[at])
                ids += [doc] * len(at)
                places.append(at)
                lefts.append(around[at[:, None] + SIDE - 1 - span])  # nearest word first
                rights.append(around[at[:, None] + SIDE + KEY + span])
            if keys:
                side = lambda x: pa.array([r.tobytes() for r in np.concatenate(x)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(ids, pa.int64()),
                        pa.array(np.concatenate(places).astype(np.int64)),
                        side(lefts),
                        side(rights),
                    ],
                    names=["key", "doc_id", "place", "left", "right"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        emit, "key long, doc_id long, place long, left binary, right binary"
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, other_doc_id``: stretches of 50 or more words that stand elsewhere, too.

    ``start`` and ``end`` (exclusive) count words. Suffixes with the same key are sorted by what follows and,
    again, by what precedes; each is compared with its two neighbours in either order and the match
    is extended to both sides. Overlapping finds of a document become one row, which names one
    document that shares some of it (itself, where a passage repeats within a text).

    Null texts and texts under 50 words have no rows. Repeated rows count as repeats of each other.
    """
    s = retained_suffixes(docs)
    w = Window.partitionBy("key")
    near = F.struct("doc_id", "left", "right")
    s = s.withColumn("n", F.count(F.lit(1)).over(w)).filter("n > 1")
    for name, first, then in (("after", "right", "left"), ("before", "left", "right")):
        order = w.orderBy(first, then, "doc_id", "place")
        s = s.withColumn(name, F.array(F.lag(near).over(order), F.lead(near).over(order)))
    others = F.explode(F.array_distinct(F.concat("after", "before")))
    s = s.select("doc_id", "place", "left", "right", others.alias("other")).filter("other IS NOT NULL")

    def extend(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            if not t.num_rows:
                continue
            words = lambda c: np.frombuffer(b"".join(t.column(c).to_pylist()), np.uint16).reshape(-1, SIDE)
            reach = lambda a, b: np.logical_and.accumulate(words(a) == words(b), axis=1).sum(axis=1)
            left, right, place = reach("left", "l2"), reach("right", "r2"), t.column("place").to_numpy()
            long = left + right >= SIDE
            yield pa.RecordBatch.from_arrays(
                [
                    t.column("doc_id").filter(pa.array(long)),
                    pa.array((place - left)[long]),
                    pa.array((place + KEY + right)[long]),
                    t.column("other").filter(pa.array(long)),
                ],
                names=["doc_id", "start", "end", "other_doc_id"],
            )

    pairs = s.select("doc_id", "place", "left", "right", F.col("other.doc_id").alias("other"), F.col("other.left").alias("l2"), F.col("other.right").alias("r2"))
    spans = pairs.mapInArrow(extend, "doc_id long, start long, end long, other_doc_id long")
    # Overlapping stretches of a document form one: a new one starts beyond all earlier ends.
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    spans = spans.groupBy("doc_id", "start", "end").agg(F.min("other_doc_id").alias("other_doc_id"))
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("part", F.sum("new").over(before))
    return spans.groupBy("doc_id", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id")
    ).drop("part")
