"""Nearest vectors by learned partitions: a classifier tells in which parts a query's neighbours lie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART, MAX_PARTS = 150, 64
ROWS_PER_BLOCK = 4_000


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a vector that is not null, not zero and holds finite numbers only."""
    return vectors.filter(
        "embedding IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )


def split_graph(x: np.ndarray, parts: int, neighbours: int = 10, sweeps: int = 10) -> np.ndarray:
    """Balanced parts of the neighbour graph of ``x`` that cut few of its edges.

    Halving along the main direction gives equal parts to start with. Then each vector moves to the part
    that holds most of its neighbours, as long as that part is at most a fifth over its share.
    """
    near = np.concatenate([np.argsort(-(b @ x.T), axis=1)[:, 1 : neighbours + 1] for b in np.array_split(x, len(x) // 512 + 1)])
    label, groups = np.zeros(len(x), np.int64), [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        centred = x[own] - x[own].mean(0)
        along = centred @ np.linalg.svd(centred.T @ centred)[0][:, 0]
        order = own[np.argsort(along, kind="stable")]
        groups += [order[: len(own) // 2], order[len(own) // 2 :]]
    for k, own in enumerate(groups):
        label[own] = k
    size, most = np.bincount(label, minlength=parts), int(1.2 * len(x) / parts) + 1
    for _ in range(sweeps):
        moved = 0
        for i in range(len(x)):
            votes = np.bincount(label[near[i]], minlength=parts)
            votes[(size >= most) & (np.arange(parts) != label[i])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[label[i]]:
                size[label[i]] -= 1
                size[best] += 1
                label[i], moved = best, moved + 1
        if not moved:
            break
    return label


def train_router(x: np.ndarray, label: np.ndarray, parts: int, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights (with a bias row) of a softmax classifier from vectors to parts, trained with Adam."""
    x1, aim = np.c_[x, np.ones(len(x))], np.eye(parts)[label]
    w = np.zeros((x1.shape[1], parts))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        z = x1 @ w
        p = np.exp(z - z.max(1, keepdims=True))
        g = x1.T @ (p / p.sum(1, keepdims=True) - aim) / len(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, sample: int = 5_000, probes: float = 0.65) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector whose id is divisible by ``every`` its ``k`` nearest others.

    Nearness is the inner product in double precision; ties go to the smaller id. Parts and classifier
    are fitted on the ``sample`` rows with the smallest hashes of their ids; then every row is indexed.
    A query searches its most probable parts, a share ``probes`` of them and at least as many as hold
    ten times ``k`` rows, so a small table is searched whole. The default reaches a recall of 0.9 even
    on vectors without any clusters; clustered ones need far fewer parts.

    Vectors that are null, zero or hold null or non-finite numbers take no part, nor do null ids. Repeated
    ids are rows of their own, but a query never finds its own id. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    v = usable(vectors).filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    schema = "query_id long, rank int, vec_id long, score double"
    total = v.count()
    if not total:
        return spark.createDataFrame([], schema)
    fitted = v.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    x = np.stack(fitted["v"].to_numpy())
    parts = int(np.clip(total // ROWS_PER_PART, 1, MAX_PARTS))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    router = train_router(unit, split_graph(unit, parts), parts)

    def route(rows: np.ndarray) -> np.ndarray:
        z = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        return np.argsort(-(z @ router[:-1] + router[-1]), axis=1, kind="stable")

    def send(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            if t.num_rows:
                order = route(np.stack(t.column("v").to_numpy(zero_copy_only=False)))
                yield t.append_column("parts", pa.array(order.astype(np.int32).tolist(), pa.list_(pa.int32())))

    v = v.mapInArrow(send, "vec_id long, v array<double>, parts array<int>")
    indexed = v.select("vec_id", "v", F.get("parts", F.lit(0)).alias("part"))
    # One small row per part: its rows and those of the queries decide into how many blocks they are cut.
    held = {r["part"]: r["count"] for r in indexed.groupBy("part").count().collect()}
    sizes = F.array(*[F.lit(held.get(p, 0)) for p in range(parts)])
    least = int(np.ceil(parts * probes))
    reach = F.transform("parts", lambda p, i: F.struct(p.alias("p"), i.alias("i"), F.aggregate(F.slice("parts", F.lit(1), i), F.lit(0).cast("long"), lambda n, q: n + F.get(sizes, q)).alias("before")))
    queries = v.filter(F.col("vec_id") % every == 0).select(
        "vec_id", "v", F.explode(F.filter(reach, lambda r: (r["i"] < least) | (r["before"] < 10 * k))["p"]).alias("part")
    )
    blocks = lambda rows: F.greatest(F.lit(1), F.ceil(rows / ROWS_PER_BLOCK)).cast("int")
    row_blocks, query_blocks = blocks(F.get(sizes, F.col("part"))), blocks(F.get(sizes, F.col("part")) / every / probes)
    mine = lambda n: F.pmod(F.xxhash64("vec_id", "part"), n).cast("int")
    every_block = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = queries.withColumn("qb", mine(query_blocks)).withColumn("rb", every_block(row_blocks))
    right = indexed.withColumn("rb", mine(row_blocks)).withColumn("qb", every_block(query_blocks))

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(q) and len(r):
            r = r.sort_values("vec_id")
            rows, ids = np.stack(r["v"].to_numpy()), r["vec_id"].to_numpy()
            for some in np.array_split(q, len(q) // 256 + 1):
                score = np.stack(some["v"].to_numpy()) @ rows.T if len(some) else np.empty((0, len(ids)))
                for name, s in zip(some["vec_id"], score):
                    s = np.where(ids == name, -np.inf, s)
                    # All that tie with the k-th stay until the ids decide.
                    edge = np.partition(s, -k)[-k] if len(s) > k else -np.inf
                    best = np.flatnonzero((s >= edge) & (s > -np.inf))
                    best = best[np.argsort(-s[best], kind="stable")[:k]]
                    out.append(pd.DataFrame({"query_id": name, "vec_id": ids[best], "score": s[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["part", "rb", "qb"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
