"""Token ids of documents laid end to end and cut into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.encoding import batches, encoder
from trailhead.session import job_dir


def with_token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, part, before, n_tokens, ids``: each text's ids and end id as little-endian unsigned 32-bit integers.

    ``part`` numbers the task and ``before`` counts the ids the task made before this document.
    """

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for table in tables:
            texts = [t or "" for t in table.column("text").to_pylist()]
            for rows in batches(texts):
                ids, sizes = encoder(tokenizer).encode(texts[rows], end_id)
                raw, ends = ids.astype("<u4").tobytes(), sizes.cumsum()
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        table.column("doc_id").slice(rows.start, n),
                        pa.array([part] * n, pa.int32()),
                        pa.array(before + ends - sizes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array([raw[4 * (e - s) : 4 * e] for s, e in zip(sizes, ends)], pa.binary()),
                    ],
                    names=["doc_id", "part", "before", "n_tokens", "ids"],
                )
                before += int(ends[-1])

    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return d.mapInArrow(encode, "doc_id long, part int, before long, n_tokens long, ids binary")


def part_offsets(parts: DataFrame) -> DataFrame:
    """``part, offset``: how many ids all earlier parts hold; one row per task of the encoding."""
    totals = parts.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut all documents' ids, laid end to end, into sequences of ``length`` ids.

    The first pass encodes every text once and keeps the ids with running totals per task; the sum
    of the totals of earlier tasks then places every document in the whole row of ids. A document
    is cut where a sequence ends. Only the last sequence may be shorter than ``length``.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it), ``length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id, offset`` (in it).
    Null and empty texts give a piece with the end id alone. Repeated rows and null ids are packed
    like others. An empty table gives no rows; columns besides ``doc_id`` and ``text`` are not looked at.
    """
    spark = docs.sparkSession
    out = job_dir(spark, "token_ids")
    # Written once, so that totals and pieces come from the same tasks whatever is lost later.
    with_token_ids(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(out)
    d = spark.read.parquet(out)
    # One small row per encoding task.
    d = d.join(F.broadcast(part_offsets(d)), "part").withColumn("first", F.col("before") + F.col("offset"))
    windows = F.sequence(F.expr(f"first div {length}"), F.expr(f"(first + n_tokens - 1) div {length}"))
    d = d.select("doc_id", "first", "n_tokens", "ids", F.explode(windows).alias("sequence_id"))
    begin = F.greatest("first", F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    d = d.withColumns({"start": begin - F.col("first"), "length": end - begin, "offset": begin % length})
    return d.select(
        "doc_id",
        "start",
        "length",
        F.expr("substring(ids, CAST(4 * start + 1 AS INT), CAST(4 * length AS INT))").alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
