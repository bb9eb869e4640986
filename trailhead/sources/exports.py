"""Phone location-history exports: one JSON document a person, too large for one task.

An export is an object whose list ``locations`` holds the records. Spark splits the file into blocks and reads
each as pieces that end with a closing brace. Whether a block starts inside a text, and how many braces are open
there, follows from the blocks before it: a first pass finds what each block changes, one row a block, and the
second cuts the records. A record that lies in two or more blocks is put together from its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.session import job_dir

RECORD = (
    "timestampMs string, latitudeE7 bigint, longitudeE7 bigint, accuracy bigint, altitude bigint, verticalAccuracy bigint, "
    "activity array<struct<timestampMs:string,activity:array<struct<type:string,confidence:int>>>>"
)
ESCAPE = re.compile(r"\\.", re.S)
TEXT_OR_BRACE = re.compile(r'"(?:[^"\\]|\\.)*"?|\{', re.S)
END, MIDDLE, START, WHOLE = range(4)  # of a record, as its parts lie in blocks


def _outside(piece: str, inside: bool) -> tuple[int, bool]:
    """Opening braces of ``piece`` that stand outside texts, and whether it ends inside one."""
    parts = (ESCAPE.sub("", piece) if "\\" in piece else piece).split('"')
    return sum(p.count("{") for p in parts[inside::2]), inside ^ (len(parts) % 2 == 0)


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether it flips being inside a text, and the braces it opens less those it closes, for either start."""
    found: dict[tuple[str, int], list] = {}
    for b in batches:
        for piece, *block in zip(*(b.column(c).to_pylist() for c in ("value", "file", "block"))):
            state = found.setdefault(tuple(block), [False, True, 0, 0])
            for start in (0, 1):
                opened, state[start] = _outside(piece, state[start])
                state[2 + start] += opened - (not state[start])
    rows = [(f, k, s[0], s[2], s[3]) for (f, k), s in found.items()]
    names = ["file", "block", "flips", "outside", "inside"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the records of each block; parts of records that go on beyond it are marked."""
    now, held, inside, depth, whole = None, [], False, 0, True
    for b in batches:
        out = []
        for piece, starts_inside, starts_depth, *block in zip(*(b.column(c).to_pylist() for c in ("value", "in_text", "depth", "file", "block"))):
            if block != now:
                if held:
                    out.append((*now, START if whole else MIDDLE, "".join(held)))
                now, held, inside, depth = block, [], starts_inside, starts_depth
                whole = depth < 2
            opened, ends_inside = _outside(piece, inside)
            if depth + opened >= 2:
                if depth < 2:
                    braces = [m.start() for m in TEXT_OR_BRACE.finditer(piece) if m[0] == "{"]
                    piece = piece[braces[1 - depth] :]
                held.append(piece + "}")
            inside, depth = ends_inside, depth + opened - (not ends_inside)
            if depth == 1 and held:
                out.append((*now, WHOLE if whole else END, "".join(held)))
                held, whole = [], True
        yield _batch(out)
    if held:
        yield _batch([(*now, START if whole else MIDDLE, "".join(held))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["file", "block", "part", "record"])


def decoded_path(uri: Column) -> Column:
    """A file's path from its address, whose special characters are percent-encoded."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_location_exports(spark: SparkSession, folder: str) -> DataFrame:
    """``file`` and the record's columns: one row per element of ``locations`` in every ``.json`` file of ``folder``.

    ``file`` is the file's name. Values keep what is written: ``timestampMs`` stays text and nothing is filtered.
    An absent field is null. Layout and key order don't matter; ``locations`` is the only list of objects.
    """
    pieces = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(folder)
    pieces = pieces.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    changes = pieces.mapInArrow(_changes, "file string, block long, flips boolean, outside long, inside long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    flips = F.coalesce(F.sum(F.col("flips").cast("int")).over(before), F.lit(0)) % 2 == 1
    blocks = changes.withColumn("in_text", flips).withColumn("change", F.when(F.col("in_text"), F.col("inside")).otherwise(F.col("outside")))
    blocks = blocks.select("file", "block", "in_text", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"))
    # One short row per file block (128 MB by default), and a broadcast keeps the pieces in order.
    parts = pieces.join(F.broadcast(blocks), ["file", "block"]).mapInArrow(_records, "file string, block long, part int, record string")
    saved = job_dir(spark, "export_records")
    parts.write.parquet(saved)
    parts = spark.read.parquet(saved)

    cut = parts.filter(F.col("part") != WHOLE)
    begun = F.sum((F.col("part") == START).cast("int")).over(Window.partitionBy("file").orderBy("block", "part"))
    joined = cut.withColumn("nth", begun).groupBy("file", "nth").agg(F.array_sort(F.collect_list(F.struct("block", "part", "record"))).alias("p"))
    joined = joined.select("file", F.array_join("p.record", "").alias("record"))
    records = parts.filter(F.col("part") == WHOLE).select("file", "record").unionByName(joined)
    name = F.regexp_extract(decoded_path(F.col("file")), "([^/]*)$", 1)
    return records.select(name.alias("file"), F.from_json("record", RECORD).alias("r")).select("file", "r.*")
