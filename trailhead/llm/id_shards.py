"""Files of raw token ids with an index that finds a document's ids in constant time.

A shard is one file: the magic ``IDSHARD2``; the counts of keys and documents and the bytes of an id
(unsigned 64-bit); for each slot of the minimal perfect hash a fingerprint of its key, and the first document and number of
documents with that key; the displacements of the hash; each document's key and first id; the ids.
An id takes two bytes where the vocabulary allows, else four. All integers are little-endian. ``INT64_MIN`` stands for a null key.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.encoding import batches, encoder
from trailhead.session import job_dir

MAGIC = b"IDSHARD2"
NULL_KEY = -(2**63)
SLOT = np.dtype([("print", "<u4"), ("first", "<u4"), ("docs", "<u4")])


def mix(keys: np.ndarray, seed) -> np.ndarray:
    """64-bit hashes of integer keys under a seed (one, or one per key)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> np.ndarray:
    """Displacements that send distinct ``keys`` to 0 .. n-1 without a clash.

    Keys fall into buckets; the largest buckets first, each tries seeds until all its keys meet free
    slots. A bucket with one key stores the free slot itself, as a negative number.
    """
    n = len(keys)
    shift = np.zeros(max(1, n), np.int64)
    bucket = (mix(keys, 0) % np.uint64(max(1, n))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, firsts, sizes = np.unique(bucket[order], return_index=True, return_counts=True)
    taken = np.zeros(n, bool)
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] == 1:
            break
        own, seed = keys[order[firsts[b] : firsts[b] + sizes[b]]], 1
        while True:
            slots = mix(own, seed) % np.uint64(n)
            if not taken[slots].any() and len(set(slots.tolist())) == len(own):
                break
            seed += 1
        taken[slots], shift[names[b]] = True, seed
    shift[names[sizes == 1]] = -1 - np.flatnonzero(~taken)
    return shift


def slots_of(keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Slot of each key; a key that was not built in gets some slot, which its fingerprint tells."""
    s = shift[(mix(keys, 0) % np.uint64(len(shift))).astype(np.int64)]
    return np.where(s < 0, -1 - s, (mix(keys, np.maximum(s, 0)) % np.uint64(len(shift))).astype(np.int64))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def shard_head(keys: np.ndarray, sizes: np.ndarray, width: int) -> bytes:
    """Everything before the ids, for documents sorted by key."""
    names, firsts, docs = np.unique(keys, return_index=True, return_counts=True)
    shift = build_hash(names)
    table = np.zeros(len(names), SLOT)
    at = slots_of(names, shift)
    table["print"][at], table["first"][at], table["docs"][at] = fingerprints(names), firsts, docs
    starts = np.concatenate([[0], np.cumsum(sizes)])
    counts = np.array([len(names), len(keys), width], "<u8")
    return b"".join([MAGIC, counts.tobytes(), table.tobytes(), *(a.astype("<i8").tobytes() for a in (shift, keys, starts))])


class Shard:
    """Keyed access to one shard file, which is read only where asked."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        if self.file.read(8) != MAGIC:
            raise ValueError(f"{uri} is not a shard of token ids")
        self.n, self.m, self.width = (int(x) for x in np.frombuffer(self.file.read(24), "<u8"))
        self.table = np.frombuffer(self.file.read(SLOT.itemsize * self.n), SLOT)
        self.shift, self.keys, self.starts = (
            np.frombuffer(self.file.read(8 * k), "<i8") for k in (max(1, self.n), self.m, self.m + 1)
        )
        self.body = self.file.tell()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; 0 documents where there is none."""
        if not self.n:
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        row = self.table[slots_of(keys, self.shift)]
        known = (row["print"] == fingerprints(keys)) & (self.keys[row["first"]] == keys)
        return row["first"].astype(np.int64), np.where(known, row["docs"], 0).astype(np.int64)

    def ids(self, document: int, count: int = 1) -> np.ndarray:
        """Ids of ``count`` documents in a row."""
        first, end = self.starts[document], self.starts[document + count]
        self.file.seek(self.body + self.width * int(first))
        return np.frombuffer(self.file.read(self.width * int(end - first)), f"<u{self.width}").astype("<u4")


def write_shards(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them as shards in ascending ``doc_id`` order; returns the list of shards.

    ``shard`` (in key order), ``uri, n_docs, n_tokens``. Each task writes a file under a name of its
    own, and only files of tasks that ended are listed, so a task that ran twice does no harm.
    ``folder`` is a URI that all executors reach. Null texts count as empty, and a null id sorts first.
    Repeated ids stay, in the order of their texts' hashes. Other columns are not looked at.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "id_shards")
    folder = folder if "://" in folder else folder.replace("file:", "", 1) if folder.startswith("file:/") else folder
    folder = f"file://{folder}" if folder.startswith("/") else folder

    def write(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, raws = [], [], []
        shard = None
        for table in tables:
            if not table.num_rows:
                continue
            shard = table.column("shard")[0].as_py()
            texts = [t or "" for t in table.column("text").to_pylist()]
            keys += [NULL_KEY if k is None else k for k in table.column("doc_id").to_pylist()]
            for rows in batches(texts):
                words = encoder(tokenizer)
                ids, n = words.encode(texts[rows], end_id)
                width = 2 if max(words.largest, end_id) < 2**16 else 4
                sizes.append(n)
                raws.append(ids.astype(f"<u{width}"))
        if shard is None:
            return
        n_tokens = np.concatenate(sizes)
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"shard-{shard:05d}-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(os.path.join(path, name)) as f:
            f.write(shard_head(np.array(keys, np.int64), n_tokens, width))
            for raw in raws:
                f.write(raw)
        row = [[shard], [f"{folder}/{name}"], [len(keys)], [int(n_tokens.sum())]]
        yield pa.RecordBatch.from_pydict(dict(zip(["shard", "uri", "n_docs", "n_tokens"], row)), shard_schema)

    shard_schema = pa.schema([("shard", pa.int32()), ("uri", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_h", F.xxhash64("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = d.repartitionByRange(parts, "doc_id", "_h").sortWithinPartitions("doc_id", "_h")
    listed = d.select("doc_id", "text", F.spark_partition_id().alias("shard")).mapInArrow(
        write, "shard int, uri string, n_docs long, n_tokens long"
    )
    out = job_dir(spark, "id_shard_list")
    listed.write.parquet(out)
    return spark.read.parquet(out)


def read_shards(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files by key.

    ``start`` counts the ids of all documents before it over all shards.
    """
    rows = shards.select("shard", "n_tokens").orderBy("shard").collect()  # one small row per file
    base, total = {}, 0
    for r in rows:
        base[r["shard"]], total = total, total + r["n_tokens"]

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for number, uri in zip(table.column("shard").to_pylist(), table.column("uri").to_pylist()):
                shard = Shard(uri)
                first, docs = shard.find(np.unique(shard.keys))
                at = np.repeat(first - (np.cumsum(docs) - docs), docs) + np.arange(int(docs.sum()))
                for some in np.array_split(at, len(at) // 1000 + 1):
                    keys = shard.keys[some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, pa.int64(), mask=keys == NULL_KEY),
                            pa.array(base[number] + shard.starts[some], pa.int64()),
                            pa.array(shard.starts[some + 1] - shard.starts[some], pa.int64()),
                            pa.array([zlib.crc32(shard.ids(k)) for k in some], pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = shards.select("shard", "uri").repartition(max(1, len(rows)), "shard")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
