"""Groups of documents whose sets of word shingles are alike, found by partition signatures.

Two sets with a Jaccard similarity of at least t differ in at most (1 - t) / (1 + t) of their summed
sizes. Cut the domain into partitions: all but that many of a set's partitions hold the same in the
other set. So of any one more partitions, taken in an order that all sets share, one agrees, and
what it holds is a signature that both sets have. The order goes from rare to common, so that a passage
in very many documents brings none together. Sets meet by signature, are compared exactly and
end up in groups. First each set is compared with one other. Those that still share a signature with
another group are then compared in blocks, as products of matrices, so that thousands of edited copies of
one text make no row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.components import components, save
from trailhead.llm.encoding import batches

SHINGLE = 5
MAX_WORDS = 200_000  # whose hashes a task remembers
TEXT_AT_ONCE = 4_000_000  # characters whose shingles a task holds
SIGNATURES_AT_ONCE = 500_000
BLOCK_SETS, BLOCK_SHINGLES = 500, 500_000  # of each of the two sides that a task compares at a time
COLUMNS_AT_ONCE = 4096
BUCKET_SHINGLES = 2_000_000  # that one task compares at a time
WITNESS = 0
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class WordHashes(dict):
    """Hash of each word seen, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle."""
    # Of bytes, lower() and split() touch ASCII letters and blanks only.
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    # Hashing a word again takes less time than looking it up.
    w = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    if not len(w):
        return w
    size = min(len(w), SHINGLE)
    mixed = sum(w[k : len(w) - size + 1 + k] * ODD[k] for k in range(size))
    s = np.sort(scramble(mixed + np.uint64(size)))
    return s[np.r_[True, s[1:] != s[:-1]]]


def set_name(s: np.ndarray) -> int | None:
    """One number per distinct set; null for the empty one."""
    return xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, node, n_shingles``: each document with the name and size of its set."""

    def name(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            sets = (shingle_set(x) for x in t.column("text").to_pylist())
            names, sizes = zip(*((set_name(s), len(s)) for s in sets)) if len(t) else ((), ())
            node, n = pa.array(names, pa.int64()), pa.array(sizes, pa.int64())
            yield pa.RecordBatch.from_arrays([t.column("doc_id"), node, n], names=["doc_id", "node", "n_shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        name, "doc_id long, node long, n_shingles long"
    )


def _packed(bucket: np.ndarray, node: np.ndarray, ids: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per bucket and node with the low ``width`` bytes of each id; ``node`` comes in runs."""
    run = np.cumsum(np.r_[False, node[1:] != node[:-1]])
    order = np.argsort(run * (int(bucket.max(initial=0)) + 1) + bucket, kind="stable")
    bucket, node, run = bucket[order], node[order], run[order]
    starts = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (bucket[1:] != bucket[:-1])][: len(run)])
    raw = ids[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    ends = pa.array(np.r_[starts, len(run)] * width, pa.int64())
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, ends.buffers()[1], pa.py_buffer(raw)])
    columns = [pa.array(bucket[starts], pa.int64()), pa.array(node[starts], pa.int64())]
    columns += [pa.array(np.full(len(starts), width), pa.int32()), held.cast(pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "node", "width", "ids"])


def _unpacked(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and ids of the rows of a width, one entry per id."""
    rows = rows.filter(pc.equal(rows["width"], width))
    raw = np.frombuffer(b"".join(rows["ids"].to_pylist()), np.uint8).reshape(-1, width)
    ids = np.zeros((len(raw), 8), np.uint8)
    ids[:, :width] = raw
    return np.repeat(rows["node"].to_numpy(), pc.binary_length(rows["ids"]).to_numpy() // width), ids.view("<u8").ravel()


def shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """``node, shingles``: the shingles that more than one distinct set holds, in several rows a set (repeats possible).

    Shingles meet in ``buckets`` ranges of their hashes. A set sends a range five bytes a shingle, as
    the range tells the rest. Shingles that several sets of one Arrow batch share are known to be
    shared: they are dealt by set and shingle, and one witness goes to where other batches ask for
    that shingle. So a shingle that a third of all documents hold is a few entries per task there.
    """
    low = np.uint64(2**40 - 1)

    def emit(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in tables:
            texts = t.column("text").to_pylist()
            for some in batches(texts, TEXT_AT_ONCE):
                yield from pack(texts[some])

    def pack(texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        sets = {set_name(s): s for s in (shingle_set(x) for x in texts) if len(s)}
        if sets:
            flat = np.concatenate(list(sets.values()))
            node = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
            flat = (flat >> np.uint64(40)) % np.uint64(buckets) << np.uint64(40) | flat & low
            names, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
            known, seen = counts[place] > 1, names[counts > 1]
            home = lambda x: (x >> np.uint64(40)).astype(np.int64)
            yield _packed(home(flat[~known]), node[~known], flat[~known], 5)
            yield _packed(home(seen), np.full(len(seen), WITNESS), seen, 5)
            flat, node = flat[known], node[known]
            dealt = scramble(flat ^ node.view(np.uint64)) % np.uint64(buckets)
            yield _packed(dealt.astype(np.int64), node, flat, 8)

    def meet(rows: pa.Table) -> pa.Table:
        node, ids = _unpacked(rows, 5)
        order = np.argsort(ids)
        node, ids = node[order], ids[order]
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)])
        if len(starts):
            # A witness differs from every set, as does any other set's name.
            shared = np.minimum.reduceat(node, starts) != np.maximum.reduceat(node, starts)
            keep = np.repeat(shared, np.diff(np.r_[starts, len(ids)])) & (node != WITNESS)
            node, ids = node[keep], ids[keep] | np.uint64(rows["bucket"][0].as_py() << 40)
        known = _unpacked(rows, 8)
        node, ids = np.r_[node, known[0]], np.r_[ids, known[1]]
        order = np.lexsort((ids, node))
        node, ids = node[order], ids[order]
        new = np.r_[True, (node[1:] != node[:-1]) | (ids[1:] != ids[:-1])][: len(ids)]
        node, ids = node[new], ids[new]
        starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]][: len(ids)])
        held = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(ids)], pa.int32()), _signed(ids))
        return pa.table({"node": pa.array(node[starts], pa.int64()), "shingles": held})

    rows = docs.select("text").mapInArrow(emit, "bucket long, node long, width int, ids binary")
    return rows.groupBy("bucket").applyInArrow(meet, "node long, shingles array<long>")


def signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``signature, node, n_shingles, n_shared, band, spare``: what each partition of each set holds.

    Of a set's signatures at most a known number can differ from those of a similar set. So the rarest of
    them, that many and one more, have one in common with it; the ``spare`` most common ones can go.

    ``sets`` has ``node, n_shingles, shingles`` (the shared ones; others differ from every set anyway).
    Size bands grow by a factor of four. In each band the domain has twice as many partitions as a
    set has shingles at most, in the smallest band one for each shingle. A set goes to its own
    band and to that of the largest set it can be similar to, so a similar pair meets in one.
    """
    names = ["signature", "node", "n_shingles", "n_shared", "band", "spare"]

    def packed(out: list[np.ndarray], numbers: list[tuple]) -> pa.RecordBatch:
        rows = np.repeat(np.array(numbers, np.int64), [len(x) for x in out], axis=0)
        return pa.RecordBatch.from_arrays([_signed(np.concatenate(out)), *map(pa.array, rows.T.copy())], names=names)

    def emit(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, numbers, total = [], [], 0
        for t in tables:
            for node, n, shingles in zip(*(t.column(c) for c in ("node", "n_shingles", "shingles"))):
                node, n = node.as_py(), n.as_py()
                s = np.asarray(shingles.values).view(np.uint64)
                most = n * 100 // percent
                # What no other set has is part of the difference to each.
                differ = (n + most) * (100 - percent) // (100 + percent) - (n - len(s))
                for band in {max(4, (x.bit_length() + 1) // 2) for x in (n, most)}:
                    held = scramble(s * ODD[0] + np.uint64(band))
                    limit = differ
                    if band == 4:
                        limit = min(differ, n * (100 - percent) // 100 - (n - len(s)))
                    else:
                        part = (held % np.uint64(2 * 4**band)).astype(np.int64)
                        order = np.argsort(part, kind="stable")
                        starts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])
                        held = scramble(np.add.reduceat(held[order], starts) + part[order][starts].view(np.uint64))
                    out.append(held)
                    numbers.append((node, n, len(s), band, max(0, len(held) - limit - 1)))
                    total += len(held)
                if total > SIGNATURES_AT_ONCE:
                    yield packed(out, numbers)
                    out, numbers, total = [], [], 0
        if out:
            yield packed(out, numbers)

    return sets.select("node", "n_shingles", "shingles").mapInArrow(emit, ", ".join(f"{x} long" for x in names))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity."""
    side = lambda x: sets.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("shingles").alias(f"s{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    same = F.size(F.array_intersect("sa", "sb"))
    return both.filter(100 * same >= percent * (F.col("na") + F.col("nb") - same)).select("a", "b")


def _block_links(rows: pa.Table, percent: int) -> pa.Table:
    """``a, b``: each set of a block that reaches the similarity with one of another group, and one that it is connected to."""
    n, c, node = (rows[x].to_numpy() for x in ("n_shingles", "c", "node"))
    held = rows["shingles"].combine_chunks()
    row = np.repeat(np.arange(len(n)), pc.list_value_length(held).to_numpy(zero_copy_only=False))
    _, column, holders = np.unique(held.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, column = row[holders[column] > 1], (np.cumsum(holders > 1) - 1)[column[holders[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(n), len(n)), np.int64)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, (first, first + COLUMNS_AT_ONCE)))
        has = np.zeros((len(n), COLUMNS_AT_ONCE), np.float32)
        has[row[some], column[some] - first] = 1
        same += (has @ has.T).astype(np.int64)
    link = (100 * same >= percent * (n[:, None] + n - same)) & (c[:, None] != c)
    least, before = np.arange(len(n)), None
    while before is None or (least != before).any():
        before = least
        least = np.minimum(least, np.where(link, least, len(n)).min(1, initial=len(n)))
        least = least[least]
    moved = least != np.arange(len(n))
    return pa.table({"a": node[moved], "b": node[least[moved]]})


def compared_blocks(met: DataFrame) -> DataFrame:
    """``block, node, c``: blocks of sets such that any two sets which share a signature are in one block.

    ``met`` has ``signature, holders, node, n_shared, c, home``: the sets that have a signature in common with another
    group ``c``, and the set that the signature names as their home. A set goes to the home that its most common signature names,
    so that most edited copies of one text have the same. Each home is a host to the sets of all smaller homes that it shares a
    signature with: hosts and guests are dealt to parts, and each part of the hosts meets each part of the guests.
    """
    home = F.max_by("home", F.struct("holders", "signature")).alias("home")
    homes = save(met.groupBy("node").agg(F.first("c").alias("c"), F.first("n_shared").alias("n_shared"), home), "homes")
    sizes = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("lo"), F.max("c").alias("hi"))
    at = met.select("signature", "node").join(homes.select("node", "home"), "node").join(sizes.select("home", "n"), "home")
    at = at.select("signature", "home", "n").distinct()
    larger = F.expr("n > m OR (n = m AND home >= other)")
    pairs = at.join(at.toDF("signature", "other", "m"), "signature").filter(larger).select("home", "other").distinct()
    pairs = pairs.join(sizes.drop("n"), "home").join(sizes.drop("n").toDF("other", "low", "high"), "other")
    pairs = save(pairs.filter("least(lo, low) != greatest(hi, high)").select("home", "other"), "home_pairs")
    hosts = homes.join(pairs.select("home").distinct(), "home").select("home", "node", "c", "n_shared")
    guests = pairs.join(homes.withColumnRenamed("home", "other"), "other").select("home", "node", "c", "n_shared")
    count = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shared") / BLOCK_SHINGLES))
    parts = hosts.groupBy("home").agg(count.alias("i")).join(guests.groupBy("home").agg(count.alias("j")), "home")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(parts, "home").withColumn(own, F.pmod(F.xxhash64("node"), own))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return rows.select(F.xxhash64("home", "i", "j").alias("block"), "node", "c")

    return dealt(hosts, "i", "j").unionByName(dealt(guests, "j", "i")).distinct()


def similar_groups(docs: DataFrame, percent: int = 75, rounds: int = 1) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents joined by shingle sets that are alike.

    Two documents link when 100 * |A & B| >= ``percent`` * |A | B|; ``component_id`` is the smallest
    ``doc_id`` reachable by links. Equal sets are one node from the start. In each of ``rounds``
    every set is compared with one other of its signatures' groups; then all sets that share a
    signature but no component yet are compared in blocks, so no link is lost.

    Null, empty and blank texts have no shingles and link with nothing. Repeated rows stay and link.
    A null ``doc_id`` takes part and gets its group's smallest id. An empty table gives no rows.
    """
    return named_groups(docs, percent, rounds).drop("node")


def named_groups(docs: DataFrame, percent: int, rounds: int = 1) -> DataFrame:
    """``similar_groups`` with ``node``, the name of each document's set."""
    named = save(document_sets(docs), "document_sets")
    sizes = named.filter("node IS NOT NULL").groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    held = shared_shingles(docs, max(64, total // BUCKET_SHINGLES)).groupBy("node")
    held = held.agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles"))
    # Two similar sets share at least this part of the larger one.
    held = held.join(sizes, "node").filter(100 * F.size("shingles") >= percent * F.col("n_shingles"))
    sets = save(held, "shared_sets")
    signed = signatures(sets, percent)
    groups = signed.groupBy("signature").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.count(F.lit(1)).alias("holders"))
    signed = signed.join(groups.filter("x != y").select("signature", "holders"), "signature")
    # What a great many sets hold, such as a passage that all have in common, is left to the rarer signatures.
    common = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("holders"), "signature"))
    signed = signed.withColumn("common", common).filter("common > spare")
    signed = save(signed.select("signature", "node", "n_shingles", "n_shared"), "signatures")
    links, label = None, None
    for turn in range(rounds + 1):
        s = signed if label is None else signed.join(label, "node", "left")
        s = s.withColumn("c", F.col("node") if label is None else F.coalesce("component", "node"))
        s = s.select("signature", "node", "n_shingles", "n_shared", "c")
        # The pivot has least of its own, as the origin of many edited copies; map-side minima find it in groups
        # of any size. From turn to turn it changes where several are alike.
        own = F.floor(100 * (1 - F.col("n_shared") / F.col("n_shingles")))
        pivot = F.struct(own, F.xxhash64("c", F.lit(turn)), "node", "n_shingles", "n_shared", "c")
        p = s.groupBy("signature").agg(F.min(pivot).alias("p"), F.min("c").alias("lo"), F.max("c").alias("hi"), F.count(F.lit(1)).alias("holders"))
        names = {"node": "b", "n_shingles": "m", "n_shared": "h", "c": "d"}
        p = p.filter("lo != hi").select("signature", "holders", *(F.col(f"p.{x}").alias(y) for x, y in names.items()))
        met = s.join(p, "signature")
        if turn < rounds:
            # Two sets have no more in common than either shares with any set.
            fits = F.expr(f"c != d AND {100 + percent} * least(n_shared, h) >= {percent} * (n_shingles + m)")
            pairs = met.filter(fits).groupBy(F.col("node").alias("a")).agg(F.mode("b").alias("b"))
            found = _similar(pairs, sets, percent)
        else:
            found = compared_blocks(met.select("signature", "holders", "node", "n_shared", "c", F.col("b").alias("home")))
            found = found.join(sets, "node").select("block", "node", "c", "n_shingles", "shingles").groupBy("block")
            found = found.applyInArrow(lambda t: _block_links(t, percent), "a long, b long").distinct()
        found = save(found, "similar_pairs")
        if label is not None and found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        label = save(components(links), "components")
    d = named.join(label, "node", "left").withColumn("c", F.coalesce("component", "node"))
    least = d.filter("c IS NOT NULL").groupBy("c").agg(F.min("doc_id").alias("component_id"))
    d = d.join(least, "c", "left")
    return d.select("doc_id", "node", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the one with the smallest ``doc_id``.

    Documents without shingles are in no group and stay, and so do rows that repeat a kept id. Of rows
    with one id and different texts, each is judged by its own text.
    """

    @F.pandas_udf("long")
    def name(texts: pd.Series) -> pd.Series:
        return pd.Series([set_name(shingle_set(x)) for x in texts], dtype="Int64")

    gone = named_groups(docs, percent).filter("doc_id != component_id").select("doc_id", F.col("node").alias("_node")).distinct()
    return docs.withColumn("_node", name("text")).join(gone, ["doc_id", "_node"], "left_anti").select(*docs.columns)
