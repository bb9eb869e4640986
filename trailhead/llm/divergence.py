"""How far the sources of a language are apart in their words, and which words set each source apart.

A word's share of a group is smoothed, in billionths: 1 + floor(10^9 (n + 2) / (N + 2 V)), with n its count
there, N the count of all kept words and V their number. Two shares p and q are (p - q)^2 / (p + q) apart,
rounded down; sources are apart by the sum over all kept words. All numbers are whole, so results are exact.

The sum needs no pairs of counts. The words' index, word by word with the sources that use each, is cut into
blocks. In a block every source is one row of a sparse product: its words are looked up in the index and
add to one number per other source. A word that a source lacks has the source's base share; each source
adds for its own words what they are apart from the base shares of all others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.components import save

LEAST_DOCUMENTS = 10  # that hold a word, in its language
TOP_WORDS = 10
WORDS_AT_ONCE = 300_000  # distinct words that a task counts before it passes them on
BLOCK_COUNTS = 50_000  # counts in a block of the index

# Bytes to words: ASCII letters in lower case and all bytes of other characters stay, the rest parts words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, in several rows a term (each task adds up its own)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for b in batches:
            for lang, source, text in zip(*(b.column(c).to_pylist() for c in ("lang", "source", "text"))):
                found = text.encode("utf-8", "surrogatepass").translate(LETTERS).split()
                n, held = words.setdefault((lang, source), (Counter(), Counter()))
                n.update(found)
                held.update(set(found))
            if sum(len(n) for n, _ in words.values()) > WORDS_AT_ONCE:
                yield from rows(words)
                words = {}
        yield from rows(words)

    def rows(words: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, held) in words.items():
            terms = pa.array(n.keys(), pa.binary()).cast(pa.string())
            columns = [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
            columns += [terms, pa.array(n.values(), pa.int64()), pa.array(map(held.__getitem__, n), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share in billionths; three digits at a time, so that no step exceeds a long."""
    of, rest, found = total + 2 * terms, n + F.lit(2), F.lit(0).cast("long")
    for _ in range(3):
        rest = rest * F.lit(1000)
        found, rest = found * F.lit(1000) + _div(rest, of), rest % of
    return found + F.lit(1)


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def apart(p, q):
    """Distance of two shares, as columns or arrays of whole numbers."""
    return _div((p - q) * (p - q), p + q) if isinstance(p, Column) else (p - q) ** 2 // (p + q)


def _block(index: pa.Table, sources: pa.Table) -> pa.Table:
    """What the words of one block add to the distances of each pair of sources, ``a < b``."""
    base = np.asarray(sources["bases"][0].as_py(), np.int64)
    place, p = index["place"].to_numpy(), index["p"].to_numpy()
    term = np.unique(index["term"].to_numpy(), return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    peers, shares, ends = place[order], p[order], np.cumsum(np.bincount(term))
    rows = np.argsort(place, kind="stable")
    out = []
    for mine in np.split(rows, np.flatnonzero(np.diff(place[rows])) + 1):
        if not len(mine):
            continue
        a, others, added = place[mine[0]], np.arange(len(base)), np.zeros(len(base), np.int64)
        for value, times in zip(*np.unique(p[mine], return_counts=True)):
            added += times * (apart(value, base) - apart(base[a], base))
        last = ends[term[mine]]
        size = last - np.r_[0, ends][term[mine]]
        at = np.repeat(last - np.cumsum(size), size) + np.arange(size.sum())
        q, peer, own = shares[at], peers[at], np.repeat(p[mine], size)
        both = apart(own, q) - apart(own, base[peer]) - apart(base[a], q) + apart(base[a], base[peer])
        np.add.at(added, peer[peer > a], both[peer > a])
        out.append((np.minimum(a, others), np.maximum(a, others), added, others != a))
    a, b, added, other = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    lang = [index["lang"][0].as_py()] * int(other.sum()) if len(index) else []
    return pa.table({"lang": pa.array(lang, pa.string()), "a": a[other], "b": b[other], "added": added[other]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank``: distances of each source to all others, and its ten most telling words.

    Part ``pair`` has a row for each other source of the language; part ``term`` has words that the source uses
    more than its language does, by how far the two shares are apart. Ranks go by falling value, then by item.
    Words are runs of letters (ASCII ones in lower case) and other non-ASCII characters, kept if
    ``least_documents`` documents of the language hold them. A language's sources are held in one row.

    Null texts, languages and sources count as empty ones. Repeated rows count each time; other columns are
    left out. A source without words is compared by its base shares. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    n = word_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    one = Window.partitionBy("lang", "term")
    n = n.withColumn("held", F.sum("docs").over(one)).withColumn("lang_n", F.sum("n").over(one))
    n = n.withColumn("new", (F.min("source").over(one) == F.col("source")).cast("long")).filter(F.col("held") >= least_documents)
    counts = save(n.select("lang", "source", "term", "n", "lang_n", "new"), "word_counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("new").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(
        F.sum("terms").alias("terms"), F.sum("total").alias("lang_total"), F.array_sort(F.collect_list(F.struct("source", "total"))).alias("s")
    )
    bases = F.transform("s", lambda s: F.when(F.col("terms") > 0, share(F.lit(0).cast("long"), s["total"], F.greatest("terms", F.lit(1)))))
    langs = save(langs.withColumn("bases", bases), "language_sources")
    groups = langs.select("lang", "terms", "lang_total", F.posexplode("s").alias("place", "g"))
    groups = groups.select("lang", "terms", "lang_total", F.col("place").cast("long").alias("place"), "g.source", "g.total")

    used = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    blocks = max(1, counts.count() // BLOCK_COUNTS)
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    index = used.select("lang", block, F.xxhash64("term", F.lit(1)).alias("term"), "place", "p")
    sides = langs.filter("terms > 0").select("lang", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"), "bases")
    key = ["lang", "block"]
    added = index.groupBy(*key).cogroup(sides.groupBy(*key)).applyInArrow(_block, "lang string, a long, b long, added long")
    added = added.groupBy("lang", "a", "b").agg(F.sum("added").alias("added"))

    mine = langs.select("lang", "terms", "s", "bases", F.posexplode("s").alias("i", "own"))
    pairs = mine.select("lang", "terms", "own.source", "i", F.expr("bases[i]").alias("p"), F.posexplode(F.arrays_zip("s", "bases")).alias("j", "x"))
    pairs = pairs.filter("i != j").withColumn("a", F.least("i", "j").cast("long")).withColumn("b", F.greatest("i", "j").cast("long"))
    pairs = pairs.join(added, ["lang", "a", "b"], "left")
    value = F.coalesce(F.col("terms") * apart(F.col("p"), F.col("x.bases")), F.lit(0)) + F.coalesce("added", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("x.s.source").alias("item"), value.alias("value"))

    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    words = used.withColumn("q", q).filter("p > q").withColumn("value", apart(F.col("p"), F.col("q")))
    words = words.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(words.select("*", rank).filter(F.col("rank") <= TOP_WORDS))
