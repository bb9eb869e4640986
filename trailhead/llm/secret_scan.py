"""Secrets in texts: known shapes, and strings whose characters look random."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A whole run of key characters; the look-behind keeps the scan linear.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Character classes with the least entropy in bits that a window of a secret reaches.
CLASSES = {"^[0-9a-fA-F-]+$": 2.9, "": 3.6}
# A word of a path: capitals, lower case or camel case, then perhaps a number with a suffix (HTTP, x86, libFoo2, v1beta2).
_word = "[A-Z]*+[a-z]*+(?:[A-Z][a-z]{2,}+)*+(?:[0-9]{1,8}+(?:[a-z]++[0-9]{0,4}+)?+)?+"
_part = f"{_word}(?:[_=-]{_word})*+"
# Candidates that are long but public: documentation samples, identifiers, paths, written-out words.
ALLOWED = [
    r"(?i)example|sample|placeholder|changeme|your[_-]|dummy|xxxx",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+=/_-]+$",
    r"^[A-Za-z+=/_-]+$",
    r"(?i)abcdef|0123456|qwerty",
    f"^(?:{_part}/){{3,}}+{_part}$",  # a slash alone is no sign of a path: it is a base64 character, too
]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


# Matches whose positions are added up together: an array grows by copying, so it must stay short.
MATCHES_AT_ONCE = 128


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Array of ``start, kind, end, hit`` of the pattern's non-overlapping matches, in code points.

    The parts between matches and the matches together make up the text, so their running
    lengths are the positions: first within blocks of matches, then over the blocks. ``keep`` judges a match's text.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda h, g: F.struct(h.alias("h"), g.alias("g")))
    span = "struct<start:int,kind:int,end:int,hit:string>"
    place = lambda begin, end, hit: F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), hit.alias("hit"))
    state = lambda of: F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{of}>").alias("s"))

    def step(s: Column, p: Column) -> Column:
        begin = s["at"] + F.char_length(p["g"])
        end = begin + F.char_length(p["h"])
        return F.struct(end.alias("at"), F.array_append(s["s"], place(begin, end, p["h"])).alias("s"))

    def join(s: Column, block: Column) -> Column:
        moved = F.transform(block["s"], lambda x: place(x["start"] + s["at"], x["end"] + s["at"], x["hit"]))
        return F.struct((s["at"] + block["at"]).alias("at"), F.array_append(s["s"], moved).alias("s"))

    def blocks(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(MATCHES_AT_ONCE))
        return F.transform(starts, lambda i: F.aggregate(F.slice(pairs, i, F.lit(MATCHES_AT_ONCE)), state(span), step))

    found = F.flatten(F.aggregate(_let(pairs, blocks), state(f"array<{span}>"), join)["s"])
    return F.filter(found, lambda s: keep(s["hit"])) if keep else found


# Character counts of a window lie in whole numbers of eight bytes, one byte a character from "+" to "z".
FIRST_CHARACTER, COUNT_SLOTS = ord("+"), 10


def peak_entropy(word: Column, window: int = 20) -> Column:
    """Largest Shannon entropy in bits of any ``window`` (up to 127) characters in a row of a candidate.

    H = log2(w) - S / w with S the sum of c log2 c over the window's character counts. The counts are carried
    along: each step takes one character out and one in, which moves S by two differences.
    """
    weight = lambda c: c * math.log2(c) if c else 0.0
    gain = F.array(*[F.lit(weight(c + 1) - weight(c)) for c in range(window)])
    codes = F.transform(F.split(word, ""), lambda c: F.ascii(c) - FIRST_CHARACTER)
    # Each character with the one that leaves the window as it enters.
    moves = _let(codes, lambda c: F.zip_with(
        c, F.slice(F.concat(F.array_repeat(F.lit(None).cast("int"), window), c), F.lit(1), F.size(c)),
        lambda new, old: F.struct(new.alias("new"), old.alias("old")),
    ))
    slot, shift = lambda code: F.shiftright(code, 3), lambda code: code.bitwiseAND(7) * 8
    one = lambda code: F.call_function("shiftleft", F.lit(1).cast("long"), shift(code))
    held = lambda counts, code: F.call_function("shiftrightunsigned", F.get(counts, slot(code)), shift(code)).bitwiseAND(127).cast("int")

    def step(s: Column, m: Column) -> Column:
        new, old = m["new"], m["old"]
        out = F.coalesce(F.get(gain, held(s["counts"], old) - 1), F.lit(0.0))
        total = s["sum"] - out + F.get(gain, held(s["counts"], new) - F.coalesce(new == old, F.lit(False)).cast("int"))
        moved = lambda x, k: x + F.when(k == slot(new), one(new)).otherwise(0) - F.when(k == slot(old), one(old)).otherwise(0)
        full = F.when(s["n"] >= window - 1, F.least(s["least"], total)).otherwise(s["least"])
        return F.struct((s["n"] + 1).alias("n"), F.transform(s["counts"], moved).alias("counts"), total.alias("sum"), full.alias("least"))

    none = F.array_repeat(F.lit(0).cast("long"), COUNT_SLOTS)
    begin = F.struct(F.lit(0).alias("n"), none.alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    least = F.aggregate(moves, begin, step)["least"]
    return F.log2(F.lit(float(window))) - least / window


def looks_random(word: Column, window: int = 20) -> Column:
    """Whether a window reaches its character class's entropy and no allow-list pattern matches."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | word.rlike(pattern)
    (hex_class, hex_bits), (_, other_bits) = CLASSES.items()
    bits = F.when(word.rlike(hex_class), F.lit(hex_bits)).otherwise(F.lit(other_bits))
    return F.when(allowed, F.lit(False)).otherwise(peak_entropy(word, window) >= bits)


def find_secrets(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id, secrets``: per document its secrets as an array of ``start, kind, end, hit``.

    Kinds: ``assign`` (a named value of 8 or more characters), ``access`` (an access key id), ``hex``
    (32 or more hex digits) and ``entropy`` (a long run of key characters whose sliding window is as
    mixed as its character class allows). An ``entropy`` span never overlaps one of the others.
    Positions count code points, end exclusive; the array is sorted by start, then kind.
    Null and empty texts have no secrets. Repeated rows stay.
    """
    t = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")
    long_value = lambda h: F.char_length(F.regexp_extract(h, ASSIGN, 1)) >= 8
    d = docs.select("doc_id", t.alias("_t"))
    # Few texts hold a match, and one search for the pattern tells which.
    some = lambda p, s: F.when(F.col("_t").rlike(p), s).otherwise(none)
    d = d.select(
        "doc_id",
        some(ASSIGN, spans(F.col("_t"), ASSIGN, "assign", long_value)).alias("_a"),
        some("AKIA[A-Z0-9]{12}", spans(F.col("_t"), "AKIA[A-Z0-9]{12,}+", "access")).alias("_k"),
        some("[0-9a-f]{32}", spans(F.col("_t"), "[0-9a-f]{32,}+", "hex")).alias("_h"),
        some(CANDIDATE, spans(F.col("_t"), CANDIDATE, "entropy", lambda h: looks_random(h, window))).alias("_e"),
    )
    base = F.concat("_a", "_k", "_h")
    free = lambda e: ~F.exists(F.col("_b"), lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"]))
    d = d.withColumn("_b", base)
    return d.select("doc_id", F.sort_array(F.concat("_b", F.filter("_e", free))).alias("secrets"))


def span_text(spans_: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans_, one), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts per kind, a digest of the spans of known shapes, and all spans as text."""
    d = find_secrets(docs)
    of = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(k))).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS.index("entropy"))
    return d.select(
        "doc_id",
        *[of(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(span_text(known), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
