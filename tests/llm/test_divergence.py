"""Distances of sources against a plain version over all words and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from trailhead.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, n int"


def plain(rows, least):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for _, lang, source, text, *_ in rows]
    docs = [(lang, s, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]) for lang, s, words in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        held, groups = Counter(), defaultdict(Counter)
        for _, s, words in (d for d in docs if d[0] == lang):
            held.update(set(words))
            groups[s].update(words)
        kept = [w for w, k in held.items() if k >= least]
        share = {}
        for s, c in [*groups.items(), (None, sum(groups.values(), Counter()))]:
            n = sum(c[w] for w in kept)
            share[s] = {w: 1 + 10**9 * (c[w] + 2) // (n + 2 * len(kept)) for w in kept}
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(sum(f(share[s][w], share[o][w]) for w in kept), o) for o in groups if o != s]
            words = [(f(share[s][w], share[None][w]), w) for w in kept if groups[s][w] and share[s][w] > share[None][w]]
            for part, found, most in (("pair", pairs, None), ("term", words, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, v, i) for i, (v, item) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block)
    monkeypatch.setattr(divergence, "WORDS_AT_ONCE", 30)
    r = random.Random(3)
    words = ["The", "the", "Été", "été", "x1y", "don't", " ", "ß", "\U0001f600", *("w" + c for c in "abcdefghijklmnop")]
    rows = [
        (i, r.choice(["en", "de", None]), r.choice(["a", "b", "c", "é", "", None]), " ".join(r.choices(words, k=r.randint(0, 30))), "x", 1)
        for i in range(200)
    ]
    rows += [(900, "en", "silent", None, None, 1), (901, "xx", "a", "rare", None, 1), (902, "xx", "b", "", None, 1), (903, "yy", "a", "alone", None, 1)]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 5).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain(rows, 5)


def test_share_is_exact_for_huge_counts(spark):
    n, total, terms = 3 * 10**12 + 1, 7 * 10**12 + 5, 10**8
    lit = lambda x: divergence.F.lit(x).cast("long")
    assert spark.range(1).select(divergence.share(lit(n), lit(total), lit(terms))).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
