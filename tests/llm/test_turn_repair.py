"""Conversation repair against a plain search over all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from trailhead.llm import turn_repair

BLANK = "\t\n\x0b\x0c\r "
SCHEMA = "conv_id long, turn long, role string, text string, chunk string, at int"


def plain(rows):
    """Account and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0), r or "", x or "", t) for t, r, x in rows)
    seen, turns, counts = set(), [], {"b": 0, "d": 0, "t": 0, ".": 0}
    for _, role, text, _ in rows:
        body = text.rstrip(BLANK)
        fault = "b" if not body else "d" if (role, text) in seen else "." if body[-1] in ".!?" else "t"
        seen.add((role, text))
        counts[fault] += 1
        turns.append((role, text, fault))

    def step(state, letter):
        return {("0", "s"): "1", ("2", "a"): "3"}.get((state, letter)) or ("2" if letter == "u" and state in "013" else None)

    @lru_cache(None)
    def best(i, state, added=0):
        ways = [(0, "", ())] if i == len(turns) and state in "03" else []
        want = "a" if state == "2" else "u"
        full = {"a": "assistant", "u": "user"}[want]
        if added < 3:
            c, a, kept = best(i, step(state, want), added + 1)
            ways.append((c + 2, "I" + a, (full + ":", *kept)))
        if i < len(turns):
            role, text, fault = turns[i]
            c, a, kept = best(i + 1, state)
            ways.append((c + 3, "D" + a, kept))
            if fault in ".t":
                for letter, name, price in ((role[:1], role, 0), (want, full, 2)):
                    if step(state, letter):
                        c, a, kept = best(i + 1, step(state, letter))
                        ways.append((c + price + (fault == "t"), "KR"[price // 2] + a, (f"{name}:{text}", *kept)))
        return min(ways) if ways else (10**9, "", ())

    cost, audit, kept = best(0, "0")
    starts = [r[:1] for r, _, _ in turns]
    known = [t for *_, t in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
    digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return (gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit, digest)


def conversations():
    r = random.Random(5)
    out = {}
    for c in range(150):
        n = r.choice([1, 2, 3, 5, 8, 13])
        roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
        texts = ["Yes.", "Why?", "It broke off", " ", "", None, "Fine!\n", "é.", "a:b"]
        turns = [None, *range(-2, 12)]
        out[c] = [(r.choice(turns), r.choice(roles), r.choice(texts) if r.random() < 0.4 else f"Text {r.random()}.") for _ in range(n)]
    return out


@pytest.mark.parametrize("bits", [10, 1])
def test_repair_equals_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", bits)
    talks = conversations()
    rows = [(c, *row, "x", 1) for c, t in talks.items() for row in t]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in (*talks, 999)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turns, ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: plain(t) for c, t in talks.items()}


def test_long_conversation_is_chained_from_chunks(spark):
    r = random.Random(6)
    talk = [(i, r.choice(["user", "assistant"]), f"Text {i}" + r.choice(["", ".", "?"])) for i in range(3000)]
    turns = spark.createDataFrame([(1, *row, None, 1) for row in talk], SCHEMA)
    repaired, report = turn_repair.repair(turns)
    row = report.first()
    roles = "".join(x.role[0] for x in repaired.orderBy("chunk", "place", "step").collect())
    assert re.fullmatch("(s?(ua)+)?", roles)
    assert row.cost == sum({"I": 2, "D": 3, "R": 2, "K": 0}[x] for x in row.audit) + sum(
        not talk[i][2].endswith((".", "?")) for i, x in enumerate(row.audit.replace("I", "")) if x != "D"
    )


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(none, none).count() == 0
