"""Secret scans against plain versions, long candidates and many matches included."""

from __future__ import annotations

import base64
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailhead.llm.secret_scan import find_secrets, peak_entropy, spans

ALPHABET = string.ascii_letters + string.digits + "+/_=-"


def _peak(word, window=20):
    parts = [Counter(word[i : i + window]).values() for i in range(len(word) - window + 1)]
    return max(-sum(c / window * math.log2(c / window) for c in p) for p in parts)


def test_peak_entropy_is_that_of_the_richest_window(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices(ALPHABET[: rnd.choice([1, 2, 5, 16, 67])], k=rnd.randint(20, 90))) for _ in range(200)]
    words += [ALPHABET, "a" * 20, "z" * 19 + "+"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for r in df.select("w", peak_entropy(F.col("w")).alias("h")).collect():
        assert r.h == pytest.approx(_peak(r.w), abs=1e-9), r.w


def test_many_matches_keep_their_places(spark):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(["ab", "é ", "𝛼", "12", "7", "\n"]) for _ in range(n)) for n in (0, 1, 50, 2000, 30_000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", spans(F.col("t"), "[0-9]+", "hex").alias("s")).collect():
        assert [(x.start, x.end, x.hit) for x in r.s] == [(*m.span(), m.group()) for m in re.finditer("[0-9]+", r.t)]


def test_a_long_encoded_file_is_one_secret(spark):
    # Made up for the test: random bytes in place of an embedded file, without an allow-listed run of x.
    body = base64.b64encode(random.Random(4).randbytes(750_000)).decode()
    text = "data: " + re.sub("[xX]", "y", body) + " end"
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [(s.start, s.end) for s in found if s.kind == 3] == [(6, len(text) - 4)]
