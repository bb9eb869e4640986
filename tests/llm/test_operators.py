"""Each operator against a plain version on small rows built here; texts, credentials and numbers are made up."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from trailhead.llm import id_shards, licences, mixing, neighbours, packing, personal_data, quality, repeats, secret_scan
from trailhead.llm import similar_sets
from trailhead.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["the" if r.random() < 0.2 else "".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    base = prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    shared = prose(2, 60)
    return {
        1: " ".join(base),
        2: " ".join(near),
        3: " ".join(base).upper(),
        4: " ".join([*prose(3, 80), *shared, *prose(4, 80)]),
        5: " ".join([*prose(5, 90), *shared, *prose(6, 40)]) + "\nline one\nline one\n",
        6: None,
        7: "",
        8: "two words",
        9: "é\t  a ### " * 40,
        10: 'token = "abcdefgh12" x9Kf2Lq8Zr5Tw1Yv7Bn3Mc6Pd4 jo [at] mail [dot] example.com',
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i == 8 else "en", None if i == 9 else f"s{i % 2}", "x") for i, t in texts.items()]
    rows.append((None, "no id", "en", "s1", None))
    rows.append(rows[3])
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, empty, texts):
    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        grams = list(zip(w, w[1:], w[2:]))
        n, covered = Counter(grams), set()
        for i, g in enumerate(grams):
            covered |= {i, i + 1, i + 2} if n[g] > 1 else set()
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\r\v\f")]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)

    prose_only = quality.language_references(docs.filter("doc_id IN (1, 2, 4, 5)"))
    rows = quality.judge_quality(docs, prose_only).filter("doc_id IS NOT NULL").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r[c] for c in quality.MADE[:5]) == plain(texts[r.doc_id]), r.doc_id
        assert r.kept is False or not r.base_failed
    assert {r.doc_id for r in rows if r.kept} >= {1, 2, 4}
    assert quality.judge_quality(empty).count() == 0


def test_texts_without_common_words_fail(spark):
    """Made-up words: texts of plain letters that lack the language's common words."""
    good = [(i, " ".join(prose(200 + i, 400)), "en") for i in range(20)]
    salad = [(100 + i, " ".join("".join(random.Random(i * 1000 + k).choices("klmnopqrs", k=5)) for k in range(400)), "en") for i in range(5)]
    schema = "doc_id long, text string, lang string"
    references = quality.language_references(spark.createDataFrame(good, schema))
    rows = quality.judge_quality(spark.createDataFrame(good + salad, schema), references).collect()
    assert {r.doc_id for r in rows if r.kept} == {i for i, *_ in good}
    assert not any(r.base_failed or r.class_distance > 0.3 for r in rows)


def test_small_languages_have_references(spark):
    """A language of 1,500 words beside one of 2 million."""
    large = spark.createDataFrame([(" ".join(prose(1, 20000)), "en")], "text string, lang string").crossJoin(spark.range(100)).drop("id")
    small = spark.createDataFrame([(" ".join(prose(2, 1500)), "is"), (" ".join(prose(3, 90)), "fo")], large.schema)
    assert {r._lang for r in quality.language_references(large.unionByName(small)).collect()} == {"en", "is"}


def test_personal_data(docs, empty):
    found = {r.doc_id: r.spans for r in personal_data.personal_data_report(docs).collect()}
    assert found[10].startswith("email:") and found[6] == found[7] == found[1] == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[10].endswith("<email>") and masked[6] is None
    spans = personal_data.personal_spans("call plus four four two oh seven nine four six zero nine or 10.0.0.256 or 4111 1111 1111 1111")
    assert [personal_data.KINDS[s.kind] for s in spans] == ["card", "phone"]
    assert not personal_data.personal_spans("un un un un un un un un un un un")
    assert personal_data.personal_data_report(empty).count() == 0


@pytest.mark.parametrize("left, right", ["[]", "()", "{}", "<>"])
def test_each_disguise_alone_in_a_text(left, right):
    """Made-up addresses, each with a single disguised sign and no other word around."""
    signs = [f"{left}{gap}{sign}{gap}{right}" for sign in ("at", "AT", "@") for gap in ("", " ")]
    hidden = [f"jo{at}example.com" for at in [*signs, *(f" {s} " for s in signs), " @ ", "@ ", " @"]]
    dots = [f"{left}{gap}{sign}{gap}{right}" for sign in ("dot", "Dot", ".") for gap in ("", " ")]
    hidden += [f"jo{at}example{dot}com" for at in ("@", " at ") for dot in [*dots, *(f" {d} " for d in dots), " dot "]]
    for text in hidden:
        assert personal_data.personal_spans(text) == [(0, 0, len(text), True)], text
    for dot in [*dots, " dot "]:
        text = dot.join(["192", "168", "1", "1"])
        assert personal_data.personal_spans(text) == [(1, 0, len(text), True)], text


def test_the_word_at_in_prose_is_no_disguise():
    for text in ("Visit us at example.com today.", "We arrived at noon.Then it rained.", "He looked at www.example.com."):
        assert personal_data.personal_spans(text) == []


def test_similar_groups_against_all_pairs(spark):
    """Copies with few to many edits, around the threshold, and texts that share only a passage."""
    r, rows = random.Random(7), []
    passage = prose(50, 60)
    for family, size in enumerate((12, 40, 150, 600)):
        base = prose(60 + family, size)
        for _ in range(25):
            words = list(base)
            for _ in range(r.randint(0, max(1, size // 25))):
                words[r.randrange(size)] = f"edit{r.random()}"
            rows.append(" ".join(words[: size - r.randint(0, size // 10)]))
    rows += [" ".join(passage + prose(100 + k, 20 + 4 * k)) for k in range(25)]

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    sets, group = [shingles(t) for t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(5)
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_sets.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(rows))}


def test_similar_groups(docs, empty):
    rows = {r.doc_id: r.component_id for r in similar_sets.similar_groups(docs).collect() if r.doc_id}
    assert rows == {1: 1, 2: 1, 3: 1, **{i: i for i in range(4, 11)}}
    assert {r.doc_id for r in similar_sets.keep_one_per_group(docs).collect()} == {None, 1, *range(4, 11)}
    assert similar_sets.similar_groups(empty).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    copied, unique = " ".join(prose(11, 100)), " ".join(prose(12, 100))
    d = spark.createDataFrame([(1, copied), (2, copied), (2, unique), (2, None)], "doc_id long, text string")
    kept = similar_sets.keep_one_per_group(d).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, copied), (2, unique), (2, "")])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_secrets(docs, empty):
    rows = {r.doc_id: r for r in secret_scan.secret_report(docs).collect()}
    assert rows[10].spans == "assign:0:19,entropy:21:47"
    assert rows[6].spans == rows[1].spans == ""
    assert secret_scan.secret_report(empty).count() == 0


def test_long_base64_values_with_slashes(spark):
    """Random bytes made up here as keys, and paths that are none."""
    r = random.Random(3)
    keys = [base64.b64encode(r.randbytes(n)).decode() for n in (64, 256, 1200) for _ in range(40)]
    assert sum(k.count("/") >= 3 for k in keys) > 60
    paths = ["/usr/lib/x86_64-linux-gnu/python3/dist-packages/yaml", "src/main/java/org/Apache2/httpClient/HTTPRequest5"]
    paths += ["/data/events/dt=2024-01-31/hour=07/part-00017-x", "com/v1beta2/projects/8841/Makefile/i18n/"]
    d = spark.createDataFrame(list(enumerate(keys + paths)), "doc_id long, text string")
    found = {x.doc_id: x.spans for x in secret_scan.secret_report(d).collect()}
    assert found == {i: f"entropy:0:{len(k)}" if i < len(keys) else "" for i, k in enumerate(keys + paths)}


def test_sliding_entropy(spark):
    word = "aab1c2d3e4f5g6h7i8j9k0aaaaaaaaaaaaaaaaaaaaaa"
    d = spark.createDataFrame([(word,)], "w string")
    entropy = lambda s: -sum(c / len(s) * np.log2(c / len(s)) for c in Counter(s).values())
    want = max(entropy(word[i : i + 20]) for i in range(len(word) - 19))
    assert abs(d.select(secret_scan.peak_entropy(d.w)).first()[0] - want) < 1e-9


def test_nearest(spark):
    x = np.random.default_rng(1).normal(size=(3000, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    d = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(d).toPandas()
    hits = 0
    for q, g in found.groupby("query_id"):
        score = x.astype(float) @ x[q].astype(float)
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(g.vec_id))
    assert len(found) == 3000 and hits >= 0.9 * 3000
    assert neighbours.nearest(d.limit(0)).count() == 0


def test_repeated_passages(docs, empty, texts):
    count, words = Counter(), {i: (t or "").split() for i, t in [*texts.items(), (-4, texts[4])]}
    for w in words.values():
        count.update(tuple(w[k : k + 50]) for k in range(len(w) - 49))
    want = {(abs(i), j) for i, w in words.items() for k in range(len(w) - 49) if count[tuple(w[k : k + 50])] > 1 for j in range(k, k + 50)}
    found = repeats.repeated_passages(docs).collect()
    assert {(r.doc_id, j) for r in found for j in range(r.start, r.end)} >= {x for x in want if x[0] in (1, 2, 5)}
    assert repeats.repeated_passages(empty).count() == 0


def test_licences(spark, docs):
    known = spark.createDataFrame(licences.KNOWN, "name string, text string")
    d = spark.createDataFrame([(1, "Copyright (c) 2020 Me\nreleased under the MIT licence"), (2, "other"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licences.match_licences(d, known).collect()} == {1: ["MIT"], 2: [], 3: []}
    assert licences.match_licences(docs, known).count() == docs.count()


def test_licences_amid_other_text(spark):
    terms = dict(licences.known_licences())
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(terms)
    rows = {f"{place} {name}": text for name, t in terms.items() for place, text in (("whole", t), ("amid", f"Some prose.\n\n{t}\nint main() {{}}"))}
    rows["notice MIT"] = "A story.\nReleased under the MIT License.\nIts end."
    rows["header MIT"] = f"/*\n * Copyright (c) 2020 Me\n *\n * {licences.PERMISSION_MIT.replace(chr(10), chr(10) + ' * ')}\n */\nint x;"
    d = spark.createDataFrame([*rows.items(), ("none", "Unreleased under the MIT Licenses.")], "doc_id string, text string")
    known = spark.createDataFrame(licences.known_licences(), "name string, text string")
    found = {r.doc_id: r.licences for r in licences.match_licences(d, known).collect()}
    assert found == {**{k: [k.split()[1]] for k in rows}, "none": []}
    assert [r.licences for r in licences.match_licences(d.limit(2), known.limit(0)).collect()] == [[], []]


def test_mixing(spark, docs, empty):
    d = spark.range(6000).selectExpr("id AS doc_id", "'four' AS text", "if(id % 6 = 0, 'a', 'b') AS source", "1 AS copy")
    out = mixing.mix_sources(d, {"a": 1, "b": 1}).toPandas()
    assert abs((out.source == "a").mean() - 0.5) < 0.03 and abs(len(out) - 6000) < 300
    again = mixing.mix_sources(d.repartition(5), {"a": 1, "b": 1}).toPandas()
    assert sorted(out.doc_id) == sorted(again.doc_id)
    assert mixing.mix_sources(docs).count() >= 0 and mixing.mix_sources(empty).count() == 0


def encoded(name: str, text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_packing(docs, empty, texts):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    p = packing.pack_documents(docs, name, length=128).toPandas().sort_values(["sequence_id", "offset"])
    assert (p.groupby("sequence_id").length.sum().iloc[:-1] == 128).all()
    assert (p.offset == p.groupby("sequence_id").length.cumsum() - p.length).all()
    for i, g in p[p.doc_id != 4].groupby("doc_id"):
        assert b"".join(map(bytes, g.sort_values("start").ids)) == encoded(name, texts[i], 1)
    assert packing.pack_documents(empty, name).count() == 0


def test_shards(docs, empty, texts):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = id_shards.read_shards(id_shards.write_shards(docs, name)).toPandas().sort_values("start")
    assert (rows.start == rows.n_tokens.cumsum() - rows.n_tokens).all() and len(rows) == len(texts) + 2
    for r in rows.dropna().itertuples():
        assert r.ids_crc32 == zlib.crc32(encoded(name, texts[int(r.doc_id)], 0))
    assert id_shards.read_shards(id_shards.write_shards(empty, name)).count() == 0


def test_perfect_hash():
    keys = np.random.default_rng(2).integers(-(2**62), 2**62, 5000)
    shift = id_shards.build_hash(keys)
    assert sorted(id_shards.slots_of(keys, shift)) == list(range(5000))


def test_sets_meet_in_blocks_not_in_pairs(spark):
    """One common signature and rarer ones: all that share one are in a block together, in far fewer rows than pairs."""
    r, n = random.Random(5), 1500
    held = {0: range(n), **{s: r.sample(range(n + 40), 3) for s in range(1, 60)}}
    rows = [(s, len(nodes), x, 50, x, min(nodes)) for s, nodes in held.items() for x in nodes]
    met = spark.createDataFrame(rows, "signature long, holders long, node long, n_shared long, c long, home long")
    blocks = {}
    for x in similar_sets.compared_blocks(met).collect():
        blocks.setdefault(x.block, set()).add(x.node)
    together = np.zeros((n + 40, n + 40), bool)
    for nodes in map(sorted, blocks.values()):
        together[np.ix_(nodes, nodes)] = True
    assert all(together[np.ix_(list(nodes), list(nodes))].all() for nodes in held.values())
    assert sum(map(len, blocks.values())) < 20 * n
    assert max(map(len, blocks.values())) < 3 * similar_sets.BLOCK_SETS
