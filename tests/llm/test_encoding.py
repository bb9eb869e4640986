"""Words are encoded once whatever marks follow them, with the ids of whole texts."""

from __future__ import annotations

import os
import time

import pytest

from trailhead.llm import encoding
from trailhead.llm.encoding import WordEncoder

# Made up here: marks, apostrophes, special tokens, letters that lower-casing splits, and other blanks.
TEXTS = [
    "", " ", "\n", "a\nb,\nc ,d\n", "a  b\tc", "we'll, don't. 's, a're", "<|endoftext|> a<|endoftext|>b, c|>.",
    "x İstanbul, Iİ y ΑΣ. ΟΔΟΣ! z", "e,́ é, c≠ c", "ab²; ⅷ, ª. ǅx: 한국어, ไทย. कि, a", "\0 a, b",
]


def encoder(name: str) -> WordEncoder:
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(name):
    e = encoder(name)
    ids, sizes = e.encode(TEXTS, 0)
    whole = [[*x.ids, 0] for x in e.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in whole]
    assert ids.tolist() == sum(whole, [])


def test_a_word_is_encoded_once_whatever_follows_it():
    e, seen = encoder("word_bpe_49k.json"), []
    tokenizer = e.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    e.tokenizer = Counted()
    e.encode(["so qworble qworble, qworble. qworble!\nand qworble?"], 0)
    assert "".join(seen).count("qworble") == 1


def test_an_idle_encoder_gives_its_table_back(monkeypatch):
    monkeypatch.setattr(encoding, "IDLE_S", 0.2)
    e = encoder("word_bpe_49k.json")
    first = e.encode(["some words, some more"], 0)[0].tolist()
    assert e.places
    until = time.time() + 10
    while e.places and time.time() < until:
        time.sleep(0.05)
    assert not e.places
    assert e.encode(["some words, some more"], 0)[0].tolist() == first
