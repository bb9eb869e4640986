"""Token ids of whole texts, encoding each distinct word of a task once."""

from __future__ import annotations

import os
import re
import threading
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

# Between two non-blank characters a single space or line break always starts a new word for both tokenizers
# used here, so the parts on its two sides are encoded apart with the same ids as together.
CUT = re.compile(r"(?<=\S) (?=\S)")
RUN = re.compile(r"\s\s")
# So does any of these after a letter. An apostrophe may belong to the word, and ">" to a special token.
MARKS = "!\"#$%&()*+,-./:;<=?@[\\]^`{|}~"
WORDS_AT_ONCE = 100  # encoded as one text
IDLE_S = 5.0  # without texts, after which a table of words is given back


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file, from a table of words that grows up to ``max_words``.

    Spark keeps worker processes for later steps, so the table is emptied once no texts have come for ``IDLE_S``.
    """

    def __init__(self, path: str, max_words: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.largest = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=0)
        self.max_words = max_words
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        # Words end in tokens of their own for one kind of tokenizer, and start with such for the other.
        self.by_end = any(t.endswith("</w>") for t in vocab)
        self.edge = np.zeros(self.largest + 1, bool)
        self.edge[[k for t, k in vocab.items() if (t.endswith("</w>") if self.by_end else t.startswith("Ġ"))]] = True
        self.lock, self.idle = threading.Lock(), None
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        first, total = self.ends[-1], len(ids)
        while first + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[first : first + total] = ids
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ends = np.concatenate([self.ends, first + np.cumsum(sizes)])

    def _known(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words at these places in a row, and how many each has."""
        starts, sizes = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes

    def _learn(self, words: list[str]) -> None:
        """Add words that are not in the table: those with marks at their end from the word and the marks."""
        whole, ended, halves = [], [], []
        for w in words:
            stem = w.rstrip(MARKS)
            if len(stem) < len(w) and stem[-1:].isalpha():
                ended.append(w)
                halves += (stem, w[len(stem) :])
            else:
                whole.append(w)
        whole = [w for w in dict.fromkeys(whole + halves) if w not in self.places]
        self._encode_words([w for w in whole if w[:1] == " " and w[1:].isalpha()])
        self._encode_each([w for w in whole if w not in self.places])
        if ended:
            ids, sizes = self._known(np.fromiter(map(self.places.__getitem__, halves), np.int64, len(halves)))
            self._add(ended, ids, sizes.reshape(-1, 2).sum(1))

    def _encode_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._add(words, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes)

    def _encode_words(self, words: list[str]) -> None:
        """Add words of a space and letters, many to a text, where their edges show in the ids; others stay out."""
        groups = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        added, ids, sizes = [], [], []
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            found = np.array(e.ids, np.uint32)
            edges = np.flatnonzero(self.edge[found])
            if len(edges) == len(group):
                added += group
                ids.append(found)
                sizes.append(np.diff(edges, prepend=-1) if self.by_end else np.diff(edges, append=len(found)))
        if added:
            self._add(added, np.concatenate(ids), np.concatenate(sizes))

    def encode(self, texts: Sequence[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text's followed by ``end_id``, and the texts' lengths."""
        with self.lock:
            if self.idle:
                self.idle.cancel()
            try:
                return self._encode(texts, end_id)
            finally:
                self.idle = threading.Timer(IDLE_S, self._rest)
                self.idle.daemon = True
                self.idle.start()

    def _rest(self) -> None:
        with self.lock:
            self._clear()
            pa.default_memory_pool().release_unused()

    def _encode(self, texts: Sequence[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > self.max_words:
            self._clear()
        parts: list[str] = []
        counts = np.empty(len(texts), np.int64)
        for k, text in enumerate(texts):
            if RUN.search(text):
                own = CUT.split(text)
                own[1:] = [" " + w for w in own[1:]]
            else:
                # The space or line break stays with the word after it.
                own = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if "\0" not in text else [text]
            parts += own
            counts[k] = len(own)
        at = np.fromiter(map(self.places.get, parts, repeat(-1)), np.int64, len(parts))
        if len(missing := np.flatnonzero(at < 0)):
            lost = [parts[k] for k in missing]
            self._learn(list(dict.fromkeys(lost)))
            at[missing] = np.fromiter(map(self.places.__getitem__, lost), np.int64, len(lost))
        ids, sizes = self._known(at)
        # Place of each word's ids in the result: one end id follows every text.
        text_of = np.repeat(np.arange(len(texts)), counts)
        lengths = np.bincount(text_of, sizes, len(texts)).astype(np.int64) + 1
        out = np.full(int(lengths.sum()), end_id, np.uint32)
        ends = np.cumsum(lengths)
        keep = np.ones(len(out), bool)
        keep[ends - 1] = False
        out[keep] = ids
        return out, lengths


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker process's encoder of a file; its table of words serves all tasks of the process."""
    return WordEncoder(path)


def batches(texts: Sequence[str | None], max_chars: int = 2_000_000):
    """Slices of ``texts`` of about ``max_chars`` characters (a longer text is a slice of its own)."""
    first = total = 0
    for k, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > max_chars:
            yield slice(first, k)
            first, total = k, 0
        total += n
    if first < len(texts):
        yield slice(first, len(texts))
