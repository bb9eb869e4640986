"""Personal data in texts, written plainly or disguised, with its place in the text as it stands."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The first digit comes before the look-behind, so that a search skips to digits.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters, digits and signs that look like an ASCII character, by that character.
LOOKALIKES = {
    "A": "АΑＡ", "B": "ВΒＢ", "C": "СＣ", "E": "ЕΕＥ", "H": "НΗＨ", "I": "ІΙＩ", "K": "КΚＫ", "M": "МΜＭ", "N": "ΝＮ",
    "O": "ОΟＯ", "P": "РΡＰ", "T": "ТΤＴ", "X": "ХΧＸ", "a": "аａ", "c": "сｃ", "e": "еｅ", "i": "іｉ", "j": "јｊ",
    "o": "оοｏ", "p": "рｐ", "s": "ѕｓ", "x": "хｘ", "y": "уｙ", "@": "＠﹫", ".": "．。․", "+": "＋", "-": "‐‑‒–－",
}
PLAIN = {ord(other): sign for sign, others in LOOKALIKES.items() for other in others}
# Fullwidth letters and digits follow ASCII in order; other scripts' digits start at these code points.
PLAIN |= {0xFF01 + k: chr(0x21 + k) for k in range(94)}
PLAIN |= {zero + k: str(k) for zero in (0x0660, 0x06F0, 0x0966, 0x1D7CE, 0x1D7F6) for k in range(10)}

# Digits as words in English, German, French and Spanish, from 0 to 9.
SPELLED = [
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve",
]
DIGIT_OF = {word: str(k) for k, words in enumerate(SPELLED) for word in words.split()}
SPELLED_PARTS = {*DIGIT_OF, *"0123456789"}
_one = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + "|[0-9])"
SPELLED_RUN = re.compile(rf"(?i)\b(?:plus )?{_one}(?:[ ,.-]{{1,2}}{_one}){{6,}}\b")
SPELLED_WORD = re.compile(r"(?i)[^\W\d_]+|[0-9]")
AT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
SPELLED_DOT = r"(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?| dot )"
DOT = rf"(?:{SPELLED_DOT}|\.)"
# The bare word "at" stands before many a name in prose, so it counts only if a dot after it is disguised, too.
HIDDEN_EMAIL = re.compile(
    rf"(?i)(?<=[a-z0-9_%+-])(?:{AT}|\s?@\s?| at (?=[a-z0-9-]+(?:\.[a-z0-9-]+)*{SPELLED_DOT}[a-z0-9]))"
    rf"(?=[a-z0-9-]+(?:{DOT}[a-z0-9-]+)*?{DOT}[a-z]{{2,}}\b)"
)
HIDDEN_DOT = re.compile(rf"(?i)(?<=[a-z0-9]){SPELLED_DOT}(?=[a-z0-9])")
BRACKETED = re.compile(r"[\[({<]\s?(?:at|@|dot|\.)\s?[\])}>]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    hidden: bool = False


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they are written, leftmost and without overlap within a kind."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        # The local part reaches left as far as its characters go, but not into the last address.
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(Span(0, start, end))
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(Span(1, *m.span()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d):
            found.append(Span(2, *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(Span(3, *m.span()))
    return found


def edits_of(text: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with look-alikes replaced one for one, and what else to rewrite: start, end, new text."""
    try:
        text.encode("latin-1")  # holds none of the look-alikes, and most texts stay within it
    except UnicodeEncodeError:
        text = text.translate(PLAIN)
    edits = []
    low = text.lower()
    # One of these stands in all that the two patterns find.
    if "@" in low or " at " in low or " dot " in low or BRACKETED.search(low):
        edits += [(*m.span(), "@") for m in HIDDEN_EMAIL.finditer(text)]
        edits += [(*m.span(), ".") for m in HIDDEN_DOT.finditer(text)]
    # Repeated articles ("un un un") are no number, so at least three different digits are asked for.
    words = low.replace(",", " ").replace(".", " ").replace("-", " ").split()
    spelled = SPELLED_RUN.finditer(text) if len(SPELLED_PARTS.intersection(words)) >= 3 else ()
    for run in spelled:
        words = [w[0].lower() for w in SPELLED_WORD.finditer(run[0])]
        if all(w.isdigit() for w in words) or len(set(words)) < 3:
            continue
        sign = "+" if words[0] == "plus" else ""
        edits.append((*run.span(), sign + "".join(DIGIT_OF.get(w, w) for w in words if w != "plus")))
    return text, sorted(edits)


def hidden_spans(text: str) -> list[Span]:
    """Identifiers that show once disguises are undone, mapped back to the characters that hide them."""
    plain, edits = edits_of(text)
    if not edits and plain == text:
        return []
    # Pieces of the rewritten text with their places in it and in the source.
    parts, there, here, size, done = [], [], [], 0, 0
    for start, end, new in edits:
        if start < done:
            continue
        for piece, source, until in ((plain[done:start], done, start), (new, start, end)):
            if piece:
                parts.append(piece)
                there.append(size)
                here.append((source, until, source != done or piece is new))
                size += len(piece)
        done = end
    parts.append(plain[done:])
    there.append(size)
    here.append((done, len(text), False))
    clear = "".join(parts)

    def source(place: int, last: bool) -> int:
        k = (bisect_left if last else bisect_right)(there, place) - 1
        begin, end, rewritten = here[k]
        return (end if last else begin) if rewritten else begin + place - there[k]

    spans = plain_spans(clear)
    for k, (begin, end, rewritten) in enumerate(here):
        # A number spelled out in words is a phone number without a plus sign, too.
        if rewritten and 9 <= len(parts[k]) <= 15 and parts[k].isdigit():
            spans.append(Span(3, there[k], there[k] + len(parts[k])))
    out = []
    for kind, start, end, _ in spans:
        a, b = source(start, False), source(end, True)
        if text[a:b] != clear[start:end]:
            out.append(Span(kind, a, b, True))
    return out


def personal_spans(text: str | None) -> list[Span]:
    """All spans by kind, then start; a hidden one never overlaps a plain one or an earlier hidden one."""
    if not text:
        return []
    found = plain_spans(text)
    for s in hidden_spans(text):
        if all(s.end <= o.start or o.end <= s.start for o in found):
            found.append(s)
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, spans per kind, the plain spans and all spans.

    ``n_email, n_ip, n_card, n_phone`` count all spans; ``plain`` and ``spans`` list them as comma-joined
    ``kind:start:end`` in code points of the source, end exclusive. Null and empty texts have none.
    Repeated rows stay; columns besides ``doc_id`` and ``text`` are not looked at.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, plain string, spans string")
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = personal_spans(text)
            counts = [sum(s.kind == k for s in spans) for k in range(len(KINDS))]
            names = [(s.hidden, f"{KINDS[s.kind]}:{s.start}:{s.end}") for s in spans]
            rows.append((*counts, ",".join(n for hidden, n in names if not hidden), ",".join(n for _, n in names)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "plain", "spans"])

    return docs.select("doc_id", report("text").alias("_r")).select("doc_id", "_r.*")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """The findings per document with a digest of the plain spans in place of their list."""
    d = find_personal_data(docs)
    return d.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("plain", 256).alias("base_sha256"), "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind in angle brackets.

    Where spans of different kinds overlap, the first in the text names the whole stretch. Null stays null.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, done = [], 0
            for s in sorted(personal_spans(text), key=lambda s: (s.start, -s.end)):
                if s.start >= done:
                    parts += [text[done : s.start], f"<{KINDS[s.kind]}>"]
                done = max(done, s.end)
            out.append("".join(parts) + text[done:] if parts else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))
