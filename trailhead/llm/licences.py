"""Known licences and licence notices, found wherever they stand in a text."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that the SPDX matching guidelines treat as equal, after lower-casing.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "per cent": "percent",
    "analogue": "analog",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "v 2 0": "version 2 0",
    "https": "http",
}


# Short permissive licences and the notices that stand in for long ones, by SPDX identifier.
PERMISSION_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
DISCLAIMER_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
GRANT_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
KNOWN = [
    ("MIT", f"MIT License\n\n{PERMISSION_MIT}"),
    ("MIT", PERMISSION_MIT),
    ("MIT", "Released under the MIT License."),
    ("ISC", f"{GRANT_ISC}, provided that the above copyright notice and this permission notice appear in all copies.\n{DISCLAIMER_ISC}"),
    ("0BSD", f"{GRANT_ISC}.\n{DISCLAIMER_ISC}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, punctuation and extra blanks, one spelling per word."""
    t = F.lower(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|all rights reserved)[^\n]*$", " ")
    t = F.concat(F.lit(" "), F.regexp_replace(t, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in EQUIVALENT.items():
        t = F.replace(t, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(t, " {2,}", " "))


def known_licences() -> list[tuple[str, str]]:
    """Names and texts of the built-in licences: ``KNOWN`` and the terms of the long ones.

    The terms leave out title, preamble and appendix, which copies of a licence often lack or change.
    """
    files = resources.files(__package__).joinpath("licence_texts").iterdir()
    terms = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}
    known = [*KNOWN, *sorted(terms.items())]
    # The BSD licences are a family: with or without the third clause, numbered or with bullets, by holder.
    three = terms["BSD-3-Clause"]
    for name, text in (("BSD-3-Clause", three), ("BSD-2-Clause", re.sub(r"(?s)3\. Neither.*?permission\.\n", "", three))):
        for holder in ("COPYRIGHT HOLDER", "COPYRIGHT OWNER", "AUTHOR", "REGENTS"):
            one = text.replace("SHALL THE COPYRIGHT HOLDER", f"SHALL THE {holder}")
            if holder in ("AUTHOR", "REGENTS"):
                one = one.replace("BY THE COPYRIGHT HOLDERS", f"BY THE {holder}")
            if holder == "REGENTS":
                one = one.replace("the copyright holder nor", "the University nor")
            known += [(name, one), (name, re.sub(r"(?m)^\d\. ", "* ", one))]
    return list(dict.fromkeys(known))


def match_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, digest, licences``: per document, the names of the licences whose text it holds.

    ``licences`` has ``name`` and ``text``. A document holds a licence when the licence's canonical form
    stands in the document's, at word boundaries: as the whole text, or before, after or amid other text.
    ``digest`` is that of the document's canonical form. ``licences`` is an empty array where none
    matches, sorted and without repeats. Null, empty and punctuation-only texts have a null digest and
    match nothing. Repeated rows stay; other columns of ``docs`` are not looked at.

    Every document is searched for every licence, so time grows with the number of licences.
    """
    padded = lambda form: F.concat(F.lit(" "), form, F.lit(" "))
    known = licences.select("name", canonical(F.col("text")).alias("_form")).filter("_form != ''").distinct()
    known = known.agg(F.collect_list(F.struct("name", padded(F.col("_form")).alias("form"))).alias("_known"))
    d = docs.select("doc_id", canonical(F.col("text")).alias("_form"))
    d = d.select("doc_id", F.when(F.col("_form") != "", F.sha2("_form", 256)).alias("digest"), padded(F.col("_form")).alias("_form"))
    d = d.crossJoin(F.broadcast(known))
    held = F.filter("_known", lambda x: F.contains(F.col("_form"), x["form"]))
    return d.select("doc_id", "digest", F.array_sort(F.array_distinct(F.transform(held, lambda x: x["name"]))).alias("licences"))
