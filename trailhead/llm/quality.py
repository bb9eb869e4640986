"""Quality verdicts from the distance between a document and its language's reference histograms.

Everything here is a column expression, so documents never leave the JVM and are never shuffled:
only per-language totals and word counts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.llm.components import save

# Character classes of the histogram: lower-case letters a-z, blanks, capitals A-Z, digits,
# the symbols #*$%&|<>, other ASCII punctuation, everything else.
N_CLASSES = 7
MADE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MADE += ["base_failed", "class_distance", "word_distance", "kept"]


def words_of(text: Column) -> Column:
    r"""Runs of anything but the blanks [\x20\x09-\x0D]; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add ``_words`` (array), ``_classes`` (characters per class) and the counts of words and symbols.

    The first pattern strips nine tenths of a prose text, so the passes after it are short.
    """
    d = docs.withColumn("_words", words_of(F.col("text")))
    strip = lambda c, pattern: F.regexp_replace(c, pattern, "")
    d = d.withColumn("_t0", F.coalesce("text", F.lit(""))).withColumn("_t1", strip("_t0", "[a-z\\x20]+"))
    d = d.withColumn("_t2", strip("_t1", r"\s+")).withColumn("_t3", strip("_t2", "[A-Z]+"))
    d = d.withColumn("_t4", strip("_t3", "[0-9]+")).withColumn("_t5", strip("_t4", "[#*$%&|<>]+"))
    d = d.withColumn("_t6", strip("_t5", "[!-~]+"))
    n = [F.char_length(f"_t{i}").cast("long") for i in range(7)]
    solid = F.char_length(F.array_join("_words", "")).cast("long")
    classes = [solid - n[2], n[0] - solid, n[2] - n[3], n[3] - n[4], n[4] - n[5], n[5] - n[6], n[6]]
    return d.withColumns(
        {
            "_classes": F.array(*classes),
            "n_words": F.size("_words").cast("long"),
            "word_chars": solid,
            "n_symbols": n[4] - n[5],
        }
    ).drop(*[f"_t{i}" for i in range(7)])


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))
    return F.coalesce((F.size(lines) - F.size(F.array_distinct(lines))).cast("long"), F.lit(0).cast("long"))


def with_repeated_words(d: DataFrame, span: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of ``span`` words that occur twice or more.

    Each window's hash gives up its low bits to its position, so that one sort of plain longs
    brings equal windows together; neighbours are compared by their whole hashes. The covered
    words follow from the gaps between the repeated positions.
    """
    grams = F.transform(
        F.when(F.size("_words") > span, F.sequence(F.lit(0), F.size("_words") - span)),
        lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(span)]),
    )
    d = d.withColumn("_grams", grams)
    d = d.withColumn("_low", F.expr("shiftleft(1L, CAST(ceil(log2(size(_words) + 1)) AS INT)) - 1"))
    packed = F.transform("_grams", lambda h, i: h.bitwiseAND(F.expr("~_low")).bitwiseOR(i.cast("long")))
    d = d.withColumn("_sorted", F.sort_array(packed))
    d = d.withColumn(
        "_at",
        F.expr(
            """sort_array(flatten(filter(transform(_sorted, (x, j) ->
                 CASE WHEN j > 0 AND (x ^ get(_sorted, j - 1)) BETWEEN 0 AND _low
                       AND get(_grams, CAST(x & _low AS INT)) = get(_grams, CAST(get(_sorted, j - 1) & _low AS INT))
                      THEN array(get(_sorted, j - 1) & _low, x & _low) END), p -> p IS NOT NULL)))"""
        ),
    )
    # A window between two equal ones is listed twice; its second entry covers no further word.
    covered = F.expr(
        f"""aggregate(transform(_at, (p, j) -> least({span}L, coalesce(get(_at, j + 1) - p, {span}L))),
                      0L, (total, n) -> total + n)"""
    )
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "_grams", "_sorted", "_low", "_at"
    )


def language_references(
    docs: DataFrame, n_common: int = 64, max_letters: int = 5, min_words: int = 1000
) -> DataFrame:
    """One row per language: shares of the character classes and of its most frequent short words.

    Covers every document. Words of up to ``max_letters`` characters are counted, which in
    alphabetic languages hold nearly all function words. Languages with fewer than
    ``min_words`` words get no reference: their histogram would show chance. Other languages play no part.
    """
    d = with_text_counts(docs.select(F.col("lang").alias("_lang"), "text").filter("_lang IS NOT NULL"))
    totals = d.groupBy("_lang").agg(
        F.sum("n_words").alias("_n"), *[F.sum(F.get("_classes", F.lit(i))).alias(f"_c{i}") for i in range(N_CLASSES)]
    )
    chars = sum((F.col(f"_c{i}") for i in range(N_CLASSES)), F.lit(0))
    totals = totals.filter((F.col("_n") > 0) & (F.col("_n") >= min_words))
    short = F.filter(words_of(F.col("text")), lambda w: F.char_length(w) <= max_letters)
    counts = docs.select(F.col("lang").alias("_lang"), F.explode(short).alias("w")).groupBy("_lang", "w").count()
    first = Window.partitionBy("_lang").orderBy(F.desc("count"), "w")
    top = counts.withColumn("r", F.row_number().over(first)).filter(F.col("r") <= n_common)
    top = top.groupBy("_lang").agg(F.sort_array(F.collect_list(F.struct("w", "count"))).alias("_top"))
    return totals.join(top, "_lang").select(
        "_lang",
        F.array(*[F.col(f"_c{i}") / chars for i in range(N_CLASSES)]).alias("_ref_classes"),
        F.col("_top.w").alias("_ref_words"),
        F.transform("_top", lambda x: x["count"] / F.col("_n")).alias("_ref_shares"),
    )


def _term(p: Column, q: Column) -> Column:
    """One bin of the Jensen-Shannon divergence in bits."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return (half(p, q) + half(q, p)) / 2


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def judge_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    min_words: int = 50,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.9,
    min_words_histogram: int = 100,
) -> DataFrame:
    """Every document with its counts, distances and verdict.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, word_distance, kept``; a column of ``docs`` with one of these names is replaced.
    ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated three-word
    windows. Otherwise a document goes when its character classes lie further than
    ``max_class_distance`` from its language's reference, or its common words further than
    ``max_word_distance`` of what a text with none of them has (judged from ``min_words_histogram``
    words on: short texts miss common words by chance). Distances are Jensen-Shannon distances in [0, 1].

    Null and empty texts have no words and fail. A null language or one of few words has no reference:
    its distances are null and only the base rules count. Repeated rows are judged alike.
    """
    # Once saved, the table's size is known: up to thousands of languages it is broadcast.
    refs = save(language_references(docs) if references is None else references, "language_references")
    refs = refs.withColumn("_longest", F.array_max(F.transform("_ref_words", F.char_length)))
    d = with_repeated_words(with_text_counts(docs.drop(*MADE)))
    d = d.withColumn("n_dup_lines", repeated_lines(F.col("text")))
    d = d.join(refs, d["lang"] == refs["_lang"], "left").drop("_lang")
    # Short words sorted: equal ones form runs, and a run's length is that word's count.
    d = d.withColumn("_short", F.sort_array(F.filter("_words", lambda w: F.char_length(w) <= F.col("_longest")))).drop("_words")
    d = d.withColumn("_chars", F.aggregate("_classes", F.lit(0).cast("long"), lambda total, n: total + n))
    by_class = F.zip_with("_classes", "_ref_classes", lambda n, q: _term(n / F.col("_chars"), q))
    d = d.withColumn(
        "_starts",
        F.expr("""filter(transform(_short, (w, j) ->
                    CASE WHEN j = 0 OR w != get(_short, j - 1) THEN j END), j -> j IS NOT NULL)"""),
    )
    d = d.withColumn(
        "_runs",
        F.expr("""filter(transform(_starts, (j, k) -> struct(
                    (coalesce(get(_starts, k + 1), size(_short)) - j) / n_words AS p,
                    get(_ref_shares, CAST(array_position(_ref_words, get(_short, j)) AS INT) - 1) AS q)),
                  r -> r.q IS NOT NULL)"""),
    )
    known, seen = _sum(F.col("_ref_shares")), _sum(F.col("_runs.q"))
    rest = _term(1 - _sum(F.col("_runs.p")), F.greatest(1 - known, F.lit(0.0)))
    by_word = _sum(F.transform("_runs", lambda r: _term(r["p"], r["q"]))) + (known - seen) / 2 + rest
    # A text with none of the common words has only the last bin, whose size depends on the language.
    none = known / 2 + _term(F.lit(1.0), F.greatest(1 - known, F.lit(0.0)))
    root = lambda x: F.sqrt(F.greatest(F.lit(0.0), x))
    d = d.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "class_distance": F.when(F.col("_ref_shares").isNotNull() & (F.col("_chars") > 0), root(_sum(by_class))),
            "word_distance": F.when(
                F.col("_ref_shares").isNotNull() & (F.col("n_words") >= min_words_histogram), root(by_word)
            ),
        }
    )
    near = F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True)) & F.coalesce(
        F.col("word_distance") <= max_word_distance * root(none), F.lit(True)
    )
    d = d.withColumn("kept", ~F.col("base_failed") & near)
    return d.select(*[c for c in docs.columns if c not in MADE], *MADE)
