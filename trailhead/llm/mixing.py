"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Uniform numbers come from the upper 53 bits of a hash, the precision of a double.
UNIT_BITS = 53


def uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone."""
    high = F.shiftrightunsigned(F.xxhash64(*parts), 64 - UNIT_BITS)
    return (high.cast("double") + 0.5) / F.lit(float(2**UNIT_BITS))


def poisson_table(rate: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson distribution, up to where it equals 1 in doubles."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    # Each step carries log(k!) and the sum so far; logarithms keep large rates from underflowing.
    steps = F.aggregate(
        F.sequence(F.lit(0), last),
        F.struct(F.lit(0.0).alias("log_fact"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("cdf")),
        lambda s, k: _poisson_step(s, k, rate),
    )
    return steps["cdf"]


def _poisson_step(s: Column, k: Column, rate: Column) -> Column:
    log_fact = s["log_fact"] + F.when(k > 0, F.log(k.cast("double"))).otherwise(0.0)
    total = s["sum"] + F.exp(k * F.log(rate) - rate - log_fact)
    return F.struct(log_fact.alias("log_fact"), total.alias("sum"), F.array_append(s["cdf"], total).alias("cdf"))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """Per source: ``_source``, documents, characters and the mean number of copies of a document.

    With ``weights`` each source's share of the mixed characters is its weight over their sum, and
    a source without a weight goes. Without, shares follow size to the power ``flatten``, which
    raises small sources over large ones. The mixture is as large as the sources that take part.
    """
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(
        F.count(F.lit(1)).alias("_docs"), F.sum(F.coalesce(F.char_length("text"), F.lit(0))).alias("_chars")
    )
    if weights is None:
        wanted = F.pow(F.col("_chars").cast("double"), F.lit(flatten))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        wanted = F.coalesce(F.get(F.map_values(F.map_filter(F.create_map(*pairs), lambda k, _: k == F.col("_source"))), F.lit(0)), F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.withColumn("_wanted", wanted).filter("_chars > 0 AND _wanted > 0")
    total = sizes.agg(F.sum("_wanted").alias("_w"), F.sum("_chars").alias("_c"))
    share = F.col("_wanted") / F.col("_w") * F.col("_c") / F.col("_chars")
    return sizes.join(F.broadcast(total)).select("_source", "_docs", "_chars", share.alias("_rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    seed: int = 1,
    max_broadcast: int = 10_000,
) -> DataFrame:
    """Replicate documents so that sources reach their target weights, in globally shuffled order.

    A document appears N times, N drawn from a Poisson distribution with its source's mean rate by
    inverting it at a number hashed from seed, doc_id and text: every run and every retried task draws
    the same. Returns the columns of ``docs`` and ``copy`` (from 0; replaces one of that name).
    Rows are dealt over all partitions by hash and sorted by it within each.

    A null source is a source like any other without ``weights`` and goes with them. Sources whose
    texts are all null or empty have no characters to weigh and go. Whole repeats of a row draw
    the same number. An empty table or no positive weight gives no rows.
    """
    names = [c for c in docs.columns if c != "copy"]
    rates = source_rates(docs, weights, flatten).withColumn("_cdf", poisson_table(F.col("_rate")))
    rates = rates.select("_source", "_cdf")
    # Source counts are small in practice but not bounded, so the side is broadcast by its size.
    if rates.limit(max_broadcast + 1).count() <= max_broadcast:
        rates = F.broadcast(rates)
    d = docs.select(*names).join(rates, F.col("source").eqNullSafe(F.col("_source")))
    u = uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    d = d.withColumn("_u", u)
    d = d.withColumn("_n", F.size(F.filter("_cdf", lambda c: c < F.col("_u")))).filter("_n > 0")
    d = d.select(*names, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("copy"))
    d = d.withColumn("_order", F.xxhash64(F.lit(seed + 1), "doc_id", "source", "copy"))
    return d.repartition("_order").sortWithinPartitions("_order").drop("_order")
