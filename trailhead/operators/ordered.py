"""Order-dependent window work that stays parallel when one group holds a large share of rows.

A plain ``Window.partitionBy('file')`` sends every point of a file to one task; an
always-on logger file can hold a tenth of an archive. The helpers here split each
group into *buckets*, a column that never decreases along the requested order
(an hour of time, a run of positions), so the window runs per ``(group, bucket)``.
A small per-bucket table, one row per bucket, carries what crosses bucket edges.

``global_rank`` numbers rows inside groups of any size by range partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhead.functions.timefn import floor_time
from trailhead.session import job_dir

_NULL_BUCKET_BASE = -(2**62)
_BKT = "_bkt"
# Rows that a task sorts or compares at a time where their number is set by the size of the table.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """The number of partitions that keeps a task to about ``ROWS_PER_TASK`` of ``rows``, one per core at least.

    A fixed number would let the memory of a task grow with the table. ``rows`` are counted, so they
    should be cheap to make, like those of a stored table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def time_order_bucket(time_col, seq_col="seq", seconds: int = 3600, seq_chunk: int = 100_000) -> Column:
    """Bucket for the order (time ascending, nulls first, then seq).

    Timed rows fall in epoch-aligned slots of ``seconds``; untimed rows, which sort
    first and in ``seq`` order, fall in runs of ``seq_chunk`` positions below every slot.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    s = F.col(seq_col) if isinstance(seq_col, str) else seq_col
    return F.when(
        t.isNull(), F.lit(_NULL_BUCKET_BASE) + F.floor(s / F.lit(seq_chunk)).cast("bigint")
    ).otherwise(F.floor(F.unix_micros(t) / F.lit(seconds * 1_000_000)).cast("bigint"))


def time_order_keys(time_col="time", seq_col="seq") -> list[Column]:
    """Non-null sort keys for (time ascending, nulls first, then seq)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return [F.coalesce(F.unix_micros(t), F.lit(-(2**63))), F.col(seq_col)]


def seq_bucket(seq_col="seq", seq_chunk: int = 100_000) -> Column:
    """Bucket for document order: runs of ``seq_chunk`` positions."""
    return F.floor(F.col(seq_col) / F.lit(seq_chunk)).cast("bigint")


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    carry: Sequence[str],
    dedupe: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev`` (a struct of ``carry``) from the previous row of the same group.

    ``order`` must be non-null and unique within a group; ``bucket`` must not
    decrease along it. ``prev`` is null for the first row of a group. When
    ``dedupe`` is given, rows equal in ``group + dedupe`` are reduced to one
    inside the same shuffle. ``partitions`` is the number of tasks of that shuffle.
    """
    group = list(group)
    okeys = [f"_o{i}" for i in range(len(order))]
    d = df.withColumn(_BKT, bucket)
    for k, o in zip(okeys, order):
        d = d.withColumn(k, o)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    if dedupe or partitions:
        d = d.repartition(*([partitions] if partitions else []), *group, _BKT)
    if dedupe:
        d = d.dropDuplicates([*group, _BKT, *dedupe])
    w = Window.partitionBy(*group, _BKT).orderBy(*okeys)
    d = d.withColumn("_in", F.lag(packed).over(w))
    # The per-bucket last row is taken after the window, on the partitioning the window
    # already has, so the input is shuffled once and its upstream work runs once.
    last = d.groupBy(*group, _BKT).agg(F.max_by(packed, F.struct(*okeys)).alias("_last"))
    edge = last.select(
        *group,
        _BKT,
        F.lag("_last").over(Window.partitionBy(*group).orderBy(_BKT)).alias("_edge"),
    )
    out = d.join(edge, [*group, _BKT], "left").withColumn("prev", F.coalesce("_in", "_edge"))
    return out.drop("_in", "_edge", _BKT, *okeys)


def with_known(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column, known: Column, carry: Sequence[str]
) -> DataFrame:
    """Add ``before`` and ``after``: structs of ``carry`` from the nearest rows of the group where ``known`` holds.

    A known row is its own nearest one. ``order`` and ``bucket`` are as for ``with_previous``.
    """
    group = list(group)
    okeys = [f"_o{i}" for i in range(len(order))]
    d = df.withColumn(_BKT, bucket).withColumns(dict(zip(okeys, order)))
    d = d.withColumn("_known", F.when(known, F.struct(*carry)))
    rows = Window.partitionBy(*group, _BKT)
    # Looking ahead is looking back in the opposite order; a frame up to the end would be read anew for each row.
    back, ahead = (rows.orderBy(*o).rowsBetween(Window.unboundedPreceding, 0) for o in (okeys, [F.desc(k) for k in okeys]))
    nearest = F.last("_known", ignorenulls=True)
    d = d.withColumn("_b", nearest.over(back)).withColumn("_a", nearest.over(ahead))
    place = F.when(F.col("_known").isNotNull(), F.struct(*okeys))
    ends = d.groupBy(*group, _BKT).agg(F.min_by("_known", place).alias("_first"), F.max_by("_known", place).alias("_last"))
    buckets = Window.partitionBy(*group).orderBy(_BKT)
    edges = ends.select(
        *group, _BKT,
        F.last("_last", ignorenulls=True).over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_eb"),
        F.first("_first", ignorenulls=True).over(buckets.rowsBetween(1, Window.unboundedFollowing)).alias("_ea"),
    )
    out = d.join(edges, [*group, _BKT], "left")
    out = out.withColumn("before", F.coalesce("_b", "_eb")).withColumn("after", F.coalesce("_a", "_ea"))
    return out.drop("_b", "_a", "_eb", "_ea", "_known", _BKT, *okeys)


def with_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group along ``order``.

    Rows must already be unique; ``bucket`` must not decrease along ``order``. ``partitions``
    is the number of tasks that number the rows.
    """
    group = list(group)
    okeys = [f"_o{i}" for i in range(len(order))]
    d = df.withColumn(_BKT, bucket)
    for k, o in zip(okeys, order):
        d = d.withColumn(k, o)
    if partitions:
        d = d.repartition(partitions, *group, _BKT)
    counts = d.groupBy(*group, _BKT).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, _BKT, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*group, _BKT).orderBy(*okeys)
    d = d.withColumn("_local", F.row_number().over(w) - 1)
    out = d.join(offsets, [*group, _BKT], "left").withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint"))
    return out.drop("_local", "_off", _BKT, *okeys)


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column, totals: dict[str, Column]
) -> DataFrame:
    """Add running totals along ``order`` within a group, the row itself included.

    ``order`` and ``bucket`` are as for ``with_previous``; ``totals`` maps new names to what is summed.
    """
    group, names = list(group), list(totals)
    okeys = [f"_o{i}" for i in range(len(order))]
    d = df.withColumn(_BKT, bucket).withColumns(dict(zip(okeys, order))).withColumns(totals)
    sums = d.groupBy(*group, _BKT).agg(*[F.sum(c).alias(c) for c in names])
    earlier = Window.partitionBy(*group).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, _BKT, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in names])
    rows = Window.partitionBy(*group, _BKT).orderBy(*okeys).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({c: F.sum(c).over(rows) for c in names}).join(sums, [*group, _BKT])
    d = d.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in names})
    return d.drop(_BKT, *okeys, *[f"_before_{c}" for c in names])


def global_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """1-based ``row_number`` within ``group`` along ``order``, for groups of any size.

    Rows are range-partitioned on ``group + order``, numbered inside each partition, and
    shifted by the row counts of earlier partitions of the same group. The partitioned rows
    are written once with their partition's number: range boundaries are sampled anew whenever
    a plan runs, so counts and rows must come from the same run. The offset table has at
    most one row per partition and group. ``order`` must make rows unique within a group.
    """
    group = list(group)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    okeys = [f"_o{i}" for i in range(len(order))]
    d = df
    for k, o in zip(okeys, order):
        d = d.withColumn(k, F.col(o) if isinstance(o, str) else o)
    r = d.repartitionByRange(n, *[F.col(g) for g in group], *[F.col(k) for k in okeys]).withColumn(
        "_pid", F.spark_partition_id()
    )
    out = job_dir(spark, "ranked_rows")
    r.write.parquet(out)
    r = spark.read.parquet(out)
    w = Window.partitionBy("_pid", *group).orderBy(*okeys)
    local = r.withColumn("_local", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("_pid", *group))
    )
    counts = local.groupBy("_pid", *group).agg(F.max("_cnt").alias("_cnt"))
    before = (
        Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        if group
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets) if not group else offsets, ["_pid", *group], "left")
    out = out.withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint"))
    return out.drop("_pid", "_local", "_cnt", "_off", *okeys)


def valid_time_col(name: str = "time") -> Column:
    return floor_time(name)


def flag_repeats(df: DataFrame, name: str = "_repeat", slice_rows: int = 100_000) -> DataFrame:
    """Every row of ``df`` with boolean ``name``: false for one copy of each distinct row, true for the rest.

    Whole copies are counted with a map-side combined ``groupBy`` instead of a
    window over all columns, so a row repeated a billion times never lands in one
    task. The repeats of a group are re-emitted in slices of ``slice_rows``, and the
    slices are spread over tasks before they are expanded.
    """
    cols = df.columns
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = g.drop("_n").withColumn(name, F.lit(False))
    extra = g.filter(F.col("_n") > 1).withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 2) / F.lit(slice_rows))))
    )
    extra = extra.repartition("_slice", *cols)
    size = F.least(F.lit(slice_rows).cast("bigint"), F.col("_n") - 1 - F.col("_slice") * F.lit(slice_rows))
    extra = extra.withColumn("_one", F.explode(F.array_repeat(F.lit(True), size.cast("int"))))
    repeats = extra.select(*cols, F.col("_one").alias(name))
    return first.unionByName(repeats)
