"""The trailing-window summary for every sample time: the history a rerun job
would build, computed in one pass.

For each key and each distinct time ``t`` the window is ``(t - length, t]``.
A plain range window over the whole table would put it on one task and make
Spark recompute a sliding frame for every row, so the work is split by time:

* points are first pre-aggregated per ``(key, t)``: count, ratio sum, ratio
  count (partial aggregation, so a hot key does not gather on one task);
* time is cut into buckets of ``length / sub_buckets``; a window ending in
  bucket ``b`` covers part of bucket ``b``, all buckets strictly between
  ``b - sub_buckets`` and ``b``, and part of bucket ``b - sub_buckets``;
* the partial buckets are handled inside one ``(key, bucket)`` partition that
  also holds a copy of the rows of the bucket one window earlier, shifted by
  ``length``; a running frame from either end gives the two partial sums;
* the whole buckets in between come from the small per-bucket table, summed
  within blocks of ``sub_buckets`` buckets.

Only rows of the window itself are ever added up, never subtracted, so an
extreme ratio outside a window leaves its mean exact.

Every frame used is a running frame (unbounded preceding), which Spark
evaluates incrementally. Partition sizes are bounded by the rows of one key in
one bucket, and the per-bucket table of a key by its time span, not its rows.

With keys such as hosts, most buckets would hold a single row, and the copies
and the per-bucket table would be several times the points. There the points
are dealt once by key and slice of time, each slice with the length before it.
Buckets are then as long as the window, which leaves none in between, and no
later step moves rows. What gathers in one task is bounded by a slice of a
key's time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgauge.operators.slices import slice_start, slices_reached
from hostgauge.operators.trailing import DEFAULT_LENGTH

DEFAULT_SUB_BUCKETS = 600
SLICE_LENGTHS = 6
_SUMS = ("n", "s", "c")


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def _micros(length: dt.timedelta) -> int:
    return int(length / dt.timedelta(microseconds=1))


def per_time(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points pre-aggregated per key and distinct time; those without a time stay, as one row per key."""
    return points.groupBy(*keys, "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("s"),
        F.count("ratio").alias("c"),
    )


def _bucket_info(times: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Per target bucket ``b``: sums of the whole buckets in ``(b - k, b)`` and the
    first time after bucket ``b - k``, as rows to merge into bucket ``b``.

    Every window here is partitioned by key and block of ``k`` buckets."""
    buckets = times.groupBy(*keys, "b").agg(
        *[F.sum(x).alias(x) for x in _SUMS], F.min("t").alias("first_t")
    )
    actual = buckets.select(
        *keys, F.col("b").alias("j"), F.col("b").alias("target"), F.lit(1).alias("kind"),
        *_SUMS, "first_t",
    )
    probe = buckets.select(
        *keys, (F.col("b") - k).alias("j"), F.col("b").alias("target"), F.lit(0).alias("kind"),
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("c"),
        F.lit(None).cast("timestamp").alias("first_t"),
    )
    table = actual.unionByName(probe).withColumn("block", _floor_div(F.col("j"), k))
    in_block = Window.partitionBy(*keys, "block").orderBy("j")
    before = in_block.rangeBetween(Window.unboundedPreceding, -1)
    upto = in_block.rangeBetween(Window.unboundedPreceding, 0)
    later_in_block = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.col("j").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_actual = F.col("kind") == 1
    cols = []
    for x in _SUMS:
        head = F.coalesce(F.sum(x).over(before), F.lit(0))
        tail = F.coalesce(F.sum(x).over(later_in_block), F.lit(0))
        cols.append(F.when(is_actual, head).otherwise(F.lit(0)).alias(f"head_{x}"))
        cols.append(F.when(is_actual, F.lit(0)).otherwise(tail).alias(f"tail_{x}"))
    # The first time after bucket b - k lies in the rest of that block (probe
    # row) or else in the first non-empty bucket of b's block up to b.
    cols.append(F.when(~is_actual, F.min("first_t").over(later_in_block)).alias("tail_first"))
    cols.append(F.when(is_actual, F.min("first_t").over(upto)).alias("head_first"))
    return table.select(*keys, F.col("target").alias("b"), *cols)


def trailing_history(
    points: DataFrame,
    keys: Sequence[str] = (),
    length: dt.timedelta = DEFAULT_LENGTH,
    sub_buckets: int | None = None,
) -> DataFrame:
    """For every key and distinct time ``t``: the summary of that key's points
    in ``(t - length, t]`` (first time, ``t``, count, mean of non-NULL ratios).

    ``length`` in microseconds must be a multiple of ``sub_buckets``, which is
    1 with keys and ``DEFAULT_SUB_BUCKETS`` without unless given.
    """
    if not keys:
        return history_from_sums(per_time(points, keys).where("t IS NOT NULL"), keys, length, sub_buckets or DEFAULT_SUB_BUCKETS)
    by = (*keys, "_slice")
    width = SLICE_LENGTHS * _micros(length)
    slices = slices_reached(F.unix_micros("t"), width, _micros(length)).alias("_slice")
    # Points are small in the shuffle but not in memory, so their partitions are not to be merged by size: hence the number.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = points.select(*keys, "t", "ratio", slices).repartition(tasks, *by)
    history = history_from_sums(per_time(dealt, by), by, length, sub_buckets or 1)
    return history.where(F.col("_slice") == slice_start(F.unix_micros("window_end_ts"), width)).drop("_slice")


def _history_by_lengths(sums: DataFrame, keys: Sequence[str], span: int) -> DataFrame:
    """:func:`history_from_sums` with buckets as long as the window.

    A window is then what its own bucket has up to its end, and what the copy of
    the bucket before has after its start.
    """
    at = F.unix_micros("t")
    places = F.inline(
        F.array(
            F.struct(at.alias("v"), F.lit(True).alias("own")),
            F.struct((at + span).alias("v"), F.lit(False).alias("own")),
        )
    )
    rows = sums.select(*keys, "t", *_SUMS, places).withColumn("b", slice_start(F.col("v"), span))
    part = Window.partitionBy(*keys, "b")
    running = (Window.unboundedPreceding, Window.currentRow)
    # Going back, a time comes before the copy at its place, which lies one full length before it, outside its window.
    desc = part.orderBy(F.desc("v"), F.desc("own")).rowsBetween(*running)
    asc = part.orderBy("t").rowsBetween(*running)
    copied = {x: F.coalesce(F.sum(F.when(~F.col("own"), F.col(x))).over(desc), F.lit(0)).alias(f"copied_{x}") for x in _SUMS}
    first = F.min(F.when(~F.col("own"), F.col("t"))).over(desc).alias("copied_first")
    # The copies are done with before the rows are sorted again.
    own = rows.select(*keys, "b", "own", "t", *_SUMS, first, *copied.values()).where("own")
    totals = [(F.sum(x).over(asc) + F.col(f"copied_{x}")).alias(f"total_{x}") for x in _SUMS]
    summed = own.select(*keys, F.coalesce("copied_first", F.min("t").over(asc)).alias("window_start_ts"), "t", *totals)
    return _summaries(summed, keys)


def _summaries(summed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summed.select(
        *keys,
        "window_start_ts",
        F.col("t").alias("window_end_ts"),
        F.col("total_n").alias("points_count"),
        F.when(F.col("total_c") > 0, F.col("total_s") / F.col("total_c")).alias("avg_ratio_in_out"),
    )


def history_from_sums(
    sums: DataFrame,
    keys: Sequence[str] = (),
    length: dt.timedelta = DEFAULT_LENGTH,
    sub_buckets: int = DEFAULT_SUB_BUCKETS,
) -> DataFrame:
    """:func:`trailing_history` over rows already summed per key and time:
    ``t``, ``n`` (rows), ``s`` (ratio sum, 0 when none) and ``c`` (ratio count)."""
    span = _micros(length)
    if span <= 0 or span % sub_buckets:
        raise ValueError("length in microseconds must be a positive multiple of sub_buckets")
    if sub_buckets == 1:
        return _history_by_lengths(sums, keys, span)
    width = span // sub_buckets
    k = sub_buckets
    times = sums.withColumn("b", _floor_div(F.unix_micros("t"), width))
    info = _bucket_info(times, keys, k)

    info_cols = [f"{p}_{x}" for p in ("head", "tail") for x in _SUMS]
    nulls = [F.lit(None).cast("long" if c[-1] != "s" else "double").alias(c) for c in info_cols]
    no_first = [F.lit(None).cast("timestamp").alias(c) for c in ("tail_first", "head_first")]
    own = times.select(
        *keys, "b", F.unix_micros("t").alias("v"), F.lit(1).alias("kind"), *_SUMS, "t", *nulls, *no_first
    )
    copies = times.select(
        *keys, (F.col("b") + k).alias("b"), (F.unix_micros("t") + span).alias("v"), F.lit(0).alias("kind"),
        *_SUMS, "t", *nulls, *no_first,
    )
    infos = info.select(
        *keys, "b", F.lit(None).cast("long").alias("v"), F.lit(2).alias("kind"),
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("c"),
        F.lit(None).cast("timestamp").alias("t"), *info_cols, "tail_first", "head_first",
    )
    rows = own.unionByName(copies).unionByName(infos)

    part = Window.partitionBy(*keys, "b")
    asc = part.orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    desc = part.orderBy(F.col("v").desc(), F.col("kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_own = F.col("kind") == 1
    is_copy = F.col("kind") == 0
    totals = {}
    for x in _SUMS:
        zero = F.lit(0.0) if x == "s" else F.lit(0)
        own_upto = F.sum(F.when(is_own, F.col(x)).otherwise(zero)).over(asc)
        copy_after = F.sum(F.when(is_copy, F.col(x)).otherwise(zero)).over(desc)
        between = F.sum(F.col(f"head_{x}")).over(part) + F.sum(F.col(f"tail_{x}")).over(part)
        totals[x] = own_upto + between + copy_after
    first = F.coalesce(
        F.min(F.when(is_copy, F.col("t"))).over(desc),
        F.max("tail_first").over(part),
        F.max("head_first").over(part),
    )
    summed = rows.select(
        *keys, "kind", "t", first.alias("window_start_ts"),
        *[totals[x].alias(f"total_{x}") for x in _SUMS],
    )
    return _summaries(summed.where(F.col("kind") == 1), keys)
