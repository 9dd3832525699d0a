"""The trailing-window traffic ratio and the aggregates around it.

A *point* is one sample reduced to what the window needs: an optional key
(for example the host), its time ``t`` and its in/out ratio ``ratio``. The
window for an anchor ``A`` holds the points with ``A - length < t <= A``; the
anchor is the newest time, not the clock. The summary reports the observed
first and last time, the number of points (NULL ratios included) and the mean
of the non-NULL ratios: a mean of ratios, not a ratio of sums.

Scale notes. The global job takes the anchor with one scalar aggregate (a
partial max per task), then filters with literal bounds, so a caller-supplied
``narrow`` predicate can reach the Parquet scan and skip row groups. Per-key
anchors come from a partial aggregate too; the anchor table is written to the
checkpoint folder and Spark picks the join by its size in bytes. Adaptive
execution splits a hot key's rows, and sums are partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import bytes_to_mb, parse_sample_time, safe_ratio
from hostgauge.operators.samples import near_range
from hostgauge.schema import EVENT_DATE, SUMMARY_COLUMNS
from hostgauge.session import checkpoint_root

DEFAULT_LENGTH = dt.timedelta(minutes=10)

Narrow = Callable[[DataFrame, dt.datetime, dt.datetime], DataFrame]


def _interval(length: dt.timedelta) -> Column:
    micros = int(length / dt.timedelta(microseconds=1))
    return F.make_dt_interval(secs=F.lit(micros / 1_000_000).cast("decimal(18,6)"))


def sample_points(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Points from sample rows (text ``timestamp`` and the two MB counters).

    The raw text is kept as ``time_text``, and the day of a table stored by day,
    so that :func:`text_time_narrow` can filter on them before parsing.
    """
    return samples.select(
        *keys,
        parse_sample_time("timestamp").alias("t"),
        safe_ratio("net_in_total_mb", "net_out_total_mb").alias("ratio"),
        F.col("timestamp").alias("time_text"),
        *[c for c in samples.columns if c == EVENT_DATE],
    )


def counter_points(counters: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Points from raw readings: counters become MB as the producer rounds them."""
    return counters.select(
        *keys,
        F.col("ts").alias("t"),
        safe_ratio(bytes_to_mb("net_recv_bytes"), bytes_to_mb("net_sent_bytes")).alias("ratio"),
    )


def text_time_narrow(points: DataFrame, lower: dt.datetime, upper: dt.datetime) -> DataFrame:
    """Pushable bounds on the time text and day of :func:`sample_points`."""
    return near_range(points, lower, upper, "time_text")


def time_narrow(points: DataFrame, lower: dt.datetime, upper: dt.datetime) -> DataFrame:
    """Pushable bounds on a stored timestamp column ``t``."""
    return points.where((F.col("t") > F.lit(lower)) & (F.col("t") <= F.lit(upper)))


def summarize(
    window_points: DataFrame, keys: Sequence[str] = (), inside: Column | None = None
) -> DataFrame:
    """First and last time, point count and mean ratio, per key or overall.

    ``inside`` restricts the summary to the points where it holds. It is
    applied inside the aggregates rather than as a filter, so the time is
    computed once per row by the projection below the aggregate.
    """
    t, ratio = F.col("t"), F.col("ratio")
    if inside is not None:
        t, ratio = F.when(inside, t), F.when(inside, ratio)
        count = F.count_if(inside)
    else:
        count = F.count(F.lit(1))
    aggs = [
        F.min(t).alias("window_start_ts"),
        F.max(t).alias("window_end_ts"),
        count.alias("points_count"),
        F.avg(ratio).alias("avg_ratio_in_out"),
    ]
    if keys:
        return window_points.groupBy(*keys).agg(*aggs)
    return window_points.agg(*aggs)


def newest_time(points: DataFrame) -> dt.datetime | None:
    """The anchor: the greatest time over all points (one scalar to the driver),
    as an aware UTC datetime. Of a table stored by day only the last day's times are read."""
    if EVENT_DATE in points.columns:
        last = points.agg(F.max(EVENT_DATE)).first()[0]
        points = points.where(F.col(EVENT_DATE) == F.lit(last))
    value = points.agg(F.max("t")).first()[0]
    return None if value is None else value.astimezone(dt.timezone.utc)


def _in_window(lower: Column, upper: Column) -> Column:
    return (F.col("t") > lower) & (F.col("t") <= upper)


def trailing_summary(
    points: DataFrame,
    keys: Sequence[str] = (),
    length: dt.timedelta = DEFAULT_LENGTH,
    anchor: dt.datetime | None = None,
    narrow: Narrow | None = None,
) -> DataFrame:
    """The trailing-window summary, overall or per key.

    Without keys the anchor is ``anchor`` when given (a backfill; the reported
    end is then the newest time observed in the window) or else the newest
    time. No row is returned when there is no time or the window is empty.
    With keys each key is anchored at its own newest time; keys without a time
    give no row. Keys compare exactly, and a NULL key is a group of its own.
    """
    if keys:
        return _keyed_summary(points, keys, length)
    if anchor is None:
        anchor = newest_time(points)
    if anchor is None:
        return summarize(points.where(F.lit(False))).where(F.lit(False))
    lower = anchor - length
    if narrow is not None:
        points = narrow(points, lower, anchor)
    inside = _in_window(F.lit(lower), F.lit(anchor))
    return summarize(points, inside=inside).where(F.col("points_count") > 0)


def key_anchors(points: DataFrame, keys: Sequence[str], length: dt.timedelta) -> DataFrame:
    """Each key's newest time and nominal window start; keys with no time give no row."""
    return (
        points.groupBy(*keys)
        .agg(F.max("t").alias("anchor"))
        .where(F.col("anchor").isNotNull())
        .withColumn("window_start", F.col("anchor") - _interval(length))
    )


def join_anchors(
    points: DataFrame, anchors: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Attach each key's anchor to its points (NULL keys match each other).

    The anchor table is materialised in the checkpoint folder. Spark broadcasts
    it while its bytes are under the session's threshold; beyond that the join
    shuffles and adaptive execution splits hot keys. ``how="left"`` keeps points
    whose key has no anchor.
    """
    checkpoint_root(points.sparkSession)
    side = anchors.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        "anchor",
        "window_start",
    ).checkpoint(eager=True)
    cond = None
    for i, k in enumerate(keys):
        c = points[k].eqNullSafe(side[f"_key_{i}"])
        cond = c if cond is None else cond & c
    return points.join(side, cond, how).drop(*[f"_key_{i}" for i in range(len(keys))])


def _keyed_summary(points: DataFrame, keys: Sequence[str], length: dt.timedelta) -> DataFrame:
    anchors = key_anchors(points, keys, length)
    joined = join_anchors(points, anchors, keys)
    window = joined.where(_in_window(F.col("window_start"), F.col("anchor")))
    return summarize(window, keys).select(*keys, *SUMMARY_COLUMNS)


def window_bounds(
    points: DataFrame, keys: Sequence[str] = (), length: dt.timedelta = DEFAULT_LENGTH
) -> DataFrame:
    """The anchor (newest time) and the nominal window start, overall or per key."""
    if keys:
        return key_anchors(points, keys, length)
    return (
        points.agg(F.max("t").alias("anchor"))
        .where(F.col("anchor").isNotNull())
        .withColumn("window_start", F.col("anchor") - _interval(length))
    )


def range_summary(points: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The summary of the points with ``start < t <= end``: always exactly one row."""
    if "time_text" in points.columns:
        points = text_time_narrow(points, start, end)
    return summarize(points, inside=_in_window(F.lit(start), F.lit(end)))


def row_counts(points: DataFrame, length: dt.timedelta = DEFAULT_LENGTH) -> DataFrame:
    """All rows and the rows inside the trailing window of the newest time."""
    anchor = newest_time(points)
    if anchor is None:
        in_window = F.lit(False)
    else:
        in_window = _in_window(F.lit(anchor - length), F.lit(anchor))
    return points.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(in_window).alias("window_rows"),
    )


def row_counts_by_key(
    points: DataFrame, keys: Sequence[str], length: dt.timedelta = DEFAULT_LENGTH
) -> DataFrame:
    """Per key: all rows, rows with a time, rows in that key's trailing window."""
    anchors = key_anchors(points, keys, length)
    joined = join_anchors(points, anchors, keys, how="left")
    in_window = _in_window(F.col("window_start"), F.col("anchor"))
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.col("t")).alias("timed_rows"),
        F.count_if(F.coalesce(in_window, F.lit(False))).alias("window_rows"),
    )


def earliest(points: DataFrame, n: int) -> DataFrame:
    """The ``n`` points with the least times, NULL times first (a top-n report)."""
    return points.orderBy(F.col("t").asc_nulls_first()).limit(n)
