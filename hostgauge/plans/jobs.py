"""The batch job of the project: the trailing traffic ratio, appended to a result table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hostgauge.operators.trailing import (
    DEFAULT_LENGTH,
    newest_time,
    sample_points,
    text_time_narrow,
    trailing_summary,
)
from hostgauge.schema import SUMMARY_COLUMNS
from hostgauge.sources.catalog import append_by_name
from hostgauge.sources.tables import read_raw_metrics


def net_ratio_summary(
    samples: DataFrame,
    length: dt.timedelta = DEFAULT_LENGTH,
    keys: Sequence[str] = (),
    anchor: dt.datetime | None = None,
) -> DataFrame:
    """The trailing-window summary of sample rows, overall or per key."""
    points = sample_points(samples, keys)
    return trailing_summary(points, keys, length, anchor=anchor, narrow=text_time_narrow)


def append_trailing_summary(
    samples: DataFrame,
    target: str,
    length: dt.timedelta = DEFAULT_LENGTH,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Summarise the trailing window of ``samples`` and append the result by
    column name to the catalog table ``target``.

    Earlier rows of the target are kept and nothing is deduplicated. When no
    sample has a valid time nothing is written. Returns the summary.
    """
    if not keys:
        points = sample_points(samples)
        anchor = newest_time(points)
        summary = trailing_summary(points, (), length, anchor=anchor, narrow=text_time_narrow)
        if anchor is None:
            return summary
    else:
        summary = net_ratio_summary(samples, length, keys)
    summary = summary.select(*keys, *SUMMARY_COLUMNS)
    append_by_name(summary, target)
    return summary


def trailing_net_ratio_job(
    spark: SparkSession,
    source: str,
    target: str,
    length: dt.timedelta = DEFAULT_LENGTH,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The job's entry point: samples from the Parquet table at ``source``,
    summary appended to the catalog table ``target``, window ``length``."""
    return append_trailing_summary(read_raw_metrics(spark, source), target, length, keys)
