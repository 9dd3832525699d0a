"""Row-level operators: column selection, renaming, time parsing, ratios and
the producer's conversion of raw readings into samples.

All of them are narrow (no shuffle) and built from Spark expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import convert_bytes, iso_text, parse_sample_time, safe_ratio
from hostgauge.schema import BYTE_COLUMNS, EVENT_DATE, METRIC_COLUMNS, METRIC_GROUPS, METRIC_SOURCES


def strip_qualifiers(df: DataFrame, prefix: str | None = None) -> DataFrame:
    """Drop the table qualifier a database read puts in front of column names.

    With ``prefix`` (for example ``"raw_metrics."``) names that start with it
    lose it and other names stay. Without it a name keeps what follows its
    last dot, unless that dot ends the name.
    """

    def strip(name: str) -> str:
        if prefix is not None:
            return name[len(prefix):] if name.startswith(prefix) else name
        cut = name.rfind(".")
        return name[cut + 1:] if 0 <= cut < len(name) - 1 else name

    return df.toDF(*[strip(c) for c in df.columns])


def select_net_columns(df: DataFrame) -> DataFrame:
    """The sample time and the two cumulative network counters."""
    return df.select("timestamp", "net_in_total_mb", "net_out_total_mb")


def normalize_groups(names: Iterable[str | None] | None) -> list[str]:
    """Known metric groups among ``names``, trimmed and lower-cased, in the fixed
    order cpu, ram, disk, net; unknown or empty names are ignored."""
    wanted = {n.strip().lower() for n in (names or []) if n is not None}
    return [g for g in METRIC_GROUPS if g in wanted]


def group_columns(groups: Iterable[str]) -> list[str]:
    """Sample columns switched on by normalised groups, in group order."""
    chosen = set(groups)
    return [c for g, cols in METRIC_GROUPS.items() if g in chosen for c in cols]


def select_metric_groups(df: DataFrame, groups: Iterable[str | None]) -> DataFrame:
    """The sample time and the columns of the chosen groups, in the fixed group order."""
    return df.select("timestamp", *group_columns(normalize_groups(groups)))


def _strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def config_group_lists(configs: DataFrame) -> DataFrame:
    """Each config's metric list normalised to the enabled groups and the sample
    columns they switch on (``timestamp`` first)."""
    names = F.transform(F.coalesce(F.col("metrics"), F.array()), lambda n: F.lower(_strip_space(n)))
    order = F.array(*[F.lit(g) for g in METRIC_GROUPS])
    groups = F.filter(order, lambda g: F.array_contains(names, g))
    columns_of = F.create_map(
        *[x for g, cols in METRIC_GROUPS.items() for x in (F.lit(g), F.array(*[F.lit(c) for c in cols]))]
    )
    sample_columns = F.concat(
        F.array(F.lit("timestamp")),
        F.flatten(F.transform(groups, lambda g: F.element_at(columns_of, g))),
    )
    return configs.select(
        "config_id",
        groups.cast("array<string>").alias("groups"),
        sample_columns.cast("array<string>").alias("sample_columns"),
    )


def parse_event_time(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the text time with a timestamp of the same name, in place."""
    return df.withColumn(column, parse_sample_time(column))


def with_net_ratio(df: DataFrame, name: str = "ratio_in_out") -> DataFrame:
    """Add the in/out ratio of the cumulative counters; NULL where undefined."""
    return df.withColumn(name, safe_ratio("net_in_total_mb", "net_out_total_mb"))


def net_ratio(df: DataFrame) -> DataFrame:
    """Time, the two counters as stored and their ratio."""
    return with_net_ratio(select_net_columns(df))


def near_range(df: DataFrame, start: dt.datetime, end: dt.datetime, text: str = "timestamp") -> DataFrame:
    """A superset of the rows with a time in ``(start, end]`` that the scan itself can apply.

    A table stored by day is read only where its days meet the range. In any
    other table, row groups are skipped by their least and greatest time text:
    a time in the range starts with one of its dates, which sort as text, or
    with white space, which sorts before ``0``.
    """
    first, last = (x.astimezone(dt.timezone.utc).date() for x in (start, end))
    value = F.col(text)
    in_range = (value >= F.lit(first.isoformat())) & (value < F.lit((last + dt.timedelta(days=1)).isoformat()))
    if EVENT_DATE in df.columns:
        df = df.where(F.col(EVENT_DATE).between(F.lit(first), F.lit(last)))
    return df.where((value < F.lit("0")) | in_range)


def time_range_filter(
    df: DataFrame, start: dt.datetime, end: dt.datetime, column: str = "timestamp"
) -> DataFrame:
    """Rows whose parsed time lies in ``(start, end]``, the time parsed in place."""
    parsed = parse_event_time(near_range(df, start, end, column), column).drop(EVENT_DATE)
    return parsed.where((F.col(column) > F.lit(start)) & (F.col(column) <= F.lit(end)))


def metric_expr(metric: str) -> Column:
    """One sample metric computed from a raw reading (``schema.METRIC_SOURCES``)."""
    source, unit = METRIC_SOURCES[metric]
    return convert_bytes(source, unit).alias(metric)


def reading_metrics(counters: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Host, reading time and the given sample metrics computed from readings."""
    return counters.select("host", "ts", *[metric_expr(m) for m in metrics])


def cpu_metrics(counters: DataFrame) -> DataFrame:
    return reading_metrics(counters, METRIC_GROUPS["cpu"])


def ram_metrics(counters: DataFrame) -> DataFrame:
    return reading_metrics(counters, METRIC_GROUPS["ram"])


def disk_metrics(counters: DataFrame) -> DataFrame:
    return reading_metrics(counters, METRIC_GROUPS["disk"])


def net_metrics(counters: DataFrame) -> DataFrame:
    """Cumulative MB counters: no differences between readings and no reset handling."""
    return reading_metrics(counters, METRIC_GROUPS["net"])


def producer_samples(counters: DataFrame, groups: Iterable[str | None] = tuple(METRIC_GROUPS)) -> DataFrame:
    """Raw readings as samples in the stored layout: ISO text time, the nine
    metrics (those of groups that are off stay NULL) and the host."""
    on = set(group_columns(normalize_groups(groups)))
    metrics = [
        metric_expr(m) if m in on else F.lit(None).cast("double").alias(m) for m in METRIC_COLUMNS
    ]
    return counters.select(iso_text("ts").alias("timestamp"), *metrics, "host")


def byte_columns_in(counters: DataFrame, unit: str) -> DataFrame:
    """Every byte counter converted to ``unit`` (``gb`` or ``mb``) as ``NAME_<unit>``."""
    converted = [
        convert_bytes(c, unit).alias(c.removesuffix("_bytes") + f"_{unit}") for c in BYTE_COLUMNS
    ]
    return counters.select("host", "ts", *converted)


def iso_timestamps(counters: DataFrame) -> DataFrame:
    """Reading times rendered as the producer writes them."""
    return counters.select("host", "ts", iso_text("ts").alias("ts_text"))
