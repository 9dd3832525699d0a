"""Rows joined with the version of a setting that was in force at their time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time
from hostgauge.operators.samples import metric_expr
from hostgauge.schema import DEFAULT_TOPIC, METRIC_GROUPS

STRETCH = dt.timedelta(minutes=10)


def as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    order: Sequence[str] = (),
    stretch: dt.timedelta = STRETCH,
) -> DataFrame:
    """The rows with ``version``: of the versions with the same key, the one with the
    greatest (``since``, ``order``) that is not after ``at``, as a struct; NULL if there is none.

    Time is cut into stretches. Each stretch of a key is worked on by itself, with
    the rows, the versions that begin in it and the one in force before it. A busy
    key with many versions thus neither gathers in one task nor meets all of its
    versions with every row. NULL keys match each other; rows without a time have
    no version, and versions without one never come into force.
    """
    micros = stretch // dt.timedelta(microseconds=1)

    def stretch_of(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(micros))

    ordered = [since, *order, *[c for c in versions.columns if c not in (since, *order)]]
    begun = versions.where(F.col(since).isNotNull()).select(
        F.col(key).alias("key"), stretch_of(since).alias("stretch"), F.col(since).alias("time"), F.struct(*ordered).alias("version")
    )
    timed = rows.where(F.col(at).isNotNull()).select(
        F.col(key).alias("key"), stretch_of(at).alias("stretch"), F.col(at).alias("time"), F.struct("*").alias("row")
    )
    last = begun.groupBy("key", "stretch").agg(F.max("version").alias("last"))
    asked = timed.groupBy("key", "stretch").agg(F.lit(True).alias("asked"))
    marks = last.unionByName(asked, allowMissingColumns=True).groupBy("key", "stretch").agg(F.max("last").alias("last"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.select("key", "stretch", "asked", F.last("last", ignorenulls=True).over(earlier).alias("version"))
    carried = carried.where("asked AND version IS NOT NULL").drop("asked")

    # Within a stretch come the version carried in, then by time versions before rows.
    together = carried.unionByName(begun, allowMissingColumns=True).unionByName(timed, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "stretch").orderBy(
        F.col("time").asc_nulls_first(), F.col("row").isNotNull(), "version"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = together.select("row", F.last("version", ignorenulls=True).over(so_far).alias("version")).where("row IS NOT NULL")
    return found.select("row.*", "version").unionByName(rows.where(F.col(at).isNull()), allowMissingColumns=True)


def group_enabled(metrics: Column, group: str) -> Column:
    """Whether a config's list of metric groups names the group, in any case and with spaces around; no list enables all."""
    named = F.exists(metrics, lambda m: F.coalesce(F.lower(F.regexp_replace(m, r"^\s+|\s+$", "")) == group, F.lit(False)))
    return F.coalesce(named, F.lit(True))


def configured_readings(counters: DataFrame, configs: DataFrame) -> DataFrame:
    """Every reading by its host's settings: host, ts, output, topic and the nine metrics.

    The settings are those in force at the reading's time. Metrics of groups that
    are off are NULL, and so is the topic where readings are not published. A
    host without settings, or a setting that is NULL, has the defaults: all
    groups, output ``stdout``, no topic, and if there is one, ``system-metrics``.
    """
    versions = configs.select("host", "updated_at", "config_id", "metrics", "output", "kafka_enabled", "kafka_topic")
    found = as_of(counters, versions, "host", "ts", "updated_at", ("config_id",))
    setting = F.col("version")
    return found.select(
        "host",
        "ts",
        F.coalesce(setting["output"], F.lit("stdout")).alias("output"),
        F.when(setting["kafka_enabled"], F.coalesce(setting["kafka_topic"], F.lit(DEFAULT_TOPIC))).alias("topic"),
        *[F.when(group_enabled(setting["metrics"], g), metric_expr(m)).alias(m) for g, metrics in METRIC_GROUPS.items() for m in metrics],
    )


def config_compliance(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Per config version and metric group: whether it is enabled, the samples under
    that version, and how many carry a value of the group.

    Versions without samples have zeros. Samples that no version covers, if any,
    come under a NULL config_id, where every group is enabled.
    """
    columns = ["host", parse_sample_time("timestamp").alias("t")]
    carried = [F.coalesce(*metrics).isNotNull().alias(g) for g, metrics in METRIC_GROUPS.items()]
    timed = samples.select(*columns, *carried).where("t IS NOT NULL")
    found = as_of(timed, configs.select("host", "updated_at", "config_id"), "host", "t", "updated_at", ("config_id",))
    counts = found.groupBy(F.col("version.config_id").alias("config_id")).agg(
        F.count(F.lit(1)).alias("samples"), *[F.count_if(g).alias(g) for g in METRIC_GROUPS]
    )
    known = configs.select("config_id", *[group_enabled(F.col("metrics"), g).alias(f"{g}_on") for g in METRIC_GROUPS])
    both = known.unionByName(counts, allowMissingColumns=True).groupBy("config_id").agg(
        *[F.max(c).alias(c) for c in (*known.columns[1:], *counts.columns[1:])]
    )
    groups = [
        F.struct(
            F.lit(g).alias("metric_group"),
            F.coalesce(f"{g}_on", F.lit(True)).alias("enabled"),
            F.coalesce("samples", F.lit(0)).alias("samples"),
            F.coalesce(g, F.lit(0)).alias("carrying"),
        )
        for g in METRIC_GROUPS
    ]
    return both.select("config_id", F.inline(F.array(*groups)))
