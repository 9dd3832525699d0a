"""Hourly usage per host: load, memory, disk and the traffic of cumulative counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time

COUNTERS = {"received_mb": "net_in_total_mb", "sent_mb": "net_out_total_mb"}


def _rise(value: Column, before: Column) -> Column:
    """Growth of a counter since its value before, if it had one; after a reboot all it shows is new."""
    return F.when(before.isNull(), 0.0).when(value >= before, value - before).otherwise(value)


def counter_rises(timed: DataFrame) -> DataFrame:
    """Traffic per host, hour and counter from rows with host and time ``t``.

    Rises are taken within each minute of a host, then between the last and first
    values of the minutes of an hour, then between hours. What one task holds of a
    busy host is thus bounded by a minute's rows, an hour's minutes or its hours.
    """
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("counter"), F.col(c).alias("v")) for n, c in COUNTERS.items()]))
    each = timed.select("host", F.col("t").alias("at"), values.alias("x")).select("host", "at", "x.counter", F.col("x.v").alias("first"))
    parts = each.where("first IS NOT NULL").withColumns({"last": F.col("first"), "mb": F.lit(0.0)})
    for period in ("minute", "hour"):
        within = ["host", "counter", F.date_trunc(period, "at").alias("period")]
        parts = parts.select(*within, "at", "first", "last", "mb")
        before = F.lag("last").over(Window.partitionBy("host", "counter", "period").orderBy("at", "first"))
        place = F.struct("at", "first", "last")
        parts = parts.withColumn("mb", F.col("mb") + _rise(F.col("first"), before)).groupBy("host", "counter", "period").agg(
            F.sum("mb").alias("mb"), F.min(place)["first"].alias("first"), F.max(place)["last"].alias("last")
        )
        parts = parts.withColumnRenamed("period", "at")
    before = F.lag("last").over(Window.partitionBy("host", "counter").orderBy("at"))
    return parts.select("host", F.col("at").alias("hour_start"), "counter", (F.col("mb") + _rise(F.col("first"), before)).alias("mb"))


def hourly_usage(samples: DataFrame) -> DataFrame:
    """One row per host and UTC hour with samples.

    Loads, peak memory and least free disk skip NULLs. Traffic is what the
    cumulative counters rose by since the host's last value before, even from an
    earlier hour. A counter that falls has restarted with a reboot, so all of its
    new value counts; a host's first value adds nothing. Repeated samples count
    as samples but add no traffic. NULL is one host; samples without a time are
    left out. Hours are UTC hours, so the session's time zone must be UTC.
    """
    timed = samples.withColumn("t", parse_sample_time("timestamp")).where("t IS NOT NULL")
    hours = timed.groupBy("host", F.date_trunc("hour", "t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_load_percent").alias("avg_cpu_percent"),
        F.max("cpu_load_percent").alias("max_cpu_percent"),
        F.max("ram_used_gb").alias("max_ram_used_gb"),
        F.min("disk_free_gb").alias("min_disk_free_gb"),
    )
    traffic = counter_rises(timed).select("host", "hour_start", *[F.when(F.col("counter") == n, F.col("mb")).alias(n) for n in COUNTERS])
    # Both sides have few rows per host and hour; merging them needs no null-safe join.
    columns = [c for c in hours.columns if c not in ("host", "hour_start")] + list(COUNTERS)
    both = hours.unionByName(traffic, allowMissingColumns=True)
    return both.groupBy("host", "hour_start").agg(*[F.max(c).alias(c) for c in columns])
