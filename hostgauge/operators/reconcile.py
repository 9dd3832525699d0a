"""Readings that never reached the sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time
from hostgauge.operators.slices import slice_start, slices_reached

SECOND = 1_000_000
SLICE = 60 * SECOND


def unlanded_readings(counters: DataFrame, samples: DataFrame) -> DataFrame:
    """Each host and reading time without a stored sample less than a second away.

    ``readings`` is the number of readings with that host and time. Stored times
    may have lost their fraction, hence the second. A reading takes its place a
    second after its time: it has landed if the newest sample before that place is
    less than two seconds back. Both tables are shuffled once, by host and minute,
    so even a busy host spreads over all tasks; samples near the end of a minute are
    in the next one too. NULL is one host, and readings without a time are left out.
    """
    at = F.unix_micros("t")
    stored = samples.select("host", parse_sample_time("timestamp").alias("t")).select(
        "host", at.alias("at"), F.lit(False).alias("is_reading"), slices_reached(at, SLICE, 2 * SECOND).alias("slice")
    )
    place = F.unix_micros("ts") + SECOND
    readings = counters.where("ts IS NOT NULL").select(
        "host", place.alias("at"), F.lit(True).alias("is_reading"), slice_start(place, SLICE).alias("slice")
    )
    before = Window.partitionBy("host", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.when(~F.col("is_reading"), F.col("at"))).over(before)
    landed = F.coalesce(F.col("at") - newest < 2 * SECOND, F.lit(False))
    missing = stored.unionByName(readings).withColumn("landed", landed).where("is_reading AND NOT landed")
    counted = missing.groupBy("host", "slice", "at").agg(F.count(F.lit(1)).alias("readings"))
    return counted.select("host", F.timestamp_micros(F.col("at") - SECOND).alias("ts"), "readings")
