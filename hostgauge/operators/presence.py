"""When hosts reported, and when they fell silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time

SILENCE = dt.timedelta(minutes=10)


def _micros(silence: dt.timedelta) -> int:
    return silence // dt.timedelta(microseconds=1)


def presence(times: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """First and last time ``t`` of each host in each stretch as long as a silence.

    Two times in one stretch are less than a silence apart, so all silences lie
    between stretches. A busy host shrinks to one row a stretch before it is shuffled.
    """
    stretch = F.floor(F.unix_micros("t") / F.lit(_micros(silence)))
    known = times.where("t IS NOT NULL")
    return known.groupBy("host", stretch.alias("stretch")).agg(F.min("t").alias("first"), F.max("t").alias("last"))


def silences(stretches: DataFrame, newest: Column, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Silences between stretches, and those up to ``newest``: host, last_seen and back_at, NULL while silent."""
    following = F.lead("first").over(Window.partitionBy("host").orderBy("stretch"))
    ends = stretches.select("host", F.col("last").alias("last_seen"), following.alias("back_at"))
    until = F.coalesce("back_at", newest)
    return ends.where(F.unix_micros(until) - F.unix_micros("last_seen") >= _micros(silence))


def reporting_gaps(samples: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """Every silence of a host that lasted ``silence`` or longer.

    One row per silence, with its length in seconds. A host whose newest sample
    lies that far before the newest of all hosts is still silent: back_at is NULL
    and the length runs up to that newest sample. NULL is one host; samples
    without a time are left out, and so are hosts that have no other.
    """
    stretches = presence(samples.select("host", parse_sample_time("timestamp").alias("t")), silence)
    newest = stretches.agg(F.max("last")).scalar()
    found = silences(stretches, newest, silence)
    length = F.unix_micros(F.coalesce("back_at", newest)) - F.unix_micros("last_seen")
    return found.withColumn("silent_seconds", length / F.lit(1_000_000))
