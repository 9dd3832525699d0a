"""CPU load quantiles from stored hourly summaries that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time

# Size of a KLL sketch; a quantile's rank is off by some 0.3 percent of the rows.
SKETCH_SIZE = 1000
QUANTILES = {"p50_cpu_percent": 0.5, "p95_cpu_percent": 0.95, "p99_cpu_percent": 0.99}


def hourly_loads(samples: DataFrame) -> DataFrame:
    """One mergeable summary per host and UTC hour: count, greatest load and a sketch of all loads.

    Samples without a time or load are left out. The session's time zone must be UTC.
    """
    timed = samples.select("host", parse_sample_time("timestamp").alias("t"), F.col("cpu_load_percent").alias("load"))
    timed = timed.where("t IS NOT NULL AND load IS NOT NULL")
    return timed.groupBy("host", F.date_trunc("hour", "t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"), F.max("load").alias("greatest"), F.kll_sketch_agg_double("load", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def load_profile(hourly: DataFrame) -> DataFrame:
    """Load quantiles by hour and day, per host and over the whole fleet, merged from :func:`hourly_loads`."""
    periods = [
        F.struct(
            F.lit(fleet).alias("whole_fleet"),
            (F.lit(None).cast("string") if fleet else F.col("host")).alias("host"),
            F.lit(period).alias("period"),
            F.date_trunc(period, "hour_start").alias("period_start"),
        )
        for fleet in (False, True)
        for period in ("hour", "day")
    ]
    each = hourly.select(F.inline(F.array(*periods)), "samples", "greatest", "sketch")
    merged = each.groupBy("whole_fleet", "host", "period", "period_start").agg(
        F.sum("samples").alias("samples"), F.max("greatest").alias("max_cpu_percent"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()]
    return merged.select("whole_fleet", "host", "period", "period_start", "samples", "max_cpu_percent", *quantiles)
