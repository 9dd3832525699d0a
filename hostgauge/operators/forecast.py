"""Free disk space, carried on from its trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time
from hostgauge.operators.trailing import join_anchors, key_anchors

TREND = dt.timedelta(days=30)
AHEAD = dt.timedelta(days=30)
DAY = dt.timedelta(days=1)


def disk_space_forecast(samples: DataFrame, trend: dt.timedelta = TREND, ahead: dt.timedelta = AHEAD) -> DataFrame:
    """Each host's free disk space ``ahead`` of its newest sample.

    The value lies on the straight line of least squares through the host's
    samples of the last ``trend``, so a clock that was once reset to 1970 does not
    bend it. It may be negative: the disk will be full by then. Samples that all
    have one time give their mean. Samples without a time or free space are left
    out; NULL is one host.
    """
    known = samples.select("host", parse_sample_time("timestamp").alias("t"), F.col("disk_free_gb").alias("free"))
    known = known.where("t IS NOT NULL AND free IS NOT NULL")
    recent = join_anchors(known, key_anchors(known, ("host",), trend), ("host",)).where("t > window_start")
    days = (F.unix_micros("t") - F.unix_micros("anchor")) / F.lit(DAY / dt.timedelta(microseconds=1))
    line = F.regr_intercept("free", days) + F.regr_slope("free", days) * F.lit(ahead / DAY)
    return recent.groupBy("host").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("t").alias("last_sample_ts"),
        F.when(F.min("t") == F.max("t"), F.avg("free")).otherwise(line).alias("forecast_free_gb"),
    )
