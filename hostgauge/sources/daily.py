"""The warehouse's many small text files as one typed table stored by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgauge.functions import parse_sample_time
from hostgauge.operators.codecs import decode_delimited, delimited_time
from hostgauge.schema import DAILY_SAMPLES, METRIC_COLUMNS, SAMPLE_DATE, WAREHOUSE_LINES
from hostgauge.sources.tables import read_if_there, read_parquet


def daily_samples(lines: DataFrame) -> DataFrame:
    """The distinct samples with a time among stored lines, with the UTC date of each."""
    typed = decode_delimited(lines).withColumn("sample_time", parse_sample_time("timestamp")).where("sample_time IS NOT NULL")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sample_time") / 86400).cast("int"))
    return typed.select(day.alias(SAMPLE_DATE), "sample_time", *METRIC_COLUMNS).distinct()


def load_daily_table(lines: DataFrame, table: str, rejects: str) -> DataFrame:
    """Add the samples of stored lines (``path``, ``value``) to a Parquet table stored by day.

    Samples equal in time and all metrics are one, be they in one file, in two
    copies of a file, or in the table already: loading lines again adds nothing.
    Only the days that the lines touch are read, and no stored file is changed.
    Each day gets few files, more than one only when they would grow too large.
    Lines without a time go to ``rejects`` with their path and text, again only
    those that are not there yet. Returns the table.
    """
    spark = lines.sparkSession
    samples = daily_samples(lines)
    days = [r[0] for r in samples.select(SAMPLE_DATE).distinct().collect()]
    known = read_if_there(spark, table, DAILY_SAMPLES).where(F.col(SAMPLE_DATE).isin(days))
    new = samples.join(known, [samples[c].eqNullSafe(known[c]) for c in DAILY_SAMPLES.names], "left_anti")
    new.hint("rebalance", SAMPLE_DATE).write.mode("append").partitionBy(SAMPLE_DATE).parquet(table)

    untimed = lines.where(delimited_time(F.regexp_replace("value", "\r$", "")).isNull()).select("path", "value")
    untimed.exceptAll(read_if_there(spark, rejects, WAREHOUSE_LINES)).write.mode("append").parquet(rejects)
    return read_parquet(spark, table, DAILY_SAMPLES).select(DAILY_SAMPLES.names)
