"""Text folders: warehouse table files, log folders and console previews.

Writers only ever add new part files to a folder (append mode); earlier
files are left as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.operators.codecs import decode_delimited, delimited_line
from hostgauge.schema import RAW_METRICS, WAREHOUSE_FIELDS


def append_lines(lines: DataFrame, folder: str, column: str = "value") -> None:
    """Append one UTF-8 line per row (the text plus a newline) as new files."""
    lines.select(F.col(column).alias("value")).write.mode("append").option("lineSep", "\n").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` as ``value``; only ``\\n`` ends a line."""
    return spark.read.option("lineSep", "\n").text(folder)


def warehouse_text_append(samples: DataFrame, folder: str, columns: Sequence[str] | None = None) -> None:
    """Append rows to a table folder in the headerless ``\\x01``-delimited layout."""
    columns = list(columns or [f.name for f in RAW_METRICS.fields])
    append_lines(samples.select(delimited_line(columns).alias("value")), folder)


def warehouse_text_scan(
    spark: SparkSession, folder: str, fields: Sequence[str] = WAREHOUSE_FIELDS
) -> DataFrame:
    """Read a warehouse table folder into typed rows with the declared fields."""
    return decode_delimited(read_lines(spark, folder), fields)


def log_append(blocks: DataFrame, folder: str, column: str = "block") -> None:
    """Append each rendered block followed by a newline to a UTF-8 log folder."""
    append_lines(blocks, folder, column)


def read_log_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of all log files in ``folder`` as ``block``, headers included.

    A block ends where a line begins with ``[``. Spark's text reader cuts files
    there itself, so blocks may lie across the splits of a large file, and
    producers write no other lines that begin so.
    """
    parts = spark.read.option("lineSep", "\n[").text(folder)
    return parts.select(F.concat(F.when(F.startswith("value", F.lit("[")), "").otherwise("["), F.col("value")).alias("block"))


def console_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print ``n`` rows untruncated and return exactly the rows printed.

    The preview is a bounded report: at most ``n`` rows reach the driver.
    """
    rows = df.limit(n).collect()
    shown = df.sparkSession.createDataFrame(rows, df.schema)
    shown.show(n, truncate=False)
    return shown
