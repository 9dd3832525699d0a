"""Landing the topic's JSON samples in a table, malformed records aside.

Records are decoded with the declared sample fields (never inferred), once each:
one query lands samples and rejects in two parts of one folder. Its checkpoint
and the folder's own log make a restart lose and repeat no record in either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgauge.functions import sample_day
from hostgauge.operators.codecs import decode_records, delimited_line, record_text
from hostgauge.schema import EVENT_DATE, RAW_METRICS
from hostgauge.streaming.sinks import start_file_sink

REJECTED = "rejected"
REJECTS = ("partition", "offset", "record_time", "raw_text")


def _decoded(records: DataFrame) -> DataFrame:
    """Every record as sample fields and, if it does not decode, its position, time and text."""
    rows = decode_records(records, "partition", "offset", F.col("timestamp").alias("record_time"), "value")
    aside = [F.when(~F.col("ok"), c).alias(n) for n, c in zip(REJECTS, (*map(F.col, REJECTS[:3]), record_text(F.col("value"))), strict=True)]
    return rows.select(*RAW_METRICS.names, *aside, (~F.col("ok")).alias(REJECTED))


def start_ingest(records: DataFrame, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Land samples and rejects as Parquet, samples stored by day.

    Read them with :func:`landed_samples` and :func:`landed_rejects`.
    """
    rows = _decoded(records).withColumn(EVENT_DATE, sample_day("timestamp"))
    return start_file_sink(rows, folder, checkpoint, interval=interval, partition_by=(REJECTED, EVENT_DATE))


def landed_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The samples landed so far, with the day each is stored under."""
    return spark.read.parquet(folder).where(F.col(REJECTED) == "false").select(*RAW_METRICS.names, F.col(EVENT_DATE).cast("date").alias(EVENT_DATE))


def landed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The records that did not decode: partition, offset, record_time and raw_text."""
    return spark.read.parquet(folder).where(F.col(REJECTED) == "true").select(*REJECTS)


def start_ingest_text(records: DataFrame, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Land samples as headerless ``\\x01``-delimited UTF-8 lines (eleven fields, ``\\N``
    for NULL) in the part ``rejected=false``, and rejects as JSON lines beside it."""
    line = F.when(F.col(REJECTED), F.to_json(F.struct(*REJECTS))).otherwise(delimited_line(RAW_METRICS.names))
    rows = _decoded(records).select(line.alias("value"), REJECTED)
    return start_file_sink(rows, folder, checkpoint, fmt="text", interval=interval, partition_by=(REJECTED,))


def landed_lines(spark: SparkSession, folder: str, rejects: bool = False) -> DataFrame:
    """The text lines landed so far, as ``value``: those of samples, or of ``rejects``."""
    return spark.read.option("lineSep", "\n").text(folder).where(F.col(REJECTED) == str(rejects).lower()).select("value")


def start_ingest_once(records: DataFrame, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Land each sample once, whenever and wherever the topic delivers it again.

    Records are copies if their values are equal byte for byte. The query keeps
    the digest of every value it has seen, 32 bytes a sample, in Spark's state
    store, which belongs to the checkpoint. Malformed records are left out.
    """
    digest = F.sha2("value", 256)
    samples = decode_records(records, F.unhex(digest).alias("digest")).where("ok").dropDuplicates(["digest"])
    rows = samples.select(*RAW_METRICS.names, sample_day("timestamp").alias(EVENT_DATE))
    return start_file_sink(rows, folder, checkpoint, interval=interval, partition_by=(EVENT_DATE,))
