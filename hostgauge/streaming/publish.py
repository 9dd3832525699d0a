"""The producer at scale: raw readings become samples that are appended to a
log folder as text blocks and published to the metrics topic as JSON records.

Each sink is its own query with its own checkpoint. The topic sink is Kafka
when brokers are given; otherwise records land in a Parquet folder laid out
like the topic (``topic``, ``key``, ``value``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgauge.operators.codecs import reading_json, render_log
from hostgauge.schema import DEFAULT_TOPIC, METRIC_GROUPS
from hostgauge.streaming.sinks import start_console_sink, start_file_sink, start_kafka_sink


ALL_GROUPS = tuple(METRIC_GROUPS)


def reading_records(
    counters: DataFrame, topic: str = DEFAULT_TOPIC, groups: Iterable[str | None] = ALL_GROUPS
) -> DataFrame:
    """One keyless record per reading; the value is the sample's JSON text."""
    return counters.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        reading_json(groups).alias("value"),
    )


def start_log(
    counters: DataFrame,
    log_folder: str | None,
    checkpoint: str,
    interval: str | None = None,
    groups: Iterable[str | None] = ALL_GROUPS,
) -> StreamingQuery:
    """Append every reading's log block (and a newline) to UTF-8 files in
    ``log_folder``; without a folder the console shows the first blocks of each batch."""
    blocks = render_log(counters, groups).select(F.col("block").alias("value"))
    if log_folder is None:
        return start_console_sink(blocks, f"{checkpoint}/log", interval=interval)
    return start_file_sink(blocks, log_folder, f"{checkpoint}/log", fmt="text", interval=interval)


def start_topic(
    counters: DataFrame,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    records_folder: str | None = None,
    interval: str | None = None,
    groups: Iterable[str | None] = ALL_GROUPS,
) -> StreamingQuery:
    """Publish every reading as a keyless JSON record."""
    records = reading_records(counters, topic, groups)
    if bootstrap_servers:
        binary = records.withColumn("value", F.encode("value", "UTF-8"))
        return start_kafka_sink(binary, bootstrap_servers, topic, f"{checkpoint}/topic", interval)
    if records_folder is None:
        raise ValueError("give bootstrap_servers or records_folder")
    return start_file_sink(records, records_folder, f"{checkpoint}/topic", interval=interval)


def start_publish(
    counters: DataFrame,
    log_folder: str | None,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    records_folder: str | None = None,
    interval: str | None = None,
    groups: Iterable[str | None] = ALL_GROUPS,
) -> list[StreamingQuery]:
    """The producer's sinks, one checkpointed query each: the log, and the topic
    if ``bootstrap_servers`` or ``records_folder`` is given."""
    groups = list(groups)
    started = []
    if bootstrap_servers or records_folder:
        started.append(start_topic(counters, checkpoint, topic, bootstrap_servers, records_folder, interval, groups))
    return [*started, start_log(counters, log_folder, checkpoint, interval, groups)]
