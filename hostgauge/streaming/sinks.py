"""Starting streaming queries: triggers, checkpoints and file sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Run once over what is available (``interval=None``) or every ``interval``."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_file_sink(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    fmt: str = "parquet",
    interval: str | None = None,
    name: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to files; the sink's log plus the checkpoint make a
    restart lose and repeat nothing."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, interval).start(folder)


def start_console_sink(df: DataFrame, checkpoint: str, rows: int = 20, interval: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every batch, untruncated."""
    writer = df.writeStream.format("console").option("truncate", "false").option("numRows", str(rows))
    return with_trigger(writer.option("checkpointLocation", checkpoint), interval).start()


def start_kafka_sink(
    records: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream of records to a Kafka topic (at least once)."""
    writer = (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, interval).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with the run-once trigger, raising their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
