"""Ready-made streaming queries over a data folder.

Each function streams a stored table from its first row with the run-once
trigger, waits for the queries to finish, and returns the final result read
back from the sinks. A folder of fresh scratch space holds sinks and
checkpoints, so a rerun with the same folders would continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.operators.codecs import decode_delimited, decoded_samples
from hostgauge.operators.trailing import sample_points
from hostgauge.schema import HOST_COUNTERS, METRIC_MESSAGES, RAW_METRICS
from hostgauge.session import scratch_dir
from hostgauge.sources.files import read_lines
from hostgauge.sources.tables import read_producer_configs, read_raw_metrics, table_path
from hostgauge.streaming import configured, ingest, publish, silence
from hostgauge.streaming.sinks import run_to_end
from hostgauge.streaming.sources import stream_files
from hostgauge.streaming.trailing import (
    CommittedBatches,
    latest_summaries,
    start_trailing_ratio,
)

HOST = ("host",)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "raw_metrics"), RAW_METRICS)


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "metric_messages"), METRIC_MESSAGES)


def _counter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "host_counters"), HOST_COUNTERS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic's samples in a table, rejects aside; returns the samples."""
    root = scratch_dir(spark, "ingest")
    run_to_end(ingest.start_ingest(_message_stream(spark, data_dir), f"{root}/landed", f"{root}/_checkpoint"))
    return ingest.landed_samples(spark, f"{root}/landed").select(RAW_METRICS.names)


def stream_ingest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic's samples as delimited warehouse text, rejects aside; returns the lines read back."""
    root = scratch_dir(spark, "ingest_text")
    run_to_end(ingest.start_ingest_text(_message_stream(spark, data_dir), f"{root}/landed", f"{root}/_checkpoint"))
    return decode_delimited(ingest.landed_lines(spark, f"{root}/landed"), RAW_METRICS.names, ("timestamp", "host"))


def stream_message_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each sample of the topic once, however often it is delivered; returns the table."""
    root = scratch_dir(spark, "ingest_once")
    run_to_end(ingest.start_ingest_once(_message_stream(spark, data_dir), f"{root}/raw_metrics", f"{root}/_checkpoint"))
    return read_raw_metrics(spark, f"{root}/raw_metrics").select(RAW_METRICS.names)


def stream_publish_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and publish every reading by its host's settings; returns what was logged, with output and topic."""
    root = scratch_dir(spark, "publish_configured")
    configs = read_producer_configs(spark, table_path(data_dir, "producer_configs"))
    run_to_end(configured.start_configured(_counter_stream(spark, data_dir), configs, root))
    return configured.published_readings(spark, root)


def stream_host_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the topic for hosts that fall silent or return; returns the events that stand."""
    root = scratch_dir(spark, "host_silence")
    run_to_end(silence.start_silence_watch(_message_stream(spark, data_dir), root))
    return silence.standing_events(spark, root)


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's two sinks over the readings; returns the published records."""
    root = scratch_dir(spark, "publish")
    run_to_end(
        *publish.start_publish(
            _counter_stream(spark, data_dir), f"{root}/log", f"{root}/_checkpoints", records_folder=f"{root}/topic"
        )
    )
    return spark.read.parquet(f"{root}/topic").select("topic", "key", "value")


def stream_publish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's log block appended to a log folder; returns its lines."""
    root = scratch_dir(spark, "publish_log")
    run_to_end(publish.start_log(_counter_stream(spark, data_dir), f"{root}/log", f"{root}/_checkpoints"))
    return read_lines(spark, f"{root}/log")


def stream_publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading published as a keyless JSON record; returns the records."""
    root = scratch_dir(spark, "publish_topic")
    run_to_end(
        publish.start_topic(_counter_stream(spark, data_dir), f"{root}/_checkpoints", records_folder=f"{root}/topic")
    )
    return spark.read.parquet(f"{root}/topic").select("topic", "key", "value")


def stream_trailing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing summary kept current over the sample stream; returns the last one."""
    root = scratch_dir(spark, "trailing_stream")
    run_to_end(start_trailing_ratio(_raw_stream(spark, data_dir), sample_points, root))
    return latest_summaries(spark, root)


def stream_trailing_ratio_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's trailing summary kept current; returns each host's last one."""
    root = scratch_dir(spark, "trailing_stream_by_host")
    run_to_end(start_trailing_ratio(_raw_stream(spark, data_dir), lambda df: sample_points(df, HOST), root, HOST))
    return latest_summaries(spark, root, HOST)


def stream_message_trailing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream, decoded, and the trailing summary kept current."""
    root = scratch_dir(spark, "message_trailing_stream")
    run_to_end(start_trailing_ratio(_message_stream(spark, data_dir), lambda df: sample_points(decoded_samples(df)), root))
    return latest_summaries(spark, root)


def stream_trailing_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sample time as it arrives, the summary with that time as the newest."""
    root = scratch_dir(spark, "trailing_history_stream")
    run_to_end(start_trailing_ratio(_raw_stream(spark, data_dir), sample_points, root, history=True))
    return CommittedBatches(root).results(spark).select(
        "window_start_ts", "window_end_ts", "points_count", F.col("avg_ratio_in_out")
    )
