"""Ready-made history queries: for every sample time, the trailing summary
ending there, written as a table and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostgauge.operators.history import trailing_history
from hostgauge.operators.trailing import sample_points
from hostgauge.session import scratch_dir
from hostgauge.sources.tables import read_raw_metrics, table_path


def write_history(history: DataFrame, folder: str) -> DataFrame:
    """Write a history as a Parquet table and return it read back."""
    history.write.mode("append").parquet(folder)
    return history.sparkSession.read.parquet(folder)


def trailing_ratio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct sample time, the summary of the ten minutes ending there."""
    samples = read_raw_metrics(spark, table_path(data_dir, "raw_metrics"))
    history = trailing_history(sample_points(samples))
    return write_history(history, scratch_dir(spark, "net_ratio_history"))


def trailing_ratio_history_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every host and its distinct sample times, the host's ten-minute summary ending there."""
    samples = read_raw_metrics(spark, table_path(data_dir, "raw_metrics"))
    history = trailing_history(sample_points(samples, ("host",)), ("host",))
    return write_history(history, scratch_dir(spark, "net_ratio_history_by_host"))
