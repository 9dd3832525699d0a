"""Typed readers for the stored tables.

Every reader passes a declared schema, so Spark never infers one, and returns
a lazy DataFrame: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hostgauge import schema as S
from hostgauge.functions import sample_day


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing is stored yet."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_raw_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Landed samples: text time, nine metrics, host, and the day if the table is stored by day."""
    return read_parquet(spark, path, S.RAW_METRICS)


def append_raw_metrics(samples: DataFrame, path: str) -> None:
    """Append samples to a Parquet table stored by day, so that jobs on a time range read only its days."""
    by_day = samples.withColumn(S.EVENT_DATE, sample_day("timestamp"))
    by_day.write.mode("append").partitionBy(S.EVENT_DATE).parquet(path)


def read_host_counters(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings: host, reading time, CPU percentage and byte counters."""
    return read_parquet(spark, path, S.HOST_COUNTERS)


def read_metric_messages(spark: SparkSession, path: str) -> DataFrame:
    """Records of the metrics topic, in the layout a Kafka source delivers."""
    return read_parquet(spark, path, S.METRIC_MESSAGES)


def read_warehouse_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stored warehouse text lines with the file each came from."""
    return read_parquet(spark, path, S.WAREHOUSE_LINES)


def read_producer_configs(spark: SparkSession, path: str) -> DataFrame:
    """Producer settings per machine, one row per config version."""
    return read_parquet(spark, path, S.PRODUCER_CONFIGS)
