"""Schemas of the tables the library reads and writes, and the metric groups.

Every reader declares its schema; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Metric groups in their fixed order, each with the sample columns it switches on.
METRIC_GROUPS: dict[str, tuple[str, ...]] = {
    "cpu": ("cpu_load_percent",),
    "ram": ("ram_total_gb", "ram_used_gb", "ram_free_gb"),
    "disk": ("disk_total_gb", "disk_used_gb", "disk_free_gb"),
    "net": ("net_in_total_mb", "net_out_total_mb"),
}

METRIC_COLUMNS: tuple[str, ...] = tuple(c for cols in METRIC_GROUPS.values() for c in cols)

# Partition column of a sample table stored by day; samples without a time have none.
EVENT_DATE = "event_date"

# Sample table as the warehouse stores it: text time, nine metrics, reporting host.
RAW_METRICS = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
    + [T.StructField("host", T.StringType())]
)

# The warehouse text layout has the ten fields without the host.
WAREHOUSE_FIELDS: tuple[str, ...] = ("timestamp",) + METRIC_COLUMNS

RAW_METRICS_TEXT = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
)

# Typed samples of the warehouse's text files, in a table stored by day.
SAMPLE_DATE = "sample_date"
DAILY_SAMPLES = T.StructType(
    [T.StructField(SAMPLE_DATE, T.DateType()), T.StructField("sample_time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS]
)

# Raw readings before conversion: byte counters and the CPU percentage.
BYTE_COLUMNS: tuple[str, ...] = (
    "ram_total_bytes",
    "ram_used_bytes",
    "ram_available_bytes",
    "disk_total_bytes",
    "disk_used_bytes",
    "disk_free_bytes",
    "net_recv_bytes",
    "net_sent_bytes",
)

HOST_COUNTERS = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("cpu_percent", T.DoubleType()),
    ]
    + [T.StructField(c, T.LongType()) for c in BYTE_COLUMNS]
)

# How each sample metric is produced from a reading: (source column, unit).
# Units: None keeps the value, "gb" divides by 2^30, "mb" by 2^20.
METRIC_SOURCES: dict[str, tuple[str, str | None]] = {
    "cpu_load_percent": ("cpu_percent", None),
    "ram_total_gb": ("ram_total_bytes", "gb"),
    "ram_used_gb": ("ram_used_bytes", "gb"),
    "ram_free_gb": ("ram_available_bytes", "gb"),
    "disk_total_gb": ("disk_total_bytes", "gb"),
    "disk_used_gb": ("disk_used_bytes", "gb"),
    "disk_free_gb": ("disk_free_bytes", "gb"),
    "net_in_total_mb": ("net_recv_bytes", "mb"),
    "net_out_total_mb": ("net_sent_bytes", "mb"),
}

# Records of the metrics topic, as a Kafka source delivers them.
METRIC_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Warehouse text files, one stored line per row.
WAREHOUSE_LINES = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("value", T.StringType())]
)

PRODUCER_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("metrics", T.ArrayType(T.StringType())),
        T.StructField("interval_s", T.IntegerType()),
        T.StructField("output", T.StringType()),
        T.StructField("kafka_enabled", T.BooleanType()),
        T.StructField("kafka_bootstrap_servers", T.StringType()),
        T.StructField("kafka_topic", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

# The one-row result of the trailing-window job.
SUMMARY_COLUMNS: tuple[str, ...] = (
    "window_start_ts",
    "window_end_ts",
    "points_count",
    "avg_ratio_in_out",
)

SUMMARY = T.StructType(
    [
        T.StructField("window_start_ts", T.TimestampType()),
        T.StructField("window_end_ts", T.TimestampType()),
        T.StructField("points_count", T.LongType()),
        T.StructField("avg_ratio_in_out", T.DoubleType()),
    ]
)

DEFAULT_TOPIC = "system-metrics"
