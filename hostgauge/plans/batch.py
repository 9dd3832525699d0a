"""Ready-made batch queries over a data folder, one function per query.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write create their targets fresh in the shared scratch folder, write, and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.operators import codecs, samples as ops, trailing as tr
from hostgauge.plans.jobs import append_trailing_summary, net_ratio_summary
from hostgauge.schema import SUMMARY, SUMMARY_COLUMNS, WAREHOUSE_FIELDS
from hostgauge.session import scratch_dir
from hostgauge.sources import catalog, files, topics
from hostgauge.sources.tables import (
    read_host_counters,
    read_metric_messages,
    read_producer_configs,
    read_raw_metrics,
    read_warehouse_lines,
    table_path,
)

UTC = dt.timezone.utc
RESULT_TABLE = "net_ratio_10m"
HOST = ("host",)

# Fixed parameters of the ready-made queries.
RANGE_FILTER_START = dt.datetime(2026, 3, 3, 6, 0, tzinfo=UTC)
RANGE_FILTER_END = dt.datetime(2026, 3, 3, 6, 30, tzinfo=UTC)
SUMMARY_RANGE_START = dt.datetime(2026, 3, 3, 0, 0, tzinfo=UTC)
SUMMARY_RANGE_END = dt.datetime(2026, 3, 3, 1, 0, tzinfo=UTC)
BACKFILL_ANCHOR = dt.datetime(2026, 3, 3, 12, 0, tzinfo=UTC)
CHOSEN_GROUPS = [" NET", "cpu", "gpu"]
JSON_GROUPS = ["cpu", "net"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_metrics(spark, table_path(data_dir, "raw_metrics"))


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_host_counters(spark, table_path(data_dir, "host_counters"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metric_messages(spark, table_path(data_dir, "metric_messages"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_warehouse_lines(spark, table_path(data_dir, "raw_metrics_text"))


def _fresh_result_table(spark: SparkSession, columns: tuple[str, ...] = ()) -> str:
    """A new, empty result table; ``columns`` lists key columns declared first."""
    target = f"{catalog.fresh_database(spark)}.{RESULT_TABLE}"
    fields = [F.lit(None).cast("string").alias(k) for k in columns]
    template = spark.createDataFrame([], SUMMARY).select(*fields, *SUMMARY_COLUMNS)
    catalog.create_table(spark, target, template.schema)
    return target


# ---------------------------------------------------------------- the job


def trailing_net_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's batch job: the mean in/out ratio over the ten minutes ending
    at the newest sample, appended to an empty result table; returns its rows."""
    target = _fresh_result_table(spark)
    append_trailing_summary(_raw(spark, data_dir), target)
    return spark.table(target).select(*SUMMARY_COLUMNS)


def trailing_net_ratio_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job keyed by host, each host anchored at its own newest sample and
    appended to an empty per-host result table; returns its rows."""
    target = _fresh_result_table(spark, HOST)
    append_trailing_summary(_raw(spark, data_dir), target, keys=HOST)
    return spark.table(target).select(*HOST, *SUMMARY_COLUMNS)


def trailing_net_ratio_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the summary of the ten minutes ending at a given past anchor."""
    return net_ratio_summary(_raw(spark, data_dir), anchor=BACKFILL_ANCHOR).select(*SUMMARY_COLUMNS)


def trailing_net_ratio_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job run on the warehouse's raw text lines instead of a typed table."""
    lines = _lines(spark, data_dir)
    decoded = codecs.decode_delimited(lines.select("value"), WAREHOUSE_FIELDS)
    points = tr.sample_points(decoded)
    return tr.trailing_summary(points).select(*SUMMARY_COLUMNS)


def counter_trailing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary from raw readings, counters converted to MB as the producer rounds them."""
    points = tr.counter_points(_counters(spark, data_dir))
    return tr.trailing_summary(points, narrow=tr.time_narrow).select(*SUMMARY_COLUMNS)


def counter_trailing_ratio_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the trailing summary from raw readings converted to MB."""
    points = tr.counter_points(_counters(spark, data_dir), HOST)
    return tr.trailing_summary(points, HOST)


def _message_points(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Decoded message points, written once as Parquet: the window needs two
    passes (anchor, then window), and the second skips row groups by time."""
    points = tr.sample_points(codecs.decoded_samples(_messages(spark, data_dir)), keys).select(*keys, "t", "ratio")
    folder = scratch_dir(spark, "message_points")
    points.write.parquet(folder)
    return spark.read.schema(points.schema).parquet(folder)


def message_trailing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary straight from the topic's records, without landing them."""
    return tr.trailing_summary(_message_points(spark, data_dir), narrow=tr.time_narrow).select(*SUMMARY_COLUMNS)


def message_trailing_ratio_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the trailing summary straight from the topic's records."""
    return tr.trailing_summary(_message_points(spark, data_dir, HOST), HOST)


# ---------------------------------------------------------------- job pieces


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored samples and the samples inside the trailing window."""
    return tr.row_counts(tr.sample_points(_raw(spark, data_dir)))


def row_counts_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: stored samples, samples with a time, samples in its window."""
    return tr.row_counts_by_key(tr.sample_points(_raw(spark, data_dir), HOST), HOST)


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchor (newest sample time) and the nominal window start."""
    return tr.window_bounds(tr.sample_points(_raw(spark, data_dir)))


def window_bounds_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's anchor and nominal window start."""
    return tr.window_bounds(tr.sample_points(_raw(spark, data_dir), HOST), HOST)


def window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's aggregate over a fixed time range: always exactly one row."""
    points = tr.sample_points(_raw(spark, data_dir))
    return tr.range_summary(points, SUMMARY_RANGE_START, SUMMARY_RANGE_END)


def _preview_frame(df: DataFrame) -> DataFrame:
    return ops.with_net_ratio(ops.select_net_columns(ops.parse_event_time(df)))


def earliest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the five earliest samples, those without a time first."""
    frame = _preview_frame(_raw(spark, data_dir)).withColumnRenamed("timestamp", "t")
    top = tr.earliest(frame, 5).withColumnRenamed("t", "timestamp")
    return files.console_preview(top, 5)


def earliest_window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the twenty earliest samples inside the trailing window."""
    raw = _raw(spark, data_dir)
    anchor = tr.newest_time(tr.sample_points(raw))
    window = raw.where(F.lit(False)) if anchor is None else ops.near_range(raw, anchor - tr.DEFAULT_LENGTH, anchor)
    frame = _preview_frame(window).withColumnRenamed("timestamp", "t")
    if anchor is not None:
        frame = tr.time_narrow(frame, anchor - tr.DEFAULT_LENGTH, anchor)
    top = tr.earliest(frame, 20).withColumnRenamed("t", "timestamp")
    return files.console_preview(top, 20)


def format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's summary in its stored form."""
    return codecs.format_summary(net_ratio_summary(_raw(spark, data_dir)))


def summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job run twice against an empty result table whose columns are declared
    in another order; appends match by name, so the table holds two equal rows."""
    target = f"{catalog.fresh_database(spark)}.{RESULT_TABLE}"
    reordered = SUMMARY_COLUMNS[::-1]
    schema = spark.createDataFrame([], SUMMARY).select(*reordered).schema
    catalog.create_table(spark, target, schema)
    for _ in range(2):
        append_trailing_summary(_raw(spark, data_dir), target)
    return spark.table(target).select(*SUMMARY_COLUMNS)


def summary_text_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary appended twice as a delimited text line to an empty
    table folder, then read back."""
    folder = scratch_dir(spark, "net_ratio_10m_text")
    stored = codecs.format_summary(net_ratio_summary(_raw(spark, data_dir)))
    for _ in range(2):
        files.warehouse_text_append(stored, folder, SUMMARY_COLUMNS)
    back = codecs.decode_delimited(
        files.read_lines(spark, folder), SUMMARY_COLUMNS, ("window_start_ts", "window_end_ts")
    )
    return back.select(
        "window_start_ts",
        "window_end_ts",
        F.col("points_count").cast("bigint").alias("points_count"),
        "avg_ratio_in_out",
    )


# ---------------------------------------------------------------- samples


def select_net_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample time and the two network counters."""
    return ops.select_net_columns(_raw(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with the text time replaced by a timestamp (NULL when not a time)."""
    return ops.parse_event_time(_raw(spark, data_dir))


def net_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's in/out ratio of cumulative traffic."""
    return ops.net_ratio(_raw(spark, data_dir))


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples after a fixed start and at or before a fixed end."""
    return ops.time_range_filter(_raw(spark, data_dir), RANGE_FILTER_START, RANGE_FILTER_END)


def select_metric_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample time and the columns of the chosen groups, in the fixed group order."""
    return ops.select_metric_groups(_raw(spark, data_dir), CHOSEN_GROUPS)


def config_group_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each producer config's group list normalised, with the columns it switches on."""
    return ops.config_group_lists(read_producer_configs(spark, table_path(data_dir, "producer_configs")))


def cpu_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cpu_metrics(_counters(spark, data_dir))


def ram_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ram_metrics(_counters(spark, data_dir))


def disk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.disk_metrics(_counters(spark, data_dir))


def net_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.net_metrics(_counters(spark, data_dir))


def producer_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings converted into samples in the stored layout, all groups on."""
    return ops.producer_samples(_counters(spark, data_dir))


def bytes_to_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.byte_columns_in(_counters(spark, data_dir), "gb")


def bytes_to_mb(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.byte_columns_in(_counters(spark, data_dir), "mb")


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.iso_timestamps(_counters(spark, data_dir))


# ---------------------------------------------------------------- formats


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples as flat JSON objects carrying the cpu and net groups."""
    return codecs.encode_json(_raw(spark, data_dir), JSON_GROUPS)


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records decoded into sample rows, malformed ones flagged."""
    return codecs.decode_json(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded, written to their own folder and read back."""
    folder = scratch_dir(spark, "message_rejects")
    codecs.message_rejects(_messages(spark, data_dir)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def render_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as the producer's log block."""
    return codecs.render_log(_counters(spark, data_dir))


def kafka_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyless JSON records that publishing the samples sends to the topic."""
    return topics.sample_records(_raw(spark, data_dir))


# ---------------------------------------------------------------- storage


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the sample table as ``raw_metrics`` in a new database of the catalog and read it by name."""
    name = f"{catalog.fresh_database(spark)}.raw_metrics"
    catalog.register_table(spark, name, table_path(data_dir, "raw_metrics"), schema=_raw(spark, data_dir).schema)
    return catalog.catalog_scan(spark, name)


def warehouse_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's stored text lines decoded into typed rows."""
    return codecs.decode_delimited(_lines(spark, data_dir).select("value"), WAREHOUSE_FIELDS)


def warehouse_text_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples appended to an empty table folder as delimited text, read back."""
    folder = scratch_dir(spark, "raw_metrics_text")
    raw = _raw(spark, data_dir)
    files.warehouse_text_append(raw, folder)
    return codecs.decode_delimited(
        files.read_lines(spark, folder), raw.columns, ("timestamp", "host")
    )


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's log block appended to an empty log folder, read back as lines."""
    folder = scratch_dir(spark, "metrics_log")
    files.log_append(codecs.render_log(_counters(spark, data_dir)), folder)
    return files.read_lines(spark, folder)


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print twenty samples untruncated and return them."""
    return files.console_preview(_raw(spark, data_dir), 20)
