"""The producers of a whole fleet, each run by its own settings.

Every batch of readings is joined with the settings in force at each reading's
time, and then logged and published from that one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgauge.functions import iso_text
from hostgauge.operators.codecs import log_block, sample_json
from hostgauge.operators.versions import configured_readings
from hostgauge.schema import METRIC_COLUMNS
from hostgauge.streaming.sinks import with_trigger
from hostgauge.streaming.trailing import CommittedBatches, new_attempt

CONSOLE = "stdout"
PREVIEW_ROWS = 20


class ConfiguredPublisher:
    """``foreachBatch`` function that logs and publishes readings by their settings.

    Under ``root`` it writes ``results`` (each reading as logged), ``log`` (UTF-8
    text, one folder per output) and, without brokers, ``topic``. A batch counts
    once its commit marker is there, so a batch that runs again after a failure
    is neither lost nor repeated. Brokers may get such a batch twice.
    """

    def __init__(self, configs: DataFrame, root: str, bootstrap_servers: str | None = None):
        self.configs = configs
        self.batches = CommittedBatches(root)
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.batches.attempt_of(spark, batch_id) is not None:
            return
        attempt = new_attempt()
        path = self.batches.path("results", batch_id, attempt)
        readings = configured_readings(batch, self.configs)
        readings.write.parquet(path)
        self._log(spark.read.schema(readings.schema).parquet(path), batch_id, attempt)
        self._publish(spark.read.schema(readings.schema).parquet(path), batch_id, attempt)
        self.batches.commit(spark, batch_id, attempt)

    def _log(self, readings: DataFrame, batch_id: int, attempt: str) -> None:
        blocks = readings.select(log_block(F.col("ts"), [(m, F.col(m)) for m in METRIC_COLUMNS]).alias("value"), "output")
        blocks.where(F.col("output") == CONSOLE).select("value").show(PREVIEW_ROWS, truncate=False)
        logged = blocks.where(F.col("output") != CONSOLE).hint("rebalance", "output")
        logged = logged.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(attempt)})
        logged.write.mode("append").partitionBy("output", "batch_id", "attempt").option("lineSep", "\n").text(f"{self.batches.root}/log")

    def _publish(self, readings: DataFrame, batch_id: int, attempt: str) -> None:
        value = sample_json(METRIC_COLUMNS, iso_text("ts")).alias("value")
        records = readings.where("topic IS NOT NULL").select("topic", F.lit(None).cast("binary").alias("key"), value)
        if self.bootstrap_servers:
            records.write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers).save()
        else:
            records.write.parquet(self.batches.path("topic", batch_id, attempt))


def start_configured(
    counters: DataFrame,
    configs: DataFrame,
    root: str,
    bootstrap_servers: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Log and publish a stream of readings, once over what is available or every ``interval``.

    Blocks of output ``stdout`` go to the console, the first twenty of each batch.
    """
    publisher = ConfiguredPublisher(configs, root, bootstrap_servers)
    writer = counters.writeStream.foreachBatch(publisher).option("checkpointLocation", f"{publisher.batches.root}/_checkpoint")
    return with_trigger(writer, interval).start()


def published_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading logged so far: host, ts, output, topic and the metrics that were on."""
    return CommittedBatches(root).results(spark).select("host", "ts", "output", "topic", *METRIC_COLUMNS)


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The topic records written so far, where no brokers were given."""
    batches = CommittedBatches(root)
    return batches.committed(spark.read.parquet(f"{batches.root}/topic")).select("topic", "key", "value")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines logged so far: output and value."""
    batches = CommittedBatches(root)
    schema = "value string, output string, batch_id int, attempt string"
    return batches.committed(spark.read.schema(schema).option("lineSep", "\n").text(f"{batches.root}/log")).select("output", "value")
