"""Publishing samples to the metrics topic.

Records are keyless with a UTF-8 JSON value. Sending needs Spark's Kafka
connector on the classpath; the record frame itself is plain Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostgauge.operators.codecs import sample_json, topic_records
from hostgauge.schema import DEFAULT_TOPIC, METRIC_COLUMNS


def sample_records(samples: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One keyless record per sample: ``timestamp``, ``host`` and the non-NULL metrics."""
    return topic_records(samples.select(sample_json(METRIC_COLUMNS).alias("value")), topic)


def kafka_publish(records: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Send records to a Kafka topic; the batch write flushes before it returns."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
