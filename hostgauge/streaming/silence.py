"""Report hosts that fall silent while they are silent, and when they return.

The state holds one row per host and ten minutes in which it was heard. Each
batch adds to it and reports how the events change: new ones, and those that a
late record disproves. The events that stand are therefore the same for any
order of records and any batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgauge.operators.codecs import decode_records
from hostgauge.operators.presence import SILENCE, presence, silences
from hostgauge.session import remove_folder
from hostgauge.streaming.sinks import with_trigger
from hostgauge.streaming.trailing import CommittedBatches, new_attempt

EVENT = ("host", "last_seen", "event", "event_time")
STATE = "host string, stretch bigint, first timestamp, last timestamp"


def silence_events(stretches: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """A host's ``silent`` event one silence after it was last heard, and ``returned`` when it is heard again."""
    found = silences(stretches, stretches.agg(F.max("last")).scalar(), silence)
    silent = F.struct(F.lit("silent").alias("event"), (F.col("last_seen") + F.lit(silence)).alias("event_time"))
    returned = F.struct(F.lit("returned").alias("event"), F.col("back_at").alias("event_time"))
    return found.select("host", "last_seen", F.inline(F.array(silent, returned))).where("event_time IS NOT NULL")


class SilenceWatch:
    """``foreachBatch`` function that reports changes of silence events."""

    def __init__(self, root: str, silence: dt.timedelta = SILENCE):
        self.batches = CommittedBatches(root)
        self.silence = silence
        self.states: dict[int, str] = {}

    def _state_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], STATE)
        attempt = self.batches.attempt_of(spark, batch_id - 1)
        return spark.read.schema(STATE).parquet(self.batches.path("state", batch_id - 1, attempt))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.batches.attempt_of(spark, batch_id) is not None:
            return
        attempt = new_attempt()
        heard = decode_records(batch, F.col("timestamp").alias("t")).where("ok").select("host", "t")
        before = self._state_before(spark, batch_id)
        merged = before.unionByName(presence(heard, self.silence)).groupBy("host", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        path = self.batches.path("state", batch_id, attempt)
        merged.write.parquet(path)
        now = silence_events(spark.read.schema(STATE).parquet(path), self.silence).withColumn("change", F.lit(1))
        then = silence_events(before, self.silence).withColumn("change", F.lit(-1))
        changes = now.unionByName(then).groupBy(*EVENT).agg(F.sum("change").alias("change")).where("change != 0")
        changes.write.parquet(self.batches.path("results", batch_id, attempt))
        self.batches.commit(spark, batch_id, attempt)
        self.states[batch_id] = path
        if old := self.states.pop(batch_id - 1, None):
            remove_folder(spark, old)


def start_silence_watch(
    records: DataFrame, root: str, silence: dt.timedelta = SILENCE, interval: str | None = None
) -> StreamingQuery:
    """Watch topic records for hosts from which nothing arrives for ``silence``.

    The clock is the newest record time. Malformed records do not count, and NULL
    is one host. ``root`` holds state, results and the checkpoint.
    """
    watch = SilenceWatch(root, silence)
    writer = records.writeStream.foreachBatch(watch).option("checkpointLocation", f"{watch.batches.root}/_checkpoint")
    return with_trigger(writer, interval).start()


def standing_events(spark: SparkSession, root: str) -> DataFrame:
    """The events reported so far, without those that were withdrawn."""
    changes = CommittedBatches(root).results(spark)
    return changes.groupBy(*EVENT).agg(F.sum("change").alias("change")).where("change > 0").drop("change")
