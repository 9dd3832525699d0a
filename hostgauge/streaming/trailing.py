"""Keeping the trailing traffic ratio current as samples arrive.

Streaming rejects ``OVER`` windows and Spark's time windows are epoch-aligned,
so each micro-batch is merged into a small state table with ``foreachBatch``:

* new points are pre-aggregated per ``(key, time)`` and merged with the state
  of the previous batch;
* each key's anchor is its newest time, and only rows after ``anchor - length``
  are kept; the anchor never moves back, so a dropped row can never count
  again and the result is exact for any arrival order, with no watermark;
* the summary of each key is appended to a result folder.

The state is a table in the shared checkpoint folder, spread over the cluster
like any DataFrame (no key's rows sit in one task), versioned by batch id.
A batch writes its state and summaries to a fresh attempt folder and then a
commit marker; a replayed batch that already has a marker is skipped, and
readers only see committed attempts, so nothing is lost, repeated or
overwritten across restarts. Once a batch is committed, the state before it is
removed if the same run wrote it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostgauge.operators.history import history_from_sums, per_time
from hostgauge.operators.trailing import DEFAULT_LENGTH, join_anchors, key_anchors
from hostgauge.schema import SUMMARY_COLUMNS
from hostgauge.session import remove_folder
from hostgauge.streaming.sinks import with_trigger

PointsFn = Callable[[DataFrame], DataFrame]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def new_attempt() -> str:
    """A fresh attempt name; the letter in front keeps it text as a partition value."""
    return f"a{uuid.uuid4().hex}"


class CommittedBatches:
    """Folders of a ``foreachBatch`` job: state, results and commit markers."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, kind: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}/attempt={attempt}"

    def attempt_of(self, spark: SparkSession, batch_id: int) -> str | None:
        marks = _read(spark, f"{self.root}/commits/batch_id={batch_id}")
        if marks is None:
            return None
        row = marks.agg(F.min("attempt")).first()
        return None if row is None else row[0]

    def commit(self, spark: SparkSession, batch_id: int, attempt: str) -> None:
        mark = spark.createDataFrame([(attempt,)], "attempt string")
        mark.coalesce(1).write.mode("append").parquet(f"{self.root}/commits/batch_id={batch_id}")

    def committed(self, rows: DataFrame) -> DataFrame:
        """Of rows with ``batch_id`` and ``attempt``, those whose attempt was committed."""
        commits = rows.sparkSession.read.parquet(f"{self.root}/commits")
        return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def results(self, spark: SparkSession) -> DataFrame:
        """All committed result rows, with their ``batch_id``."""
        return self.committed(spark.read.parquet(f"{self.root}/results"))


class TrailingRatioUpdater:
    """``foreachBatch`` function keeping per-key trailing summaries current."""

    def __init__(
        self,
        to_points: PointsFn,
        root: str,
        keys: Sequence[str] = (),
        length: dt.timedelta = DEFAULT_LENGTH,
    ):
        self.to_points = to_points
        self.batches = CommittedBatches(root)
        self.keys = tuple(keys)
        self.length = length
        self.states: dict[int | dt.date, str] = {}

    def _previous_state(self, spark: SparkSession, batch_id: int, like: DataFrame) -> DataFrame:
        empty = like.where(F.lit(False))
        if batch_id == 0:
            return empty
        attempt = self.batches.attempt_of(spark, batch_id - 1)
        if attempt is None:
            raise RuntimeError(f"state of batch {batch_id - 1} is missing under {self.batches.root}")
        state = _read(spark, self.batches.path("state", batch_id - 1, attempt))
        return empty if state is None else state.select(*like.columns)

    def _window(self, merged: DataFrame) -> DataFrame:
        if self.keys:
            anchors = key_anchors(merged, self.keys, self.length)
            joined = join_anchors(merged, anchors, self.keys)
            return joined.where(F.col("t") > F.col("window_start")).select(*merged.columns)
        anchor = merged.agg(F.max("t")).first()[0]
        if anchor is None:
            return merged.where(F.lit(False))
        return merged.where(F.col("t") > F.lit(anchor.astimezone(dt.timezone.utc) - self.length))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.batches.attempt_of(spark, batch_id) is not None:
            return
        attempt = new_attempt()
        arrived_path = self.batches.path("arrived", batch_id, attempt)
        sums = per_time(self.to_points(batch), self.keys)
        sums.write.parquet(arrived_path)
        arrived = spark.read.schema(sums.schema).parquet(arrived_path)
        new = arrived.where(F.col("t").isNotNull())
        merged = (
            self._previous_state(spark, batch_id, new)
            .unionByName(new)
            .groupBy(*self.keys, "t")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
        )
        state_path = self.batches.path("state", batch_id, attempt)
        self._window(merged).write.parquet(state_path)
        state = spark.read.schema(merged.schema).parquet(state_path)
        self._summaries(state, arrived).write.parquet(self.batches.path("results", batch_id, attempt))
        self.batches.commit(spark, batch_id, attempt)
        self.states[batch_id] = state_path
        remove_folder(spark, arrived_path)
        if old := self.states.pop(batch_id - 1, None):
            remove_folder(spark, old)

    def _summaries(self, state: DataFrame, arrived: DataFrame) -> DataFrame:
        """The current summary, or that of every key that received rows, with or without a time."""
        aggs = [
            F.min("t").alias("window_start_ts"),
            F.max("t").alias("window_end_ts"),
            F.sum("n").alias("points_count"),
            F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_ratio_in_out"),
        ]
        if not self.keys:
            return state.agg(*aggs).where(F.col("points_count") > 0)
        touched = arrived.select(*self.keys).distinct()
        cond = None
        for k in self.keys:
            c = state[k].eqNullSafe(touched[k])
            cond = c if cond is None else cond & c
        return state.join(touched, cond, "left_semi").groupBy(*self.keys).agg(*aggs)


def start_trailing_ratio(
    samples: DataFrame,
    to_points: PointsFn,
    root: str,
    keys: Sequence[str] = (),
    length: dt.timedelta = DEFAULT_LENGTH,
    interval: str | None = None,
    history: bool = False,
) -> StreamingQuery:
    """Start the updater on a stream; with ``history``, one summary per sample time.

    ``root`` holds state, results, commits and the stream's own checkpoint.
    Batch numbers belong to a checkpoint, so it never parts from its results.
    """
    updater = (TrailingHistoryUpdater if history else TrailingRatioUpdater)(to_points, root, keys, length)
    writer = samples.writeStream.foreachBatch(updater).option("checkpointLocation", f"{updater.batches.root}/_checkpoint")
    return with_trigger(writer, interval).start()


def latest_summaries(spark: SparkSession, root: str, keys: Sequence[str] = ()) -> DataFrame:
    """The newest committed summary overall, or per key."""
    results = CommittedBatches(root).results(spark)
    if not keys:
        newest = results.agg(F.max("batch_id").alias("batch_id"))
        return results.join(newest, "batch_id").select(*SUMMARY_COLUMNS)
    latest = F.max_by(F.struct(*SUMMARY_COLUMNS), F.col("batch_id"))
    return results.groupBy(*keys).agg(latest.alias("x")).select(*keys, *[f"x.{c}" for c in SUMMARY_COLUMNS])


class TrailingHistoryUpdater(TrailingRatioUpdater):
    """``foreachBatch`` function emitting, for every newly arrived sample time,
    the summary with that time as the newest.

    Sums per time are stored by day. A batch lists, reads and writes anew only the
    days its windows touch, so its work does not grow with the batches before it.
    Of each day the newest committed version counts. A sample may arrive at any
    time later and still gets the summary of its full window.
    """

    def _day(self, day: dt.date) -> str:
        return f"{self.batches.root}/sums/day={day}"

    def _stored_sums(self, spark: SparkSession, days: list[dt.date], like: DataFrame) -> DataFrame:
        """Committed sums of the given days."""
        held = like.where(F.lit(False))
        for day in days:
            versions = _read(spark, self._day(day))
            if versions is None:
                continue
            found = versions.groupBy("batch_id", "attempt").count().orderBy(F.desc("batch_id")).collect()
            newest = next((v for v in found if self.batches.attempt_of(spark, v.batch_id) == v.attempt), None)
            if newest:
                path = f"{self._day(day)}/batch_id={newest.batch_id}/attempt={newest.attempt}"
                held = held.unionByName(spark.read.schema(like.schema).parquet(path))
        return held

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.batches.attempt_of(spark, batch_id) is not None:
            return
        attempt = new_attempt()
        path = self.batches.path("arrived", batch_id, attempt)
        sums = per_time(self.to_points(batch), self.keys).where(F.col("t").isNotNull())
        sums.write.parquet(path)
        new = spark.read.schema(sums.schema).parquet(path)
        touched = F.explode(F.sequence(F.to_date(F.col("t") - F.lit(self.length)), F.to_date("t")))
        days = sorted(r.day for r in new.select(touched.alias("day")).distinct().collect())
        changed = [r.day for r in new.select(F.to_date("t").alias("day")).distinct().collect()]
        merged = (
            self._stored_sums(spark, days, new)
            .unionByName(new)
            .groupBy(*self.keys, "t")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"))
        )
        version = {"day": F.to_date("t"), "batch_id": F.lit(batch_id), "attempt": F.lit(attempt)}
        by_day = merged.withColumns(version).where(F.col("day").isin(changed))
        by_day.write.mode("append").partitionBy(*version).parquet(f"{self.batches.root}/sums")
        history = history_from_sums(merged, self.keys, self.length)
        arrived = new.select(*self.keys, F.col("t").alias("window_end_ts")).distinct()
        cond = history["window_end_ts"] == arrived["window_end_ts"]
        for k in self.keys:
            cond = cond & history[k].eqNullSafe(arrived[k])
        history.join(arrived, cond, "left_semi").write.parquet(self.batches.path("results", batch_id, attempt))
        self.batches.commit(spark, batch_id, attempt)
        remove_folder(spark, path)
        for day in changed:
            if old := self.states.pop(day, None):
                remove_folder(spark, old)
            self.states[day] = f"{self._day(day)}/batch_id={batch_id}"
