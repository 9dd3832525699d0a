"""Helpers the corpus operators share: stored tables, bounded batches, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostgauge.llm.words import text_bytes
from hostgauge.session import remove_folder, scratch_dir

TEXT_BYTES_AT_ONCE = 1 << 21


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df`, written once to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on executors that held it.
    """
    path = scratch_dir(df.sparkSession, label)
    if (made := _passing.get()) is not None:
        made.append(path)
    return stored_at(df, path)


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """The rows of `df`, written to a new folder and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end, all tables that `stored` has written inside."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            remove_folder(spark, path)


def own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator that keeps all columns name its own with `_` in front.

    Columns of the caller that begin so are renamed on the way in and back on the way out.
    """

    @wraps(operator)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        inside = {c: f"given{i}{c}" for i, c in enumerate(documents.columns) if c.startswith("_")}
        if not inside:
            return operator(documents, *args, **kwargs)

        def renamed(value):
            if isinstance(value, list):
                return [renamed(v) for v in value]
            return inside.get(value, value) if isinstance(value, str) else value

        found = operator(documents.withColumnsRenamed(inside), *map(renamed, args), **{k: renamed(v) for k, v in kwargs.items()})
        return found.withColumnsRenamed({given: c for c, given in inside.items()})

    return run


def bounded(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 2 MB of text, or a single longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(ends, ends[at] + TEXT_BYTES_AT_ONCE, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of `value` over all rows before each row in the given order.

    Rows are range-partitioned, each range is summed by itself, and the sums of
    earlier ranges are added: one row per range is all that meets in one place.
    Rows that tie in `order` are spread at random, so give an order under which
    ties are alike.
    """
    ranged = df.withColumns({"_value": value, "_tie": F.rand()})
    ranged = ranged.repartitionByRange(*order, F.col("_tie")).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum("_value").alias("_sum"))
    starts = starts.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, "_range")
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_range", "_value", "_tie", "_start", "_inside")
    )
