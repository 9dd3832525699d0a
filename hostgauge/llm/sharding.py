"""Reproducible shuffle of documents into shards of equal row counts.

Rows are numbered in document order. A keyed Feistel permutation of the row
numbers gives each row its place in the shuffled corpus; the place alone tells
shard and slot, so nothing but small rows is ever sorted.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.tables import own_names, running_total
from hostgauge.llm.words import mix

ROUNDS = 6


def feistel(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Permute 0 to count - 1.

    A Feistel network permutes the next even power of two; a number that lands
    at or above `count` is sent on until it falls inside (cycle walking).
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


@own_names
def shuffle_into_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0, without gaps) to every row.

    Counts of shards differ by one at most. `order` names columns that tell rows
    apart; the same rows, order, shard count and seed always give the same
    places. Rows that are alike in all of `order` share a set of places. Columns
    called shard or slot are replaced; an empty table stays empty.
    """
    count = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(feistel(number.to_numpy(), count, seed))

    numbered = running_total(rows.drop("shard", "slot"), [F.col(c) for c in order], F.lit(1), "_row")
    placed = numbered.withColumn("_place", place("_row"))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / F.lit(shards)).cast("long")}
    ).drop("_row", "_place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shuffled shards, their row counts at most one apart.

    A null text has no bytes: size 1, CRC-32 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffle_into_shards(rows, ["doc_id", "text_crc32", "size"], 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
