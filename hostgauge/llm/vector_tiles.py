"""Exact top-k search: every query vector against every stored vector, in tiles.

Vectors are dealt into shards and queries into blocks, both by id and of bounded
size, and each shard meets each block once. There, matrix products of query tiles
and vector tiles give the scores; each tile keeps only what can still reach a
query's top list, and the lists of all shards are merged in two rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_TILE = 256
VECTOR_TILE = 4096
GROUP_NUMBERS = 3_200_000  # vector components in a shard or a block: 50,000 vectors of 64
LEAST_SHARDS = 64
MERGE_BRANCHES = 32
EXACT = float(1 << 53)

# Given query ids and vectors, then a shard's ids and prepared vectors: row numbers
# of queries and vectors, with the score of each pair that may count.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, Any, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty, and all its components are finite."""
    size = F.size(vector)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & (size > 0) & F.coalesce(finite, F.lit(False))


def as_matrix(ids: pa.ChunkedArray, vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order and their vectors; of rows that share an id the smallest vector stays."""
    ids = ids.to_numpy()
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    first = np.concatenate(([True], ids[1:] != ids[:-1]))
    return ids[first], vectors[first]


def keep_best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's k largest scores, ties to the smaller id, best first."""
    order = np.lexsort((ids, -scores, rows))
    of = rows[order]
    starts = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1]))) if len(of) else np.empty(0, int)
    rank = np.arange(len(of)) - np.repeat(starts, np.diff(np.append(starts, len(of))))
    return order[rank < k]


def top_lists(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    search: Search,
    score_type: str,
    nearest: bool,
    key: str = "vec_id",
    vector: str = "embedding",
    answered: DataFrame | None = None,
    prepare: Callable[[np.ndarray], Any] = np.asarray,
    least_shards: int = LEAST_SHARDS,
) -> DataFrame:
    """The k best vectors for each query: query_id, rank (from 1), `key`, score.

    `search` scores a query tile against one shard, larger meaning better, and
    gets the shard's vectors as `prepare` returns them, once for all tiles;
    `nearest` turns the sign of its scores for distances. Only vectors of equal
    length are compared. Null ids take no part; ids that repeat count once.
    Queries whose query_id is in `answered` are left out.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable("vector")).withColumn("length", F.size("vector"))
    asked = rows.filter("asks")
    if answered is not None:
        asked = asked.join(answered, F.col("id") == F.col("query_id"), "left_anti")
    shards, blocks = (-(-(x.agg(F.sum("length")).first()[0] or 0) // GROUP_NUMBERS) for x in (rows, asked))
    if not blocks:
        rows = rows.limit(0)
    shards, blocks = max(least_shards, shards), max(1, blocks)
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (shards, blocks))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, blocks))
    stored = rows.select("id", "vector", "length", shard.alias("shard"), every_block.alias("block"))
    asked = asked.select(
        F.col("id").alias("query_id"),
        F.col("vector").alias("query"),
        F.col("length").alias("query_length"),
        every_shard.alias("query_shard"),
        block.alias("query_block"),
    )

    def in_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.float64)])
        if left.num_rows and right.num_rows:
            ids, data = as_matrix(left["id"], left["vector"])
            query_ids, queries = as_matrix(right["query_id"], right["query"])
            data = prepare(data)
            for at in range(0, len(query_ids), QUERY_TILE):
                some = query_ids[at : at + QUERY_TILE]
                best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float64))
                for q, v, score in search(some, queries[at : at + QUERY_TILE], ids, data, k):
                    best = tuple(map(np.concatenate, zip(best, (q, ids[v], score), strict=True)))
                    keep = keep_best(*best, k)
                    best = tuple(x[keep] for x in best)
                for out, part in zip(found, (some[best[0]], best[1], best[2]), strict=True):
                    out.append(part)
        query, other, score = map(np.concatenate, found)
        score = -score if nearest else score
        score = score if score_type == "double" else np.array([min(max(int(x), -(2**63)), 2**63 - 1) for x in score], np.int64)
        return pa.table({"query_id": query, "id": other, "score": score})

    lists = (
        stored.groupBy("length", "shard", "block")
        .cogroup(asked.groupBy("query_length", "query_shard", "query_block"))
        .applyInArrow(in_shard, f"query_id long, id long, score {score_type}")
    )
    best_first = [F.col("score").asc() if nearest else F.col("score").desc(), F.col("id")]
    branch = F.pmod(F.xxhash64("id"), F.lit(MERGE_BRANCHES))
    for group in (["query_id", branch], ["query_id"]):
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).filter(F.col("rank") <= k)
    return lists.select("query_id", "rank", F.col("id").alias(key), "score")


def inner_products(query_ids, queries, ids, vectors, k):
    """Search by inner product of whole-number vectors, exact at any size."""
    large = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= EXACT
    if large:
        queries, vectors = (np.array([[int(x) for x in row] for row in m], object) for m in (queries, vectors))
    for at in range(0, len(ids), VECTOR_TILE):
        scores = queries @ vectors[at : at + VECTOR_TILE].T
        scores[query_ids[:, None] == ids[None, at : at + VECTOR_TILE]] = -np.inf
        n = scores.shape[1]
        least = np.sort(scores, axis=1)[:, max(n - k, 0)] if large else np.partition(scores, max(n - k, 0), axis=1)[:, max(n - k, 0)]
        q, v = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        yield q, v + at, scores[q, v]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """Each query's k largest inner products of vectors turned to whole numbers, floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return top_lists(vectors.filter(usable("embedding")).withColumn("embedding", whole), is_query, k, inner_products, "long", nearest=False)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every 50th embedding against all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
