"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times)
turns each unit vector towards one signed axis. Two rotations together name its
bucket, and each of several such pairs gives a table. A query looks into the
buckets that it misses by least in each table, and the vectors found there are
ranked by their exact distance. A query that finds too few this way then looks
into all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.tables import stored
from hostgauge.llm.vector_tiles import top_lists, usable

TABLES = 32
PROBES = 160
PROBED_AXES = 16  # a query's buckets are sought among so many axes of each rotation
SLOTS = 1 << 16  # buckets share slots where there are more; that only adds candidates
LEAST_SHARDS = 16  # each query finds its buckets anew in every shard, so small tables get few
ROTATED_AT_ONCE = 1 << 10
PAIRS_AT_ONCE = 1 << 20
DISTANCES_AT_ONCE = 1 << 15


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, over a power of two of axes."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((size, len(vectors)))  # an axis per row: each step then adds whole rows
    out[: vectors.shape[1]] = vectors.T
    rng = np.random.default_rng(seed)
    for _ in range(3):
        out *= rng.choice([-1.0, 1.0], (size, 1))
        step = 1
        while step < size:
            pairs = out.reshape(-1, 2, step, len(vectors))
            total = pairs[:, 0] + pairs[:, 1]
            np.subtract(pairs[:, 0], pairs[:, 1], out=pairs[:, 1])
            pairs[:, 0] = total
            step *= 2
    return np.ascontiguousarray(out.T)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, safely for very large and very small ones."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def own_slots(held: np.ndarray, table: int) -> np.ndarray:
    """The slot of each unit vector's bucket: the signed axes it leans to most in two rotations."""
    bucket = np.zeros(len(held), np.int64)
    for seed in (2 * table, 2 * table + 1):
        turned = rotate(held, seed)
        axis = np.abs(turned).argmax(axis=1)
        bucket = bucket * 2 * turned.shape[1] + axis * 2 + (turned[np.arange(len(turned)), axis] < 0)
    return bucket % SLOTS


def hashed(vectors: np.ndarray, tables: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The vectors and, for each table, their rows in the order of slots with the bounds of each slot."""
    held = unit(vectors)
    lookups = []
    for table in range(tables):
        slot = np.concatenate([own_slots(held[at : at + ROTATED_AT_ONCE], table) for at in range(0, len(held), ROTATED_AT_ONCE)])
        bounds = np.concatenate(([0], np.cumsum(np.bincount(slot, minlength=SLOTS))))
        lookups.append((np.argsort(slot, kind="stable"), bounds))
    return vectors, lookups


def probed_slots(asked: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The slots of each unit vector's closest buckets, by how far it leans less to their axes than to its own."""
    miss, bucket = np.zeros((len(asked), 1)), np.zeros((len(asked), 1), np.int64)
    for seed in (2 * table, 2 * table + 1):
        turned = rotate(asked, seed)
        leaning = np.stack((turned, -turned), axis=2).reshape(len(asked), -1)
        axes = np.argpartition(-leaning, min(PROBED_AXES, leaning.shape[1]) - 1, axis=1)[:, :PROBED_AXES]
        less = leaning.max(axis=1, keepdims=True) - np.take_along_axis(leaning, axes, axis=1)
        miss = (miss[:, :, None] + np.square(less)[:, None]).reshape(len(asked), -1)
        bucket = (bucket[:, :, None] * leaning.shape[1] + axes[:, None]).reshape(len(asked), -1)
    if miss.shape[1] > probes:
        bucket = np.take_along_axis(bucket, np.argpartition(miss, probes - 1, axis=1)[:, :probes], axis=1)
    return bucket % SLOTS


def probed_pairs(queries: np.ndarray, index: tuple, probes: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) that share a probed bucket, each once, a bounded number at a time.

    With `probes` None every bucket is probed.
    """
    vectors, lookups = index
    some = max(1, PAIRS_AT_ONCE // len(vectors))
    for at in range(0, len(queries), some):
        asked = unit(queries[at : at + some])
        met = np.full(len(asked) * len(vectors), probes is None)
        for table, (members, bounds) in enumerate(lookups if probes else ()):
            probed = probed_slots(asked, table, probes)
            low, count = bounds[probed], bounds[probed + 1] - bounds[probed]
            query, probe = np.nonzero(count)
            low, count = low[query, probe], count[query, probe]
            place = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            met[np.repeat(query * len(vectors), count) + members[place]] = True
        query, vector = np.divmod(np.flatnonzero(met), len(vectors))
        yield query + at, vector


def nearest(vectors: DataFrame, is_query: Column, k: int, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """Each query's k nearest vectors found, by Euclidean distance: query_id, rank, vec_id, score.

    Every vector is in the index. Vectors that are null or zero or hold null or
    non-finite components take no part. More tables or probes find nearer ones.
    Every query gets k rows, or all other vectors if there are fewer.
    """

    def search(query_ids, queries, ids, index, k, probes=probes):
        data, _ = index
        for query, vector in probed_pairs(queries, index, probes):
            other = query_ids[query] != ids[vector]
            query, vector = query[other], vector[other]
            distance = np.empty(len(query))
            for at in range(0, len(query), DISTANCES_AT_ONCE):
                part = slice(at, at + DISTANCES_AT_ONCE)
                gap = queries[query[part]] - data[vector[part]]
                distance[part] = np.sqrt(np.square(gap).sum(axis=1))
            yield query, vector, -distance

    some = vectors.filter(usable("embedding") & F.exists("embedding", lambda x: x != 0))
    lists = partial(top_lists, some, is_query, k, score_type="double", nearest=True, least_shards=LEAST_SHARDS)
    found = stored(lists(search, prepare=partial(hashed, tables=tables)), "neighbours")
    full = found.filter(F.col("rank") == k).select("query_id")
    rest = lists(partial(search, probes=None), prepare=partial(hashed, tables=0), answered=full)
    return found.join(full, "query_id", "left_semi").unionByName(rest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest found for every 100th embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0, 10)
