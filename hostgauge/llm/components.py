"""Connected components of a graph of links, by alternating star steps.

Each round hangs every node's larger neighbours on its smallest one, then does
the same with its smaller neighbours. The number of links never grows and the
rounds needed grow with the logarithm of the graph's diameter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostgauge.llm.tables import stored_at
from hostgauge.session import remove_folder, scratch_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.filter("other > node").join(least, "node")
    return larger.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns node, root.

    `links` has two columns of longs, in any order and with repeats. Links of a
    node to itself and links with a null end are left out; without links the
    result is empty.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    spark = links.sparkSession
    path, before = scratch_dir(spark, "links"), None
    links = stored_at(links, path)
    while True:
        mark = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if mark == before or not mark.n:
            break
        before = mark
        path, old = scratch_dir(spark, "links"), path
        links = stored_at(_small_star(_large_star(links)), path)
        remove_folder(spark, old)
    roots = links.select("b").distinct().select("b", F.col("b").alias("root"))
    return links.union(roots).toDF("node", "root")


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to count - 1 linked by pairs (a, b): the smallest node each one reaches."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
