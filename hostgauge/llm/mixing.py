"""Mix documents so that each source supplies a target number of words.

Entropy balancing: among all document rates that give every source its target,
take those closest (in relative entropy) to one copy each. They have the form
exp(tilt * size), capped; the tilts solve a convex dual, one per source, by
Newton steps whose sums Spark computes. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.tables import own_names, running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
UNIT = 1 << 20
PHASES = 32
NEWTON_STEPS = 60
TOLERANCE = 1e-7


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...], most: int) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh `weights` over and over and
    share all words. A target above `most` times its source's size stops there
    and the excess is shared again by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, open_, targets = float(sum(sizes.values())), list(ordered), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            open_.remove(s)
    return targets


def _solve_tilts(histogram: DataFrame, scale: dict, targets: dict, most: int) -> dict:
    """Newton steps on the dual of every source at once, kept inside a bracket.

    Per step Spark sums, per source, the words taken at the current tilt and
    their slope. Only these sums, one row per source, reach the driver.
    """
    spark = histogram.sparkSession
    tilt = {s: 0.0 for s in scale}
    low, high = {s: None for s in scale}, {s: None for s in scale}
    open_ = set(scale)
    for _ in range(NEWTON_STEPS):
        if not open_:
            break
        now = spark.createDataFrame([(s, scale[s], tilt[s]) for s in sorted(open_)], "no int, scale double, tilt double")
        z = F.col("size") / F.col("scale")
        rate = F.exp(F.least(F.col("tilt") * z, F.lit(50.0)))
        sums = (
            histogram.join(F.broadcast(now), "no")
            .groupBy("no")
            .agg(
                F.sum(F.col("rows") * F.col("size") * F.least(rate, F.lit(float(most)))).alias("taken"),
                F.sum(F.when(rate < most, F.col("rows") * F.col("size") * z * rate).otherwise(0.0)).alias("slope"),
            )
            .collect()
        )
        for s, taken, slope in sums:
            off = taken - targets[s]
            if abs(off) <= TOLERANCE * targets[s]:
                open_.discard(s)
                continue
            (high if off > 0 else low)[s] = tilt[s]
            step = tilt[s] - off / slope if slope > 0 else None
            lo, hi = low[s], high[s]
            if step is not None and (lo is None or step > lo) and (hi is None or step < hi) and abs(step - tilt[s]) <= 8:
                tilt[s] = step
            elif lo is None:
                tilt[s] = hi * 2 - 1
            elif hi is None:
                tilt[s] = lo * 2 + 1
            else:
                tilt[s] = (lo + hi) / 2
    return tilt


def mix_sources(
    documents: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """How many copies of each document the mix takes.

    `documents` has the key, `source` and a word count `size`. Returns key,
    source, size, source_size, target and copies (0 to `most`). Copies are the
    rates' systematic rounding in order of size, with the start that brings each
    source closest to its target. Documents without words keep one copy, or
    `most` where the source is taken whole. The number of sources is that of
    the mix's weights, so a row per source fits the driver. Rows that repeat
    are rounded each by itself; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = stored(documents.select(F.col(key).alias("id"), "source", F.col("size").cast("long").alias("size")), "sizes")
    totals = {r.source: (r.words, r.rows) for r in rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    sizes = {s: words for s, (words, _) in totals.items()}
    targets = source_targets(sizes, weights, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    table = spark.createDataFrame(
        [(i, s, sizes[s], targets[s]) for i, s in enumerate(names)], "no int, name string, source_size long, target double"
    )
    rows = rows.join(F.broadcast(table), rows.source.eqNullSafe(table.name)).drop("name")

    histogram = stored(rows.groupBy("no", "size").agg(F.count("*").alias("rows")), "histogram")
    free = {i for i, s in enumerate(names) if 0 < targets[s] < most * sizes[s]}
    scale = {i: sizes[names[i]] / totals[names[i]][1] for i in free}
    tilts = _solve_tilts(histogram, scale, {i: targets[names[i]] for i in free}, most)
    # Ten digits are the same in every run, whatever order the sums were taken in.
    solved = spark.createDataFrame(
        [(i, scale.get(i, 1.0), float(f"{tilts[i]:.10g}") if i in free else None if sizes[s] else 0.0) for i, s in enumerate(names)],
        "no int, scale double, tilt double",
    )
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(50.0)))
    rate = F.when(F.col("tilt").isNull(), F.lit(float(most))).otherwise(F.least(tilted, F.lit(float(most))))
    rated = rows.join(F.broadcast(solved), "no").withColumn("units", F.floor(rate * UNIT).cast("long"))
    order = [F.col("no"), F.col("size").desc(), F.xxhash64("id"), F.col("id")]
    rated = stored(running_total(rated, order, F.col("units"), "before"), "rates")

    def copies(phase):
        after = F.floor((F.col("before") + F.col("units") + phase) / F.lit(UNIT))
        return F.least(after - F.floor((F.col("before") + phase) / F.lit(UNIT)), F.lit(most)).cast("int")

    starts = [i * UNIT // PHASES for i in range(PHASES)]
    tried = rated.groupBy("no").agg(*[F.sum(F.col("size") * copies(F.lit(p))).alias(f"p{i}") for i, p in enumerate(starts)])
    best = {r.no: min(range(PHASES), key=lambda i: (abs(r[i + 1] - targets[names[r.no]]), i)) for r in tried.collect()}
    chosen = spark.createDataFrame([(no, starts[i]) for no, i in best.items()], "no int, phase long")
    return rated.join(F.broadcast(chosen), "no").select(
        F.col("id").alias(key), "source", "size", "source_size", "target", copies(F.col("phase")).alias("copies")
    )


def word_count(text: str):
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


@own_names
def take_copies(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns as they were.

    Rows that share a key must be alike; each is repeated as its own row.
    """
    sized = documents.select(key, "source", word_count("text").alias("size"))
    copies = mix_sources(sized, key).groupBy(F.col(key).alias("_key")).agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
    taken = documents.join(copies.filter("_copies > 0"), F.col(key).eqNullSafe(F.col("_key")))
    each = F.ceil(F.col("_copies") / F.col("_rows")).cast("int")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), each))).drop("_key", "_copies", "_rows", "_copy")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix of all documents takes from each of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = mix_sources(documents.select("doc_id", "source", word_count("text").alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
