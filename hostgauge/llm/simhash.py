"""Near-duplicate documents by SimHash fingerprints and covering anchors.

Fingerprints within four bits of each other agree, in at least one of three
blocks of bits, up to a single bit. Each block is compared around anchors: the
codewords of the binary Golay code, whose covering radius is three, so every
block value has one codeword within three bits (its home). A fingerprint is
copied to all anchors within 3 + 1 bits; two blocks one bit apart therefore
meet at the home of either, where whole fingerprints are compared.

Where an anchor gets crowded, its fingerprints are dealt once more, by another
block. Of the two blocks left, the closer one differs in two bits at most, and a
value halfway lies within one bit of both: its home is within 3 + 1 bits of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.components import components, local_roots
from hostgauge.llm.tables import bounded, own_names, stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 23
CODE_POLYNOMIAL = 0b101011100011  # generates the (23, 12) Golay code
COVERING_RADIUS = 3
CROWD = 1 << 16  # from here on, comparing all at an anchor costs more than dealing them again
CELL = 1 << 14
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text's lower-cased word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1 :].tolist() or [len(line)]
    hashed = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, last, strict=False)], np.uint64)
    bits = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashed), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, keys: list[str], shingle: int = SHINGLE, name: str = "fingerprint") -> DataFrame:
    """`keys` and the fingerprint of the column `text`, as a long `name`; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch.column("text").cast(pa.large_binary())
            values = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(values)], names=[*keys, name])

    kinds = ", ".join(f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keys)
    return documents.select(*dict.fromkeys([*keys, "text"])).mapInArrow(run, ", ".join(filter(None, [kinds, f"{name} long"])))


@cache
def _offsets() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome of the code: the nearest codeword's offset, and all offsets of up to four bits."""
    shifts = np.array([sum(1 << i for i in c) for c in _subsets(CODE_BITS, COVERING_RADIUS + 1)], np.int64)
    syndrome = _syndrome(shifts)
    order = np.argsort(syndrome, kind="stable")
    bounds = np.searchsorted(syndrome[order], np.arange(2**11 + 1))
    return shifts[order], bounds


def _subsets(n: int, most: int) -> Iterator[tuple[int, ...]]:
    from itertools import combinations

    for size in range(most + 1):
        yield from combinations(range(n), size)


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of each value by the code's polynomial; zero for codewords."""
    values = values.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        values ^= np.where(values >> bit & 1, CODE_POLYNOMIAL << (bit - 11), 0)
    return values


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All codewords within four bits of each 23-bit value: row numbers, codewords, whether it is the row's home."""
    shifts, bounds = _offsets()
    syndrome = _syndrome(values)
    count = bounds[syndrome + 1] - bounds[syndrome]
    row = np.repeat(np.arange(len(values)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(bounds[syndrome], count)
    # Within a syndrome the offsets come by rising weight, so the home is the first.
    home = np.zeros(len(row), bool)
    home[np.cumsum(count) - count] = True
    return row, values[row] ^ shifts[place], home


def _block_anchors(prints: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one block of each fingerprint: row numbers, names of anchor and block, whether it is the row's home."""
    low, width = BLOCKS[block]
    value = (prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64)
    row, anchor, home = anchors(value)
    return row, anchor * len(BLOCKS) + block, home


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for block in range(len(BLOCKS)):
            row, anchor, home = _block_anchors(prints, block)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[row]), pa.array(home)], names=["anchor", "fingerprint", "home"])


def _to_second_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal the fingerprints at an anchor to pairs of it and an anchor of another block."""
    for batch in batches:
        first, prints = batch.column("anchor").to_numpy(), batch.column("fingerprint").to_numpy()
        home = batch.column("home").to_numpy(zero_copy_only=False)
        for block in range(len(BLOCKS)):
            others = np.flatnonzero(first % len(BLOCKS) != block)
            row, second, _ = _block_anchors(prints[others], block)
            row = others[row]
            both = first[row] + (second + 1 << CODE_BITS + 2)
            yield pa.RecordBatch.from_arrays([pa.array(both), pa.array(prints[row]), pa.array(home[row])], names=["anchor", "fingerprint", "home"])


def _links_at(home: np.ndarray, other: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs (home, other) within `most` bits do."""
    nodes, place = np.unique(np.concatenate((home, other)), return_inverse=True)
    at_home, at_other = place[: len(home)], place[len(home) :]
    a, b, held = [], [], 0

    def merged():
        root = local_roots(np.concatenate(a), np.concatenate(b), len(nodes))
        hung = np.flatnonzero(root != np.arange(len(nodes)))
        return hung, root[hung]

    step = max(1, PAIRS_AT_ONCE // len(other))
    for i in range(0, len(home), step):
        x, y = np.nonzero(np.bitwise_count(home[i : i + step, None] ^ other[None]) <= most)
        apart = at_home[i + x] != at_other[y]
        a.append(at_home[i + x[apart]])
        b.append(at_other[y[apart]])
        held += len(a[-1])
        if held > PAIRS_AT_ONCE:
            hung, root = merged()
            a, b, held = [hung], [root], len(hung)
    hung, root = merged()
    return nodes[hung], nodes[root]


def link_fingerprints(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most `most` (up to 5) bits apart.

    A crowded anchor is divided by the anchors of the other blocks. What is still
    large then is cut into a grid of cells of bounded size, so that no task holds
    a whole crowd.
    """
    if most // len(BLOCKS) > 1:
        raise ValueError("three blocks and this code find fingerprints up to five bits apart")
    kinds = "anchor long, fingerprint long, home boolean"
    copies = stored(prints.select("fingerprint").distinct().mapInArrow(_to_anchors, kinds), "anchors")
    crowds = [row.anchor for row in copies.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor").collect()]
    if crowds:  # at most the 4,096 codewords of each block
        crowded = F.col("anchor").isin(crowds)
        copies = stored(copies.filter(~crowded).union(copies.filter(crowded).mapInArrow(_to_second_anchors, kinds)), "anchors")
    crowded = copies.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > CELL)
    crowded = crowded.select("anchor", F.ceil(F.col("n") / CELL).cast("int").alias("cuts"))
    copies = copies.join(crowded, "anchor", "left").withColumn("cuts", F.coalesce("cuts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cuts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    as_home = copies.filter("home").select("anchor", "fingerprint", F.lit(True).alias("home"), own.alias("i"), every.alias("j"))
    as_other = copies.select("anchor", "fingerprint", F.lit(False).alias("home"), every.alias("i"), own.alias("j"))
    cells = as_home.union(as_other).withColumn("cell", F.xxhash64("anchor", "i", "j"))
    rows = copies.count()
    tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // 250_000 + 1)
    cells = cells.withColumn("part", F.pmod("cell", F.lit(tasks * 4)))

    def compare(table: pa.Table) -> pa.Table:
        cell, home = table["cell"].to_numpy(), table["home"].to_numpy()
        values = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((~home, cell))
        cell, home, values = cell[order], home[order], values[order]
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        ends = np.append(starts[1:], len(cell))
        homes = np.add.reduceat(home, starts, dtype=np.int64)
        found = [(np.empty(0, np.uint64),) * 2]
        for i in np.flatnonzero((homes > 0) & (ends - starts - homes > 1)):
            cut = starts[i] + homes[i]
            found.append(_links_at(values[starts[i] : cut], values[cut : ends[i]], most))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
        return pa.table({"a": a, "b": b})

    return cells.select("part", "cell", "fingerprint", "home").groupBy("part").applyInArrow(compare, "a long, b long")


def group_fingerprints(prints: DataFrame, key: str, most: int = MAX_BITS) -> DataFrame:
    """For each distinct fingerprint of a table: component_id, the smallest key of its component, and _root, which names the component."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct")
    roots = components(link_fingerprints(distinct, most)).toDF("fingerprint", "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "component_id", F.col("root").alias("_root"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", shingle: int = SHINGLE, most: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint (long) and component_id, the smallest key it is linked to.

    Documents link when their fingerprints differ in `most` bits or fewer; links
    carry on from one to the next. Null and wordless texts have fingerprint 0.
    A component whose keys are all null has a null id. Repeated rows stay.
    """
    prints = stored(fingerprints(documents.select(key, "text"), [key], shingle), "fingerprints")
    return prints.join(group_fingerprints(prints, key, most), "fingerprint").select(key, "fingerprint", "component_id")


@own_names
def keep_first(documents: DataFrame, key: str = "doc_id", shingle: int = SHINGLE, most: int = MAX_BITS) -> DataFrame:
    """The document with the smallest key of each near-duplicate group, all columns as they were.

    Each group keeps one row, also where several of its rows share this key.
    Documents without a key come after all others in their group.
    """
    prints = stored(fingerprints(documents.select(key, "text"), [key], shingle), "fingerprints")
    first = prints.join(group_fingerprints(prints, key, most), "fingerprint").filter(F.col(key).eqNullSafe(F.col("component_id")))
    first = stored(first.groupBy("_root").agg(F.min(key).alias("_key"), F.min("fingerprint").alias("_first")).drop("_root"), "first")
    same_key = F.col(key).eqNullSafe(F.col("_key"))
    if prints.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return documents.join(first, same_key).drop("_key", "_first")
    # Keys that repeat do not tell documents apart; their fingerprints do.
    marked = fingerprints(documents, documents.columns, shingle, "_print")
    kept = marked.join(first, same_key & (F.col("_print") == F.col("_first"))).dropDuplicates(["_first", key])
    return kept.select(documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint as 16 hex digits, and the group's smallest id."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
