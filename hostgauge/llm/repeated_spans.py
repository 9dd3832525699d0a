"""Remove long word passages that an earlier document already has.

Passages are found through a compacted graph of word k-mers. Of every window of
50 words the k-mer with the least hash stands for it, so equal windows have equal
k-mers: these are the graph's edges. Neighbouring windows with the same k-mer form
a path, named by the hash of all its words.

Where an edge always lies on the same path, nothing branches: the path repeats as
a whole wherever it comes again. Only where an edge lies on several paths are
their windows compared, once for each different path. Neighbouring repeats with
the same source then join into spans, and a span is cut only if its words have
the same digest as those at its source.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostgauge.llm.tables import bounded, own_names, stored
from hostgauge.llm.words import Words, find_words, mix, window_hashes

WINDOW = 50
KMER = 20
AFTER_ALL = (1 << 63) - 1
TEXT = ["_order", "_mark"]
SOURCE = ["_from", "_from_mark", "_from_at", "_size"]


def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text number of every window of `length` words that lies in one text."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    n = max(len(hashes) - length + 1, 0)
    start = np.flatnonzero(text[:n] == text[len(text) - n :])
    return start, text[start]


def _edges(hashes: np.ndarray, length: int, kmer: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window start, the least hash among its k-mers and the place of the first k-mer that has it."""
    least = window_hashes(hashes, kmer)
    place = np.arange(len(least))
    reach, width = 1, length - kmer + 1
    while reach < width:
        step = min(reach, width - reach)
        place = np.where(least[step:] < least[:-step], place[step:], place[:-step])
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least, place


def _of_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Mark values with their text's number, so that texts can be searched together."""
    return values ^ mix(text.astype(np.uint64) + np.uint64(1))


def _distinct(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the first of each value in each text."""
    return np.unique(_of_text(values, text), return_index=True)[1]


def _ranges(at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from at[i] to at[i] + size[i] - 1, for every i."""
    return np.arange(size.sum()) + np.repeat(at - np.cumsum(size) + size, size)


def _digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _cut(words: Words, repeated: np.ndarray, text: int) -> str:
    """One text without its repeated words; the white space before them stays."""
    low, high = words.first[text], words.first[text + 1]
    gone = np.concatenate(([False], repeated[low:high], [False]))
    starts = np.flatnonzero(gone[1:] & ~gone[:-1])
    ends = np.flatnonzero(gone[:-1] & ~gone[1:])
    at, parts = words.bounds[text], []
    for a, b in zip(starts, ends, strict=True):
        parts.append(words.data[at : words.start[low + a]])
        at = words.start[low + b] if low + b < high else words.end[high - 1]
    return np.concatenate([*parts, words.data[at : words.bounds[text + 1]]]).tobytes().decode()


def _paths(window: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's different paths: hash, edge, first window and number of windows."""
        for batch in bounded(batches):
            words = find_words(batch.column("text"))
            hashes = words.hashes()
            start, text = _windows(words, hashes, window)
            if not len(start):
                continue
            edge, place = (x[start] for x in _edges(hashes, window, kmer))
            low = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
            high = np.append(low[1:], len(start)) - 1
            # The first and the last window of a path overlap, so together they hold all its words.
            whole = window_hashes(hashes, window)
            size = high - low + 1
            path = mix(whole[start[low]] ^ mix(whole[start[high]] + size.astype(np.uint64)))
            first = np.sort(_distinct(path, text[low]))
            low, size, path = low[first], size[first], path[first]
            at = start[low] - words.first[text[low]]
            columns = [path.view(np.int64), edge[low].view(np.int64), at.astype(np.int32), size.astype(np.int32)]
            owner = [batch.column(c).take(pa.array(text[low])) for c in TEXT]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *owner], names=["_path", "_edge", "_at", "_size", *TEXT])

    return run


def _branch_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window on the listed paths of each text: its hash and place."""
        for batch in bounded(batches):
            words = find_words(batch.column("text"))
            hashes = window_hashes(words.hashes(), window)
            lists = batch.column("_listed")
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            at, size = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
            at, text = _ranges(at, size), np.repeat(text, size)
            owner = [batch.column(c).take(pa.array(text)) for c in TEXT]
            passage = hashes[words.first[text] + at].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(passage), pa.array(at.astype(np.int32)), *owner], names=["_path", "_at", *TEXT])

    return run


def _source_digests(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The digest of the words of every listed span of each text."""
        for batch in bounded(batches):
            rows = []
            for text, listed, *owner in zip(*(batch.column(c).to_pylist() for c in ["text", "_listed", *TEXT]), strict=True):
                words = text.encode().split()
                rows += [(*owner, s["_at"], s["_size"], _digest(words[s["_at"] : s["_at"] + s["_size"] + window - 1])) for s in listed]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=[*SOURCE, "_digest"])

    return run


def _verified(texts: pa.Array, lists: pa.Array, words: Words, window: int) -> np.ndarray:
    """Places, among the words of all texts, of windows in listed spans whose words have the listed digest."""
    at, size = [], []
    for i in np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy()):
        split = texts[i].as_py().encode().split()
        for span in lists[i].as_py():
            if _digest(split[span["_at"] : span["_at"] + span["_size"] + window - 1]) == span["_digest"]:
                at.append(words.first[i] + span["_at"])
                size.append(span["_size"])
    return _ranges(np.array(at, np.int64), np.array(size, np.int64))


def _repeats(paths: DataFrame) -> DataFrame:
    """`paths` with the first text that has each of them, and the path's place there."""
    first = paths.groupBy("_path").agg(F.min(F.struct(*TEXT, "_at")).alias("_first"))
    first = first.select("_path", *(F.col(f"_first.{c}").alias(n) for c, n in zip([*TEXT, "_at"], SOURCE, strict=False)))
    return paths.join(first, "_path")


def _spans(repeats: DataFrame) -> DataFrame:
    """Join neighbouring repeats that are neighbours at their source too."""
    line = Window.partitionBy(*TEXT, "_from", "_from_mark", F.col("_at") - F.col("_from_at")).orderBy("_at")
    starts = F.coalesce(F.col("_at") != F.lag(F.col("_at") + F.col("_size")).over(line), F.lit(True))
    spans = repeats.withColumn("_starts", starts.cast("int")).withColumn("_span", F.sum("_starts").over(line))
    spans = spans.withColumn("_line", F.col("_at") - F.col("_from_at")).groupBy(*TEXT, "_from", "_from_mark", "_line", "_span")
    return spans.agg(F.min("_at").alias("_at"), F.min("_from_at").alias("_from_at"), F.sum("_size").cast("int").alias("_size"))


@own_names
def remove_repeated_spans(documents: DataFrame, key: str = "doc_id", window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """All columns of `documents`, `text` without repeated words, and n_words and n_removed.

    A word goes if it lies in a run of `window` words that also starts in a
    document with a smaller `key`, judged on the texts as given. Null keys come
    after all others, and documents that share a key do not repeat each other. A
    null text stays null and has no words; texts shorter than the window stay.
    """
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    order = F.coalesce(F.col(key).cast("long"), F.lit(AFTER_ALL))
    # The hash tells texts apart that share a key or have none.
    texts = documents.select(*columns, order.alias("_order"), F.xxhash64("text").alias("_mark"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            kept = batch.column("text")
            words = find_words(kept)
            repeated = np.zeros(len(words.start) + 1, np.int64)
            found = _verified(kept, batch.column("_listed"), words, window)
            if len(found):
                hashes = words.hashes()
                start, text = _windows(words, hashes, window)
                # A passage that comes several times in a text is listed once.
                passage = _of_text(window_hashes(hashes, window)[start], text)
                found = start[np.isin(passage, passage[np.searchsorted(start, found)])]
                repeated[found] += 1
                np.subtract.at(repeated, found + window, 1)
            repeated = np.cumsum(repeated)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(repeated)))[words.first])
            if removed.any():
                new = kept.to_pylist()
                for i in np.flatnonzero(removed):
                    new[i] = _cut(words, repeated, i)
                kept = pa.array(new, kept.type)
            counts = [pa.array(np.diff(words.first)), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(
                [*(kept if c == "text" else batch.column(c) for c in columns), *counts], names=[*columns, "n_words", "n_removed"]
            )

    owner = "_order long, _mark long"
    found = texts.select("text", *TEXT).mapInArrow(_paths(window, kmer), f"_path long, _edge long, _at int, _size int, {owner}")
    found = stored(found, "paths")
    edges = found.groupBy("_edge").agg(*(f(c).alias(f"{n}{c}") for c in ("_order", "_path") for f, n in ((F.min, "_least"), (F.max, "_most"))))
    edges = edges.filter("_least_order < _most_order").select("_edge", (F.col("_least_path") < F.col("_most_path")).alias("_branches"))
    paths = _repeats(stored(found.join(edges, "_edge").drop("_edge"), "shared"))

    # Texts that have a path first may still share windows with another path of its edge.
    branches = paths.filter("_branches and _order = _from").groupBy(*TEXT).agg(F.collect_list(F.struct("_at", "_size")).alias("_listed"))
    windows = texts.join(branches, TEXT).mapInArrow(_branch_windows(window), f"_path long, _at int, {owner}")
    windows = _repeats(windows.withColumn("_size", F.lit(1)))
    repeats = [x.filter("_order > _from").select(*TEXT, "_at", *SOURCE) for x in (paths, windows)]
    spans = _spans(repeats[0].union(repeats[1]))

    sources = spans.select(*SOURCE).distinct().groupBy(F.col("_from").alias("_order"), F.col("_from_mark").alias("_mark"))
    sources = sources.agg(F.collect_list(F.struct(F.col("_from_at").alias("_at"), "_size")).alias("_listed"))
    digests = texts.join(sources, TEXT).mapInArrow(_source_digests(window), "_from long, _from_mark long, _from_at int, _size int, _digest binary")
    listed = spans.join(digests.distinct(), SOURCE).groupBy(*TEXT).agg(F.collect_list(F.struct("_at", "_size", "_digest")).alias("_listed"))
    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns]
    return texts.join(listed, TEXT, "left").mapInArrow(without, ", ".join([*kinds, "n_words long, n_removed long"]))


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 words that smaller ids have are gone."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_spans(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
