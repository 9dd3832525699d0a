"""Mine collocations: phrases whose words meet far more often than chance would have it.

Phrases are counted in two passes. The first spreads all n-grams over hash
partitions, each with a mergeable Misra-Gries summary whose capacity exceeds the
partition's mass over the least count, so every frequent n-gram survives. The
survivors are marked in a bitmap of fixed size, and the second pass counts
exactly what the bitmap lets through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostgauge.llm.tables import bounded, stored
from hostgauge.llm.words import mix, text_bytes

LEAST = 100
LONGEST = 5
MOST_REPORTED = 2000
ABSORBED_PERCENT = 100
UNKNOWN_LANGUAGE = "und"
BITMAP_BITS = 26
BLOCK_BITS = 15
WORDS_AT_ONCE = 1 << 18
SUMMED_AT_ONCE = 1 << 21
MASS_OF_PARTITION = 1 << 23
_BASE = np.uint64(0x9E3779B97F4A7C15)

# What a byte is: 0 part of a word, 1 a space between words, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Phrases:
    """The words of a batch of texts, and its n-grams with their exact counts."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        data, bounds = text_bytes(batch.column("text"))
        data, cuts = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        kind = _KIND[data]
        inside = kind == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        opens = cuts[:-1][cuts[:-1] < len(data)]
        begins[opens] = inside[opens]
        starts = np.flatnonzero(begins)
        text = np.searchsorted(cuts, starts, "right") - 1
        # Both parts only rise, so two words have the same sum just when they lie in one piece.
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), starts) + text
        letters = _LOWER[data[inside]]
        ends = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(letters))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        encoded = words.dictionary_encode()
        self.words, self.word = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)
        self.word_hash = np.array([xxhash.xxh64_intdigest(w.as_buffer()) for w in self.words], np.uint64)
        langs = batch.column("lang").fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[text]
        self.lang_hash = np.array([xxhash.xxh64_intdigest(str(x)) for x in self.langs], np.uint64)

    def counted(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        """Distinct n-grams by length: a 64-bit hash, the count and the first word's place of each.

        n-grams are told apart by their words and language, not by the hash. Long
        stretches are counted one after the other, so an n-gram may come again.
        """
        for low in range(0, len(self.word), WORDS_AT_ONCE):
            at = np.arange(low, min(low + WORDS_AT_ONCE, len(self.word)))
            shorter, hashes = self.lang[at], self.lang_hash
            for length in range(1, longest + 1):
                if length > 1:
                    last = at + length - 1
                    whole = last < len(self.word)
                    whole[whole] = self.piece[last[whole]] == self.piece[at[whole]]
                    at, shorter = at[whole], shorter[whole]
                if not len(at):
                    break
                last = self.word[at + length - 1]
                _, first, same, count = np.unique(
                    shorter * len(self.words) + last, return_index=True, return_inverse=True, return_counts=True
                )
                hashes = mix(hashes[shorter[first]] * _BASE + self.word_hash[last[first]])
                shorter = same
                yield hashes, count, at[first], length

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of `length` words that begin at the given words, joined by spaces."""
        words = [self.words.take(pa.array(self.word[at + i])) for i in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def merged_summary(parts: Iterator[tuple[np.ndarray, np.ndarray]], mass: int, least: int) -> np.ndarray:
    """Keys that may have a total count of `least` or more; none that has is missing.

    A Misra-Gries summary: with more keys than it holds, it takes the greatest
    count beyond its capacity from all. What a key can lose in total is below
    mass / capacity, hence below `least`.
    """
    capacity, lost = mass // least + 1, 0
    keys, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for more, times in parts:
        keys, counts = _summed(np.concatenate((keys, more)), np.concatenate((counts, times)))
        if len(keys) > capacity:
            cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, lost = keys[counts > cut], counts[counts > cut] - cut, lost + cut
    return keys[counts + lost >= least]


def _place(partition: np.ndarray | int, code: np.ndarray) -> np.ndarray:
    """The bit that stands for an n-gram's partition and code."""
    whole = np.uint64(partition) << np.uint64(32) | code.astype(np.uint64)
    return (mix(whole) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _split(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition and 32-bit code of each hash."""
    return (hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32), hashes.astype(np.uint32)


def _surviving(texts: DataFrame, partitions: int, least: int, longest: int) -> np.ndarray:
    """First pass: a bitmap in which every n-gram with `least` occurrences has its bit set."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            hashes, counts = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            part, code = _split(hashes, partitions)
            cuts = np.searchsorted(part, np.arange(partitions + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            # Bytes of equal weight lie together: sorted codes and small counts then compress.
            packed = [
                pa.array([x[cuts[p] : cuts[p + 1]].view(np.uint8).reshape(-1, 4).T.tobytes() for p in full], pa.binary())
                for x in (code, counts.astype(np.uint32))
            ]
            return pa.RecordBatch.from_arrays([pa.array(full), *packed], names=["part", "codes", "counts"])

        for batch in bounded(batches):
            for hashes, counts, _, _ in Phrases(batch).counted(longest):
                held.append((hashes, counts))
                if sum(len(h) for h, _ in held) > SUMMED_AT_ONCE:
                    yield out()
        if held:
            yield out()

    def unpacked(value: pa.Scalar) -> np.ndarray:
        planes = np.frombuffer(value.as_buffer(), np.uint8).reshape(4, -1)
        return np.ascontiguousarray(planes.T).view(np.uint32).ravel()

    def survivors(table: pa.Table) -> pa.Table:
        counts = [unpacked(c) for c in table["counts"]]
        mass = sum(int(c.sum(dtype=np.int64)) for c in counts)

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            held = []
            for codes, times in zip(table["codes"], counts, strict=True):
                held.append((unpacked(codes), times.astype(np.int64)))
                if sum(len(c) for c, _ in held) > SUMMED_AT_ONCE:
                    yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                    held = []
            if held:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))

        return pa.table({"bit": _place(table["part"][0].as_py(), merged_summary(parts(), mass, least))})

    def blocks(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << BLOCK_BITS, bool)
        bits[table["bit"].to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
        return pa.table({"block": [table["bit"][0].as_py() >> BLOCK_BITS], "bits": [np.packbits(bits).tobytes()]})

    summed = texts.mapInArrow(summaries, "part long, codes binary, counts binary")
    bits = summed.groupBy("part").applyInArrow(survivors, "bit long").distinct()
    found = bits.groupBy(F.shiftright("bit", BLOCK_BITS)).applyInArrow(blocks, "block long, bits binary")
    bitmap = np.zeros((1 << (BITMAP_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in found.toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def frequent_phrases(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Every phrase of one to `longest` words with `least` or more occurrences in its language.

    Columns lang, phrase and a, the exact count; the row with a null phrase holds
    all word occurrences of the language. Texts are lower-cased (A to Z) and end
    a phrase at `.,;:!?` and line breaks. A null text has no words, a null
    language is `und`. Occurrences may overlap.
    """
    texts = documents.select("text", F.col("lang").cast("string").alias("lang"))
    # A text has about one n-gram a byte; this only deals them out, the summaries go by their true mass.
    mass = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = mass // MASS_OF_PARTITION + 1
    spark = documents.sparkSession
    bitmap = spark.sparkContext.broadcast(_surviving(texts, partitions, least, longest))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            phrases = Phrases(batch)
            totals = np.bincount(phrases.lang, minlength=len(phrases.langs))
            none = pa.nulls(len(totals), pa.string())
            yield pa.RecordBatch.from_arrays([phrases.langs, none, pa.array(totals)], names=["lang", "phrase", "a"])
            for hashes, counts, at, length in phrases.counted(longest):
                bit = _place(*_split(hashes, partitions))
                kept = np.flatnonzero(bitmap.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                lang = phrases.langs.take(pa.array(phrases.lang[at[kept]]))
                yield pa.RecordBatch.from_arrays(
                    [lang, phrases.spelled(at[kept], length), pa.array(counts[kept])], names=["lang", "phrase", "a"]
                )

    counted = texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return stored(counted.filter((F.col("a") >= least) | F.col("phrase").isNull()), "phrases")


def collocations(
    documents: DataFrame,
    least: int = LEAST,
    longest: int = LONGEST,
    most: int = MOST_REPORTED,
    absorbed: int = ABSORBED_PERCENT,
) -> DataFrame:
    """The `most` best collocations of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase of a occurrences is cut in two at each place; l and r are the counts
    of its parts, n all words of the language, and floor(1000 a n / (l r)) says how
    far the parts seek each other. The weakest cut counts, the first one on ties.
    A phrase goes if a longer frequent one around it has at least `absorbed`
    percent of its occurrences. Ties rank by count, then by the phrase's bytes.
    Without frequent phrases the result is empty.
    """
    known = frequent_phrases(documents, least, longest)
    totals = known.filter("phrase IS NULL").select("lang", F.col("a").alias("n"))
    known = known.filter("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    sized = known.withColumn("size", F.size(words)).filter("size > 1")

    cut = sized.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    cut = cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Whole numbers of 37 digits hold the product of counts up to 10^15 and 10^18.
    score = F.expr("(1000 * CAST(a AS DECIMAL(15, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    weakest = cut.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("x"))

    inner = sized.filter("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("at"))
    around = inner.groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("k")), " ").alias("phrase")).agg(F.max("a").alias("around"))
    kept = weakest.select("lang", "phrase", "x.*").join(around, ["lang", "phrase"], "left")
    kept = kept.filter(F.col("around").isNull() | (100 * F.col("around") < absorbed * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
