"""Tell the language of whole texts by hyperdimensional profiles.

Every letter has a fixed random vector of signs. A run of three letters is the
product of their vectors, each rotated by its place, and a text is the sum of
its runs. Sums of the normed texts of each language are the prototypes; a text
has the language whose prototype lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.tables import bounded
from hostgauge.llm.words import mix

DIMENSIONS = 1024
TEXTS_AT_ONCE = 512
RUNS_AT_ONCE = 4096
MERGING_TASKS = 16
MOST_LANGUAGES = 1000
UNKNOWN = "und"
# Normed vectors are added up as whole numbers, so that the order does not matter.
UNIT = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of DIMENSIONS signs for each code point, the same in every run."""
    seeds = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(seeds + np.uint64(1))).view(np.uint8).reshape(len(letters), -1), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Three letters in a row, as one number, and the text each run is in; what lies between words is one space."""
    whole = " ".join([*(t.lower() for t in texts), ""])
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t.lower()) + 1 for t in texts])
    letter = _is_letter()[codes]
    begins = np.concatenate(([True], text[1:] != text[:-1])) if len(text) else letter
    # A space stays behind a letter and, so that first words have one too, a text's first letter gets one.
    kept = letter | np.concatenate(([False], letter[:-1]))
    codes = np.where(letter, codes, 0x20)[kept]
    text = text[kept]
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else text
    codes, text = np.insert(codes, first, 0x20), np.insert(text, first, text[first])
    inside = text[2:] == text[:-2]
    return (codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[inside], text[2:][inside]


def profiles(texts: list[str]) -> np.ndarray:
    """One vector per text: the sum of its letter runs' vectors, zero for texts without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    runs, text = _runs(texts)
    distinct, run = np.unique(runs, return_inverse=True)
    order = np.argsort(run, kind="stable")
    run, text = run[order], text[order]
    for low in range(0, len(distinct), RUNS_AT_ONCE):
        some = distinct[low : low + RUNS_AT_ONCE]
        a, b = np.searchsorted(run, [low, low + len(some)])
        counts = np.bincount(text[a:b] * len(some) + run[a:b] - low, minlength=len(texts) * len(some))
        vectors = np.ones((len(some), DIMENSIONS), np.int8)
        for place, shift in enumerate((42, 21, 0)):
            letters, which = np.unique(some >> shift & 0x1FFFFF, return_inverse=True)
            vectors *= np.roll(letter_vectors(letters), 2 - place, axis=1)[which]
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors.astype(np.float32)
    return out


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of few texts, each with the normed profiles of its texts."""
    for batch in bounded(batches):
        for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(low, TEXTS_AT_ONCE)
            yield part, _normed(profiles(part.column("text").fill_null("").to_pylist()))


@dataclass
class LanguageModel:
    """Languages in alphabetical order, and the normed prototype of each as a row."""

    languages: list[str]
    prototypes: np.ndarray

    def tell(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and cosine of the nearest prototype for each normed profile; -1 without letters."""
        if not self.languages:
            return np.full(len(rows), -1), np.zeros(len(rows))
        cosines = rows @ self.prototypes.T
        best = cosines.argmax(axis=1)
        return np.where(rows.any(axis=1), best, -1), np.clip(cosines[np.arange(len(rows)), best], 0, 1)


def _summed(batches: Iterator[tuple[list[str], np.ndarray]]) -> pa.RecordBatch:
    sums: dict[str, np.ndarray] = {}
    for langs, rows in batches:
        names, which = np.unique(np.array(langs, object), return_inverse=True)
        for i, name in enumerate(names):
            sums[name] = sums.get(name, 0) + rows[which == i].sum(axis=0)
        if len(sums) > MOST_LANGUAGES:
            raise ValueError(f"more than {MOST_LANGUAGES} languages: is this column a language?")
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["lang", "sums"]
    )


def learn_languages(known: DataFrame) -> LanguageModel:
    """Prototypes of the languages in `lang`, from all rows of `known` whose text has letters.

    Rows without a language are left out. Every text counts alike, however long.
    A column with more than 1000 languages is refused: the prototypes go to every task.
    """

    def add_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summed((part.column("lang").to_pylist(), np.rint(rows * UNIT).astype(np.int64)) for part, rows in _profiled(batches))

    def add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summed(
            (b.column("lang").to_pylist(), np.stack([np.frombuffer(s.as_buffer(), np.int64) for s in b.column("sums")]))
            for b in batches
            if b.num_rows
        )

    rows = known.select("text", F.col("lang").cast("string").alias("lang")).filter("lang IS NOT NULL")
    parts = rows.mapInArrow(add_texts, "lang string, sums binary").repartition(MERGING_TASKS).mapInArrow(add_sums, "lang string, sums binary")
    sums: dict[str, np.ndarray] = {}
    for row in parts.toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.sums, np.int64)
    languages = sorted(lang for lang, s in sums.items() if s.any())
    return LanguageModel(languages, _normed(np.array([sums[x] for x in languages], float).reshape(-1, DIMENSIONS)).astype(np.float32))


def tell_languages(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """Columns `keep`, lang_pred and score, the cosine with that language's prototype.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if the model has no language. Of equally near languages the first by
    name counts.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _profiled(batches):
            best, score = model.tell(rows)
            found = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k) for k in keep), found, pa.array(score.astype(np.float64))], names=[*keep, "lang_pred", "score"]
            )

    kinds = [f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keep]
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, ", ".join([*kinds, "lang_pred string, score double"]))


def held_out(key: str) -> Column:
    """Rows kept from training: the CRC-32 of the key's decimal text leaves 2 by 4."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(documents.filter(~held_out("doc_id")).select("text", "lang"))
    told = tell_languages(documents, model, ["doc_id"])
    return told.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
