"""Score whole texts for quality from their statistics.

Random Fourier features of a text's statistics approximate a Gaussian kernel.
Each partition of the training rows adds up its normal equations; their sum
gives ridge weights, and isotonic regression on scores of rows that were left
out turns raw scores into chances. The text itself, its language, source and id
never reach the model, only the statistics below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.tables import bounded, own_names, stored
from hostgauge.llm.words import find_words, mix

BYTE_CLASSES = {
    "lower": range(0x61, 0x7B),
    "upper": range(0x41, 0x5B),
    "digit": range(0x30, 0x3A),
    "blank": range(0x20, 0x21),
    "line": range(0x0A, 0x0B),
    "stop": b".,;:?!'",
    "sign": b"#$%&*+/<=>@\\^_`{|}~()[]-\"",
    "high": range(0x80, 0x100),
}
STATISTICS = [
    *BYTE_CLASSES,
    *("words", "word_length", "length_spread", "distinct_words", "distinct_pairs", "ends_in_sign", "no_lower", "distinct_lines"),
]
FEATURES = 384
TRAINING_ROWS = 200_000
TRAINING_PARTITIONS = 16
FOLDS = 4
RIDGE = 1e-4
SPREAD = 2.5


def _sums(values: np.ndarray) -> np.ndarray:
    """Sum of the values before each place, in whole numbers; flags fit 32 bits, as no batch holds 2 GB."""
    kind = np.int32 if values.dtype == bool else np.int64
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=sums[1:])
    return sums


def _share(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of `flags` over each text's stretch, 0 for empty stretches."""
    sums = _sums(flags)
    return np.diff(sums[first]) / np.maximum(np.diff(first), 1)


def _class_shares(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Share of each byte class in each text, one column per class."""
    sizes = np.diff(cuts)
    places = np.repeat(np.arange(len(sizes)) << 8, sizes)
    places += data
    counts = np.bincount(places, minlength=len(sizes) << 8).reshape(-1, 256)
    shares = [counts[:, list(kinds)].sum(axis=1) for kinds in BYTE_CLASSES.values()]
    return np.stack(shares, axis=1) / np.maximum(sizes, 1)[:, None]


def _distinct_share(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distinct values of each text over all its values, 1 for empty texts.

    Hashes are told apart by their upper 40 bits, below the text's number, so
    that one plain sort brings equal values of a text together.
    """
    sizes = np.diff(first)
    marked = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(40), sizes)
    marked |= values[first[0] : first[-1]] >> np.uint64(24)
    marked.sort()
    once = marked[np.flatnonzero(np.diff(marked, prepend=~marked[:1]))] >> np.uint64(40)
    return np.where(sizes > 0, np.bincount(once.astype(np.int64), minlength=len(sizes)) / np.maximum(sizes, 1), 1.0)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; a null text counts as empty."""
    words = find_words(column)
    low, high = words.bounds[0], words.bounds[-1]
    data, cuts = words.data[low:high], words.bounds - low
    lengths = words.end - words.start
    mean = _share(lengths, words.first)
    spread = np.sqrt(np.maximum(_share(lengths**2, words.first) - mean**2, 0))
    hashes = words.hashes()
    following = np.append(hashes[1:], np.uint64(0))[: len(hashes)]
    following[words.first[1:][np.diff(words.first) > 0] - 1] = 0  # a text's last word has none after it
    pairs = mix(hashes * np.uint64(3) + following)
    sign = np.isin(np.arange(256), list(BYTE_CLASSES["sign"]))[words.data[words.end - 1]] if len(hashes) else hashes
    lower = _sums((data >= 0x61) & (data < 0x7B))
    no_lower = lower[words.end - low] == lower[words.start - low]
    lines = np.concatenate(([0], np.flatnonzero(data == 0x0A) + 1)) if len(data) else np.empty(0, np.int64)
    lines = np.unique(np.concatenate((lines, cuts[:-1][np.diff(cuts) > 0])))
    lines = lines[lines < len(data)]
    # Two lines are taken for the same when they have equal length and equal first word.
    line_words = np.append(hashes, np.uint64(0))[np.searchsorted(words.start - low, lines)]
    line_values = mix(line_words + np.diff(np.append(lines, len(data))).astype(np.uint64))
    out = [
        np.log1p(np.diff(words.first)),
        np.log1p(mean),
        np.log1p(spread),
        _distinct_share(hashes, words.first),
        _distinct_share(pairs, words.first),
        _share(sign, words.first),
        _share(no_lower, words.first),
        _distinct_share(line_values, np.searchsorted(lines, cuts)),
    ]
    return np.column_stack((_class_shares(data, cuts), *out))


def _kinds(df: DataFrame, columns: list[str]) -> list[str]:
    return [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns]


def document_statistics(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Columns `keep` and the statistics of `text`, an array of doubles named _statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = pa.array(list(statistics(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), rows], names=[*keep, "_statistics"])

    columns = list(dict.fromkeys([*keep, "text"]))
    return documents.select(*columns).mapInArrow(run, ", ".join([*_kinds(documents, keep), "_statistics array<double>"]))


def held_out(key: str) -> Column:
    """Rows kept from training: the CRC-32 of the key's decimal text leaves 1 by 3."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def isotonic(raw: np.ndarray, rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and good shares of the pooled blocks of rising raw scores."""
    blocks: list[list[float]] = []
    for x, n, g in zip(raw, rows, good, strict=True):
        blocks.append([x * n, n, g])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    centre, share = (np.array(c) for c in zip(*((x / n, g / n) for x, n, g in blocks), strict=True))
    return centre, share


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    shares: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        return fourier_features((rows - self.mean) / self.scale)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of good quality, strictly rising with the raw score."""
        raw = self.features(rows) @ self.weights
        calibrated = np.interp(raw, self.centres, self.shares)
        return 0.998 * calibrated + 0.001 + 0.001 * np.tanh(raw - 0.5)


def fourier_features(rows: np.ndarray) -> np.ndarray:
    """Cosines of random projections, and a constant. The projections are the same in every run."""
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(rows.shape[1], FEATURES)) / SPREAD
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(np.clip(rows, -8, 8) @ directions + phases)
    return np.concatenate((waves, np.ones((len(rows), 1))), axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_statistics").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_quality(known: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on rows of statistics and a 0/1 label, at most about `most_rows` of them, chosen by hash.

    Rows without a label are left out. Without any rows, all texts score just over one half.
    """
    known = known.select("_statistics", F.col(label).cast("double").alias("label")).filter("label in (0, 1)")
    mark = F.xxhash64("_statistics", "label")
    count = known.count()
    if not count:
        width = len(STATISTICS)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.502))
    if count > most_rows:
        known = known.filter(F.pmod(mark, F.lit(1_000_000)) < int(1_000_000 * most_rows / count))
    known = known.withColumn("fold", F.pmod(F.shiftright(mark, 20), F.lit(FOLDS)).cast("int"))
    known = stored(known.repartition(TRAINING_PARTITIONS), "training")
    each = [F.element_at("_statistics", i + 1) for i in range(len(STATISTICS))]
    row = known.agg(*[f(c) for c in each for f in (F.avg, F.stddev_pop)]).first()
    model = QualityModel(np.array(row[::2]), np.maximum(np.array(row[1::2]), 1e-6), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves, label, fold = model.features(_matrix(batch)), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for f in range(FOLDS):
                own = waves[fold == f]
                sums[f] += own.T @ np.column_stack((own, label[fold == f]))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sums"])

    parts = known.mapInArrow(equations, "sums binary").toLocalIterator()
    sums = sum(np.frombuffer(p.sums).reshape(FOLDS, FEATURES + 1, FEATURES + 2) for p in parts)

    def solve(equation: np.ndarray) -> np.ndarray:
        rows = max(equation[-1, -2], 1)
        return np.linalg.solve(equation[:, :-1] + RIDGE * rows * np.eye(FEATURES + 1) / FEATURES, equation[:, -1])

    others = np.stack([solve(sums.sum(axis=0) - sums[f]) for f in range(FOLDS)])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (model.features(_matrix(batch)) * others[batch.column("fold").to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(raw, -2, 3).round(3)), batch.column("label")], names=["raw", "label"])

    steps = known.mapInArrow(left_out, "raw double, label double").groupBy("raw").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    raw, rows, good = (np.array(c, float) for c in zip(*steps.orderBy("raw").collect(), strict=True))
    model.centres, model.shares = isotonic(raw, rows, good)
    model.weights = solve(sums.sum(axis=0))
    return model


def score_statistics(rows: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Columns `keep` and the score (0 to 1) of each row's statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.score(_matrix(batch)))
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), scores], names=[*keep, "score"])

    return rows.select(*keep, "_statistics").mapInArrow(run, ", ".join([*_kinds(rows, keep), "score double"]))


def learn_from(rows: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel:
    """Fit on the labelled rows of a statistics table that are not held out."""
    known = labels.select(F.col(key).alias("labelled"), "quality").filter(~held_out("labelled"))
    rows = rows.select(F.col(key).alias("_key"), "_statistics")
    return fit_quality(rows.join(known, F.col("_key") == F.col("labelled")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = stored(document_statistics(documents, ["doc_id"]), "statistics")
    model = learn_from(rows, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_statistics(rows, model, ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


@own_names
def keep_good(documents: DataFrame, labels: DataFrame, key: str = "doc_id", least: float = 0.5) -> DataFrame:
    """The documents whose text scores at least `least`, all columns as they were.

    Null and empty texts are scored like any other, by the statistics of an empty
    text. Without labels every document stays.
    """
    rows = stored(document_statistics(documents, documents.columns), "statistics")
    model = learn_from(rows, labels, key)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(model.score(_matrix(batch)) >= least)).drop_columns(["_statistics"])

    return rows.mapInArrow(good, documents.schema)
