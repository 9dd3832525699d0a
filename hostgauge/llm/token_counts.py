"""Count the tokens of whole texts without building their ids.

Byte-level BPE never merges across pre-tokens, so a text's count is the sum of
its pre-tokens' counts. A task numbers the distinct pre-tokens it meets, counts
the pieces of each once, and joins these counts to every document's pre-tokens
by number.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm.distinct import Numbers
from hostgauge.llm.tables import bounded

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# The byte-level split rule: contractions, letters, digits and signs, each with a space before, and white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TWO_SPACES = re.compile(r"\s\s")
BEFORE_WORD = re.compile(r"(?= \S)")


class TokenCounter:
    """Token counts under one vocabulary file, with the runs of text counted so far."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.runs, self.pre_tokens = Numbers(), Numbers()
        self.run_counts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _runs(self, text: str) -> list[str]:
        """Cut a text before spaces that open a word, where a pre-token always begins."""
        if TWO_SPACES.search(text):
            return BEFORE_WORD.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + r for r in rest]]

    def _count_new(self) -> None:
        new = self.runs.take_new()
        if not new:
            return
        codes, ends = [], [0]
        for run in new:
            codes.extend(map(self.pre_tokens.__getitem__, PRE_TOKEN.findall(run)))
            ends.append(len(codes))
        if pre_tokens := self.pre_tokens.take_new():
            found = self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)
            self.counts = np.concatenate((self.counts, [len(e) for e in found]))
        total = np.concatenate(([0], np.cumsum(self.counts[np.array(codes, np.int64)])))[ends]
        self.run_counts = np.concatenate((self.run_counts, np.diff(total)))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the vocabulary's special strings count as one token each."""
        if self.runs.full():
            self._forget()
        number, codes, ends, specials = self.runs.__getitem__, [], [0], []
        for text in texts:
            parts = self.special.split(text) if text else []
            specials.append(max(len(parts) - 1, 0))
            for part in parts:
                codes.extend(map(number, self._runs(part)))
            ends.append(len(codes))
        self._count_new()
        total = np.concatenate(([0], np.cumsum(self.run_counts[np.array(codes, np.int64)])))[ends]
        return (np.diff(total) + specials).astype(np.int64)


@cache
def counter(path: str) -> TokenCounter:
    """One counter per Python process and vocabulary file."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, vocabulary: str, keep: list[str]) -> DataFrame:
    """Columns `keep` and n_tokens of `text`; null and empty texts have none.

    A column already called n_tokens gives way to the new one.
    """
    keep = [k for k in keep if k != "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            counts = counter(vocabulary).count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), pa.array(counts)], names=[*keep, "n_tokens"])

    kinds = [f"`{k}` {documents.schema[k].dataType.simpleString()}" for k in keep]
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, ", ".join([*kinds, "n_tokens long"]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of 1024 tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(sized, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
