"""Prepare a text corpus for training a language model, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last stage
return the documents' own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostgauge.llm import mixing, pieces, quality, repeated_spans, simhash
from hostgauge.llm.tables import passing_tables, stored_at
from hostgauge.session import remove_folder, scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects."""
    return quality.keep_good(docs.select(COLUMNS), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep, of each group of near-duplicates, the document with the smallest id."""
    return simhash.keep_first(docs.select(COLUMNS))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id has too."""
    kept = repeated_spans.remove_repeated_spans(docs.select(COLUMNS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source supplies its share of words."""
    return mixing.take_copies(docs.select(COLUMNS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text into sentence pieces: doc_id, lang, source and token_ids."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), ["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`, each stored before the next.

    Only the last stage's table is left behind in the checkpoint folder.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        path = scratch_dir(spark, "stage")
        with passing_tables(spark):
            docs = stored_at(stage(spark, docs, sf_dir), path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
