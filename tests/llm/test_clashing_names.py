"""Operators that keep all columns keep those too that are named like their own."""

import glob
import os

import pytest

from hostgauge.llm import mixing, pieces, quality, repeated_spans, sharding, simhash, token_counts
from hostgauge.llm.tables import passing_tables, stored

NAMES = ["_key", "_order", "_statistics", "_row", "_value", "_range", "_copies", "_root", "_first", "_edges", "_place", "_tie"]


@pytest.fixture(scope="module")
def documents(spark):
    # Invented texts.
    rows = [(i, f"The {w} stood by the old river, and nobody asked why. " * 3, "en", f"s{i % 2}") for i, w in enumerate("mill tree boat house wall".split())]
    rows += [(7, None, None, None), (8, "", "en", "s1"), (9, rows[0][1], "en", "s0")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in NAMES])


def test_all_columns_stay(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id long, quality int")
    operators = {
        "quality": lambda d: quality.keep_good(d, labels, least=0.0),
        "simhash": simhash.keep_first,
        "spans": repeated_spans.remove_repeated_spans,
        "mix": mixing.take_copies,
        "shards": lambda d: sharding.shuffle_into_shards(d, ["doc_id", "_key"], 3),
    }
    for name, operator in operators.items():
        found = operator(documents)
        assert set(documents.columns) <= set(found.columns), name
        rows = found.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES), name
        assert operator(documents.limit(0)).collect() == []


def test_new_columns_replace_old_ones(documents):
    folder = os.environ["TOKENIZER_DIR"]
    clashing = documents.selectExpr("doc_id", "text", "'x' AS token_ids", "'x' AS n_tokens")
    encoded = pieces.encode_texts(clashing, f"{folder}/{pieces.MODEL}", ["doc_id", "token_ids"])
    assert encoded.columns == ["doc_id", "token_ids"] and all(isinstance(r.token_ids, list) for r in encoded.collect())
    counted = token_counts.count_tokens(clashing, f"{folder}/{token_counts.VOCABULARY}", ["doc_id", "n_tokens"])
    assert counted.columns == ["doc_id", "n_tokens"] and all(isinstance(r.n_tokens, int) for r in counted.collect())


def test_passing_tables_leave_nothing(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:").rsplit("/", 1)[0]
    find = lambda: glob.glob(f"{root}/**/fleeting-*", recursive=True)
    with passing_tables(spark):
        assert stored(spark.range(5), "fleeting").count() == 5
        assert find()
    assert not find()
