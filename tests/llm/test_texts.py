"""Corpus operators on texts, against plain Python versions over small rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from hostgauge.llm import pieces, quality, repeated_spans, sharding, simhash, token_counts
from hostgauge.llm.words import find_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(rng, n):
    return " ".join(rng.choice(["the", "Ärger", "of", "x1", "river", "stone", "a", "walks"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages, nulls and odd characters."""
    rng = random.Random(3)
    passage, base = words_of(rng, 70), words_of(rng, 300)
    rows = [words_of(rng, rng.randrange(1, 200)) for _ in range(40)]
    rows += [base, base, base.replace(" a", " the", 2), base + " end", None, "", "  ", "one two", "\x00\t\n 中文 ▁ 😀", "word " * 4000]
    rows += [f"{words_of(rng, 20)}\n{passage}\t{words_of(rng, 15)}" for _ in range(6)] + [passage]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_words_match_a_plain_split():
    rows = ["a b", None, "", " x\ty\x0b", "é中 \x85z", "ab", "c"]
    words = find_words(pa.array(rows))
    found = [
        [words.data[a:b].tobytes() for a, b in zip(words.start[i:j], words.end[i:j], strict=True)]
        for i, j in zip(words.first, words.first[1:], strict=False)
    ]
    assert found == [(t or "").encode().split() for t in rows]


def test_repeated_spans_match_brute_force(documents, texts):
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i, words in split.items():
        for j in range(len(words) - 49):
            first.setdefault(tuple(words[j : j + 50]), i)
    rows = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(documents).collect()}
    assert len(rows) == len(texts)
    for i, words in split.items():
        gone = set()
        for j in range(len(words) - 49):
            if first[tuple(words[j : j + 50])] < i:
                gone.update(range(j, j + 50))
        kept = [w for j, w in enumerate(words) if j not in gone]
        assert ((rows[i].text or "").encode().split(), rows[i].n_words, rows[i].n_removed) == (kept, len(words), len(gone))
        if not gone:
            assert rows[i].text == texts[i]


def test_repeated_spans_keep_extra_columns_and_shared_ids(spark):
    text = " ".join(map(str, range(60)))
    rows = spark.createDataFrame([(7, text, 1), (7, text, 2), (None, text, 3)], "doc_id long, text string, `order` int")
    kept = {r["order"]: r.n_removed for r in repeated_spans.remove_repeated_spans(rows).collect()}
    assert kept == {1: 0, 2: 0, 3: 60}


def test_repeated_spans_in_branching_texts_with_shared_and_missing_ids(spark):
    rng = random.Random(8)
    passage, a, b, c, d = (words_of(rng, n) for n in (55, 30, 30, 30, 90))
    rows = [(1, f"{a} {passage} {b}"), (None, f"{c} {passage} {b} x"), (None, f"{c} {passage} {b}"), (3, f"{c} {passage}"), (3, f"{c} {passage} y")]
    rows += [(2, f"{d} {passage} {passage}"), (4, d), (None, d)]
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, _at int")
    found = {r["_at"]: r.n_removed for r in repeated_spans.remove_repeated_spans(frame).collect()}
    ids, split = [float("inf") if i is None else i for i, _ in rows], [t.split() for _, t in rows]
    for i, words in enumerate(split):
        earlier = {tuple(w[j : j + 50]) for k, w in enumerate(split) if ids[k] < ids[i] for j in range(len(w) - 49)}
        assert found[i] == len({j + k for j in range(len(words) - 49) if tuple(words[j : j + 50]) in earlier for k in range(50)})


def test_spans_with_other_words_than_their_source_stay():
    words = [str(i) for i in range(60)]
    right = repeated_spans._digest([w.encode() for w in words[2:53]])
    lists = [[{"_at": 2, "_size": 2, "_digest": right}, {"_at": 5, "_size": 2, "_digest": right}], None]
    texts = pa.array([" ".join(words), None])
    assert repeated_spans._verified(texts, pa.array(lists), find_words(texts), 50).tolist() == [2, 3]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components_of(prints, most):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= most:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in prints}


def test_near_duplicates_match_brute_force(documents, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == components_of(prints, 4)
    kept = simhash.keep_first(documents.union(documents.limit(5)))
    assert Counter(r.doc_id for r in kept.collect()) == Counter(set(components_of(prints, 4).values()))


def test_every_group_keeps_one_document_whatever_its_keys(spark):
    rng = random.Random(6)
    a, b, c, d, e = (words_of(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (None, c), (2, d), (2, e), (3, e)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, a), (None, b), (1, c), (2, d), (2, e)])


@pytest.mark.parametrize("crowd", [20, 1000])
def test_crowded_anchors_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CELL", 40)
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(6))) for _ in range(300)}
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(i, v) for i, v in prints.items()], "doc_id long, fingerprint long")
    found = frame.join(simhash.group_fingerprints(frame, "doc_id"), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == components_of(prints, 4)


def test_anchors_cover_every_block():
    values = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    row, anchor, home = simhash.anchors(values)
    apart = np.bitwise_count((anchor ^ values[row]).astype(np.uint64))
    assert home.sum() == len(values) and apart[home].max() == 3 and apart.max() == 4


def test_pieces_match_the_library(documents, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(documents, path, ["doc_id"])
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {i: model.encode(t or "") for i, t in texts.items()}
    decoded = {r.doc_id: r.text for r in pieces.decode_ids(encoded, path, ["doc_id"]).collect()}
    assert decoded == {i: model.decode(model.encode(t or "")) for i, t in texts.items()}
    digests = {r.doc_id: r.decoded_sha256 for r in pieces.round_trips(documents, path).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in decoded.items()}


def test_pieces_of_random_strings():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    rows = ["".join(rng.choices("abcthe  ▁é中'\n1", k=rng.randrange(400))) for _ in range(300)]
    ids, bounds = pieces.codec(path).encode(rows)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == model.encode(rows)


def test_token_counts_match_the_library(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(documents, path, ["doc_id"]).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: size(t) for i, t in texts.items()}
    rng = random.Random(4)
    rows = ["".join(rng.choices(["a", "'s", " ", "\n", "\t", "1", "!", "é", "<|endoftext|>"], k=30)) for _ in range(300)]
    assert token_counts.counter(path).count(rows).tolist() == [size(t) for t in rows]


def test_quality_statistics_do_not_depend_on_neighbouring_texts():
    texts = ["one two one two", None, "", "two", "a-b 7\n\na-b 7", "Ärger  ohne Ende " * 50, "one two one two"]
    together = quality.statistics(pa.array(texts))
    alone = np.concatenate([quality.statistics(pa.array([t], pa.string())) for t in texts])
    assert (together == alone).all()
    named = dict(zip(quality.STATISTICS, together[0], strict=True))
    assert named["lower"] == 12 / 15 and named["blank"] == 3 / 15
    assert named["distinct_words"] == 2 / 4 and named["distinct_pairs"] == 3 / 4


def test_quality_separates_held_out_texts(spark):
    """The poor texts are made up: every word ends in a sign, or one word repeats."""
    rng = random.Random(6)
    good = [words_of(rng, rng.randrange(20, 200)) for _ in range(400)]
    poor = [re.sub(" ", "%%% ", words_of(rng, 60)) if i % 2 else "again " * rng.randrange(20, 90) for i in range(100)]
    rows = [(i, t, int(i < 400)) for i, t in enumerate(good + poor)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    clashing = documents.selectExpr("*", "'x' quality", "'y' score", "doc_id labelled")
    found = quality.keep_good(clashing, labels)
    assert found.columns == clashing.columns
    kept = {r.doc_id for r in found.collect()} - {500, 501}
    assert len(kept ^ set(range(400))) <= 5
    none = quality.keep_good(documents, labels.limit(0))
    assert none.count() == documents.count()


def test_shards_are_even_and_reproducible(spark):
    rows = spark.range(1003).selectExpr("id doc_id", "id % 7 shard")
    placed = [sorted((r.doc_id, r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, ["doc_id"], 8).collect()) for _ in range(2)]
    assert placed[0] == placed[1]
    slots = {}
    for _, shard, slot in placed[0]:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) in (125, 126) for s in slots.values()) and len(slots) == 8


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000])
def test_feistel_permutes(count):
    assert sorted(sharding.feistel(np.arange(count), count, 5).tolist()) == list(range(count))


def test_empty_tables_stay_empty(spark, documents):
    none = documents.limit(0)
    path = os.environ["TOKENIZER_DIR"]
    results = [
        repeated_spans.remove_repeated_spans(none),
        simhash.keep_first(none),
        pieces.encode_texts(none, f"{path}/{pieces.MODEL}", ["doc_id"]),
        token_counts.count_tokens(none, f"{path}/{token_counts.VOCABULARY}", ["doc_id"]),
        sharding.shuffle_into_shards(none, ["doc_id"], 8),
    ]
    assert [r.count() for r in results] == [0] * 5


def test_held_words_are_bounded_by_bytes():
    """Texts without spaces are one word each; few of them may be held at a time."""
    from hostgauge.llm import distinct

    numbers, longest, cleared = distinct.Numbers(), 100_000, 0
    for i in range(3000):
        if numbers.full():
            numbers, cleared = distinct.Numbers(), cleared + 1
        numbers[f"{i:06d}" + "x" * (longest - 6)]
        assert sum(map(len, numbers)) * 8 <= distinct.MOST_BYTES + longest * 8
    assert cleared > 30
