"""Collocations against a plain Python count over small invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hostgauge.llm import phrases
from hostgauge.llm.phrases import collocations, merged_summary


def plain(rows, least, longest, most, absorbed=100):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= least}
        best = []
        for p, a in frequent.items():
            if len(p) < 2:
                continue
            if any(
                100 * b >= absorbed * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in frequent.items()
                if len(q) > len(p)
            ):
                continue
            n = totals[lang]
            score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right, n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(best)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Invented texts with repeated phrases, odd spaces, nulls and one very long piece."""
    rng = random.Random(5)
    vocabulary = ["the", "The", "old", "New", "york", "É", "中文", "a\x00b", "\x85x", "of", "river-side"]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randrange(40))) + rng.choice([".", "\n", "\t", "!"]), rng.choice(["en", "fr", None, "und"])) for _ in range(200)]
    rows += [("New York City, new york  city\tnew york\x0bcity", "en")] * 9
    rows += [(None, "en"), ("", None), (" .,\n", "fr"), ("word " * 3000, "de"), ("solo", "xx")]
    return rows


@pytest.mark.parametrize(("least", "most", "absorbed"), [(8, 2000, 100), (3, 7, 60), (1, 50, 100)])
def test_collocations_match_a_plain_count(spark, rows, least, most, absorbed):
    documents = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = sorted(map(tuple, collocations(documents, least, 5, most, absorbed).collect()))
    assert found == plain(rows, least, 5, most, absorbed)


def test_stretches_do_not_lose_phrases(spark, rows, monkeypatch):
    texts = spark.createDataFrame(rows, "text string, lang string").toArrow().to_batches()
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 7)
    found = Counter()
    for batch in texts:
        words = phrases.Phrases(batch)
        for _, counts, at, length in words.counted(5):
            for phrase, place, n in zip(words.spelled(at, length).to_pylist(), at, counts, strict=True):
                found[words.langs[int(words.lang[place])].as_py(), phrase] += int(n)
    want = Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            split = re.findall(r"[^\x20\x09]+", piece)
            want.update((lang or "und", " ".join(split[i : i + k])) for k in range(1, 6) for i in range(len(split) - k + 1))
    assert found == want


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    for least in (2, 10, 50):
        keys = np.concatenate((rng.integers(0, 5000, 20_000), rng.zipf(1.4, 20_000) % 1000)).astype(np.uint32)
        rng.shuffle(keys)
        parts = ((k, np.ones(len(k), np.int64)) for k in np.array_split(keys, 40))
        kept = merged_summary(parts, len(keys), least)
        values, counts = np.unique(keys, return_counts=True)
        assert set(values[counts >= least]) <= set(kept)
        assert len(kept) <= len(keys) // least + 1


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
