"""Language profiles against a plain sum over letter runs, and held-out accuracy."""

import zlib

import numpy as np
import pytest

from hostgauge.llm import language_id
from hostgauge.llm.language_id import DIMENSIONS, document_languages, learn_languages, letter_vectors, profiles, tell_languages

# Invented sentences, not taken from anywhere.
SENTENCES = {
    "en": "The old boat lay by the river and nobody knew whose it was. We thought that they would come back when the rain stopped.",
    "de": "Das alte Boot lag am Fluss und niemand wusste, wem es gehörte. Wir dachten, dass sie nach dem Regen zurückkommen würden.",
    "fr": "Le vieux bateau était près de la rivière et personne ne savait à qui il était. Nous pensions qu'ils reviendraient après la pluie.",
}


def plain_profile(text):
    out, run = np.zeros(DIMENSIONS), " "
    for c in text.lower():
        if c.isalpha():
            run += c
        elif run[-1] != " ":
            run += " "
    if run[-1] != " ":
        run += " "
    if run == " ":
        return out
    for i in range(len(run) - 2):
        a, b, c = letter_vectors(np.array([ord(x) for x in run[i : i + 3]])).astype(int)
        out += np.roll(a, 2) * np.roll(b, 1) * c
    return out


def test_profiles_match_a_plain_sum(monkeypatch):
    texts = ["", "a", "Ab, c!", "123", "...x", "Straße İstanbul 中文字", *SENTENCES.values(), " two  spaces ", "\x00\n"]
    want = np.stack([plain_profile(t) for t in texts])
    assert np.array_equal(profiles(texts), want)
    monkeypatch.setattr(language_id, "RUNS_AT_ONCE", 5)
    assert np.array_equal(profiles(texts), want)
    assert profiles([]).shape == (0, DIMENSIONS)


def test_odd_rows(spark):
    rows = [(i, t, lang) for i, (lang, t) in enumerate(SENTENCES.items())] + [(7, None, "en"), (8, "", "xx"), (9, "12 %", None), (9, "12 %", None), (None, "the river", None)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(known)
    assert model.languages == ["de", "en", "fr"]
    found = tell_languages(known, model, ["doc_id", "lang"]).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "fr", "und", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found) and found[3].score == 0
    nothing = learn_languages(known.limit(0))
    assert [r.lang_pred for r in tell_languages(known, nothing, ["doc_id"]).collect()] == ["und"] * 8
    assert tell_languages(known.limit(0), model, ["doc_id"]).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    told = document_languages(spark, path).collect()
    known = {(r.doc_id, r.text): r.lang for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert len(told) == len(known)
    truth = {i: lang for (i, _), lang in known.items()}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in told)
    judged = [r.lang_pred == truth[r.doc_id] for r in told if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert sum(judged) / len(judged) > 0.97
