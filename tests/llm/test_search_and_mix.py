"""Vector search, source mixing and URL judging, against plain versions over small rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostgauge.llm import mixing, nearest_vectors, url_filter, vector_tiles


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, some repeated, and rows that take no part."""
    rng = np.random.default_rng(1)
    data = rng.normal(size=(600, 24)).astype(np.float32)
    data[100:180] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1000, None), (1010, [None] * 24), (1020, [float("nan")] * 24), (1030, [float("inf")] + [0.0] * 23), (1040, [])]
    return data.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def check_top_products(vectors):
    data, frame = vectors
    whole = np.floor(data * 256).astype(int)
    found = {}
    for r in vector_tiles.top_inner_products(frame, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 600, 10):
        scores = whole @ whole[q]
        best = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert found.pop(q) == [(i, scores[i]) for i in best]
    assert not found


def test_top_products_match_brute_force(vectors):
    check_top_products(vectors)


def test_no_task_holds_all_queries(vectors, monkeypatch):
    whole = vector_tiles.as_matrix

    def bounded(ids, rows):
        assert len(ids) <= 30, "60 queries in blocks of about 10"
        return whole(ids, rows)

    monkeypatch.setattr(vector_tiles, "GROUP_NUMBERS", 10 * 24, raising=False)
    monkeypatch.setattr(vector_tiles, "as_matrix", bounded)
    check_top_products(vectors)


def test_neighbours_reach_the_recall(vectors):
    data, frame = vectors
    found = {}
    for r in nearest_vectors.nearest(frame, F.col("vec_id") % 10 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q in range(0, 600, 10):
        apart = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        best = sorted((i for i in range(600) if i != q), key=lambda i: (apart[i], i))[:10]
        assert found[q] == sorted(found[q]) and all(abs(s - apart[i]) < 1e-12 for s, i in found[q])
        hits += len({i for _, i in found[q]} & set(best))
    assert hits >= 0.9 * 600


def test_few_pairs_are_ranked_and_each_once():
    data = np.random.default_rng(6).normal(size=(3000, 64))
    index = nearest_vectors.hashed(data, nearest_vectors.TABLES)
    pairs = [(q, v) for qs, vs in nearest_vectors.probed_pairs(data[:50], index, nearest_vectors.PROBES) for q, v in zip(qs, vs, strict=True)]
    assert len(pairs) == len(set(pairs)) < 0.33 * 50 * 3000
    assert {(q, q) for q in range(50)} <= set(pairs), "a vector's own bucket is always probed"


@pytest.mark.parametrize("dimensions", [1, 3, 64])
def test_rotation_keeps_angles(dimensions):
    data = np.random.default_rng(7).normal(size=(20, dimensions))
    turned = nearest_vectors.rotate(data, 3)
    size = turned.shape[1]
    assert np.allclose(turned @ turned.T, data @ data.T * size**3)


@pytest.mark.parametrize("size", [1, 8])
def test_small_tables_are_ranked_whole(spark, size):
    data = np.random.default_rng(4).normal(size=(size, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_vectors.nearest(frame, F.lit(True), 10).collect()}
    apart = np.linalg.norm(data[:, None] - data[None], axis=2)
    assert found == {(q, n): i for q in range(size) for n, i in enumerate(np.argsort(apart[q])) if n}


def test_outliers_of_a_tight_group_get_whole_lists(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(640, 64))
    data[10:] = data[10] + 0.02 * data[10:]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(frame, F.col("vec_id") < 20, 10).groupBy("query_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    assert {r.query_id: r.ranks for r in found.collect()} == {q: list(range(1, 11)) for q in range(20)}


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets({"a": 10, "b": 500, None: 490}, (5, 2, 1), 3)
    assert targets == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), None: pytest.approx(970 / 3)}


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [None, "b", "a", "Ä"][i % 4] if i % 3 else "hot", int(s)) for i, s in enumerate(rng.pareto(1.5, 3000) * 50)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = (sorted(mixing.mix_sources(frame).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again and len(first) == 3000 and all(0 <= r.copies <= 3 for r in first)
    for source in {r.source for r in first}:
        own = [r for r in first if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_mix_repeats_and_drops_whole_rows(spark):
    rows = [(i, "word " * (i % 30), "ab"[i % 2], i) for i in range(200)] + [(200, None, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = mixing.take_copies(frame)
    assert taken.columns == frame.columns and set(taken.collect()) <= set(frame.collect())
    assert mixing.take_copies(frame.limit(0)).count() == 0


def test_rules_then_model_judge_urls(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://a.example.com/english": ("a.example.com", "/english", "com/", "allow"),
        "x://b.net/fr/2#t": ("b.net", "/fr/2", "net/fr/", "block"),
        "http://casino-bets.example.org/en/4": ("casino-bets.example.org", "/en/4", None, "block"),
        "http://village-school.example.org/en/4": ("village-school.example.org", "/en/4", None, "allow"),
        "http://example.com?q=://": ("example.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())


def test_sites_in_new_company_are_told_apart(spark):
    """Invented hosts whose word pairs the model has not seen; unknown words are no ground to block."""
    hosts = {
        "roulette-kings.org": 1, "escort-tonight.com": 1, "cialis-direct.net": 1, "my-torrent-hub.org": 1, "mega-jackpot.example.org": 1,
        "organic-farm.org": 0, "free-press.com": 0, "race-track.example.net": 0, "oxfordshire.example.com": 0, "bookshop.org": 0, "quiet-harbour.net": 0,
    }
    pages = spark.createDataFrame([(i, f"https://{h}/page/4") for i, h in enumerate(hosts)], "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark), rules=()).collect()
    wrong = [r.host for r in found if (r.verdict == "block") != hosts[r.host]]
    assert len(wrong) <= 2, wrong
