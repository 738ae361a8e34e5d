"""Classifier, mixing, URL rules and embedding links on small made-up tables."""

import random

import numpy as np

from verdant.llm import embedding_links
from verdant.llm.embedding_links import link_embeddings
from verdant.llm.mixing import mix_domains
from verdant.llm.small_world import SmallWorld
from verdant.llm.text_classifier import score, train
from verdant.llm.url_rules import UrlRule, judge_urls


def labelled(spark, n=600):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        if i % 4 == 0:
            words[rng.randrange(30)] = "rotten"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return spark.createDataFrame(rows + [(None, None, None), (n, "", None)], "doc_id long, text string, bad int")


def test_classifier_on_held_out_texts(spark):
    docs = labelled(spark)
    model = train(docs, docs.where("doc_id % 3 != 1").select("doc_id", "bad"), ["bad"])
    found = score(docs, model).where("doc_id % 3 = 1 and bad is not null").collect()
    assert np.mean([(r.scores[0] >= 0.5) == bool(r.bad) for r in found]) > 0.95
    nothing = train(docs, docs.limit(0).select("doc_id", "bad"), ["bad"])
    assert {r.scores[0] for r in score(docs, nothing).collect()} == {0.5}


def test_labels_of_absent_texts_take_no_place_in_the_sample(spark):
    docs = labelled(spark, 2000)
    present, labels = docs.where("doc_id < 200"), docs.select("doc_id", "bad")
    found = train(present, labels, ["bad"], sample=150)
    expected = train(present, labels.where("doc_id < 200"), ["bad"], sample=150)
    assert all(np.array_equal(a, b) for a, b in zip(found, expected))


def test_mixing_meets_its_targets(spark):
    docs = labelled(spark)
    domains = docs.dropna().selectExpr("doc_id", "if(bad = 1, 'bad', 'good') as domain")
    rows = mix_domains(docs, domains, {"good": 0.9, "bad": 0.1}, "good").collect()
    good, bad = (sum(r.tokens * r.rate * r.posteriors[i] for r in rows) for i in (0, 1))
    assert abs(bad / (good + bad) - 0.1) < 0.01 and min(r.rate for r in rows) >= 0
    assert len(rows) == docs.count()


def test_copies_meet_small_targets(spark):
    docs = labelled(spark, 8000)
    domains = docs.dropna().selectExpr("doc_id", "if(bad = 1, 'bad', 'good') as domain")
    rows = mix_domains(docs, domains, {"good": 0.99, "bad": 0.01}, "good").collect()
    good, bad = (sum(r.tokens * r.copies * r.posteriors[i] for r in rows) for i in (0, 1))
    assert abs(bad / (good + bad) - 0.01) < 0.003
    assert 20 < sum(r.copies for r in rows if r.bad) < 80  # of 2,000; the fit asks for about 43


def test_longest_rule_decides(spark):
    rules = [UrlRule("block", "org"), UrlRule("allow", "a.org", "/x/")]
    urls = {"http://A.org/x/1?q": ("a.org/x/", "allow"), "http://b.a.org/y": ("org/", "block"),
            "http://ba.org/x/": ("org/", "block"), "http://a.org": (None, "allow"), "a.org/x/": (None, "allow"), "": (None, "allow")}
    found = judge_urls(spark.createDataFrame([(u,) for u in [*urls, None]], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls | {None: (None, "allow")}


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    vectors = [*rng.normal(size=(60, 8)), *(centre + 0.05 * rng.normal(size=(90, 8))), *[centre] * 20]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(500, None, 0), (501, [0.0] * 8, 0), (502, [None] + [1.0] * 7, 0), (503, [float("nan")] * 8, 0),
           (504, centre.tolist(), None), (505, [1.0], 0)]
    found = {r.vec_id: r for r in link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    group = np.arange(len(unit))
    for _ in range(10):
        group = np.where(near, group, len(unit)).min(axis=1)
    for i in range(len(unit)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, group[i], group[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(500, 506))


def test_rare_links_are_audited(spark, monkeypatch):
    search = SmallWorld.search

    def near_sighted(graph, queries, beam):  # narrow beams meet no vector but the query's own
        ids, near = search(graph, queries, beam)
        met = (near > 0.999999) | (beam >= 64)
        return np.where(met, ids, -1), np.where(met, near, -2)

    monkeypatch.setattr(SmallWorld, "search", near_sighted)
    monkeypatch.setattr(embedding_links, "SHARD_ROWS", 500)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1000, 16))
    vectors[996:] = vectors[:4] + 0.05 * rng.normal(size=(4, 16))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found if r.n_links} == {i: i % 996 for i in [*range(4), *range(996, 1000)]}
