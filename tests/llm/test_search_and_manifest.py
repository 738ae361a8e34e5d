"""Ranked search, nearest neighbours and the manifest against plain Python, on small tables with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import merkle, mixing
from verdant.llm.bpe import frequent_words
from verdant.llm.line_cleaning import clean_lines
from verdant.llm.multi_index import nearest_neighbours
from verdant.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, most):
    """All documents scored word by word."""
    counts = [(d, Counter(terms(t))) for d, t in docs]
    known = [c for _, c in counts if c]
    total, holding = sum(map(Counter.total, known)), Counter(w for c in known for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            size = 75 + 25 * c.total() * len(known) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * len(known) + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 12 * size)) for w in terms(text) if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:most])]
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Éa", "été", "日本", "x_y", "A-b", "the", "the", "the", "of", "of"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "- ?!"), (303, text(9000)), (None, text(30)), (304, docs[5][1]), (5, docs[5][1])]
    items = [(i, text(25)) for i in range(12)] + [(12, None), (13, "nowhere"), (14, "the the of THE w1"), (14, "w2 w2")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for most in (3, 20):
        found = search(df, asked, most=most)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, most))
    assert search(df.limit(0), asked).count() == search(df, asked.limit(0)).count() == 0


def test_neighbours_are_nearly_all_found_and_scored_exactly(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 12))[rng.integers(0, 60, 3000)] + rng.normal(0, 0.4, size=(3000, 12))
    x[7:40] = x[6]  # a group of copies, whose ties go to the smaller ids
    odd = [(3000, None), (3050, [0.0] * 12), (3100, [None] + [1.0] * 11), (3150, [math.nan] + [1.0] * 11),
           (3200, [1.0, 2.0]), (None, x[0].tolist()), (0, x[0].tolist())]  # the last repeats a row
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(df.withColumn("cell", F.lit(1)), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    cosines = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ (x / np.linalg.norm(x, axis=1, keepdims=True)).T
    hits = 0
    assert got.keys() == set(range(0, 3000, 50))
    for q, found in got.items():
        assert len(found) == 5 and all(s == pytest.approx(cosines[q, v], abs=1e-12) for v, s in found)
        best = np.lexsort((np.arange(3000), -np.round(np.where(np.arange(3000) == q, -9, cosines[q]), 12)))[:5]
        hits += len({v for v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert nearest_neighbours(df, F.lit(False)).count() == nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    copies = nearest_neighbours(df.where("vec_id between 6 and 39"), F.col("vec_id") == 20).orderBy("rank").collect()
    assert [r.vec_id for r in copies] == [6, 7, 8, 9, 10]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climbed(nodes):
    """The digest left of some leaves, and what stands before and after each on its way."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            run = i - i % 8
            for leaf in own:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
        owners = [sum(owners[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {None: 1, "b": 600, "é": 8, "": 65}, {f"g{i:02}": 1 for i in range(20)}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(g, None if i == 3 else i // 2, digest(str(g), str(i // 3))) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumn("tree", F.lit("kept"))
    found = merkle.add_proofs(df).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    groups = [sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order]
    subroots = [climbed([r[2] for r in g]) for g in groups]
    root, upper = climbed([s for s, _ in subroots])
    want = [(*r, s, root, low + high) for g, (s, lows), high in zip(groups, subroots, upper) for r, low in zip(g, lows)]
    key = lambda r: str(r)
    assert sorted([(r.lang, r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found], key=key) \
        == sorted(want, key=key)
    assert all(r.folded == root and r.tree == "kept" for r in found)


def test_manifest_of_nothing_and_row_digests(spark):
    assert merkle.add_proofs(spark.createDataFrame([], "lang string, doc_id long, leaf string")).count() == 0
    row = spark.createDataFrame([(12, None, "né")], "a long, b string, c string")
    assert row.select(merkle.row_digest([F.col(c) for c in "abc"])).first()[0] == digest("2:12-3:né")


def test_small_domains_reach_their_targets(spark):
    # Made-up shares: little text is surely toxic, and much of it slightly so.
    rng = np.random.default_rng(1)
    toxic = np.round(np.concatenate([rng.uniform(0.8, 1, 60), rng.uniform(0, 0.02, 900)]), 3)
    rows = [([1 - float(t), float(t)], int(n)) for t, n in zip(toxic, rng.integers(50, 500, 960))]
    scored = spark.createDataFrame(rows, "posteriors array<double>, tokens long")
    rate, wanted, reached = mixing.fit_rates(scored, {"clean": 0.99, "toxic": 0.01}, "clean")
    totals = scored.withColumn("rate", rate).agg(
        *[F.sum(F.col("posteriors")[i] * F.col("tokens") * F.col("rate")) for i in (0, 1)], F.min("rate")).first()
    assert totals[:2] == pytest.approx(tuple(wanted.values()), rel=0.01) == tuple(reached.values()) and totals[2] >= 0


def test_frequent_words_are_bounded_and_the_most_frequent(spark):
    text = " ".join(w for i in range(1, 200) for w in [f"w{i:03}"] * i)
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = frequent_words(docs, [], 50)
    assert 25 <= len(found) <= 50 and {w.strip() for w in found} == {f"w{i:03}" for i in range(200 - len(found), 200)}


@pytest.mark.parametrize("mark", ["।", "۔", "؟", "։", "။", "៕", "።", "."])
def test_sentences_of_other_scripts_are_kept(spark, mark):
    line = " ".join(f"शब्द{i}" for i in range(30)) + mark
    assert clean_lines(spark.createDataFrame([(line,)], "text string")).first().kept


def test_columns_named_like_a_step_pass_through(spark):
    from verdant.llm.shards import shard_by_bytes
    from verdant.llm.simhash import add_fingerprints, group_fingerprints
    extra = ["block", "place", "offset", "text_place", "id_place", "_print", "_own", "root"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text no "), "id").alias("text"),
                                  *[F.lit(c).alias(c) for c in extra])
    for found in (shard_by_bytes(docs, 3), group_fingerprints(add_fingerprints(docs))):
        assert found.count() == 40 and found.select(*extra).distinct().collect() == [tuple(extra)]
        assert found.where("text = concat('text no ', doc_id)").count() == 40


def test_stages_take_an_empty_table(spark, data_dir):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).count() == 0
