"""Repeat or drop documents so that a corpus holds its domains in given proportions.

No document has to belong to one domain: a classifier learnt from a labelled
table says how likely each domain is, and a document's tokens count towards all
of them in that proportion. The wanted token totals are met in the
least-squares sense by a rate for each document, never below zero and as close
to one as the targets allow. Rates are found by projected gradient steps; one
step is one distributed sum over the corpus.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Mapping

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.staging import written
from verdant.llm.text_classifier import score, train
from verdant.llm.texts import without

DIGITS = 3  # of a probability; documents with equal ones share a rate
MET = 1e-3  # of each domain's target: how far off it may stay
STILL = 1e-4  # of the squared error: if no step lowers it by more, no rates come closer
MOST_STEPS = 200

#: Share of the tokens that each domain of the labelled documents should have.
DOMAIN_WEIGHTS = {"clean": 0.97, "junk": 0.02, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: toxic, junk or clean."""
    return labels.dropna(subset=["quality", "toxic"]).select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
        .otherwise("clean").alias("domain"))


def add_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], *, id: str = "doc_id",
                   text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``tokens`` (its words) and ``posteriors``, which add up to 1 over ``domains``."""
    flags = labelled.select(id, *[(F.col("domain") == d).cast("int").alias(f"_{i}") for i, d in enumerate(domains)])
    model = train(docs, flags, [f"_{i}" for i in range(len(domains))], id=id, text=text)

    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    counted = score(docs.withColumn("tokens", words), model, text=text, name="posteriors", drop=drop)
    total = F.aggregate("posteriors", F.lit(0.0), lambda a, x: a + x)
    return counted.withColumn("posteriors", F.transform("posteriors", lambda x: F.round(x / total, DIGITS)))


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after ``steps``: each goes against the gradient and then back to zero if below it."""
    if not steps:
        return F.lit(1.0)
    dot = lambda step: F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)
    rows = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(rows, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - dot(step)))


def fit_rates(scored: DataFrame, weights: Mapping[str, float],
              keep: str) -> tuple[Column, dict[str, float], dict[str, float]]:
    """The rate of a row as an expression of its ``posteriors``, and each domain's tokens as wanted and as reached.

    ``keep`` names the domain that keeps its present number of tokens; the
    others are set in proportion to it. Errors count in relation to a domain's
    own target, so a small domain is met as closely as a large one. Both totals
    differ only where no rates meet the targets.
    """
    domains = list(weights)
    alike = written(scored.groupBy("posteriors").agg(F.sum("tokens").alias("tokens")), "posteriors")
    p = [F.col("posteriors")[i] for i in range(len(domains))]

    def state(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and the Gram matrix of the rows whose rate isn't zero."""
        rate = F.col("rate")
        rated = alike.withColumn("rate", _rate(steps))
        found = rated.agg(*[F.sum(x * F.col("tokens")) for x in [
            *[a * rate for a in p], *[a * b * (rate > 0).cast("int") for a in p for b in p]]]).first()
        found = np.array([x or 0.0 for x in found], float)
        return found[:len(p)], found[len(p):].reshape(len(p), len(p))

    now, gram = state([])
    if not gram.any():
        return F.lit(1.0), dict.fromkeys(domains, 0.0), dict.fromkeys(domains, 0.0)
    share = np.array([weights[d] for d in domains])
    wanted = share / weights[keep] * now[domains.index(keep)]
    scale = np.maximum(wanted, MET * now.sum() / len(domains))
    miss = lambda at: (((at - wanted) / scale) ** 2).sum()
    short = np.diag(scale ** -2.0) / np.linalg.eigvalsh(gram / np.outer(scale, scale))[-1]  # never overshoots
    steps: list[np.ndarray] = []
    while len(steps) < MOST_STEPS and (np.abs(now - wanted) > MET * scale).any():
        straight = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)  # meets the targets if no further rate drops to zero
        for metric in (straight, straight / 4, straight / 16, short):
            step = metric @ (now - wanted)
            after, active = state([*steps, step])
            if miss(after) < 0.9 * miss(now):
                break
        if miss(after) > (1 - STILL) * miss(now):
            break
        steps.append(step)
        now, gram = after, active
    return _rate(steps), dict(zip(domains, wanted.tolist())), dict(zip(domains, now.tolist()))


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], keep: str, *,
                id: str = "doc_id", text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``tokens``, ``posteriors``, ``rate`` and ``copies``.

    ``labelled`` holds ids and the ``domain`` of some documents. ``copies`` is
    the rate rounded up or down by a hash of the text, so that it is right on
    average, also for domains of which little may stay. Equal texts get equal
    rates and copies. Null and blank texts have no tokens and the rate of a text
    without features. Columns named like a result are replaced.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(text), 11) / float(1 << 53)).alias("_draw")
    names = without(docs, ["tokens", "posteriors", "rate", "copies", "_draw"])
    drawn = docs.select(*names, draw)
    scored = written(add_posteriors(drawn, labelled, list(weights), id=id, text=text, drop=drop), "domain-posteriors")
    rate, _, _ = fit_rates(scored, weights, keep)
    copies = F.floor(F.col("rate") + F.col("_draw")).cast("int")
    return scored.withColumn("rate", rate).withColumn("copies", copies).drop("_draw")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to hold mostly clean text."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return mix_domains(docs, labelled_domains(labels), DOMAIN_WEIGHTS, "clean", drop=("text",))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
