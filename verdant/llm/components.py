"""Connected components of a table of links, by alternating stars.

Each round points every node at the smallest node it can see, first from its
larger neighbours, then from its smaller ones, until all links of a component
form one star around its smallest node. That takes about log(n) rounds, each a
minimum for every node and a join. The centres of stars have very many links.
There are few of them, so their minima are broadcast and their links stay spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.staging import written


MOST_HUBS = 100_000  # nodes whose minima are broadcast, at the very most
HUB_LINKS = 1_000  # links from which a node may be one


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``links`` with ``m``, the value of ``least(a, m, n)`` for their node ``a``, which has ``n`` of ``total`` links."""
    hubs = least.where(F.col("n") > max(HUB_LINKS, total // MOST_HUBS)).select("a", F.col("m").alias("known"))
    marked = links.join(F.broadcast(hubs), "a", "left")
    others = marked.where("known is null").select("a", "b").join(least.select("a", "m"), "a")
    return marked.where("known is not null").select("a", "b", F.col("known").alias("m")).union(others)


def _large_star(links: DataFrame, total: int) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = (both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
             .select("a", F.least("a", "m").alias("m"), "n"))
    return _with_least(both.where("b > a"), least, 2 * total).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = _with_least(down, least, total).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def _state(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links(a, b)`` but the roots; a root is its component's smallest node."""
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        if state[0]:
            larger = _large_star(links, state[0])
            links = written(_small_star(larger, state[0]).repartition("a", "b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
