"""Allow or block URLs by glob rules, all of them matched at once.

The rules' globs are packed into the bits of a few machine words, one bit for
each place in a glob (Shift-And). Reading one character of a URL moves every
glob on by one shift and two masks. Tasks do this for all URLs of a batch
together, so the cost follows the characters read and not the number of rules.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.texts import flat_text, map_text

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.name}**", f"*.{self.name}**"]


#: Sections of the crawled sites that are wanted or not; the longest fitting rule decides.
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


class GlobAutomaton:
    """Which of many globs match a text: ``*`` any run without ``/``, ``**`` any run, ``?`` one character but ``/``.

    Globs are ASCII; a character outside ASCII in a text counts as one character.
    """

    def __init__(self, globs: Sequence[str]):
        steps, ends = [], []  # for each bit: what it takes to reach it, and what it may read and stay
        for glob in globs:
            if not glob.isascii():
                raise ValueError(f"not ASCII: {glob!r}")
            steps.append(["", ""])
            parts = glob.replace("**", "\0")
            for c in parts:
                if c in "*\0":
                    steps[-1][1] = "\0" if "\0" in steps[-1][1] + c else "*"
                else:
                    steps.append([c, ""])
            ends.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.ends = np.array(ends, np.int64)
        self.move = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.begin = np.zeros(self.words, np.uint64)
        one_character = [b for b in range(256) if not 0x80 <= b < 0xC0 and b != ord("/")]
        for i, (reached, loop) in enumerate(steps):
            word, bit = i // 64, np.uint64(1 << i % 64)
            if not reached:
                self.begin[word] |= bit
            self.move[one_character if reached == "?" else [ord(reached)] if reached else [], word] |= bit
            self.stay[range(256) if loop == "\0" else one_character if loop else [], word] |= bit
        self.stay[0x80:0xC0] = ~np.uint64(0)  # the rest of a character that was read

    def matches(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows by globs: whether the glob matches the whole row."""
        size = np.diff(rows)
        order = np.argsort(-size, kind="stable")
        at, size = rows[:-1][order], size[order]
        state = np.tile(self.begin, (len(order), 1))
        active = len(order)
        for i in range(int(size[0]) if len(size) else 0):
            while size[active - 1] <= i:
                active -= 1
            read, now = data[at[:active] + i], state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.move[read]) | (now & self.stay[read])
        out = np.empty((len(order), len(self.ends)), bool)
        out[order] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1) != 0
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES, *, url: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; of two as long, the first one given. Where
    none fits, ``rule`` is null and ``verdict`` is ``otherwise``. A null URL or
    one without ``://`` has an empty host and path, which no rule fits. Columns
    of ``pages`` named like a result are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    owner = np.array([i for i, r in enumerate(ranked) for _ in r.globs()], np.int64)

    def start():
        automaton = GlobAutomaton([g for r in ranked for g in r.globs()])
        names, verdicts = [r.name for r in ranked] + [None], [r.verdict for r in ranked] + [otherwise]

        def work(part):
            hits = automaton.matches(*flat_text(part.column("_canonical")))
            best = np.where(hits.any(axis=1), owner[hits.argmax(axis=1)], len(ranked)) if ranked else \
                np.zeros(len(hits), np.int64)
            return [pa.array(names, pa.string()).take(pa.array(best)),
                    pa.array(verdicts, pa.string()).take(pa.array(best))]

        return work

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    return map_text(parts.withColumn("_canonical", F.concat("host", "path")), "_canonical",
                    [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())],
                    start, drop=["_canonical"])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site rules' verdict on every crawled page."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return judge_urls(pages.select("page_id", "url")).drop("url")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
