"""Clean documents line by line, then reject those that lose too much text.

A line fails if it is stuffed with punctuation or echoed words, ends no sentence
although it is long, is a row of navigation links, or holds a stock phrase of
web pages. Failing lines go. A document that loses more than the allowed share
of its words goes whole. Two rules hold before any line is judged: a document
needs ``min_words`` words, and text that repeats itself may make up at most
``most_repeated`` of it.
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.llm.texts import SpanHasher, Words, flat_text, map_text, mix, runs, string_array, window_hashes

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Marks after which a sentence may end, in European and East Asian scripts, Hindi and other scripts of India,
#: Arabic and Urdu, Armenian, Tibetan, Burmese, Khmer and Ethiopic.
SENTENCE_ENDS = (".", "!", "?", ":", ";", '"', "'", ")", "…", "”", "’", "»", "。", "！", "？", "」", "।", "॥",
                 "؟", "؛", "۔", "։", "།", "၊", "။", "។", "៕", "።", "፧", "፨")
LINKS_BETWEEN = ("|", "»", "›", "•", "·", ">")
STOCK_PHRASES = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "forgot your password", "licensed under", "lorem ipsum", "privacy policy",
    "skip to content", "sign up for our newsletter", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line and document rules; shares are between 0 and 1."""

    min_words: int = 20
    most_repeated: float = 0.3
    most_echoes: float = 0.3  # of a line's words, those equal to the word before
    most_punctuation: float = 0.2  # of a line's characters other than white space
    long_line: int = 12  # words from which a line must end a sentence somewhere
    most_links: float = 0.2  # link separators for each word of a line
    most_lost: float = 0.6  # of a document's words


FIELDS = [
    T.StructField("clean_text", T.StringType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("n_lost_words", T.LongType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
]


def _table(marks: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(marks)] = 1
    return table


class _Counts:
    """How many marked bytes lie in any span."""

    def __init__(self, marked: np.ndarray):
        self.before = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])

    def __call__(self, start, end):
        return self.before[end] - self.before[start]


def _occurrences(data: bytes, phrase: bytes) -> list[int]:
    found, at = [], data.find(phrase)
    while at >= 0:
        found.append(at)
        at = data.find(phrase, at + 1)
    return found


def _places(data: np.ndarray, raw: bytes, marks: list[bytes]) -> np.ndarray:
    """1 at the last byte of every occurrence of a mark."""
    found = _table(b"".join(m for m in marks if len(m) == 1))[data]
    for mark in marks:
        if len(mark) > 1:
            found[np.array(_occurrences(raw, mark), np.int64) + len(mark) - 1] = 1
    return found


def _repeated_words(words: Words, hashes: np.ndarray, size: int = 8) -> np.ndarray:
    """Words of each row in ``size``-word windows that the row holds twice or more."""
    row = words.row_of_word()
    windows = window_hashes(hashes, size)
    start = np.flatnonzero(row[:len(windows)] == row[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[start] + mix(row[start].astype(np.uint64) + np.uint64(1))
    ranked = np.sort(keys)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    start = start[np.isin(keys, twice)] if len(twice) else start[:0]
    step = np.zeros(len(row) + 1, np.int64)
    step[start] += 1
    step[start + size] -= 1
    return _Counts(np.cumsum(step[:-1]) > 0)(words.first[:-1], words.first[1:])


def _judge(rules: LineRules, text: str):
    symbols, marks = _table(SYMBOLS), _table(PUNCTUATION)
    word_hasher, line_hasher = SpanHasher(), SpanHasher(skipped=[10])
    phrases = [p.encode() for p in STOCK_PHRASES]
    links = [x.encode() for x in LINKS_BETWEEN]
    ends = [x.encode() for x in SENTENCE_ENDS]

    def work(part):
        words = Words(*flat_text(part.column(text)))
        data, rows = words.data, words.rows
        low, high = rows[:-1], rows[1:]
        n = words.counts
        in_words = np.zeros(len(data) + 1, np.int8)
        in_words[words.start] += 1
        in_words[words.end] -= 1
        points = _Counts((np.cumsum(in_words[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80))
        hashes = word_hasher(data, words.start, words.end)
        repeated = _repeated_words(words, hashes)

        start, end = runs((data != 10).astype(np.uint8), rows)
        own = line_hasher(data, start, end)  # of blank lines too: only line breaks may lie between hashed spans
        first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
        full = last > first
        start, end, first, last, own = start[full], end[full], first[full], last[full], own[full]
        row = np.searchsorted(rows, start, "right") - 1
        own += mix(row.astype(np.uint64) + np.uint64(1))
        distinct = np.bincount(row[np.unique(own, return_index=True)[1]], minlength=len(n))
        lines = np.bincount(row, minlength=len(n))

        size = last - first
        bad = _Counts(marks[data])(start, end) > rules.most_punctuation * points(start, end)
        bad |= _Counts(np.diff(hashes, append=0) == 0)(first, last - 1) > rules.most_echoes * size
        raw = data.tobytes()
        stops = _places(data, raw, ends)[words.end - 1]
        sentence = _Counts(stops)(first, last) > 0
        bad |= ~sentence & (size >= rules.long_line)
        bad |= _Counts(_places(data, raw, links))(start, end) > np.maximum(1, rules.most_links * size)
        lowered = raw.lower()
        for phrase in phrases:
            at = np.searchsorted(start, np.array(_occurrences(lowered, phrase), np.int64), "right") - 1
            bad[at] = True

        lost = np.bincount(row[bad], size[bad], len(n)).astype(np.int64)
        base_failed = (n < rules.min_words) | (repeated > rules.most_repeated * n)
        kept = ~base_failed & (lost <= rules.most_lost * n)

        gone = np.zeros(len(data) + 1, np.int8)  # a failing line goes with its line break
        gone[start[bad]] += 1
        gone[np.minimum(end[bad] + 1, high[row[bad]])] -= 1
        left = np.cumsum(gone[:-1], dtype=np.int8) == 0
        clean = string_array(data[left], np.concatenate([[0], np.cumsum(left)])[rows])
        return [clean, *[pa.array(x, pa.int64()) for x in (
            n, points(low, high), _Counts(symbols[data])(low, high), lines - distinct, repeated, lost)],
            pa.array(base_failed), pa.array(kept)]

    return work


def clean_lines(docs: DataFrame, *, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with ``clean_text`` (the text without its failing lines), counts and the verdict ``kept``.

    Null and empty texts have no words, so they fail ``min_words``. Equal texts
    get equal verdicts. Columns of ``docs`` named like a result are replaced.
    """
    return map_text(docs, text, FIELDS, lambda: _judge(rules, text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the cleaning rules for every document."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return clean_lines(docs).drop("text", "clean_text")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
