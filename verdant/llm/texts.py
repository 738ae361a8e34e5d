"""Array views of text columns: words, hashes and windows without a Python object per word.

Inside a task a slice of a text column is one flat array of UTF-8 bytes. Words
are runs of bytes other than the six ASCII white-space bytes. A word's hash is
a polynomial over its bytes, mixed; a window's hash is a polynomial over its
words' hashes. All sums run modulo 2**64, where an odd base is invertible.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 19
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_WINDOW_BASES = (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each row starts; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def runs(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of equal non-zero ``group`` values; no run crosses a row."""
    if not len(group):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.empty(len(group) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(group[1:], group[:-1], out=edge[1:-1])
    edge[rows] = True
    at = np.flatnonzero(edge)
    full = group[at[:-1]] != 0
    return at[:-1][full], at[1:][full]


class Words:
    """Words of a slice of texts: byte spans, and the words ``first[i]:first[i + 1]`` of row ``i``."""

    def __init__(self, data: np.ndarray, rows: np.ndarray):
        word = np.ones(256, np.uint8)
        word[list(SPACES)] = 0
        self.data, self.rows = data, rows
        self.start, self.end = runs(word[data], rows)
        self.first = np.searchsorted(self.start, rows)
        self.counts = np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


class SpanHasher:
    """64-bit hashes of consecutive byte spans; the bytes in ``skipped`` count as absent."""

    def __init__(self, lane: int = 0, skipped: Sequence[int] = SPACES, block: int = 1 << 18):
        self.base, self.block = _BASES[lane], block
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[lane]))
        self.values[list(skipped)] = 0
        self.up = self._powers(self.base)
        self.down = self._powers(pow(self.base, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        factors = np.full(self.block, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for ascending spans with only skipped bytes between them."""
        out = np.empty(len(start), np.uint64)
        i = 0
        while i < len(start):
            low = int(start[i])
            j = int(np.searchsorted(end, low + self.block, "right"))
            if j <= i:  # one span longer than a block
                out[i] = self._long(data[low:int(end[i])])
                i += 1
                continue
            inside = start[i:j] - low
            terms = self.values[data[low:int(end[j - 1])]]
            terms *= self.up[:len(terms)]
            out[i:j] = np.add.reduceat(terms, inside) * self.down[inside]
            i = j
        return mix(out)

    def _long(self, span: np.ndarray) -> int:
        total = 0
        for at in range(0, len(span), self.block):
            terms = self.values[span[at:at + self.block]]
            part = int(np.add.reduce(terms * self.up[:len(terms)]))
            total += part * pow(self.base, at, 1 << 64)
        return total % (1 << 64)


def window_hashes(hashes: np.ndarray, size: int, lane: int = 0) -> np.ndarray:
    """The hash of ``hashes[i:i + size]`` for every ``i`` that has so many."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = _WINDOW_BASES[lane]
    power = lambda k: np.uint64(pow(base, k, 1 << 64))
    total, span, width, done = np.zeros(n, np.uint64), hashes, 1, 0
    while True:
        if size & width:
            total += span[done:done + n] * power(done)
            done += width
        if done == size:
            return mix(total)
        span = span[:-width] + span[width:] * power(width)
        width *= 2


def string_array(data: np.ndarray, rows: np.ndarray) -> pa.Array:
    """A string column without nulls from its bytes and row offsets."""
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(rows.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def join_spans(words: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])
    first = before[words.first]  # of the kept words, those of each row
    start, end = words.start[kept], words.end[kept].copy()
    parted = np.ones(len(end), bool)  # all but a row's last kept word are followed by white space
    parted[first[1:][first[1:] > first[:-1]] - 1] = False
    data = words.data.copy()
    data[end[parted]] = 0x20
    end += parted
    step = np.zeros(len(data) + 1, np.int8)
    step[start] += 1
    step[end] -= 1
    sizes = np.concatenate([[0], np.cumsum(end - start)])
    return string_array(data[np.cumsum(step[:-1], dtype=np.int8) > 0], sizes[first])


def slices(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``most`` bytes of text each, or one longer text."""
    _, rows = flat_text(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(rows, rows[low] + most, "right")) - 1)
        yield low, high
        low = high


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` that bear none of ``names``, compared as Spark does, without case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def set_aside(df: DataFrame, names: Sequence[str]) -> tuple[list, list]:
    """Columns under names of their own, so that they can't clash with a job's, and the same named as before."""
    return ([df[f"`{c}`"].alias(f"_in{i}") for i, c in enumerate(names)],
            [F.col(f"_in{i}").alias(c) for i, c in enumerate(names)])


def map_text(df: DataFrame, text: str, fields: Sequence[T.StructField],
             start: Callable[[], Callable[[pa.RecordBatch], list]], *,
             drop: Sequence[str] = (), slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``fields``, which tasks compute from slices of bounded text size.

    ``start`` runs once per task and returns the function from a slice to its
    new columns. Input columns that bear a new column's name are replaced;
    those in ``drop`` are read but not returned.
    """
    names = [f.name for f in fields]
    passed = without(df, [*names, *drop])
    schema = T.StructType([df.schema[c] for c in passed] + list(fields))

    def run(batches):
        work = start()
        for batch in batches:
            for low, high in slices(batch.column(text), slice_bytes):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in passed] + work(part),
                                                 names=passed + names)
        pa.default_memory_pool().release_unused()  # the worker process lives on

    needed = list(dict.fromkeys([*passed, *drop, text]))
    return df.select(*[df[c] for c in needed]).mapInArrow(run, schema)


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
