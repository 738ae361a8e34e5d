"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

A text is cut into words, each with the space before it. The most frequent words
of the corpus are encoded once and compiled into a minimal acyclic automaton:
words share their beginnings and endings, and the numbers along a word's path
add up to its place in a table of ids. Executors fetch the automaton as a file
and map it into memory. Words that it lacks, such as long ones, are merged pair
by pair. Either way the ids are exactly those of the vocabulary's merge rules.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.staging import written
from verdant.llm.texts import flat_text, map_text, slices

VOCABULARY_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 100_000
LEXICON_BYTES = 32  # of a word; compiling takes memory on the driver for each byte
SLICE_BYTES = 1 << 20  # of text that shares one list of distinct words
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode's White_Space
_WORDS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: The split that byte-level BPE vocabularies of this kind are trained with.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge rules and tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        before = spec["pre_tokenizer"]
        if spec["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        letters = _byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[a] << 32 | vocab[b]] = (rank, vocab[a + b])

    @classmethod
    def of(cls, parts: dict) -> Vocabulary:
        """A vocabulary from another one's attributes, as tasks receive them."""
        made = cls.__new__(cls)
        made.__dict__.update(parts)
        return made


class Merger:
    """Ids of words by the merge rules, for many words together."""

    LONG = 200  # bytes from which a piece is merged by itself
    NONE = 1 << 40  # rank of a pair that no rule merges

    def __init__(self, vocabulary: Vocabulary):
        self.merges, self.special = vocabulary.merges, vocabulary.special
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        self.pieces = regex.compile(_PIECES)
        pairs = np.array([(key, rank, new) for key, (rank, new) in vocabulary.merges.items()], np.int64)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.keys, self.ranks = pairs[:, 0].copy(), pairs[:, 1].copy()
        self.made = np.zeros(len(pairs), np.int64)
        self.made[pairs[:, 1]] = pairs[:, 2]

    def __call__(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after the other, and how many each word has."""
        pieces, owner, alone = [], [], []
        for i, word in enumerate(words):
            if (word[1:] if word[0] == " " else word).isalpha():
                found = [word]
            elif word in self.special:
                alone.append((i, [self.special[word]]))
                continue
            else:
                found = self.pieces.findall(word)
            for piece in found:
                raw = piece.encode()
                if len(raw) < self.LONG:
                    pieces.append(raw)
                    owner.append(i)
                else:  # in a word's order, as pieces of one word are sorted by the number of the first
                    pieces.append(b"")
                    owner.append(i)
                    alone.append((len(pieces) - 1, self._long(self.byte_ids[list(raw)].tolist()), i))
        ids, piece = self._together(pieces)
        owner = np.array(owner, np.int64)
        word = owner[piece]
        for x in alone:
            ids = np.append(ids, x[1])
            piece = np.append(piece, np.full(len(x[1]), x[0] if len(x) > 2 else 0))
            word = np.append(word, np.full(len(x[1]), x[-1] if len(x) > 2 else x[0]))
        order = np.lexsort((piece, word))
        return ids[order], np.bincount(word, minlength=len(words))

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], self.NONE)

    def _together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair of every piece at once, until no piece has one; ids and their pieces."""
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(x) for x in pieces])
        last = np.diff(piece, append=-1) != 0
        rank = np.full(len(ids), self.NONE)
        inner = np.flatnonzero(~last)
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            size = np.diff(first, append=len(ids))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            over = best == self.NONE
            done.append((ids[over], piece[over]))
            at = np.flatnonzero((rank == best) & ~over)
            at = at[np.diff(piece[at], prepend=-1) != 0]  # the leftmost of equal pairs
            ids[at] = self.made[rank[at]]
            last[at] = last[at + 1]
            left = ~over
            left[at + 1] = False
            place = np.cumsum(left)[at] - 1
            ids, piece, last, rank = ids[left], piece[left], last[left], rank[left]
            rank[place[last[place]]] = self.NONE
            for i in (place[~last[place]], place[(place > 0) & ~last[place - 1]] - 1):
                rank[i] = self._rank(ids[i], ids[i + 1])
        if not done:
            return ids, piece
        return np.concatenate([x[0] for x in done]), np.concatenate([x[1] for x in done])

    def _long(self, ids: list[int]) -> list[int]:
        """The same merges from a queue, so that time stays near-linear in the length of one piece."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = []

        def offer(i):
            if i >= 0 and after[i] < len(ids) and (m := self.merges.get(ids[i] << 32 | ids[after[i]])):
                heapq.heappush(queue, (m[0], i, ids[i], ids[after[i]], m[1]))

        for i in range(len(ids)):
            offer(i)
        while queue:
            _, i, a, b, new = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [x for x in ids if x >= 0]


def split_words(text: str, special: Sequence[str]) -> list[str]:
    """Words with the space before them, runs of white space, and special tokens, which end a stretch of text."""
    if not any(s in text for s in special):
        return _WORDS.findall(text)
    parts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text)
    return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else _WORDS.findall(part))]


def compile_lexicon(ids: dict[bytes, list[int]]) -> np.ndarray:
    """One array that holds the minimal automaton of the words in ``ids`` and their ids.

    Words go in sorted, and a state is settled once no later word can change it:
    if an equal one exists, both become one. An arc's number says how many words
    branch off before it.
    """
    settled: dict[tuple, int] = {}  # (final, arcs) -> state
    counts: list[int] = []  # words from each state on
    path: list[list] = [[False, []]]  # states of the last word that may still change: final, arcs

    def settle(depth: int, last: bytes):
        while len(path) > depth + 1:
            final, arcs = path.pop()
            state = settled.setdefault((final, tuple(arcs)), len(counts))
            if state == len(counts):
                counts.append(final + sum(counts[s] for _, s in arcs))
            path[-1][1].append((last[len(path) - 1], state))

    words, last = sorted(ids), b""
    for word in words:
        shared = len(os.path.commonprefix([word, last]))
        settle(shared, last)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    settle(0, last)
    states = [*settled, (path[0][0], tuple(path[0][1]))]
    keys, targets, numbers = [], [], []
    for state, (final, arcs) in enumerate(states):
        number = int(final)
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(number)
            number += counts[target]
    flat = [i for w in words for i in ids[w]]
    cuts = np.concatenate([[0], np.cumsum([len(ids[w]) for w in words])]).astype(np.int64)
    return np.concatenate([[len(keys), len(states), len(cuts), len(flat)], keys, targets, numbers,
                           [s[0] for s in states], cuts, flat]).astype(np.int64)


class Lexicon:
    """Look up many words at once in a compiled automaton."""

    def __init__(self, packed: np.ndarray):
        sizes = packed[:4]
        cut = 4 + np.concatenate([[0], np.cumsum([sizes[0]] * 3 + list(sizes[1:]))])
        self.keys, self.targets, self.numbers, self.final, self.cuts, self.ids = (
            packed[a:b] for a, b in zip(cut, cut[1:]))

    def find(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Each word's place in the table of ids, or -1."""
        size = np.diff(rows)
        state = np.full(len(size), len(self.final) - 1)
        place = np.zeros(len(size), np.int64)
        active = np.flatnonzero(size > 0)
        for i in range(int(size.max()) if len(size) else 0):
            if not len(active) or not len(self.keys):
                break
            key = state[active] << 8 | data[rows[active] + i]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            state[active[~known]] = -1
            active, arc = active[known], arc[known]
            state[active] = self.targets[arc]
            place[active] += self.numbers[arc]
            active = active[size[active] > i + 1]
        state[active] = -1
        return np.where((state >= 0) & (self.final[state] > 0) & (size > 0), place, -1)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces ``values[start:start + size]`` one after the other."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


class Encoder:
    """Ids of the words of many texts: frequent words by the lexicon, others by merging."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.merge, self.lexicon, self.special = Merger(vocabulary), lexicon, list(vocabulary.special)

    def words(self, texts: Iterable[str],
              known: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Number of each word of the texts in a list of distinct words, how many words each text has, and the list.

        Words in ``known`` keep their numbers there; the others are added to it, and only they are listed.
        """
        places = {} if known is None else known
        before = len(places)
        codes, counts = [], []
        for text in texts:
            found = split_words(text, self.special)
            codes += [places.setdefault(w, len(places)) for w in found]
            counts.append(len(found))
        return np.array(codes, np.int64), np.array(counts, np.int64), list(islice(places, before, None))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: one flat array, and where each word's ids start and how many they are."""
        data, rows = flat_text(pa.array(words, pa.large_string()))
        place = self.lexicon.find(data, rows)
        known = place >= 0
        start, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        start[known] = self.lexicon.cuts[place[known]]
        size[known] = self.lexicon.cuts[place[known] + 1] - start[known]
        rest, size[~known] = self.merge([words[i] for i in np.flatnonzero(~known)])
        start[~known] = len(self.lexicon.ids) + np.cumsum(size[~known]) - size[~known]
        return np.concatenate([self.lexicon.ids, rest]), start, size


def frequent_words(docs: DataFrame, special: Sequence[str], most: int, *, text: str = "text") -> list[str]:
    """The words of up to ``LEXICON_BYTES`` bytes that occur most often in the whole corpus, at most ``most``.

    Words of about the same frequency are taken together or not at all, so that
    no more than the result reaches the driver.
    """

    def run(batches):
        for column in (b.column(0).slice(low, high - low) for b in batches
                       for low, high in slices(b.column(0), 4 * SLICE_BYTES)):
            counts: Counter[str] = Counter()
            for value in column:
                counts.update(split_words(value.as_py() or "", special))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()),
                                              pa.array(counts.values(), pa.int64())], names=["word", "n"])

    short = docs.select(text).mapInArrow(run, "word string, n long").where(F.octet_length("word") <= LEXICON_BYTES)
    counted = written(short.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    level = F.floor(8 * F.log2("n")).cast("int")  # of at most 512; low frequencies have levels of their own
    lowest, held = 512, 0
    for r in sorted(counted.groupBy(level.alias("level")).count().collect(), key=lambda r: -r.level):
        held += r["count"]
        if held > most:
            break
        lowest = r.level
    return [r.word for r in counted.where(level >= lowest).orderBy("word").collect()]


def share_lexicon(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile the corpus's frequent words and give every executor the file; returns the file's name."""
    frequent = frequent_words(docs, list(vocabulary.special), words, text=text)
    merged, size = Merger(vocabulary)(frequent)
    ends = np.cumsum(size)
    ids = {w.encode(): merged[a:b].tolist() for w, a, b in zip(frequent, ends - size, ends)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    np.save(path, compile_lexicon(ids))
    docs.sparkSession.sparkContext.addFile(path)  # the driver serves it to executors that start later, too
    return name


def open_lexicon(name: str) -> Lexicon:
    """Map the shared file into memory; the workers of an executor share its pages."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", name: str = "ids",
                 words: int = LEXICON_WORDS, drop: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the array ``name`` of each whole text's token ids.

    Null and empty texts have no ids. Special tokens in a text get their own id.
    A column of ``docs`` named like the result is replaced.
    """
    file = share_lexicon(docs, vocabulary, text=text, words=words)
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))  # fixed by the vocabulary

    def start():
        encoder = Encoder(Vocabulary.of(shared.value), open_lexicon(file))

        def work(part):
            codes, counts, distinct = encoder.words(x or "" for x in part.column(text).to_pylist())
            ids, first, size = encoder.encode(distinct)
            ends = np.concatenate([[0], np.cumsum(size[codes])])[np.concatenate([[0], np.cumsum(counts)])]
            flat = gather(ids.astype(np.int32), first[codes], size[codes])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))]

        return work

    return map_text(docs, text, [T.StructField(name, T.ArrayType(T.IntegerType()))], start, drop=drop,
                    slice_bytes=SLICE_BYTES)


def decode_ids(docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text ``name`` that each array of token ids stands for.

    Bytes that aren't valid UTF-8 become U+FFFD. A null array gives an empty
    text. A column of ``docs`` named like the result is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))  # fixed by the vocabulary
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, T.StringType())])

    def run(batches):
        tokens = Vocabulary.of(shared.value).tokens
        table = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), np.uint8)
        size = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        first = np.cumsum(size) - size
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                lists = part.column(ids)
                flat = lists.flatten().to_numpy()
                cut = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(False))])
                raw = gather(table, first[flat], size[flat]).tobytes()
                at = np.concatenate([[0], np.cumsum(size[flat])])[cut].tolist()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(texts, pa.string())],
                                                 names=[*kept, name])

    return docs.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that these decode to.

    ``vocabulary_dir`` is the folder of tokenizer files, by default that in the
    environment variable TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, vocabulary, drop=["text"]), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
