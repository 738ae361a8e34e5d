"""Keep token counts right while texts are edited, without encoding them again.

Each document has a segment tree over its words. A leaf holds a word's length
and its number of tokens, and every node above holds the sums of its two halves.
An edit finds its first and last word from the top of the tree. Only those
words, and the few around them whose borders the edit could move, are split and
encoded anew; then the sums on the way up are mended.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.llm.bpe import VOCABULARY_FILE, Encoder, Lexicon, Vocabulary, compile_lexicon, split_words
from verdant.llm.staging import written
from verdant.llm.texts import map_text

Edit = tuple[int, int, str]  # replace text[start:end]
REMEMBERED = 1 << 21  # characters of distinct words whose sizes a task remembers

_EMAIL = re.compile(r"[^\s@]{1,64}@[\w.-]+\.\w+")
_PHONE = re.compile(r"\+\d[\d ()-]{7,16}\d")


def mask_contacts(text: str) -> list[Edit]:
    """Edits that replace e-mail addresses and international phone numbers by placeholders."""
    found = [(*m.span(), "[email]") for m in _EMAIL.finditer(text)] if "@" in text else []
    if "+" in text:
        found += [(*m.span(), "[phone]") for m in _PHONE.finditer(text)]
    kept, end = [], 0
    for edit in sorted(found):
        if edit[0] >= end:
            kept.append(edit)
            end = edit[1]
    return kept


class WordSizes:
    """Characters and tokens of words, each encoded when a task first meets it.

    When the words grow too many, the most used half stays.
    """

    def __init__(self, encoder: Encoder, most: int = REMEMBERED):
        self.encoder, self.most = encoder, most
        self.places: dict[str, int] = {}
        self.sizes, self.uses = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of all words of the texts in order, and where each text's words start and end."""
        if self.sizes[:, 0].sum() > self.most:
            self._forget()
        codes, counts, new = self.encoder.words(texts, self.places)
        chars = np.array([len(w) for w in new], np.int64)
        self.sizes = np.concatenate([self.sizes, np.stack([chars, self.encoder.encode(new)[2]], axis=1)])
        self.uses = np.bincount(codes, minlength=len(self.sizes)) + np.pad(self.uses, (0, len(new)))
        return self.sizes[codes], np.concatenate([[0], np.cumsum(counts)])

    def _forget(self) -> None:
        order = np.argsort(-self.uses, kind="stable")
        kept = np.sort(order[np.cumsum(self.sizes[order, 0]) <= self.most // 2])
        words = list(self.places)
        self.places = {words[i]: place for place, i in enumerate(kept.tolist())}
        self.sizes, self.uses = self.sizes[kept], self.uses[kept]


class TokenTree:
    """Sums of word lengths and token counts; node ``i`` has the halves ``2 * i`` and ``2 * i + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaves = len(nodes) // 2

    @classmethod
    def over(cls, chars: np.ndarray, tokens: np.ndarray) -> TokenTree:
        leaves = 1 << max(0, len(chars) - 1).bit_length()
        nodes = np.zeros((2 * leaves, 2), np.int64)
        nodes[leaves:leaves + len(chars)] = np.stack([chars, tokens], axis=1)
        level = leaves
        while level > 1:
            nodes[level // 2:level] = nodes[level:2 * level:2] + nodes[level + 1:2 * level:2]
            level //= 2
        return cls(nodes)

    @classmethod
    def unpacked(cls, data: bytes) -> TokenTree:
        return cls.over(*np.frombuffer(data, f"u{data[0]}", offset=1).reshape(2, -1))

    def packed(self) -> bytes:
        """The leaves, from which all sums follow: lengths, then token counts, in as few bytes each as hold
        the largest. The first byte tells how many."""
        leaves = self.nodes[self.leaves:]
        kind = np.min_scalar_type(int(leaves.max()))
        return bytes([kind.itemsize]) + leaves.T.astype(kind).tobytes()

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, 1])

    def word_at(self, place: int) -> tuple[int, int]:
        """The word that holds the character ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.nodes[node, 0]:
                start += int(self.nodes[node, 0])
                node += 1
        return node - self.leaves, start

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let the words ``first`` to ``last`` hold together what replaced them."""
        low, high = first + self.leaves, last + self.leaves
        self.nodes[low:high + 1] = 0
        self.nodes[low] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            self.nodes[low:high + 1] = (self.nodes[2 * low:2 * high + 2:2] + self.nodes[2 * low + 1:2 * high + 2:2])


def _regions(text: str, tree: TokenTree, edits: list[Edit], special: list[str]):
    """What to split anew: (first word, last word, new words), from the first edit to the last."""
    margin = max([2, *map(len, special)])  # how far beyond its end a word's border can depend on the text
    i = 0
    while i < len(edits):
        first, start = tree.word_at(max(0, edits[i][0] - margin))
        j, reach = i + 1, margin
        while True:
            last, at = tree.word_at(min(len(text) - 1, max(edits[j - 1][1], edits[i][0]) + reach))
            end = at + int(tree.nodes[last + tree.leaves, 0])
            while j < len(edits) and edits[j][0] <= end + margin:
                j += 1
            parts, done = [], start
            for a, b, new in edits[i:j]:
                parts += [text[done:a], new]
                done = b
            if done > end:
                continue  # an edit that was added reaches further
            changed = "".join(parts) + text[done:end]
            words, size = [], 0
            for word in split_words(changed + text[end:end + margin], special):
                if size >= len(changed):
                    break
                words.append(word)
                size += len(word)
            if size == len(changed) or end == len(text):
                yield first, last, words, len(changed)
                break
            reach *= 4  # the words don't meet the old ones yet
        i = j


def apply_edits(text: str, edits: list[Edit]) -> str:
    parts, done = [], 0
    for start, end, new in edits:
        parts += [text[done:start], new]
        done = end
    return "".join(parts) + text[done:]


def count_edited(docs: DataFrame, vocabulary: Vocabulary, edits: Callable[[str], list[Edit]], *,
                 text: str = "text", keep_trees: bool = False) -> DataFrame:
    """``docs`` with ``text`` edited, and ``tokens_before``, ``tokens_after``, ``edits`` and ``words_encoded``.

    ``edits`` gives a text's changes in order, without overlaps. ``words_encoded``
    is how many words the edits caused to be encoded again. With ``keep_trees``
    the column ``token_tree`` holds the trees, and a later call on the result
    starts from them and encodes only what its edits change. A null text stays null and counts as empty. Columns named
    like a result are replaced.
    """
    known = "token_tree" in docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))  # fixed by the vocabulary
    fields = [T.StructField(text, T.StringType())] + [T.StructField(n, T.LongType()) for n in (
        "tokens_before", "tokens_after", "edits", "words_encoded")]
    if keep_trees:
        fields.append(T.StructField("token_tree", T.BinaryType()))

    def start():
        encoder = Encoder(Vocabulary.of(shared.value), Lexicon(compile_lexicon({})))
        sizes_of = WordSizes(encoder)

        def built(texts):
            sizes, cut = sizes_of(texts)
            return lambda i: TokenTree.over(*sizes[cut[i]:cut[i + 1]].T), \
                np.diff(np.concatenate([[0], np.cumsum(sizes[:, 1])])[cut])

        def work(part):
            values = part.column(text).to_pylist()
            texts = [x or "" for x in values]
            if known:
                trees = [TokenTree.unpacked(x) for x in part.column("token_tree").to_pylist()]
                tree, before = trees.__getitem__, np.array([t.tokens for t in trees], np.int64)
            else:
                tree, before = built(texts)
            after, changes, encoded = before.copy(), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            held, regions = {}, []
            for i, value in enumerate(texts):
                wanted = edits(value)
                if wanted or keep_trees:
                    held[i] = tree(i)
                if wanted:
                    regions += [(i, *r) for r in _regions(value, held[i], wanted, encoder.special)]
                    values[i], changes[i] = apply_edits(value, wanted), len(wanted)
            sizes = encoder.encode([w for r in regions for w in r[3]])[2]
            sums, at = np.concatenate([[0], np.cumsum(sizes)]), 0
            for i, first, last, words, chars in regions:
                held[i].replace(first, last, chars, int(sums[at + len(words)] - sums[at]))
                at += len(words)
                encoded[i] += len(words)
                after[i] = held[i].tokens
            out = [pa.array(values, pa.string()), *[pa.array(x, pa.int64()) for x in (before, after, changes, encoded)]]
            if keep_trees:
                out.append(pa.array([held[i].packed() for i in range(len(texts))], pa.binary()))
            return out

        return work

    return map_text(docs, text, fields, start, drop=["token_tree"] if known else [])


def masked_document_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts of all documents before and after contact data is masked.

    The trees of all documents are written first, and the masks are applied to these.
    ``vocabulary_dir`` is the folder of tokenizer files, by default that in the
    environment variable TOKENIZER_DIR.
    """
    vocabulary = Vocabulary(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    counted = count_edited(docs, vocabulary, lambda text: [], keep_trees=True)
    trees = written(counted.select("doc_id", "text", "token_tree"), "token-trees", compression="zstd")
    return count_edited(trees, vocabulary, mask_contacts).drop("text")


# Executors need not have this package installed: tasks carry this module's code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
