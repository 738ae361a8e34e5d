"""Operators on texts against plain Python, on small tables with odd rows."""

import glob
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from verdant.llm.line_cleaning import clean_lines
from verdant.llm.repeated_passages import remove_repeated_passages
from verdant.llm.shards import shard_by_bytes
from verdant.llm.simhash import add_fingerprints, group_fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list:
    """Random words with shared passages, copies, near copies, blanks, nulls and one long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Éa", "日本", "b c", "x|", "**"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, copy = text(45), text(90)
    out = [None, "", "  \n\t ", "one", text(34), text(35), text(6000) + ".", copy, copy, copy.upper(), copy + " end"]
    out += [f"{text(rng.randrange(60))}\n{shared}  {text(rng.randrange(60))}." for _ in range(12)]
    return out + [text(rng.randrange(200)) for _ in range(30)] + [" ".join(["na"] * 80)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(made_up_texts())] + [(None, "null id", "x"), (7, made_up_texts()[7], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, KEPT string")


def covered(words: list, size: int, counts: Counter) -> list:
    gone = [False] * len(words)
    for i in range(len(words) - size + 1):
        if counts[tuple(words[i:i + size])] > 1:
            gone[i:i + size] = [True] * size
    return gone


def test_repeated_passages_go(docs):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    counts = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for id, words in rows:
        gone = covered(words, 35, counts)
        expected[id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)] += 1
    for cells in (None, 1 << 17):
        found = remove_repeated_passages(docs, cells=cells).collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == expected
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_line_cleaning_counts(docs):
    for r in clean_lines(docs.withColumn("raw", F.col("text"))).collect():
        text = r.raw or ""
        words = WORD.findall(text)
        repeated = sum(covered(words, 8, Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_repeated_lines_next_to_blank_ones_count(spark):
    texts = {"a b\n \na b": 1, "a b\r\n\r\na b\r\nc\r\n": 1, " \t\na b\n\n \n\t\na b\n  \na b": 2, "a b\n \na b ": 0}
    found = clean_lines(spark.createDataFrame([(t,) for t in texts], "raw string").withColumn("text", F.col("raw")))
    assert {r.raw: r.n_dup_lines for r in found.collect()} == texts


def test_failing_lines_go(spark):
    one, two = ("This is a whole sentence about nothing much, and it ends here.\n",
                "Another paragraph follows with different words, so that enough of them remain.\n")
    text = f"{one}Home | About | News | Contact\n{two}Accept cookies now\nDone."
    stuffed = "\n".join(" ".join(f"word{i}{j}!!" for i in range(12)) for j in range(4))
    clean, bad = clean_lines(spark.createDataFrame([(text,), (stuffed,)], "text string")).collect()
    assert clean.kept and clean.clean_text == one + two + "Done."
    assert not bad.kept and not bad.base_failed


def fingerprint(text) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if words and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_form_groups(docs):
    rows = [r.asDict() for r in group_fingerprints(add_fingerprints(docs)).collect()]
    prints = [fingerprint(r["text"]) for r in rows]
    assert [r["fingerprint"] % (1 << 64) for r in rows] == prints
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    for i, r in enumerate(rows):
        ids = [x["doc_id"] for x, g in zip(rows, group) if g == group[i] and x["doc_id"] is not None]
        assert r["component_id"] == (min(ids) if ids else None)


def test_shards_are_near_equal(spark):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i}" * (i % 7)) for i in range(4000)] + [(None, None)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    sizes, slots = Counter(), {}
    for r in found:
        assert r["size"] == len((r.text or "").encode()) + 8
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(found) == 4001 and max(sizes.values()) <= 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 5).count() == 0


def test_long_words_stay_out_of_the_lexicon(spark):
    from verdant.llm.bpe import frequent_words
    texts = ["x" * 100_000 + " ab", "x" * 100_000 + " ab", "é" * 16 + " ab", "é" * 16 + " " + "é" * 16, " " + "é" * 16]
    found = frequent_words(spark.createDataFrame([(t,) for t in texts], "text string"), [], 10)
    assert found == [" ab", "é" * 16]


def test_ids_equal_the_tokenizer_library(docs):
    from tokenizers import Tokenizer

    from verdant.llm.bpe import VOCABULARY_FILE, Vocabulary, decode_ids, encode_texts
    from verdant.llm.edited_counts import count_edited, mask_contacts
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    known, vocabulary = Tokenizer.from_file(path), Vocabulary(path)
    ids = lambda text: known.encode(text or "", add_special_tokens=False).ids
    # Contact data made up for this test.
    more = docs.sparkSession.createDataFrame(
        [(900, "a<|endoftext|>  b's\n\n c\u0085 " + "z" * 400), (901, "Write to me@mail.example.com or +1 (517) 555-0100 now")],
        "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(more)
    for r in decode_ids(encode_texts(texts, vocabulary, words=50), vocabulary).collect():
        assert r.ids == ids(r.text) and r.decoded == (r.text or "")
    edited = count_edited(texts, vocabulary, mask_contacts, keep_trees=True)
    for r in edited.collect():
        assert r.tokens_after == ids(r.text).__len__()
        assert r.edits == (2 if r.doc_id == 901 else 0)
    again = count_edited(edited, vocabulary, lambda text: [(0, 1, "Zz")] if text else []).collect()
    assert all(r.tokens_after == len(ids(r.text)) for r in again)


def test_masking_starts_from_written_trees(spark, data_dir):
    from verdant.llm.bpe import VOCABULARY_FILE, Vocabulary
    from verdant.llm.edited_counts import TokenTree, count_edited, mask_contacts, masked_document_counts
    from verdant.workspace import shared_root
    folder = spark._jvm.java.net.URI(shared_root(spark)).getPath() + "/verdant"
    before = set(glob.glob(f"{folder}/token-trees-*"))
    found = {r.doc_id: r for r in masked_document_counts(spark, data_dir).collect()}
    path, = set(glob.glob(f"{folder}/token-trees-*")) - before
    trees = {r.doc_id: TokenTree.unpacked(bytes(r.token_tree)).tokens for r in spark.read.parquet(path).collect()}
    assert trees == {i: r.tokens_before for i, r in found.items()}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    assert found == {r.doc_id: r for r in count_edited(docs, vocabulary, mask_contacts).drop("text").collect()}


def test_sizes_of_words_outlast_forgetting():
    from verdant.llm import bpe
    from verdant.llm.edited_counts import WordSizes

    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    encoder = bpe.Encoder(vocabulary, bpe.Lexicon(bpe.compile_lexicon({})))
    encoded, encode = [], encoder.encode
    encoder.encode = lambda words: encoded.extend(words) or encode(words)
    sizes_of = WordSizes(encoder, most=40)
    for i in range(6):
        texts = ["often seen often", "", f"{'rare' * 9}{i} seen"]
        sizes, cut = sizes_of(texts)
        for text, a, b in zip(texts, cut, cut[1:]):
            words = bpe.split_words(text, encoder.special)
            assert sizes[a:b, 0].tolist() == [len(w) for w in words]
            assert sizes[a:b, 1].tolist() == [int(encode([w])[2][0]) for w in words]
    assert encoded.count(" seen") == 1 and len(sizes_of.places) < 8
