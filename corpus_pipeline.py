"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir). ``run`` writes what a stage
returns to a new shared folder, and the next stage reads it from there. All but
the last return the columns of the documents table. A null or blank text fails
the quality rules, so later stages meet one only in documents given to them
directly: near copies of each other there, left as they are by the others, and
without token ids at the end. An empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.bpe import VOCABULARY_FILE, Vocabulary, decode_ids, encode_texts
from verdant.llm.line_cleaning import clean_lines
from verdant.llm.mixing import mix_domains
from verdant.llm.repeated_passages import remove_repeated_passages
from verdant.llm.simhash import add_fingerprints, group_fingerprints
from verdant.llm.staging import written

#: Most toxic documents go; a share below what the classifier suspects in clean text would cost clean documents.
TOXICITY_WEIGHTS = {"clean": 0.99, "toxic": 0.01}


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out failing lines and the documents that the quality rules reject."""
    return _with_text(clean_lines(docs).where("kept"), F.col("clean_text"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    marked = written(add_fingerprints(docs).withColumn("_row", F.monotonically_increasing_id()), "marked-documents")
    first = group_fingerprints(marked.select("_row", "fingerprint"), id="_row").where("_row = component_id")
    return marked.join(first.select("_row"), "_row", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; other texts stay as they are."""
    left = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(remove_repeated_passages(docs), left, docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that toxic text has its small target share."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).dropna(subset=["toxic"])
    domain = F.when(F.col("toxic") == 1, "toxic").otherwise("clean")
    mixed = mix_domains(docs, labels.select("doc_id", domain.alias("domain")), TOXICITY_WEIGHTS, "clean")
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    marked = docs.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit(""))))
    encoded = written(encode_texts(marked, vocabulary, drop=["text"]), "encoded-documents")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("digest")).alias("round_trip"))


STAGES = [
    ("quality rules", clean),
    ("near-duplicate documents", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("mixing to target weights", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
