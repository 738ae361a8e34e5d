"""Count what masking personal contacts in texts does to their number of tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.readers import table_path

# An address starts where its run of characters does, or where the last address ended. Trying
# no other places keeps the time linear in texts of millions of characters without a space.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}"
_SYMBOL = r"!-/:-@\[-`{-~"
TOKEN = rf"[{_SYMBOL}]|[^{_SYMBOL}\p{{IsWhite_Space}}]++"


def matches(text: Column, pattern: str, sign: str = "") -> Column:
    """Matches of a pattern; texts without the sign that each match holds aren't searched."""
    return F.when(~F.contains(text, F.lit(sign)), 0).otherwise(F.regexp_count(text, F.lit(pattern))).cast("long")


def masked(text: Column, pattern: str, sign: str, name: str) -> Column:
    return F.when(F.contains(text, F.lit(sign)), F.regexp_replace(text, pattern, name)).otherwise(text)


def masked_token_counts(docs: DataFrame) -> DataFrame:
    """Per document: e-mail addresses, phone numbers, and tokens before and after masking both.

    Addresses become ``[EMAIL]`` first, phone numbers then ``[PHONE]``. A token
    is one ASCII punctuation mark or symbol, or a longest run of other
    characters without white space. A null text has null counts.
    """
    text, named = F.col("text"), masked(F.col("text"), EMAIL, "@", "[EMAIL]")
    found = docs.select("doc_id", "text", matches(text, EMAIL, "@").alias("emails"),
                        matches(named, PHONE, "+").alias("phones"), matches(text, TOKEN).alias("tokens_before"))
    unchanged = F.col("emails") + F.col("phones") == 0
    after = F.when(unchanged, F.col("tokens_before")).otherwise(
        matches(masked(named, PHONE, "+", "[PHONE]"), TOKEN))
    return found.select("doc_id", "emails", "phones", "tokens_before", after.alias("tokens_after"))


def masked_token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.schema("doc_id long, text string").parquet(table_path(data_dir, "documents"))
    return masked_token_counts(docs)
