"""People table: replace-and-read loading, bound-parameter lookups, ranks and medians.

Ranks within a name come from places in one global order, so a name that holds
most of the table does not land in one task; the top-50 list lets Spark cut
every name to 50 rows per task before any shuffle. Medians use the exact,
partially aggregated ``percentile`` (ages have few distinct values), or a
fixed-size sketch for very large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.ordering import first_k, numbered_within, top_k_per_group
from verdant.operators.quantiles import approx_group_quantile
from verdant.operators.tables import ensure_namespace, replace_table
from verdant.sources.readers import read_table
from verdant.workspace import run_folder, unique_name

NAME = "Alva"
TOP = 50


def _rank_order():
    return [F.col("age").desc_nulls_first(), F.col("id").asc()]


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def named(df: DataFrame, name: str) -> DataFrame:
    """Rows whose name equals ``name`` exactly (case and spaces matter; null never matches)."""
    return df.where(F.col("name") == F.lit(name))


def age_rank(df: DataFrame) -> DataFrame:
    """``rno``: 1-based position within the name, oldest first, null ages first, then by id."""
    return numbered_within(df, ["name"], _rank_order(), name="rno")


def top_ranked(df: DataFrame, k: int = TOP) -> DataFrame:
    """The first ``k`` rows by (rno, name with nulls last, id), with their position."""
    ranked = top_k_per_group(df, ["name"], _rank_order(), k, name="rno")
    order = [F.col("rno").asc(), F.col("name").asc_nulls_last(), F.col("id").asc()]
    return first_k(ranked.withColumn("rno", F.col("rno").cast("long")), order, k, position="order_pos")


def median_age(df: DataFrame) -> DataFrame:
    """Continuous median of the non-null ages per name (null names form one group)."""
    return df.groupBy("name").agg(F.percentile("age", F.lit(0.5)).alias("perc50_age"))


def approx_median_age(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return approx_group_quantile(df, ["name"], "age", 0.5, out="median_age", count_name="ages",
                                 accuracy=accuracy, keep_null_keys=True)


def replace_and_read(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` (schema included) with ``df`` and read it back."""
    replace_table(df, table)
    return df.sparkSession.table(table)


def query_named(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Rows of ``table`` with the given name; the name is bound as a parameter, never pasted."""
    return spark.sql("SELECT id, name, age FROM IDENTIFIER(:table) WHERE name = :name",
                     args={"table": table, "name": name})


def _target(spark: SparkSession, job: str) -> str:
    ns = unique_name("people")
    ensure_namespace(spark, ns, run_folder(spark, job))
    return f"{ns}.people"


# Query entry points.

def people_named_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return named(people(spark, data_dir), NAME)


def people_age_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_rank(people(spark, data_dir))


def people_top_ranked_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ranked(people(spark, data_dir)).select("id", "name", "age", "rno", "order_pos")


def people_median_age_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_age(people(spark, data_dir))


def approx_people_median_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_age(people(spark, data_dir)).select("name", "ages", "median_age")


def replace_people_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _target(spark, "replace_people_table")
    return replace_and_read(people(spark, data_dir), table).select("id", "name", "age")


def people_load_and_query_query(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _target(spark, "people_load_and_query")
    replace_table(people(spark, data_dir), table)
    return query_named(spark, table, NAME)

