"""Label grow-room samples whose yield reaches the 80th percentile of comparable samples.

A sample's yield is the leading number of its ``yield_location`` text.
Comparable samples share the exact (sample_type, system_type, customer_type)
triple. A sample's threshold is its group's 0.8 quantile; samples whose group
has an unreadable yield, or that have a null grouping value, fall back to the
0.8 quantile of every readable yield in the table. A sample is labelled 1 when
its yield is at or above its threshold.

Plan shape: the group quantiles (one row per group) are joined back by plain
equality, so null keys match nothing; the table-wide quantile is a scalar
subquery. Adaptive execution broadcasts the group table when its measured size
is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.text import leading_number, leading_token, normalize_delimiters
from verdant.operators.quantiles import group_quantile, quantile_scalar, quantiles
from verdant.operators.tables import write_parquet
from verdant.sources.readers import read_table
from verdant.workspace import run_folder

GROUP_KEYS = ("sample_type", "system_type", "customer_type")
THRESHOLD_Q = 0.8
REPORT_QS = (0.5, 0.8, 0.9)


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sample metadata with its declared schema, every row as stored."""
    return read_table(spark, data_dir, "sample_metadata")


def project_for_labelling(meta: DataFrame) -> DataFrame:
    """Sample key, grouping columns and the yield text, renamed for labelling."""
    return meta.select("sample_id", *GROUP_KEYS, F.col("yield_location").alias("yield_text"))


def normalize_yield_delimiters(meta: DataFrame) -> DataFrame:
    return meta.select("sample_id", normalize_delimiters(F.col("yield_location")).alias("yield_location"))


def parse_yields(meta: DataFrame) -> DataFrame:
    """Each row's yield and whether its text held a readable number."""
    y = leading_number(F.col("yield_location"))
    return (meta.select("sample_id", "yield_location", y.alias("yield"))
                .withColumn("parsed", F.col("yield").isNotNull()))


def with_yield(meta: DataFrame) -> DataFrame:
    return meta.withColumn("yield", leading_number(F.col("yield_location")))


def global_yield_quantiles(meta: DataFrame) -> DataFrame:
    """Whole-table yield quantiles q50, q80, q90 (repeated rows counted)."""
    return quantiles(with_yield(meta), "yield", REPORT_QS, ("q50", "q80", "q90"))


def group_thresholds(meta: DataFrame, q: float = THRESHOLD_Q) -> DataFrame:
    """Exact ``q`` quantile of yield per group; null when the group has an unreadable yield."""
    return group_quantile(with_yield(meta), GROUP_KEYS, "yield", q, out="yield_threshold")


def approx_group_thresholds(meta: DataFrame, q: float = THRESHOLD_Q, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``q`` quantile per group over readable yields, for very large groups."""
    from verdant.operators.quantiles import approx_group_quantile
    return approx_group_quantile(with_yield(meta), GROUP_KEYS, "yield", q,
                                 out="yield_threshold", accuracy=accuracy)


def join_group_thresholds(meta: DataFrame, q: float = THRESHOLD_Q) -> DataFrame:
    """Each row with its group's threshold; plain equality, so null keys get none."""
    y = with_yield(meta)
    thr = group_quantile(y, GROUP_KEYS, "yield", q, out="group_threshold").drop("rows")
    return y.join(thr, list(GROUP_KEYS), "left")


def fill_group_thresholds(meta: DataFrame, q: float = THRESHOLD_Q) -> DataFrame:
    """Group threshold, or the whole-table quantile where the group gives none."""
    joined = join_group_thresholds(meta, q)
    overall = quantile_scalar(with_yield(meta), "yield", q)
    return joined.withColumn("yield_threshold", F.coalesce(F.col("group_threshold"), overall))


def label_samples(meta: DataFrame, q: float = THRESHOLD_Q) -> DataFrame:
    """Every metadata row with ``yield``, ``yield_threshold`` and ``yield_category``.

    ``yield_location`` comes out with its separators normalised to commas.
    """
    filled = fill_group_thresholds(meta, q)
    category = F.when(F.col("yield") >= F.col("yield_threshold"), 1).otherwise(0).cast("int")
    return filled.select(
        "sample_id", "sample_type", "customer_id", "system_type", "location_lat", "location_lng",
        "customer_type", normalize_delimiters(F.col("yield_location")).alias("yield_location"),
        "yield", "yield_threshold", category.alias("yield_category"))


def sample_key_violations(meta: DataFrame) -> DataFrame:
    """Sample ids held by two or more metadata rows (and the null id, if any row has it).

    ``versions`` counts the distinct complete rows among them, a null equal to a
    null. Both counts come from two partial aggregations, so no sample's rows
    are ever gathered in one place.
    """
    exact = meta.groupBy(*meta.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = exact.groupBy("sample_id").agg(F.sum("_copies").alias("rows"),
                                             F.count(F.lit(1)).alias("versions"))
    return per_id.where((F.col("rows") >= 2) | F.col("sample_id").isNull()) \
                 .select("sample_id", F.col("rows").cast("long"), F.col("versions").cast("long"))


def unreadable_yields(meta: DataFrame) -> DataFrame:
    """Rows whose yield text holds no number, with the raw text and the failing token."""
    return (meta.where(leading_number(F.col("yield_location")).isNull())
                .select("sample_id", F.col("yield_location").alias("raw_yield_location"),
                        leading_token(F.col("yield_location")).alias("token"),
                        F.when(F.col("yield_location").isNull(), "null_text")
                         .otherwise("not_a_number").alias("reason")))


def label_samples_job(meta: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Quarantine unreadable yields, write the labelled table, and return a scan of it."""
    out = out_dir or run_folder(meta.sparkSession, "label_samples")
    write_parquet(unreadable_yields(meta), f"{out}/quarantine")
    return write_parquet(label_samples(meta), f"{out}/labelled")


# Query entry points: (spark, data_dir) -> DataFrame.

def read_sample_metadata_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata(spark, data_dir)


def metadata_projection_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_for_labelling(metadata(spark, data_dir))


def normalize_yield_delimiters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_yield_delimiters(metadata(spark, data_dir))


def parse_yield_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_yields(metadata(spark, data_dir))


def yield_global_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_yield_quantiles(metadata(spark, data_dir))


def yield_group_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_thresholds(metadata(spark, data_dir))


def approx_group_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_group_thresholds(metadata(spark, data_dir))


def join_group_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_group_thresholds(metadata(spark, data_dir)).select(
        "sample_id", *GROUP_KEYS, "yield", "group_threshold")


def fill_group_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_group_thresholds(metadata(spark, data_dir)).select(
        "sample_id", "yield", "group_threshold", "yield_threshold")


def threshold_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_samples(metadata(spark, data_dir)).select(
        "sample_id", "yield", "yield_threshold", "yield_category")


def exact_group_quantiles_wide_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact thresholds from single plant weighings, whose groups hold very many distinct
    yields; a group with a null or NaN yield gets none."""
    weighed = read_table(spark, data_dir, "plant_yields").withColumn("yield", F.nanvl("yield", F.lit(None)))
    return group_quantile(weighed, GROUP_KEYS, "yield", THRESHOLD_Q, out="yield_threshold")


def sample_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_key_violations(metadata(spark, data_dir))


def label_samples_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_samples_job(metadata(spark, data_dir))
