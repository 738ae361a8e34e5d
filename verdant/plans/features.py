"""From raw count cells and labelled samples to one modelling row per sample.

Count cells arrive in long form, one (sample_id, feature, n) per cell. Only
species named with the exact prefix ``BACT_`` are modelled. A sample's counts
are held as a map over the whole species vocabulary F, 0 where the sample has
no cell. The vocabulary is the width of every modelling row, so it is small
next to the data; it is gathered once as a sorted array (a scalar subquery)
or, for models, as a list on the driver.

Cells are grouped per (sample, species) and per sample; those aggregates are
partial before the shuffle and all keyed by sample_id, so the joins between
them reuse one hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.split import SEED, TEST_SHARE, is_test
from verdant.operators.tables import write_parquet
from verdant.plans.labelling import label_samples, metadata
from verdant.sources.readers import read_table
from verdant.workspace import run_folder

PREFIX = "BACT_"


def count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bacteria_counts")


def bacterial_cells(cells: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Cells whose species name starts with exactly ``prefix`` (case and spaces matter)."""
    return cells.where(F.col("feature").startswith(prefix))


def pair_summary(cells: DataFrame) -> DataFrame:
    """Per (sample, species): cell count, null-count flag, and the value when unambiguous."""
    return (cells.groupBy("sample_id", "feature")
                 .agg(F.count(F.lit(1)).alias("cells"),
                      F.count("n").alias("filled"),
                      F.max("n").alias("n_max"))
                 .withColumn("value", F.when((F.col("cells") == 1) & (F.col("filled") == 1),
                                             F.col("n_max"))))


def cell_violations(cells: DataFrame) -> DataFrame:
    """Cells that make the matrix ambiguous: null counts and repeated (sample, species) pairs."""
    s = pair_summary(cells)
    problems = F.array_compact(F.array(
        F.when(F.col("filled") < F.col("cells"), F.lit("null_count")),
        F.when(F.col("cells") >= 2, F.lit("repeated_pair"))))
    return (s.select("sample_id", "feature", F.explode(problems).alias("problem"), "cells"))


def vocabulary(cells: DataFrame) -> Column:
    """Sorted distinct species of ``cells`` as an array column (a lazy scalar subquery)."""
    names = cells.select("feature").distinct()
    return names.select(F.sort_array(F.collect_list("feature"))).scalar()


def fill_vocabulary(entries: Column, vocab: Column) -> Column:
    """A map over every name of ``vocab``: the entry's value where present (even null), else 0.

    ``entries`` maps present names to a one-field struct, so a present null
    stays apart from an absent name; ``map_zip_with`` merges the two maps
    through a hash index, linear in the vocabulary.
    """
    zeros = F.map_from_arrays(vocab, F.array_repeat(F.lit(0).cast("long"), F.size(vocab)))
    return F.map_zip_with(zeros, entries,
                          lambda k, zero, present: F.when(present.isNull(), zero)
                                                   .otherwise(present["v"]))


def present_entries(feature: Column, value: Column) -> Column:
    """Aggregate: a map from each present name to ``struct(v)`` (kept even when ``v`` is null)."""
    return F.map_from_entries(F.collect_list(F.struct(feature, F.struct(value.alias("v")))))


def pivot_counts(cells: DataFrame) -> DataFrame:
    """One row per sample: a map from every species of the table to the sample's count.

    0 when the sample has no cell for a species; null when its cell has a null
    count or the pair has several cells.
    """
    per_sample = (pair_summary(cells)
                  .groupBy("sample_id")
                  .agg(present_entries(F.col("feature"), F.col("value")).alias("m")))
    return (per_sample.withColumn("_vocab", vocabulary(cells))
                      .select("sample_id", fill_vocabulary(F.col("m"), F.col("_vocab")).alias("counts")))


def wide_matrix_cells(matrix: DataFrame, feature_col: str | None = None) -> DataFrame:
    """Count cells from a wide species-by-sample matrix (one row per species, one
    column per sample, as exported to CSV) in long form.

    The first column holds the species name (a blank CSV header reads as
    ``_c0``). ``unpivot`` keeps the work on the executors, with no transpose
    through the driver; blank cells stay null.
    """
    name = feature_col or matrix.columns[0]
    samples = [c for c in matrix.columns if c != name]
    long = matrix.unpivot([name], samples, "sample_id", "n")
    return long.select("sample_id", F.col(name).alias("feature"), F.col("n").cast("long").alias("n"))


def unpivot_counts(pivoted: DataFrame) -> DataFrame:
    """Back to long form: one cell per non-zero, non-null entry."""
    return (pivoted.select("sample_id", F.explode("counts").alias("feature", "n"))
                   .where(F.col("n").isNotNull() & (F.col("n") != 0)))


def sample_status(meta: DataFrame, cells: DataFrame, prefix: str = PREFIX,
                  labelled: DataFrame | None = None) -> DataFrame:
    """One row per metadata sample: yield, label, its modelled cells and every drop reason.

    Labels are computed over every metadata row; exact repeats then count
    once. A sample is dropped when it has differing metadata rows, an
    unreadable yield, no count cell at all, or a null or repeated cell among
    its modelled species.
    """
    labelled = label_samples(meta) if labelled is None else labelled
    versions = meta.distinct().groupBy("sample_id").agg(F.count(F.lit(1)).alias("versions"))
    labels = labelled.groupBy("sample_id").agg(F.first("yield").alias("yield"),
                                               F.first("yield_category").alias("yield_category"))
    versions = versions.join(labels, "sample_id")
    has_cells = cells.groupBy("sample_id").agg(F.count(F.lit(1)).alias("all_cells"))
    bact = bacterial_cells(cells, prefix)
    per_sample = (pair_summary(bact).groupBy("sample_id").agg(
        F.max(F.col("cells") >= 2).alias("repeated"),
        F.max(F.col("filled") < F.col("cells")).alias("has_null"),
        present_entries(F.col("feature"), F.col("value")).alias("m")))

    joined = (versions.join(has_cells, "sample_id", "left")
                      .join(per_sample, "sample_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("versions") > 1, F.lit("conflicting_metadata")),
        F.when(F.col("yield").isNull(), F.lit("unreadable_yield")),
        F.when(F.col("all_cells").isNull(), F.lit("no_cells")),
        F.when(F.coalesce(F.col("has_null"), F.lit(False)), F.lit("null_count")),
        F.when(F.coalesce(F.col("repeated"), F.lit(False)), F.lit("repeated_pair"))))
    return joined.select("sample_id", "yield", "yield_category", "m", reasons.alias("reasons"))


def feature_rows(status: DataFrame, cells: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Modelling rows of the samples with no drop reason, counts over the whole vocabulary."""
    empty = F.create_map().cast("map<string,struct<v:bigint>>")
    return (status.where(F.size("reasons") == 0)
                  .withColumn("_vocab", vocabulary(bacterial_cells(cells, prefix)))
                  .select("sample_id", F.col("yield").cast("double"),
                          F.col("yield_category").cast("int"),
                          fill_vocabulary(F.coalesce(F.col("m"), empty), F.col("_vocab"))
                          .alias("counts")))


def dropped_samples(status: DataFrame) -> DataFrame:
    return status.where(F.size("reasons") > 0).select("sample_id", "reasons")


def feature_table_with_drops(meta: DataFrame, cells: DataFrame, prefix: str = PREFIX,
                             labelled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Modelling rows and the dropped samples with their reasons."""
    status = sample_status(meta, cells, prefix, labelled)
    return feature_rows(status, cells, prefix), dropped_samples(status)


def feature_table(meta: DataFrame, cells: DataFrame, prefix: str = PREFIX) -> DataFrame:
    return feature_table_with_drops(meta, cells, prefix)[0]


def train_test_assignment(table: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    return table.select("sample_id", is_test(F.col("sample_id"), seed, share).alias("is_test"))


def long_counts(table: DataFrame) -> DataFrame:
    return table.select("sample_id", F.explode("counts").alias("feature", "count"))


def yield_contrast(meta: DataFrame, cells: DataFrame) -> DataFrame:
    """Number, mean yield and share of high yields of the samples with and without each species."""
    samples = feature_table(meta, cells).select("yield", "yield_category", F.explode("counts").alias("feature", "n"))
    sides = {"present": F.col("n") > 0, "absent": F.col("n") <= 0}
    found = samples.groupBy("feature").agg(
        *[F.count_if(has).alias(f"{side}_samples") for side, has in sides.items()],
        *[F.avg(F.when(has, F.col("yield"))).alias(f"{side}_yield") for side, has in sides.items()],
        *[F.avg(F.when(has, F.col("yield_category"))).alias(f"{side}_high_share") for side, has in sides.items()])
    species = bacterial_cells(cells).select("feature").distinct()  # all, even if no sample is left
    return species.join(found, "feature", "left").fillna(0, ["present_samples", "absent_samples"])


def pair_yields(meta: DataFrame, cells: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Samples and mean yields of each two species found together, and of each without the other.

    A sample's species are paired inside its own row and summed per pair before
    the shuffle, so that grows with the pairs of species, not with the samples.
    Each species is also paired with itself, which gives its total; what is
    left of that without the other species follows by subtraction.
    """
    samples = sample_status(meta, cells).where(F.size("reasons") == 0)
    found = F.sort_array(F.map_keys(F.map_filter("m", lambda name, count: count["v"] > 0)))
    first = samples.select("yield", found.alias("found")).select(
        "yield", "found", F.posexplode("found").alias("at", "feature_a"))
    pairs = (first.select("yield", "feature_a",
                          F.explode(F.slice("found", F.col("at") + 1, F.size("found"))).alias("feature_b"))
             .groupBy("feature_a", "feature_b")
             .agg(F.count(F.lit(1)).alias("samples"), F.sum("yield").alias("yields")))
    pairs = write_parquet(pairs, f"{out_dir or run_folder(meta.sparkSession, 'pair_yields')}/pairs")

    joined = pairs.where(F.col("feature_a") < F.col("feature_b"))
    for side in ("a", "b"):
        total = pairs.where(F.col("feature_a") == F.col("feature_b")).select(
            F.col("feature_a").alias(f"feature_{side}"), F.col("samples").alias(f"samples_{side}"),
            F.col("yields").alias(f"yields_{side}"))
        joined = joined.join(total, f"feature_{side}")
    alone = {side: F.col(f"samples_{side}") - F.col("samples") for side in ("a", "b")}
    return joined.select(
        "feature_a", "feature_b", F.col("samples").alias("both_samples"),
        *[n.alias(f"{side}_only_samples") for side, n in alone.items()],
        (F.col("yields") / F.col("samples")).alias("both_yield"),
        *[F.when(n > 0, (F.col(f"yields_{side}") - F.col("yields")) / n).alias(f"{side}_only_yield")
          for side, n in alone.items()])


def standardization_stats(table: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    """Per species seen in training samples: mean and population deviation over all of them
    (deviation 0 becomes 1).

    Only non-zero counts are gathered; the zeros enter by their number.
    """
    train = table.where(~is_test(F.col("sample_id"), seed, share))
    n = train.select(F.count(F.lit(1)).cast("double")).scalar()
    seen = (long_counts(train).where(F.col("count") != 0).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("m"), F.avg("count").alias("avg"), F.var_pop("count").alias("var"))
            .withColumn("n", n))
    sd = F.sqrt((F.col("var") + F.col("avg") ** 2 * (F.col("n") - F.col("m")) / F.col("n")) * F.col("m") / F.col("n"))
    return seen.select("feature", (F.col("avg") * F.col("m") / F.col("n")).alias("mean"),
                       F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("sd"))


def standardize(table: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    """z = (count - mean) / sd for every sample and species, statistics from training rows only.

    Reads ``table`` three times, so pass one that is written. A species that no
    training sample holds has mean 0 and deviation 1.
    """
    stats = standardization_stats(table, seed, share)
    mean, sd = F.coalesce("mean", F.lit(0.0)), F.coalesce("sd", F.lit(1.0))
    return (long_counts(table).join(stats, "feature", "left")
            .select("sample_id", "feature", ((F.col("count") - mean) / sd).alias("z")))


@dataclass
class ModellingData:
    """The written feature table, its species order and the split parameters."""
    table: DataFrame
    features: list[str]
    seed: int = SEED
    share: float = TEST_SHARE

    def with_split(self) -> DataFrame:
        return self.table.withColumn("is_test", is_test(F.col("sample_id"), self.seed, self.share))

    def train(self) -> DataFrame:
        return self.with_split().where(~F.col("is_test"))

    def test(self) -> DataFrame:
        return self.with_split().where(F.col("is_test"))


def prepare_modelling_data(meta: DataFrame, cells: DataFrame, out_dir: str | None = None, *,
                           seed: int = SEED, share: float = TEST_SHARE,
                           labelled: DataFrame | None = None) -> ModellingData:
    """Build, write and re-read the feature table of sample metadata and count cells;
    record dropped samples beside it.

    Models scan the table many times, so it is written once to shared storage
    and every later step reads the written copy.
    """
    out = out_dir or run_folder(meta.sparkSession, "features")
    status = write_parquet(sample_status(meta, cells, labelled=labelled), f"{out}/sample_status")
    write_parquet(dropped_samples(status), f"{out}/dropped_samples")
    table = write_parquet(feature_rows(status, cells), f"{out}/feature_table")
    features = feature_order(table)
    return ModellingData(table, features, seed, share)


def read_modelling_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> ModellingData:
    """``prepare_modelling_data`` on the raw tables of a data folder."""
    return prepare_modelling_data(metadata(spark, data_dir), count_cells(spark, data_dir), out_dir)


def feature_order(table: DataFrame) -> list[str]:
    """The species of the written feature table in byte order."""
    first = table.select(F.map_keys("counts").alias("k")).where(F.size("k") > 0).limit(1).collect()
    return sorted(first[0]["k"]) if first else []


def names_array(features: list[str]) -> Column:
    """The names as one array literal."""
    return F.lit(np.array(features, dtype=str)) if features else F.array().cast("array<string>")


def array_of(counts: Column, features: list[str], mean: list[float] | None = None,
             scale: list[float] | None = None) -> Column:
    """The counts as an array<double> in ``features`` order, optionally as (count - mean) / scale.

    Feature-table maps hold the whole vocabulary in sorted order, so when the
    map's keys equal ``features`` its values are already the dense row; any
    other map falls back to a lookup per name.
    """
    names = names_array(features)
    dense = F.when(F.map_keys(counts) == names, F.map_values(counts)).otherwise(
        F.transform(names, lambda f: F.element_at(counts, f)))
    values = F.transform(dense, lambda v: v.cast("double"))
    if mean is None:
        return values
    means, scales = F.lit(np.array(mean, dtype=float)), F.lit(np.array(scale, dtype=float))
    return F.zip_with(F.zip_with(values, means, lambda v, m: v - m), scales, lambda d, s: d / s)


def vector_of(counts: Column, features: list[str], mean: list[float] | None = None,
              scale: list[float] | None = None) -> Column:
    """``array_of`` as a dense ML vector."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(array_of(counts, features, mean, scale))


# Query entry points.

def bacterial_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bacterial_cells(count_cells(spark, data_dir))


def count_cell_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_violations(count_cells(spark, data_dir))


def species_yield_contrast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return yield_contrast(read_table(spark, data_dir, "sample_metadata"), count_cells(spark, data_dir))


def species_pair_yields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_yields(read_table(spark, data_dir, "sample_metadata"), count_cells(spark, data_dir))


def pivot_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_counts(count_cells(spark, data_dir))


def build_feature_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_modelling_data(spark, data_dir).table


def train_test_assignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_assignment(feature_table(metadata(spark, data_dir), count_cells(spark, data_dir)))


def standardize_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_modelling_data(spark, data_dir).table)
