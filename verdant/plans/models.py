"""Yield models and the candidate list of bacterial species.

Two models are fitted on the written feature table:

* an elastic net of yield on standardised BACT_ counts (alpha 0.1, L1 ratio
  0.5), whose test-set r2 and mae describe how well counts explain yield;
* gradient-boosted regression trees on raw counts (squared loss, 100 trees of
  depth 3, learning rate 0.1, starting from the training mean), whose Tree
  SHAP attributions rank the species.

The candidate list is the five species with the lowest signed mean
attribution: the species whose observed counts pull predicted yield down the
most on average. Only model parameters, per-species statistics and species
names reach the driver; every per-sample step runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.split import split_hash
from verdant.operators.boosting import boost, fit_bins, to_cells
from verdant.operators.linear import ElasticNetFit, fit_elastic_net, regression_metrics
from verdant.operators.ordering import first_k
from verdant.operators.partitioning import spread
from verdant.operators.penalty_search import cross_validated_errors, fold_scales
from verdant.operators.tables import write_parquet
from verdant.operators.treeshap import LeafPath, leaf_paths, mean_attribution, tree_shap
from verdant.plans.features import (ModellingData, array_of, count_cells, long_counts, names_array,
                                    prepare_modelling_data, read_modelling_data, standardization_stats)
from verdant.plans.labelling import label_samples_job, metadata
from verdant.workspace import run_folder

ALPHA = 0.1
L1_RATIO = 0.5
SEARCHED = tuple((alpha, ratio) for alpha in (0.01, 0.1, 1.0) for ratio in (0.1, 0.5, 0.9))
FOLDS = 5
TREES = 100
DEPTH = 3
LEARNING_RATE = 0.1
CANDIDATES = 5


# ---- elastic net -----------------------------------------------------------

def standardized(md: ModellingData) -> DataFrame:
    """The split feature table with ``z``: counts standardised by training statistics."""
    stats = {r.feature: (r.mean, r.sd) for r in standardization_stats(md.table, md.seed, md.share).collect()}
    scale = [stats.get(f, (0.0, 1.0)) for f in md.features]
    z = array_of(F.col("counts"), md.features, [m for m, _ in scale], [s for _, s in scale])
    return md.with_split().withColumn("z", z)


def fit_yield_elastic_net(md: ModellingData, alpha: float = ALPHA,
                          l1_ratio: float = L1_RATIO) -> tuple[ElasticNetFit, DataFrame]:
    data = standardized(md)
    fit = fit_elastic_net(data.where(~F.col("is_test")), "z", "yield", len(md.features),
                          alpha=alpha, l1_ratio=l1_ratio)
    return fit, data


def coefficient_table(spark: SparkSession, fit: ElasticNetFit, features: list[str]) -> DataFrame:
    rows = [("(intercept)", fit.intercept)] + list(zip(features, fit.coefficients))
    return spark.createDataFrame(rows, "term string, coefficient double")


def elastic_net_predictions(md: ModellingData) -> DataFrame:
    fit, data = fit_yield_elastic_net(md)
    return data.where(F.col("is_test")).select("sample_id", "yield", fit.predict(F.col("z")).alias("prediction"))


def elastic_net_metrics(md: ModellingData) -> DataFrame:
    pred = elastic_net_predictions(md)
    n_train = md.train().select(F.count(F.lit(1))).scalar()
    return regression_metrics(pred).select(F.lit("elastic_net").alias("model"), n_train.alias("n_train"),
                                           F.col("n").alias("n_test"), "r2", "mae")


def search_elastic_net(md: ModellingData, out_dir: str, penalties: Sequence[tuple[float, float]] = SEARCHED,
                       folds: int = FOLDS) -> DataFrame:
    """Cross-validated error of each (alpha, L1 ratio) on the training samples, and the best pair's test fit.

    Errors equal to 6 decimals count as a tie, which the larger alpha wins, then
    the larger ratio. The chosen model is written to ``out_dir`` in feature
    order. There are no rows when fewer than two folds hold samples.
    """
    spark = md.table.sparkSession
    train = md.train().withColumn("fold", (split_hash(F.col("sample_id"), md.seed) % folds).cast("int"))
    found = {r.fold: r["count"] for r in train.groupBy("fold").count().collect()}
    schema = "alpha double, l1_ratio double, cv_mae double, chosen boolean, test_r2 double, test_mae double"
    if len(found) < 2:
        return spark.createDataFrame([], schema)
    counts = (train.select("fold", F.explode("counts").alias("feature", "count")).where(F.col("count") != 0))
    scales = fold_scales(counts, [found.get(k, 0) for k in range(folds)], md.features)
    data = train.select(array_of(F.col("counts"), md.features).alias("x"), F.col("yield").alias("y"), "fold")
    errors = dict(zip(penalties, cross_validated_errors(data, scales, penalties)))
    best = min(penalties, key=lambda pair: (round(errors[pair], 6), -pair[0], -pair[1]))

    fit, standard = fit_yield_elastic_net(md, *best)
    model = coefficient_table(spark, fit, md.features).withColumn("place", F.monotonically_increasing_id())
    scale = standardization_stats(md.table, md.seed, md.share).withColumnRenamed("feature", "term")
    write_parquet(model.join(scale, "term", "left"), f"{out_dir}/chosen_elastic_net")
    test = standard.where(F.col("is_test")).select("yield", fit.predict(F.col("z")).alias("prediction"))
    quality = regression_metrics(test).first()
    return spark.createDataFrame(
        [(*pair, error, pair == best, *((quality.r2, quality.mae) if pair == best else (None, None)))
         for pair, error in errors.items()], schema)


# ---- boosted trees and attributions ----------------------------------------

@dataclass
class BoostedTrees:
    """A node table, as written to ``path``, whose trees all have weight ``rate``."""
    nodes: pd.DataFrame
    path: str
    offset: float
    rate: float
    features: list[str]

    def paths(self) -> list[LeafPath]:
        return leaf_paths(self.nodes, dict.fromkeys(self.nodes["tree"].unique().tolist(), self.rate))


def fit_boosted_trees(md: ModellingData, out_dir: str, *, trees: int = TREES, depth: int = DEPTH,
                      rate: float = LEARNING_RATE) -> BoostedTrees:
    """Fit on raw training counts, starting from the training mean, and write the trees' nodes."""
    spark, train = md.table.sparkSession, md.train()
    rows, mean = train.agg(F.count(F.lit(1)), F.avg("yield")).first()
    offset = float(mean or 0.0)
    place = spark.createDataFrame(list(enumerate(md.features)), "place int, feature string")
    values = (long_counts(train).where(F.col("count") != 0).join(place, "feature")
              .select(F.col("place").alias("feature"), F.col("count").cast("double").alias("value")))
    binning = fit_bins(values, rows, len(md.features))
    data = train.select(array_of(F.col("counts"), md.features).alias("x"), (F.col("yield") - F.lit(offset)).alias("y"))
    nodes = boost(to_cells(data, binning, "x", "y"), binning, trees=trees, depth=depth, rate=rate,
                  write=lambda df, name: write_parquet(df, f"{out_dir}/boosting/{name}"))
    path = f"{out_dir}/boosted_trees"
    write_parquet(spark.createDataFrame(nodes, "tree int, id int, value double, cover double, left int, right int, "
                                               "feature int, threshold double"), path)
    return BoostedTrees(nodes, path, offset, rate, list(md.features))


def tree_summary(spark: SparkSession, bt: BoostedTrees) -> DataFrame:
    """One row per tree: weight, node count and the species it splits on."""
    name = F.when(F.col("feature") >= 0, F.element_at(names_array(bt.features), F.col("feature") + 1))
    return (spark.read.parquet(bt.path).groupBy("tree")
            .agg(F.lit(bt.rate).alias("weight"), F.count(F.lit(1)).alias("nodes"),
                 F.array_sort(F.collect_set(name)).alias("split_features"))
            .withColumn("offset", F.lit(bt.offset)))


def _explained_samples(md: ModellingData, bt: BoostedTrees) -> DataFrame:
    return spread(md.test().select("sample_id", array_of(F.col("counts"), bt.features).alias("x")))


def attributions(md: ModellingData, bt: BoostedTrees) -> DataFrame:
    """Tree SHAP per (test sample, species) with base value and prediction."""
    return tree_shap(_explained_samples(md, bt), "x", bt.features, bt.paths(), offset=bt.offset)


def mean_attributions(md: ModellingData, bt: BoostedTrees) -> DataFrame:
    """Signed and absolute mean attribution per species over all test samples."""
    return mean_attribution(_explained_samples(md, bt), "x", bt.features, bt.paths())


def lowest_attribution(mean_attr: DataFrame, k: int = CANDIDATES) -> DataFrame:
    order = [F.col("shap_avg").asc(), F.col("feature").asc()]
    return first_k(mean_attr, order, k, position="rank").select(
        "rank", "feature", "shap_avg", "shap_abs_avg")


def candidate_list_job(meta: DataFrame, cells: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The whole job from sample metadata and count cells to the ranked candidate species.

    Writes the labelled samples and their quarantine, the feature table with its
    dropped samples, the boosted-tree model, the mean attributions and the list.
    """
    out = out_dir or run_folder(meta.sparkSession, "candidate_list")
    labelled = label_samples_job(meta, f"{out}/labels")
    md = prepare_modelling_data(meta, cells, f"{out}/features", labelled=labelled)
    metrics = elastic_net_metrics(md).first()
    bt = fit_boosted_trees(md, out)
    means = write_parquet(mean_attributions(md, bt), f"{out}/mean_attributions")
    ranked = write_parquet(lowest_attribution(means), f"{out}/candidates")
    return ranked.select("rank", "feature", "shap_avg", "shap_abs_avg",
                         F.lit(metrics.r2).cast("double").alias("en_r2"),
                         F.lit(metrics.mae).cast("double").alias("en_mae")).orderBy("rank")


# Query entry points.

def elastic_net_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    md = read_modelling_data(spark, data_dir)
    fit, _ = fit_yield_elastic_net(md)
    return coefficient_table(spark, fit, md.features)


def elastic_net_predict_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return elastic_net_predictions(read_modelling_data(spark, data_dir))


def elastic_net_r2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(elastic_net_predictions(read_modelling_data(spark, data_dir))).select("r2")


def elastic_net_mae_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(elastic_net_predictions(read_modelling_data(spark, data_dir))).select("mae")


def elastic_net_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return elastic_net_metrics(read_modelling_data(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str) -> tuple[ModellingData, BoostedTrees]:
    out = run_folder(spark, "boosted_trees")
    md = read_modelling_data(spark, data_dir, f"{out}/features")
    return md, fit_boosted_trees(md, out)


def elastic_net_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_elastic_net(read_modelling_data(spark, data_dir), run_folder(spark, "elastic_net_search"))


def boosted_trees_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    _, bt = _fitted(spark, data_dir)
    return tree_summary(spark, bt)


def tree_shap_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    md, bt = _fitted(spark, data_dir)
    return attributions(md, bt)


def mean_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    md, bt = _fitted(spark, data_dir)
    return mean_attributions(md, bt)


def lowest_attribution_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    md, bt = _fitted(spark, data_dir)
    return lowest_attribution(mean_attributions(md, bt))


def candidate_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_list_job(metadata(spark, data_dir), count_cells(spark, data_dir))
