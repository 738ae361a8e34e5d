import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from verdant.operators import quantiles as Q
from verdant.plans import labelling as L
from verdant.plans.labelling_sql import EXACT_GROUP_QUANTILES_WIDE


@pytest.fixture(scope="module")
def skewed(spark):
    """One key holds most rows, with heavy ties; beside it a small group, a one-row group and nulls."""
    df = spark.range(0, 60000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 < 9, F.lit("warm"))
         .otherwise(F.lit(None)).alias("k"),
        F.when(F.col("id") % 13 == 0, F.lit(None))
         .otherwise(F.when(F.col("id") % 3 == 0, F.lit(5.0))
                     .otherwise((F.col("id") * 7919 % 50021) / 7.0)).alias("v"))
    df = df.unionByName(spark.createDataFrame([("one", 3.5), ("none", None)], "k string, v double"))
    return df.repartition(7)


@pytest.mark.parametrize("q", [0.0, 0.0003, 0.5, 0.8, 0.9999, 1.0])
def test_group_quantile_equals_numpy(skewed, q):
    values = {}
    for row in skewed.where("k is not null and v is not null").collect():
        values.setdefault(row.k, []).append(row.v)
    got = {r.k: r for r in Q.group_quantile(skewed, ["k"], "v", q, null_if_any_missing=False).collect()}
    assert set(got) == {"hot", "warm", "one"}
    for k, group in values.items():
        assert got[k].rows == len(group)
        assert got[k].quantile == pytest.approx(np.quantile(group, q), rel=1e-12, abs=1e-12)


def test_group_with_a_missing_value_has_no_quantile(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 1.0), ("b", 2.0), (None, 9.0)], "k string, v double")
    got = {r.k: (r.rows, r.quantile) for r in Q.group_quantile(df, ["k"], "v", 0.5).collect()}
    assert got == {"a": (2, None), "b": (2, 1.5)}


def test_table_quantiles_equal_numpy(spark, skewed):
    values = [r.v for r in skewed.where("v is not null").collect()]
    qs = [0.1, 0.5, 0.8, 0.9]
    got = Q.quantiles(skewed, "v", qs, ["a", "b", "c", "d"]).collect()
    assert len(got) == 1 and list(got[0]) == pytest.approx(list(np.quantile(values, qs)), rel=1e-12)
    none = Q.quantiles(skewed.where("v < 0"), "v", [0.5], ["a"]).collect()
    assert [tuple(r) for r in none] == [(None,)]


def test_only_values_near_the_quantile_are_gathered(spark):
    df = spark.range(0, 1_000_000, 1, 8).select(F.lit("hot").alias("k"), (F.col("id") * 7919 % 1_000_003).alias("v"))
    groups = df.select("k", F.col("v").alias("_v")).groupBy("k").agg(Q._ranges([0.8]).alias("_s")).first()
    low, high = groups["_s"]["edges"]
    assert df.where(F.col("v").between(low, high)).count() < 2000
    assert Q.group_quantile(df, ["k"], "v", 0.8).first().quantile == pytest.approx(
        df.agg(F.percentile("v", F.lit(0.8))).first()[0])


def test_quantile_of_equal_values_is_that_value(spark):
    df = spark.range(0, 400).select((F.col("id") % 40).alias("k"), (F.col("id") % 40 / 7.0 + 0.1).alias("v"))
    rows = df.groupBy("k").agg(F.max("v").alias("v")).join(Q.group_quantile(df, ["k"], "v", 0.77), "k").collect()
    assert len(rows) == 40 and all(r.quantile == r.v for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wide_group_quantiles_match_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(L.exact_group_quantiles_wide_query(spark, folder), folder, EXACT_GROUP_QUANTILES_WIDE)
