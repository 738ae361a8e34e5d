import math
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from verdant.operators.ordering import numbered_within, row_number_by, written_in_order
from verdant.plans import people as P
from verdant.plans import people_sql as S

CASES = [
    ("people_named_query", S.PEOPLE_NAMED),
    ("replace_people_table_query", S.REPLACE_PEOPLE_TABLE),
    ("people_load_and_query_query", S.PEOPLE_LOAD_AND_QUERY),
    ("people_age_rank_query", S.PEOPLE_AGE_RANK),
    ("people_top_ranked_query", S.PEOPLE_TOP_RANKED),
    ("people_median_age_query", S.PEOPLE_MEDIAN_AGE),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(P, fn)(spark, d), d, sql)


def test_small_ranks_and_medians(spark):
    df = spark.createDataFrame([(1, "A", 30), (2, "A", 41), (3, "A", 41), (4, "B", 20),
                                (5, "B", 25), (6, "B", None)], "id long, name string, age long")
    assert {r.id: r.rno for r in P.age_rank(df).collect()} == {1: 3, 2: 1, 3: 2, 4: 3, 5: 2, 6: 1}
    assert [r.id for r in P.top_ranked(df, 3).orderBy("order_pos").collect()] == [2, 6, 3]
    assert {r.name: r.perc50_age for r in P.median_age(df).collect()} == {"A": 41.0, "B": 22.5}


def test_balanced_row_number_with_hot_key(spark):
    # One key holds most rows and the blocks are tiny, so its numbering spans
    # many blocks; the result must equal a plain window.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).when(F.col("id") % 10 == 8, F.lit(None))
         .otherwise(F.lit("cold")).alias("k"),
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = row_number_by(df, ["k"], order, blocks=[-F.col("v"), F.floor(F.col("id") / 50)], name="rn")
    want = df.withColumn("rn2", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    j = got.join(want, ["id"])
    assert j.count() == 3000 and j.where("rn != rn2").count() == 0


def test_balanced_row_number_shuffles_rows_once(spark, capsys):
    df = spark.range(0, 100).select((F.col("id") % 3).alias("k"), "id", F.rand(1).alias("load"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = row_number_by(df, ["k"], [F.col("id")], blocks=[F.floor(F.col("id") / 10)], name="rn")
        got.explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
        assert sum("load#" in columns for columns in shuffled) == 1
        assert {r.id: r.rn for r in got.collect()} == {i: i // 3 + 1 for i in range(100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_numbers_from_one_order_with_hot_key_and_sparse_ids(spark):
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 9, "cold").alias("k"),
        (F.col("id") * 7919 % 50).alias("v"), (F.col("id") * 10_000_019).alias("id"), F.lit("kept").alias("rn2"))
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    got = numbered_within(df, ["k"], order, name="rn")
    want = df.select("id", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("expected"))
    j = got.join(want, ["id"])
    assert got.columns == ["k", "v", "id", "rn2", "rn"]
    assert j.count() == 4000 and j.where("rn != expected").count() == 0
    assert numbered_within(df.limit(0), ["k"], order).count() == 0
    placed = written_in_order(df.repartition(7), [F.col("id").desc()])
    assert [r.position for r in placed.orderBy(F.col("id").desc()).collect()] == list(range(4000))


def test_approx_median_within_rank_error(spark, data_dir):
    df = P.people(spark, data_dir)
    ages = {}
    for r in df.where(F.col("age").isNotNull()).collect():
        ages.setdefault(r.name, []).append(r.age)
    out = P.approx_median_age(df).collect()
    assert {r.name for r in out} == set(ages)
    for r in out:
        vals = ages[r.name]
        n = len(vals)
        assert r.ages == n and r.median_age in vals
        assert sum(v < r.median_age for v in vals) <= math.ceil(0.51 * n)
        assert sum(v > r.median_age for v in vals) <= math.ceil(0.51 * n)
