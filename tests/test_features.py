import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from verdant.plans import features as FT
from verdant.plans import features_sql as S

CASES = [
    ("bacterial_features_query", S.BACTERIAL_FEATURES),
    ("count_cell_violations_query", S.COUNT_CELL_VIOLATIONS),
    ("pivot_counts_query", S.PIVOT_COUNTS),
    ("build_feature_table_query", S.BUILD_FEATURE_TABLE),
    ("train_test_assignment_query", S.TRAIN_TEST_ASSIGNMENT),
    ("standardize_features_query", S.STANDARDIZE_FEATURES),
    ("species_pair_yields_query", S.SPECIES_PAIR_YIELDS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(FT, fn)(spark, d), d, sql)


def test_split_hash_known_value(spark):
    from verdant.functions.split import split_hash
    row = spark.range(1).select(split_hash(F.lit(7)).alias("h")).first()
    assert row.h == 280529271


def test_split_ignores_partitioning(spark):
    from verdant.functions.split import is_test
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.t for r in df.select("k", is_test(F.col("k")).alias("t")).collect()}
    b = {r.k: r.t for r in df.repartition(13).select("k", is_test(F.col("k")).alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.27 < share < 0.33


def test_pivot_round_trip_with_odd_cells(spark):
    # Hand-made cells: a repeated pair, a null count, an explicit zero and a
    # near-miss species name with a trailing space.
    cells = spark.createDataFrame(
        [("S1", "BACT_01", 4), ("S1", "BACT_02", 1), ("S1", "OTHER", 9),
         ("S2", "BACT_01", 0), ("S2", "BACT_02", 3), ("S2", "BACT_02", 5),
         ("S3", "BACT_01", None), ("S3", "BACT_01 ", 7)],
        "sample_id string, feature string, n bigint")
    piv = {r.sample_id: r.counts for r in FT.pivot_counts(cells).collect()}
    assert piv["S1"] == {"BACT_01": 4, "BACT_01 ": 0, "BACT_02": 1, "OTHER": 9}
    assert piv["S2"] == {"BACT_01": 0, "BACT_01 ": 0, "BACT_02": None, "OTHER": 0}
    assert piv["S3"] == {"BACT_01": None, "BACT_01 ": 7, "BACT_02": 0, "OTHER": 0}
    back = sorted(tuple(r) for r in FT.unpivot_counts(FT.pivot_counts(cells)).collect())
    single = sorted(tuple(r) for r in cells.collect()
                    if r.n and (r.sample_id, r.feature) != ("S2", "BACT_02"))
    assert back == single


def test_feature_table_drops_with_reasons(spark):
    # Hand-made metadata and cells exercising every drop reason.
    meta = spark.createDataFrame(
        [("A", "root", "c", "D", 0.0, 0.0, "G", "10,L1"),
         ("A", "root", "c", "D", 0.0, 0.0, "G", "10,L1"),
         ("B", "root", "c", "D", 0.0, 0.0, "G", "11,L1"),
         ("B", "root", "c", "D", 0.0, 0.0, "G", "11;L1"),
         ("C", "root", "c", "D", 0.0, 0.0, "G", "n/a,L1"),
         ("D", "root", "c", "D", 0.0, 0.0, "G", "12,L1"),
         ("E", "root", "c", "D", 0.0, 0.0, "G", "13,L1"),
         ("F", "root", "c", "D", 0.0, 0.0, "G", "14,L1")],
        "sample_id string, sample_type string, customer_id string, system_type string, "
        "location_lat double, location_lng double, customer_type string, yield_location string")
    cells = spark.createDataFrame(
        [("A", "BACT_1", 3), ("B", "BACT_1", 1), ("C", "BACT_1", 1), ("E", "BACT_1", None),
         ("F", "BACT_1", 2), ("F", "BACT_1", 2), ("G", "BACT_2", 5)],
        "sample_id string, feature string, n bigint")
    kept, dropped = FT.feature_table_with_drops(meta, cells)
    assert {r.sample_id: r.counts for r in kept.collect()} == {"A": {"BACT_1": 3, "BACT_2": 0}}
    assert {r.sample_id: r.reasons for r in dropped.collect()} == {
        "B": ["conflicting_metadata"], "C": ["unreadable_yield"], "D": ["no_cells"],
        "E": ["null_count"], "F": ["repeated_pair"]}
