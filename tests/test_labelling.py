import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from verdant.functions.text import leading_number
from verdant.plans import labelling as L
from verdant.plans import labelling_sql as S

CASES = [
    ("read_sample_metadata_query", S.READ_SAMPLE_METADATA),
    ("metadata_projection_query", S.METADATA_PROJECTION),
    ("normalize_yield_delimiters_query", S.NORMALIZE_YIELD_DELIMITERS),
    ("parse_yield_query", S.PARSE_YIELD),
    ("yield_global_quantiles_query", S.YIELD_GLOBAL_QUANTILES),
    ("yield_group_quantiles_query", S.YIELD_GROUP_QUANTILES),
    ("join_group_thresholds_query", S.JOIN_GROUP_THRESHOLDS),
    ("fill_group_thresholds_query", S.FILL_GROUP_THRESHOLDS),
    ("threshold_flags_query", S.THRESHOLD_FLAGS),
    ("label_samples_query", S.LABEL_SAMPLES),
    ("sample_key_violations_query", S.SAMPLE_KEY_VIOLATIONS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(L, fn)(spark, d), d, sql)


def test_yield_parsing_rules(spark):
    texts = ["12,5;L1", "1e3_L1", "0.551e2;L2", " 7.5 _L3", "55,1;L9", None, ";L1", "abc,L1",
             "2f,L1", "55.1f;L2", "nan;L1", "inf_L1", "n/a,L1", "", "1e999;L1", "-3;L1", ".5,L1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(leading_number(F.col("t"))).collect()]
    assert got == [12.0, 1000.0, 55.1, 7.5, 55.0, None, None, None, None, None, None, None, None,
                   None, None, -3.0, 0.5]


def test_small_labelled_example(spark):
    # Eight hand-made samples: two groups with enough rows, one single-row group
    # and two rows whose null sample_type sends them to the table-wide threshold.
    rows = [("S1", "root", "D", "G", "10,L1"), ("S2", "root", "D", "G", "20;L1"),
            ("S3", "root", "D", "G", "30_L2"), ("S4", "leaf", "E", "V", "5.5;L3"),
            ("S5", "leaf", "D", "G", "8,L2"), ("S6", "leaf", "D", "G", "8_L2"),
            ("S7", None, "D", "G", "12;L1"), ("S8", None, "E", "V", "25,L3")]
    meta = spark.createDataFrame(
        [(s, t, "C", y, 0.0, 0.0, c, loc) for s, t, y, c, loc in rows],
        "sample_id string, sample_type string, customer_id string, system_type string, "
        "location_lat double, location_lng double, customer_type string, yield_location string")
    out = {r.sample_id: (r["yield"], round(r.yield_threshold, 9), r.yield_category)
           for r in L.label_samples(meta).collect()}
    assert out == {"S1": (10.0, 26.0, 0), "S2": (20.0, 26.0, 0), "S3": (30.0, 26.0, 1),
                   "S4": (5.5, 5.5, 1), "S5": (8.0, 8.0, 1), "S6": (8.0, 8.0, 1),
                   "S7": (12.0, 23.0, 0), "S8": (25.0, 23.0, 1)}
    q = L.global_yield_quantiles(meta).first()
    assert (q.q50, q.q80, q.q90) == pytest.approx((11.0, 23.0, 26.5))


def test_approx_thresholds_within_rank_error(spark, data_dir):
    meta = L.metadata(spark, data_dir)
    approx = L.approx_group_thresholds(meta).collect()
    ys = L.with_yield(meta).where(F.col("yield").isNotNull()).collect()
    by = {}
    for r in ys:
        if r.sample_type is None or r.system_type is None or r.customer_type is None:
            continue
        by.setdefault((r.sample_type, r.system_type, r.customer_type), []).append(r["yield"])
    assert len(approx) == len(by)
    import math
    for r in approx:
        vals = by[(r.sample_type, r.system_type, r.customer_type)]
        n = len(vals)
        assert r.rows == n and r.yield_threshold in vals
        assert sum(v < r.yield_threshold for v in vals) <= math.ceil(0.81 * n)
        assert sum(v > r.yield_threshold for v in vals) <= math.ceil(0.21 * n)
