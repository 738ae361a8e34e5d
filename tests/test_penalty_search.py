import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_models import numpy_elastic_net
from verdant.operators.penalty_search import cross_validated_errors, fold_scales
from verdant.plans import features as FT
from verdant.plans import models as M


def test_errors_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.poisson(3, (90, 7)) + np.array([0, 0, 0, 0, 0, 10 ** 6, 0])
    x[:, 6] = 4          # never varies
    fold = np.arange(90) % 4  # a fifth fold stays empty
    x[fold != 2, 4] = 0  # varies in one fold only
    y = 2.0 * x[:, 0] - x[:, 1] + 0.5 * x[:, 5] + rng.normal(size=90)
    penalties = [(0.01, 0.9), (0.1, 0.5), (1.0, 0.1)]
    want = []
    for alpha, ratio in penalties:
        missed = 0.0
        for k in range(4):
            rest = fold != k
            sd = x[rest].std(axis=0)
            z = (x - x[rest].mean(axis=0)) / np.where(sd == 0, 1.0, sd)
            b, w = numpy_elastic_net(z[rest], y[rest], alpha, ratio)
            missed += np.abs(y[~rest] - b - z[~rest] @ w).sum()
        want.append(missed / 90)

    names = [f"s{i}" for i in range(7)]
    data = spark.createDataFrame([(list(map(float, r)), float(t), int(k)) for r, t, k in zip(x, y, fold)],
                                 "x array<double>, y double, fold int")
    counts = spark.createDataFrame([(int(k), n, int(v)) for r, k in zip(x, fold) for n, v in zip(names, r) if v],
                                   "fold int, feature string, count long")
    scales = fold_scales(counts, [*np.bincount(fold).tolist(), 0], names)
    assert cross_validated_errors(data, scales, penalties) == pytest.approx(want, abs=1e-6)


def test_search_chooses_the_smallest_error_and_writes_the_model(spark, data_dir, tmp_path):
    md = FT.read_modelling_data(spark, data_dir)
    rows = M.search_elastic_net(md, str(tmp_path)).collect()
    assert {(r.alpha, r.l1_ratio) for r in rows} == set(M.SEARCHED)
    best = [r for r in rows if r.chosen]
    assert len(best) == 1 and best[0].cv_mae <= min(r.cv_mae for r in rows) + 1e-6
    assert best[0].test_mae is not None and all(r.test_mae is None for r in rows if not r.chosen)
    terms = [r.term for r in spark.read.parquet(f"{tmp_path}/chosen_elastic_net").orderBy("place").collect()]
    assert terms == ["(intercept)", *md.features]

    md.table = md.table.where(F.lit(False))
    assert M.search_elastic_net(md, str(tmp_path / "none")).count() == 0
