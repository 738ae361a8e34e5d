import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from verdant.operators.linear import fit_elastic_net, regression_metrics
from verdant.operators.treeshap import (expected_value, leaf_paths, mean_attribution,
                                        nodes_from_mllib, shap_matrix, tree_shap)
from verdant.plans import features as FT
from verdant.plans import models as M


def numpy_elastic_net(z, y, alpha=0.1, r=0.5, iters=20000, tol=1e-14):
    """Coordinate descent on (1/2n)|y - b - Zw|^2 + alpha*r*|w|_1 + alpha*(1-r)/2*|w|^2."""
    n, p = z.shape
    b = y.mean()
    zc = z - z.mean(axis=0)
    yc = y - b
    w = np.zeros(p)
    col_sq = (zc ** 2).sum(axis=0) / n
    resid = yc.copy()
    for _ in range(iters):
        delta = 0.0
        for j in range(p):
            if col_sq[j] == 0:
                continue
            rho = (zc[:, j] @ resid) / n + col_sq[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha * r, 0.0) / (col_sq[j] + alpha * (1 - r))
            if new != w[j]:
                resid -= zc[:, j] * (new - w[j])
                delta = max(delta, abs(new - w[j]))
                w[j] = new
        if delta < tol:
            break
    return b - z.mean(axis=0) @ w, w


def test_elastic_net_one_feature_closed_form(spark):
    df = spark.createDataFrame([([x], y) for x, y in
                                [(-1.0, 10.0), (-1.0, 12.0), (1.0, 20.0), (1.0, 22.0)]],
                               "z array<double>, yield double")
    fit = fit_elastic_net(df, "z", "yield", 1)
    assert fit.coefficients[0] == pytest.approx((5.0 - 0.05) / 1.05, abs=1e-7)
    assert fit.intercept == pytest.approx(16.0, abs=1e-9)
    pred = df.withColumn("prediction", fit.predict(F.col("z")))
    m = regression_metrics(pred).first()
    assert m.mae == pytest.approx(1.0, abs=1e-6)
    assert m.r2 == pytest.approx(0.958399, abs=1e-6)


def test_constant_label_r2(spark):
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 3.0)], "yield double, prediction double")
    assert regression_metrics(df).first().r2 == 1.0
    df = spark.createDataFrame([(3.0, 3.0), (3.0, 2.0)], "yield double, prediction double")
    assert regression_metrics(df).first().r2 == 0.0
    empty = spark.createDataFrame([], "yield double, prediction double")
    assert regression_metrics(empty).first().r2 is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_elastic_net_matches_exact_minimiser(spark, scale):
    import os
    md = FT.read_modelling_data(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    fit, data = M.fit_yield_elastic_net(md)
    rows = data.where(~F.col("is_test")).select("z", "yield").collect()
    z = np.array([r.z for r in rows])
    y = np.array([r["yield"] for r in rows])
    b, w = numpy_elastic_net(z, y)
    got = np.array(fit.coefficients)
    assert np.all(np.abs(got - w) <= np.maximum(1e-6, 1e-6 * np.abs(w)))
    assert fit.intercept == pytest.approx(b, abs=1e-6)


def brute_force_shap(tree_fn, x, n):
    """Shapley values of v(S) = tree_fn(x, S) by enumerating every subset."""
    phi = np.zeros(n)
    for i in range(n):
        others = [k for k in range(n) if k != i]
        for s in range(n):
            for sub in itertools.combinations(others, s):
                wgt = math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n)
                phi[i] += wgt * (tree_fn(x, set(sub) | {i}) - tree_fn(x, set(sub)))
    return phi


def test_fixed_tree_attributions(spark):
    # One tree over 100 training rows: a <= 0.5 predicts 0 (50 rows); otherwise
    # b <= 0.5 predicts 10 (25 rows) and b > 0.5 predicts 30 (25 rows).
    nodes = pd.DataFrame({
        "tree": [0] * 5, "id": [0, 1, 2, 3, 4], "value": [10.0, 0.0, 20.0, 10.0, 30.0],
        "cover": [100, 50, 50, 25, 25], "left": [1, -1, 3, -1, -1], "right": [2, -1, 4, -1, -1],
        "feature": [0, -1, 1, -1, -1], "threshold": [0.5, None, 0.5, None, None]})
    paths = leaf_paths(nodes, {0: 1.0})
    assert expected_value(paths) == pytest.approx(10.0)
    x = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], dtype=float)
    phi, pred = shap_matrix(x, paths, 2)
    assert pred.tolist() == [0, 0, 10, 30]
    assert np.allclose(phi, [[-7.5, -2.5], [-12.5, 2.5], [7.5, -7.5], [12.5, 7.5]])
    df = spark.createDataFrame([(f"r{i}", [float(v) for v in row]) for i, row in enumerate(x)],
                               "sample_id string, x array<double>")
    assert {(r.sample_id, r.feature): r.shap for r in tree_shap(df, "x", ["a", "b"], paths).collect()} == \
        pytest.approx({(f"r{i}", f): phi[i, j] for i in range(4) for j, f in enumerate("ab")})
    means = {r.feature: (r.shap_avg, r.shap_abs_avg)
             for r in mean_attribution(df, "x", ["a", "b"], paths).collect()}
    assert means["a"] == pytest.approx((0.0, 10.0)) and means["b"] == pytest.approx((0.0, 5.0))


def test_fitted_ensemble_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, size=(300, 4)).astype(float)
    y = 2 * x[:, 0] - 3 * (x[:, 1] > 1) + x[:, 2] * x[:, 3] + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame([(Vectors.dense(r), float(t)) for r, t in zip(x, y)], ["x", "label"])
    model = GBTRegressor(featuresCol="x", maxIter=5, maxDepth=3, stepSize=0.1, seed=1).fit(df)
    path = str(tmp_path / "gbt")
    model.save(path)
    paths = leaf_paths(nodes_from_mllib(spark, path), dict(enumerate(model.treeWeights)))
    nodes = nodes_from_mllib(spark, path)
    weights = model.treeWeights

    def value(xr, subset):
        total = 0.0
        for t, tn in nodes.groupby("tree"):
            by = {int(r.id): r for r in tn.itertuples(index=False)}

            def walk(nid):
                nd = by[nid]
                if nd.left < 0:
                    return nd.value
                if int(nd.feature) in subset:
                    return walk(int(nd.left) if xr[int(nd.feature)] <= nd.threshold else int(nd.right))
                lc, rc = by[int(nd.left)], by[int(nd.right)]
                return (lc.cover * walk(int(nd.left)) + rc.cover * walk(int(nd.right))) / nd.cover
            total += weights[t] * walk(0)
        return total

    sample = x[:12]
    phi, pred = shap_matrix(sample, paths, 4)
    mllib = [r.prediction for r in model.transform(
        spark.createDataFrame([(Vectors.dense(r),) for r in sample], ["x"])).collect()]
    assert np.allclose(pred, mllib, atol=1e-10)
    for row, ph in zip(sample, phi):
        assert np.allclose(ph, brute_force_shap(value, row, 4), atol=1e-10)
    assert np.allclose(phi.sum(axis=1) + expected_value(paths), pred, atol=1e-10)


def test_elastic_net_on_more_features_than_a_gram_matrix_could_hold(spark):
    rng = np.random.default_rng(3)
    z = rng.normal(size=(60, 9000))
    y = 3 * z[:, 17] - 2 * z[:, 8500] + rng.normal(0, 0.1, 60)
    df = spark.createDataFrame([(r.tolist(), float(t)) for r, t in zip(z, y)], "z array<double>, yield double")
    fit = fit_elastic_net(df, "z", "yield", 9000, alpha=1.0)
    w = np.array(fit.coefficients)
    grad = (z - z.mean(axis=0)).T @ (y - fit.intercept - z @ w) / 60 - 0.5 * w
    used = w != 0
    assert used[17] and used[8500] and not used.all()
    assert np.allclose(grad[used], 0.5 * np.sign(w[used]), atol=1e-7)
    assert np.abs(grad[~used]).max() <= 0.5 + 1e-7
    first = df.limit(1).select(fit.predict(F.col("z")).alias("p"), "z").first()
    assert first.p == pytest.approx(fit.intercept + np.array(first.z) @ w)


def test_boosted_trees_and_their_attributions(spark, data_dir):
    md, bt = M._fitted(spark, data_dir)
    trees = M.tree_summary(spark, bt).collect()
    assert len(trees) == 100 and {t.weight for t in trees} == {0.1}
    used = {f for t in trees for f in t.split_features}
    samples = {}
    for r in M.attributions(md, bt).collect():
        samples.setdefault(r.sample_id, []).append(r)
        assert r.feature in used or r.shap == 0
    for rows in samples.values():
        assert rows[0].base_value + sum(r.shap for r in rows) == pytest.approx(rows[0].prediction, rel=1e-9)
    lowest = M.lowest_attribution(M.mean_attributions(md, bt)).orderBy("rank").collect()
    assert [r.shap_avg for r in lowest] == sorted(r.shap_avg for r in lowest)


def test_candidates_from_two_csv_files(spark, tmp_path):
    # Made-up samples: yield falls with the first species and ignores the second.
    from verdant.sources.readers import read_csv
    from verdant.sources.schemas import BY_TABLE
    names = BY_TABLE["sample_metadata"].fieldNames()
    ids = [f"S{i}" for i in range(40)]
    value = lambda c, i: {"sample_id": ids[i], "yield_location": f'"{90 - 10 * (i % 4)},L1"',
                          "location_lat": "1.5", "location_lng": "2.5"}.get(c, "a")
    (tmp_path / "meta.csv").write_text("\n".join(
        [",".join(names)] + [",".join(value(c, i) for c in names) for i in range(40)]))
    (tmp_path / "counts.csv").write_text("\n".join([
        ",".join(["", *ids]), ",".join(["BACT_low", *(str(i % 4) for i in range(40))]),
        ",".join(["BACT_none", *["7"] * 40])]))
    meta = read_csv(spark, str(tmp_path / "meta.csv"), BY_TABLE["sample_metadata"])
    cells = FT.wide_matrix_cells(spark.read.option("header", True).csv(str(tmp_path / "counts.csv")))
    rows = M.candidate_list_job(meta, cells).collect()
    assert {r.feature for r in rows} == {"BACT_low", "BACT_none"} and rows[0].en_r2 > 0.9
