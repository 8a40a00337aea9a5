"""Model jobs against closed-form and brute-force computations on small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import models as MD
from quarry.plans.parcels import MODEL_FEATURES, model_table
from tests.sqlcheck import assert_same, duck


def _model_rows(sf):
    return duck(sf).sql(MD.MODEL_TABLE_SQL + " SELECT * FROM m ORDER BY parcelid").fetchall()


def _ols(X, y):
    A = np.column_stack([np.ones(len(X)), X])
    return np.linalg.lstsq(A, y, rcond=None)[0]


@pytest.mark.parametrize("fn,sql", [(MD.feature_scale_unit_variance, MD.FEATURE_SCALE_UNIT_VARIANCE_SQL),
                                    (MD.feature_scale_zscore, MD.FEATURE_SCALE_ZSCORE_SQL),
                                    (MD.knn_regression, MD.KNN_REGRESSION_SQL)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, rel=1e-7)


def test_linear_fit_matches_closed_form(spark, sf):
    rows = _model_rows(sf)
    X = np.array([r[1:6] for r in rows]); y = np.array([r[6] for r in rows])
    beta = _ols(X, y)
    got = {r["term"]: r["coefficient"] for r in MD.linear_regression_fit(spark, sf).collect()}
    want = dict(zip(["intercept"] + MODEL_FEATURES, beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-9)
    metrics = MD.regression_metrics_report(spark, sf).first()
    pred = np.column_stack([np.ones(len(X)), X]) @ beta
    assert metrics["mae"] == pytest.approx(np.mean(np.abs(y - pred)), rel=1e-6)
    assert metrics["rmse"] == pytest.approx(np.sqrt(metrics["mse"]), rel=1e-12)


def test_cross_validation_matches_closed_form(spark, sf):
    rows = _model_rows(sf)
    X = np.array([r[1:6] for r in rows]); y = np.array([r[6] for r in rows])
    n = len(rows); q, rem = divmod(n, 10)
    sizes = [q + 1 if i < rem else q for i in range(10)]
    bounds = np.cumsum([0] + sizes)
    want = []
    for f in range(10):
        te = np.arange(bounds[f], bounds[f + 1]); tr = np.setdiff1d(np.arange(n), te)
        b = _ols(X[tr], y[tr])
        p = np.column_stack([np.ones(len(te)), X[te]]) @ b
        want.append(1 - np.sum((y[te] - p) ** 2) / np.sum((y[te] - y[te].mean()) ** 2))
    got = {r["fold"]: r["r2"] for r in MD.cross_validate_linear(spark, sf).collect()}
    for f in range(10):
        assert got[f + 1] == pytest.approx(want[f], abs=1e-6)
    assert got[0] == pytest.approx(np.mean(want), abs=1e-6)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_unsold_parcels_equal_the_closed_form(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = {r.parcelid: r.predicted for r in MD.unsold_parcel_estimates(spark, root, str(tmp_path)).collect()}
    sold = _model_rows(root)
    b = _ols(np.array([r[1:6] for r in sold]), np.array([r[6] for r in sold]))
    properties = duck(root).sql("SELECT parcelid, bathroomcnt, bedroomcnt, latitude, longitude, rawcensustractandblock "
                                "FROM properties").fetchall()
    assert set(got) == {r[0] for r in properties} - {r[0] for r in sold} and len(got) > 50
    for parcel, *x in properties:
        if parcel in got:
            assert got[parcel] == pytest.approx(b[0] + np.dot(b[1:], x), abs=1e-6)


def test_trees_and_boosting_invariants(spark, sf):
    rows = _model_rows(sf)
    y = np.array([r[6] for r in rows])
    dt = MD.decision_tree_fit(spark, sf).first()
    assert dt["depth"] <= 30 and dt["n_leaves"] <= len(rows) and dt["train_mse"] <= y.var() + 1e-12
    gb = [r["train_mse"] for r in MD.gradient_boosting_fit(spark, sf, rounds=20).orderBy("round").collect()]
    assert all(b <= a + 1e-12 for a, b in zip(gb, gb[1:])) and gb[0] < y.var()
    ab = MD.adaboost_r2_fit(spark, sf, rounds=5).collect()
    assert [r["round"] for r in ab] == list(range(1, len(ab) + 1))
    for r in ab:
        assert 0 <= r["avg_loss"] < 0.5 and r["beta"] == pytest.approx(r["avg_loss"] / (1 - r["avg_loss"]), abs=1e-9)


def test_tournament_keeps_its_full_forest_in_a_table(spark, sf):
    table = model_table(spark, sf)
    model = MD._fit_named("random_forest", table, MODEL_FEATURES, None)
    assert model.subtrees.count() >= 100 and len(model.top.number) < 1_000 < model.size()[1]
    scored = model.transform(table).select("logerror", "prediction").collect()
    y = np.array([r.logerror for r in scored])
    assert len(y) == table.count() and np.mean([(r.logerror - r.prediction) ** 2 for r in scored]) < 0.5 * y.var()


def test_cv_tournament_linear_and_knn(spark, sf):
    rows = {r["model"]: r for r in MD.cv_model_tournament(spark, sf).collect()}
    assert set(rows) == set(MD.CV_MODELS) and sum(r["winner"] for r in rows.values()) == 1
    lin = [r["r2"] for r in MD.cross_validate_linear(spark, sf).collect() if r["fold"] == 0][0]
    assert rows["linear_regression"]["mean_r2"] == pytest.approx(lin, abs=1e-9)
    # Brute-force k-NN with per-fold z-scores.
    data = _model_rows(sf)
    X = np.array([r[1:6] for r in data]); y = np.array([r[6] for r in data]); ids = np.array([r[0] for r in data])
    n = len(data); q, rem = divmod(n, 10)
    bounds = np.cumsum([0] + [q + 1 if i < rem else q for i in range(10)])
    r2s = []
    for f in range(10):
        te = np.arange(bounds[f], bounds[f + 1]); tr = np.setdiff1d(np.arange(n), te)
        m, s = X[tr].mean(0), X[tr].std(0); s[s == 0] = 1
        Ztr, Zte = (X[tr] - m) / s, (X[te] - m) / s
        preds = []
        for z in Zte:
            d = ((Ztr - z) ** 2).sum(1)
            order = np.lexsort((ids[tr], d))[:5]
            preds.append(y[tr][order].mean())
        preds = np.array(preds)
        r2s.append(1 - np.sum((y[te] - preds) ** 2) / np.sum((y[te] - y[te].mean()) ** 2))
    assert rows["knn"]["mean_r2"] == pytest.approx(np.mean(r2s), abs=1e-6)


def test_random_forest_and_report(spark, sf):
    rf = MD.random_forest_fit(spark, sf, trees=20).first()
    assert rf["n_trees"] == 20 and rf["test_mae"] >= 0
    rep = MD.regression_report(spark, sf).first()
    assert rep["n_train"] + rep["n_test"] == model_table(spark, sf).count()
    assert rep["rmse"] == pytest.approx(np.sqrt(rep["mse"]), rel=1e-9) and rep["mse"] >= rep["mae"] ** 2 - 1e-15


def test_linear_model_summary_rows(spark, sf):
    rows = {r["name"]: r["value"] for r in MD.linear_model_summary(spark, sf).collect()}
    assert "coef:intercept" in rows and "param:regParam" in rows and rows["param:solver"] == "'normal'"


def test_boosting_starts_from_the_mean_and_takes_a_tenth_of_each_tree(spark):
    from quarry.ml.boosting import fit_boosted_trees
    # One split explains the label whole, so each round leaves nine tenths of the error.
    df = spark.createDataFrame([(float(k % 2), 4.0 * (k % 2) + 1) for k in range(40)], "x double, y double")
    model = fit_boosted_trees(df, ["x"], "y", rounds=3)
    assert model.start == 3.0
    assert [round(v, 9) for v in model.train_mse] == [round(4 * 0.81 ** k, 9) for k in (1, 2, 3)]
    got = {r.x: round(r.prediction, 9) for r in model.transform(df).collect()}
    assert got == {0.0: round(3 - 2 * (1 - 0.729), 9), 1.0: round(3 + 2 * (1 - 0.729), 9)}
