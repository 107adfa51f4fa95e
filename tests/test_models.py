"""Planted-signal and invariant checks of the modelling and preparation operators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators import features, models, sampling


def test_regression_fill_small_case(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, None), (4.0, 9.0)], "x double, y double")
    filled, report = features.regression_fill(df, ["x", "y"])
    assert sorted(r["y"] for r in filled.collect()) == pytest.approx([3.0, 5.0, 7.0, 9.0])
    assert report[1]["filled"] and report[1]["predictors"] == "x"


def test_lasso_path_meets_optimality_conditions(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 0.1 * rng.normal(size=400) + 5
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "PlotID long, x0 double, x1 double, x2 double, x3 double, y double")
    folded = sampling.assign_folds(df, "PlotID", k=5)
    moments = models.fold_moments(folded, 4)
    fit = models.lasso_cv(moments, n_alphas=50)
    b = fit["coefficients"]
    assert b[0] == pytest.approx(3, abs=0.1) and b[1] == pytest.approx(-2, abs=0.1)
    assert abs(b[2]) < 0.05 and abs(b[3]) < 0.05
    xc, yc = x - x.mean(axis=0), y - y.mean()
    grad = xc.T @ (yc - xc @ b) / len(y)
    for j in range(4):
        if b[j] != 0:
            assert grad[j] == pytest.approx(fit["alpha"] * np.sign(b[j]), abs=1e-4)
        else:
            assert abs(grad[j]) <= fit["alpha"] + 1e-6


def test_splits_are_exact_and_independent_of_partitioning(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "PlotID").withColumn("label", (F.col("PlotID") % 3).cast("int"))
    a = {r["PlotID"]: r["split"] for r in sampling.stratified_split(df, "PlotID", "label").collect()}
    b = {r["PlotID"]: r["split"] for r in sampling.stratified_split(df.repartition(7), "PlotID", "label").collect()}
    assert a == b
    for label in range(3):
        members = [k for k in a if k % 3 == label]
        assert sum(a[k] == "test" for k in members) == int(np.floor(0.2 * len(members) + 0.5))
    folds = [r["fold"] for r in sampling.assign_folds(df.limit(1096), "PlotID", k=5).collect()]
    assert sorted(np.bincount(folds)[1:].tolist(), reverse=True) == [220, 219, 219, 219, 219]


def test_plot_weather_clusters_cover_every_complete_plot(spark):
    from tests.conftest import data_root
    from trialframe.plans import modelling
    from trialframe.plans.fusion import fused_inputs

    root = data_root("sf0.01")
    out = modelling.plot_weather_clusters(spark, root).collect()
    complete = fused_inputs(spark, root).dropna(subset=list(modelling.PLOT_CLUSTER_FEATURES)).count()
    assert sorted(r["cluster"] for r in out) == [0, 1, 2]
    assert sum(r["n"] for r in out) == complete
    assert all(r["mean_kg_per_plot"] is not None for r in out)


def test_soil_plot_weight_models_score_both_models_on_the_same_plots(spark):
    from tests.conftest import data_root
    from trialframe.plans import modelling

    out = {r["model"]: r for r in modelling.soil_plot_weight_models(spark, data_root("sf0.01")).collect()}
    assert set(out) == {"random_forest", "lasso_cv"}
    assert out["random_forest"]["n_test"] == out["lasso_cv"]["n_test"] > 0
    for r in out.values():
        assert r["mse"] >= 0 and r["rmse"] == pytest.approx(r["mse"] ** 0.5)
        assert r["r2"] is None or r["r2"] <= 1.0


def test_forests_find_a_deep_interaction(spark):
    from pyspark.ml.linalg import Vectors
    from trialframe.plans import modelling

    # The first feature that is 0 decides the value, whatever follows it.
    draw, depth, rows = np.random.default_rng(5), 14, []
    for first in range(depth):
        for _ in range(60):
            x = [1.0] * first + [0.0] + draw.integers(0, 2, depth - first - 1).astype(float).tolist()
            rows.append((Vectors.dense(x), float(first * 5 % depth)))
    df = spark.createDataFrame(rows, ["features", "GrainYield_gm2"])

    def error(**limits):
        predicted = modelling._forest(trees=10, **limits).fit(df).transform(df)
        return predicted.agg(F.avg(F.abs(F.col("prediction") - F.col("GrainYield_gm2")))).first()[0]

    assert error() < 0.1 < 0.5 < error(depth=5)


def test_planted_signals_come_first(spark, monkeypatch):
    """The one predictor that yield depends on leads the importances, the shortlist and the lasso."""
    from trialframe.plans import modelling

    draw = np.random.default_rng(6)
    x = draw.normal(size=(600, 3))
    rows = [(i, *map(float, r), float(200 + 30 * r[1] + draw.normal()), "test" if i % 5 == 0 else "train", "xy"[i % 2]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "PlotID long, Boron double, Zinc double, Copper double, GrainYield_gm2 double, split string, State string")
    monkeypatch.setattr(modelling, "yield_rows", lambda *_: df)
    monkeypatch.setattr(modelling, "YIELD_NUMERIC", ("Boron", "Zinc", "Copper"))
    monkeypatch.setattr(modelling, "YIELD_CATEGORICAL", ("State",))
    monkeypatch.setattr(modelling._fit_yield, "__defaults__", (("Boron", "Zinc", "Copper"), ("State",), True))
    top = modelling.feature_importance_table(spark, "").first()
    assert top.feature == "Zinc" and top.importance > 0.9
    linear = {r.name: r.value for r in modelling.linear_yield_model(spark, "").collect()}
    assert linear["Zinc"] == pytest.approx(30 * x[np.arange(600) % 5 != 0, 1].std(), rel=0.02) and linear["r2"] > 0.95
    assert abs(linear["Boron"]) < 1 > abs(linear["State_y"])
    short = {r.feature: (r.in_forest, r.in_lasso) for r in modelling.feature_shortlist(spark, "", k=1).collect()}
    assert short == {"Zinc": (True, True)}


def test_weighted_logistic_model_finds_rare_classes(spark):
    from pyspark.ml.linalg import Vectors
    from trialframe.plans import modelling

    draw = np.random.default_rng(7)
    labels = [0] * 500 + [1] * 30
    rows = [(float(k), Vectors.dense([3.0 * k + draw.normal(), draw.normal()])) for k in labels]
    df = spark.createDataFrame(rows, ["label", "features"])
    found = modelling._fit_logistic(df).transform(df).groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()
    assert len(found) == 2 and min(r[1] for r in found) > 0.85
