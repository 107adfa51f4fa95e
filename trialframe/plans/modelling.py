"""Yield and frost-damage models, cultivar clustering, scenario search and the
three end-to-end analyses built on the fused trial table.

Model inputs are written once per run (a reliable checkpoint), so iterative
fits re-read stored rows instead of re-parsing weather files, and a lost
executor does not replay the whole fusion. Splits use the seeded hash of the
plot id, so train and test sets do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable
from trialframe.operators import clustering, features, metrics, models, sampling, scenarios, stats, tuning
from trialframe.operators.boosting import SoftmaxBoosting
from trialframe.operators.forest import Forest
from trialframe.operators.network import Network
from trialframe.operators.preparation import TableFeatures
from trialframe.plans.fusion import (
    ENVIRONMENT_FEATURES,
    SOIL_CHEMISTRY,
    WEATHER_SUMMARY,
    feature_bounds,
    fitted_bounds,
    fused_inputs,
    usable_yield,
)
from trialframe.plans.stability import trial_yield_means
from trialframe.session import checkpoint_dir, output_dir
from trialframe.sources.sinks import write_tables
from trialframe.sources.tables import distinct_rows, plots, spread

YIELD_NUMERIC = (*WEATHER_SUMMARY, *SOIL_CHEMISTRY, "rain_total", "GPSCoordsLatitude", "GPSCoordsLongitude")
YIELD_CATEGORICAL = ("State", "METAnalysisMegaRegion")
FROST_NUMERIC = (
    "AnthesisYearday", "Flowering50", "HeightCm", "Establishment", "LodgingScore", "GPSCoordsLatitude",
    "GPSCoordsLongitude", "Avg_Temp_Min", "Avg_Temp_Max", "Total_Rain", "rain_total",
)
FROST_CATEGORICAL = ("State", "METAnalysisMegaRegion")
FROST_CLASSES = [1, 2, 3, 4]
# Plot columns of the two model tables; the rest, long comments among it, is never read.
YIELD_PLOT_COLUMNS = ["CultivarID", "GrainYield_gm2", "GPSCoordsLatitude", "GPSCoordsLongitude", *YIELD_CATEGORICAL]
FROST_PLOT_COLUMNS = [
    "FrostDamage", "AnthesisYearday", "Flowering50", "HeightCm", "Establishment", "LodgingScore", "GPSCoordsLatitude",
    "GPSCoordsLongitude", *FROST_CATEGORICAL,
]


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint model inputs, spread over the cluster so iterative fits use every core."""
    checkpoint_dir(df.sparkSession)
    return spread(df).checkpoint()


def yield_rows(spark: SparkSession, root: str, fused: DataFrame | None = None) -> DataFrame:
    """Fused plots with a plausible yield and a train/test split, stored for repeated fits.

    ``fused`` is an already built fused table, when the caller has one.
    """
    fused = usable_yield(fused if fused is not None else fused_inputs(spark, root, YIELD_PLOT_COLUMNS, present="GrainYield_gm2"))
    return _stored(sampling.holdout_split(fused, "PlotID", test=0.2))


def frost_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fused plots with a frost class 1-4, ``label`` 0..3, and a stratified 80/20 split, stored."""
    fused = fused_inputs(spark, root, FROST_PLOT_COLUMNS, present="FrostDamage").where(col("FrostDamage").isin(1.0, 2.0, 3.0, 4.0))
    fused = fused.withColumn("frost_class", col("FrostDamage").cast("int"))
    fused = fused.withColumn("label", features.label_to_index("frost_class", FROST_CLASSES))
    return _stored(sampling.stratified_split(fused, "PlotID", "frost_class", test=0.2))


def _long(spark: SparkSession, rows: list[tuple[str, str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(k, n, None if v is None else float(v)) for k, n, v in rows],
                                 "kind string, name string, value double")


def _regression_report(pred: DataFrame, label: str = "GrainYield_gm2") -> list[tuple]:
    m = metrics.regression_metrics(pred, label, "prediction").first()
    return [("metric", "n_test", m["n"]), ("metric", "r2", m["r2"]), ("metric", "mse", m["mse"]), ("metric", "rmse", m["rmse"])]


def _fit_yield(rows: DataFrame, estimator, numeric=YIELD_NUMERIC, categorical=YIELD_CATEGORICAL, scale=True):
    num = models.usable_columns(rows.where(F.col("split") == "train"), numeric)
    model = Pipeline(stages=[TableFeatures(num, categorical, scale), estimator]).fit(rows.where(F.col("split") == "train"))
    return model, model.stages[0].names


def linear_yield_model(spark: SparkSession, root: str) -> DataFrame:
    """OLS of grain yield on prepared weather, soil, rain and location features, with held-out metrics.

    Each category's first level is the one that its other levels are compared with.
    """
    rows = yield_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    num = models.usable_columns(train, YIELD_NUMERIC)
    prep = TableFeatures(num, YIELD_CATEGORICAL).fit(train)
    slots = [(i, n) for i, n in enumerate(prep.names) if n not in prep.first_levels]
    slicer = VectorSlicer(inputCol="features", outputCol="design", indices=[i for i, _ in slots])
    lr = LinearRegression(featuresCol="design", labelCol="GrainYield_gm2", solver="normal")
    fitted = lr.fit(slicer.transform(prep.transform(train)))
    model = PipelineModel(stages=[prep, slicer, fitted])
    out = [("coefficient", n, v) for (_, n), v in zip(slots, fitted.coefficients.toArray(), strict=True)]
    out.append(("coefficient", "intercept", fitted.intercept))
    out += _regression_report(model.transform(rows.where(F.col("split") == "test")))
    return _long(spark, out)


def _forest(trees: int = 100, depth: int = models.FULL_DEPTH, label: str = "GrainYield_gm2") -> Forest:
    return Forest(label=label, trees=trees, depth=depth)


def forest_yield_model(spark: SparkSession, root: str) -> DataFrame:
    """Random forest regression of grain yield (100 trees, all features per split): metrics and importances."""
    rows = yield_rows(spark, root)
    model, names = _fit_yield(rows, _forest(), scale=False)
    out = _regression_report(model.transform(rows.where(F.col("split") == "test")))
    imp = model.stages[-1].featureImportances.toArray()
    out += [("importance", n, v) for n, v in sorted(zip(names, imp, strict=True), key=lambda t: (-t[1], t[0]))]
    return _long(spark, out)


def feature_importance_table(spark: SparkSession, root: str) -> DataFrame:
    """Named impurity importances of the yield forest, largest first."""
    rows = yield_rows(spark, root)
    model, names = _fit_yield(rows, _forest(), scale=False)
    return models.importances_table(spark, names, model.stages[-1].featureImportances)


def _lasso(rows: DataFrame) -> tuple[dict, list[str]]:
    train = rows.where(F.col("split") == "train")
    num = models.usable_columns(train, YIELD_NUMERIC)
    design, _ = models.standardised_design(train.select("PlotID", "GrainYield_gm2", *num), num, "GrainYield_gm2")
    folded = sampling.assign_folds(design, "PlotID", k=5)
    moments = models.fold_moments(folded, len(num))
    return models.lasso_cv(moments, n_alphas=100), num


def lasso_cv_yield(spark: SparkSession, root: str) -> DataFrame:
    """Lasso of yield on standardised features, penalty chosen by 5-fold CV over 100 log-spaced values."""
    fit, names = _lasso(yield_rows(spark, root))
    best = int(np.argmin(fit["cv_mse"]))
    out = [("penalty", "alpha", fit["alpha"]), ("metric", "cv_mse", fit["cv_mse"][best]),
           ("coefficient", "intercept", fit["intercept"])]
    order = sorted(zip(names, fit["coefficients"], strict=True), key=lambda t: (-abs(t[1]), t[0]))
    out += [("coefficient", n, v) for n, v in order]
    return _long(spark, out)


# Topsoil measures used to explain plot weight.
SOIL_WEIGHT_FEATURES = ("Organic_Carbon", "Copper", "Manganese", "Boron")


def soil_plot_weight_models(spark: SparkSession, root: str) -> DataFrame:
    """Random forest and cross-validated lasso of kg per plot on four topsoil measures, scored on held-out plots.

    Plots with all four measures and a plot weight are split 80/20 by the
    seeded hash of PlotID. The forest has 100 trees; the lasso penalty is
    chosen by five-fold CV on standardised training features. Both models'
    test predictions are scored together: plots, R squared, MSE and RMSE.
    """
    usable = is_usable("KgPerPlot")
    for c in SOIL_WEIGHT_FEATURES:
        usable = usable & is_usable(c)
    rows = fused_inputs(spark, root, ["KgPerPlot"], present="KgPerPlot").where(usable).select("PlotID", *SOIL_WEIGHT_FEATURES, "KgPerPlot")
    rows = _stored(sampling.holdout_split(rows, "PlotID", test=0.2))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    names = list(SOIL_WEIGHT_FEATURES)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    forest = _forest(label="KgPerPlot")
    forest_model = Pipeline(stages=[assembler, forest]).fit(train)
    forest_pred = forest_model.transform(test).select(F.lit("random_forest").alias("model"), "KgPerPlot", "prediction")
    design, fitted = models.standardised_design(train.select("PlotID", "KgPerPlot", *names), names, "KgPerPlot")
    fit = models.lasso_cv(models.fold_moments(sampling.assign_folds(design, "PlotID", k=5), len(names)))
    lasso_value = F.lit(float(fit["intercept"]))
    for c, b in zip(names, fit["coefficients"], strict=True):
        mean, sd = fitted["scaling"][c]
        lasso_value = lasso_value + F.lit(float(b)) * (F.col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0)
    lasso_pred = test.select(F.lit("lasso_cv").alias("model"), "KgPerPlot", lasso_value.alias("prediction"))
    scored = metrics.regression_metrics(forest_pred.unionByName(lasso_pred), "KgPerPlot", "prediction", by=["model"])
    return scored.select("model", F.col("n").alias("n_test"), "r2", "mse", "rmse")


def feature_shortlist(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Distinct union of the forest's and the lasso's k strongest numeric features, sorted by name."""
    rows = yield_rows(spark, root)
    model, names = _fit_yield(rows, _forest(), categorical=(), scale=False)
    imp = sorted(zip(names, model.stages[-1].featureImportances.toArray(), strict=True), key=lambda t: (-t[1], t[0]))
    fit, lnames = _lasso(rows)
    coef = sorted(zip(lnames, fit["coefficients"], strict=True), key=lambda t: (-abs(t[1]), t[0]))
    forest_top = {n for n, _ in imp[:k]}
    lasso_top = {n for n, _ in coef[:k]}
    table = [(n, n in forest_top, n in lasso_top) for n in sorted(forest_top | lasso_top)]
    return spark.createDataFrame(table, "feature string, in_forest boolean, in_lasso boolean")


def hyperparameter_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Settings of the yield forest tried on growing samples of the training rows, with their validation RMSE and the chosen one.

    Only the better third of the settings goes on to a sample three times as large.
    """
    rows = yield_rows(spark, root)
    train = sampling.holdout_split(rows.where(F.col("split") == "train").drop("split", "h"), "PlotID", test=0.25, seed=7)
    num = models.usable_columns(train, YIELD_NUMERIC)
    prep_model = TableFeatures(num, YIELD_CATEGORICAL, scale=False).fit(train.where(F.col("split") == "train"))
    prepared = _stored(prep_model.transform(train).select("PlotID", "split", "features", "GrainYield_gm2"))
    rf = _forest()
    grid = ParamGridBuilder().addGrid(rf.numTrees, [20, 60]).addGrid(rf.maxDepth, [5, 10, models.FULL_DEPTH]).build()
    evaluator = RegressionEvaluator(labelCol="GrainYield_gm2", predictionCol="prediction", metricName="rmse")
    trials = tuning.successive_halving(rf, grid, prepared.where(F.col("split") == "train"), prepared.where(F.col("split") == "test"),
                                       evaluator, "PlotID")
    table = [(grid[t["setting"]][rf.numTrees], grid[t["setting"]][rf.maxDepth], t["share"], t["score"], t["chosen"]) for t in trials]
    return spark.createDataFrame(table, "num_trees int, max_depth int, row_share double, validation_rmse double, chosen boolean")


# ---------------------------------------------------------------------------
# Frost damage classifiers.


def _class_weights(train: DataFrame) -> DataFrame:
    w = stats.class_weights(train, "label").select("label", F.col("weight").alias("w"))
    return train.join(F.broadcast(w), "label")  # at most one row per frost class


def _frost_prep(train: DataFrame):
    num = models.usable_columns(train, FROST_NUMERIC)
    return TableFeatures(num, FROST_CATEGORICAL).fit(train)


def _report(pred: DataFrame, name: str) -> DataFrame:
    decoded = pred.select(
        F.col("frost_class").alias("truth"),
        features.index_to_label("prediction", FROST_CLASSES).alias("pred"),
    )
    return metrics.classification_report(decoded, "truth", "pred", FROST_CLASSES).select(F.lit(name).alias("model"), "*")


def _frost_split(spark: SparkSession, root: str):
    rows = frost_rows(spark, root)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    prep = _frost_prep(train)
    return prep, prep.transform(train), prep.transform(test)


def _fit_logistic(train: DataFrame):
    weighted = _class_weights(train)
    n = weighted.agg(F.sum("w")).first()[0]
    lr = LogisticRegression(family="multinomial", regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                            maxIter=2000, weightCol="w", featuresCol="features", labelCol="label")
    return lr.fit(weighted)


def frost_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression of frost class (L2, C = 1, balanced weights): test-set report."""
    _, train, test = _frost_split(spark, root)
    return _report(_fit_logistic(train).transform(test), "logistic")


def _frost_forest() -> Forest:
    return Forest(trees=300, depth=models.FULL_DEPTH, classes=len(FROST_CLASSES), root_features=True)


def frost_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gini random forest of frost class (300 trees, square-root feature sampling): test-set report."""
    _, train, test = _frost_split(spark, root)
    return _report(_frost_forest().fit(train).transform(test), "random_forest")


def frost_boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees of frost class, up to 1,000 rounds, stopped once a validation split hasn't improved for 30: test-set report."""
    _, train, test = _frost_split(spark, root)
    train = sampling.stratified_split(train.drop("split", "h"), "PlotID", "frost_class", test=0.25, seed=7)
    train = train.withColumn("validation", F.col("split") == "test")
    return _report(SoftmaxBoosting(key="PlotID").fit(train).transform(test), "boosted_trees")


def frost_mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Neural network (two hidden layers of 256 and 128, softmax output, balanced class weights) of frost class: test-set report."""
    _, train, test = _frost_split(spark, root)
    net = Network(weight="w", key="PlotID", classes=len(FROST_CLASSES))
    return _report(net.fit(_class_weights(train)).transform(test), "neural_network")


def saved_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Frost plots scored by a saved and reloaded logistic pipeline: true, predicted and class probabilities."""
    rows = frost_rows(spark, root)
    train = rows.where(F.col("split") == "train")
    prep = _frost_prep(train)
    logistic = _fit_logistic(prep.transform(train))
    path = output_dir(spark, "frost_model")
    PipelineModel(stages=[prep, logistic]).save(path)
    loaded = PipelineModel.load(path)
    scored = loaded.transform(rows)
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "PlotID",
        F.col("frost_class").alias("true"),
        features.index_to_label("prediction", FROST_CLASSES).alias("pred"),
        *[probs[i].alias(f"prob_{k}") for i, k in enumerate(FROST_CLASSES)],
    )


# ---------------------------------------------------------------------------
# Cultivar clustering.

_STATS = ["mean_yield", "sd_yield", "cv"]


def _cultivar_yields(spark: SparkSession, root: str) -> DataFrame:
    """Plausible yields of distinct plots; weather, soil and rain have no part in them."""
    return usable_yield(distinct_rows(plots(spark, root), ["PlotID", "CultivarID", "GrainYield_gm2"]))


def cultivar_statistics(spark: SparkSession, root: str, value: DataFrame | None = None) -> DataFrame:
    """Per cultivar: plots, mean, sample deviation and CV of yield, z-scored (cultivars with a deviation)."""
    rows = value if value is not None else _cultivar_yields(spark, root)
    g = stats.group_stats(rows.where(F.col("CultivarID").isNotNull()), ["CultivarID"], "GrainYield_gm2")
    g = g.where(F.col("sd_yield").isNotNull() & F.col("cv").isNotNull())
    return features.standardise(g, _STATS, names=[f"z_{c}" for c in _STATS], ddof=0)


def cultivar_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """K-means (k = 4) of standardised cultivar yield statistics, clusters numbered by mean yield."""
    z = cultivar_statistics(spark, root)
    out = clustering.kmeans_clusters(z, [f"z_{c}" for c in _STATS], k=4, order_by=0)
    return out.select("CultivarID", "n", *_STATS, "cluster")


# Season weather, plant height and plot weight: the inputs of the plot-level clustering.
PLOT_CLUSTER_FEATURES = ("Avg_Temp_Max", "Total_Rain", "Avg_RHMaxT", "HeightCm", "Total_Evap", "KgPerPlot")


def plot_weather_clusters(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """K-means (k = 3) of plots on standardised season weather, height and kg per plot.

    Plots missing any of the six values are left out. Clusters are numbered
    0.. by their centre's kg per plot; each row gives a cluster's plots, its
    mean kg per plot and the mean of every input in original units.
    """
    usable = None
    for c in PLOT_CLUSTER_FEATURES:
        usable = is_usable(c) if usable is None else usable & is_usable(c)
    rows = _stored(fused_inputs(spark, root, ["HeightCm", "KgPerPlot"], present="KgPerPlot").where(usable).select("PlotID", *PLOT_CLUSTER_FEATURES))
    zs = [f"z_{c}" for c in PLOT_CLUSTER_FEATURES]
    z = features.standardise(rows, PLOT_CLUSTER_FEATURES, names=zs)
    clustered = clustering.kmeans_clusters(z, zs, k=k, order_by=PLOT_CLUSTER_FEATURES.index("KgPerPlot"))
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("KgPerPlot").alias("mean_kg_per_plot"),
        *[F.avg(c).alias(f"mean_{c}") for c in PLOT_CLUSTER_FEATURES if c != "KgPerPlot"],
    )


def cultivar_pca(spark: SparkSession, root: str) -> DataFrame:
    """First two principal component scores of standardised cultivar statistics, with k-means labels."""
    z = cultivar_statistics(spark, root)
    zs = [f"z_{c}" for c in _STATS]
    labelled = clustering.kmeans_clusters(z, zs, k=4, order_by=0)
    return clustering.pca_scores(labelled, zs, k=2).select("CultivarID", "cluster", "pc1", "pc2")


def cultivar_hierarchical_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Divisive clustering of cultivars (bisecting k-means, k = 4), then yield CV per cluster."""
    rows = _cultivar_yields(spark, root)
    z = cultivar_statistics(spark, root, rows)
    labels = clustering.bisecting_clusters(z, [f"z_{c}" for c in _STATS], k=4).select("CultivarID", "cluster")
    per = rows.join(labels, "CultivarID")
    g = stats.group_stats(per, ["cluster"], "GrainYield_gm2")
    cultivars = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cultivars"))
    return g.join(cultivars, "cluster").select("cluster", "cultivars", "n", "mean_yield", "sd_yield", "cv")


def trial_density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """One-dimensional DBSCAN (radius 0.3, five points) of trial mean yields."""
    means = trial_yield_means(spark, root)
    return clustering.density_clusters_1d(means, "TrialCode", "mean_yield", eps=0.3, min_points=5)


TRIAL_DENSITY_CLUSTERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
p AS (SELECT TrialCode, avg(GrainYield_gm2) AS v FROM d
      WHERE TrialCode IS NOT NULL AND GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2) GROUP BY TrialCode),
c AS (SELECT *, count(*) OVER (ORDER BY v RANGE BETWEEN 0.3 PRECEDING AND 0.3 FOLLOWING) >= 5 AS core FROM p),
cv AS (SELECT DISTINCT v FROM c WHERE core),
s AS (SELECT v, CASE WHEN lag(v) OVER (ORDER BY v) IS NULL OR v - lag(v) OVER (ORDER BY v) > 0.3 THEN 1 ELSE 0 END AS st FROM cv),
cl AS (SELECT v, sum(st) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) - 1 AS cluster FROM s),
b AS (SELECT c.TrialCode, c.v, c.core,
        (SELECT max(cl.v) FROM cl WHERE cl.v <= c.v AND cl.v >= c.v - 0.3) AS down,
        (SELECT min(cl.v) FROM cl WHERE cl.v >= c.v AND cl.v <= c.v + 0.3) AS up FROM c)
SELECT b.TrialCode, b.v AS mean_yield, CAST(CASE
  WHEN b.core THEN (SELECT cluster FROM cl WHERE cl.v = b.v)
  WHEN b.down IS NULL AND b.up IS NULL THEN -1
  WHEN b.up IS NULL OR (b.down IS NOT NULL AND b.v - b.down <= b.up - b.v) THEN (SELECT cluster FROM cl WHERE cl.v = b.down)
  ELSE (SELECT cluster FROM cl WHERE cl.v = b.up) END AS INTEGER) AS cluster
FROM b
"""


# ---------------------------------------------------------------------------
# Smoothing.


def smooth_yield_trend(spark: SparkSession, root: str, points: int = 50, frac: float = 2 / 3) -> DataFrame:
    """Local linear fits of yield on season rain at evenly spaced rain values (span two thirds).

    At each grid point the bandwidth is the distance within which the
    nearest ``frac`` of the plots lie; plots get tricube weights and a
    weighted least-squares line is fitted. Plots of a trial share their rain,
    so counts and yield sums per rain value stand for them, and only these
    few rows are repeated for every grid point.
    """
    rows = usable_yield(fused_inputs(spark, root, ["GrainYield_gm2"], present="GrainYield_gm2")).where(is_usable("Total_Rain"))
    rows = rows.select(F.col("Total_Rain").alias("x"), F.col("GrainYield_gm2").alias("y"))
    rows = _stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")))
    lo, hi, total = rows.agg(F.min("x"), F.max("x"), F.sum("n")).first()
    if lo is None:
        return spark.createDataFrame([], "point int, rain double, fitted_yield double, weight double")
    step = (hi - lo) / (points - 1) if hi > lo else 0.0
    expanded = rows.select("x", "n", "y", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    expanded = expanded.withColumn("g", F.lit(lo) + (F.col("point") - 1) * F.lit(step))
    dist = F.abs(F.col("x") - F.col("g"))
    within = F.sum("n").over(Window.partitionBy("point").orderBy(dist))
    bw = expanded.select("point", dist.alias("_d"), within.alias("_n")).where(F.col("_n") >= frac * total)
    bw = bw.groupBy("point").agg(F.min("_d").alias("_d"))
    w = expanded.join(bw, "point").select(
        "point", "g", "x", "n", "y",
        F.when(dist < F.col("_d"), F.pow(1 - F.pow(dist / F.col("_d"), 3), 3)).otherwise(0.0).alias("w"),
    )
    sums = w.groupBy("point", "g").agg(
        F.sum(F.col("w") * F.col("n")).alias("sw"), F.sum(F.col("w") * F.col("n") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"), F.sum(F.col("w") * F.col("n") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
    )
    den = F.col("sw") * F.col("swxx") - F.col("swx") * F.col("swx")
    slope = F.try_divide(F.col("sw") * F.col("swxy") - F.col("swx") * F.col("swy"), F.when(den != 0, den))
    mean_y = F.try_divide(F.col("swy"), F.when(F.col("sw") > 0, F.col("sw")))
    mean_x = F.try_divide(F.col("swx"), F.when(F.col("sw") > 0, F.col("sw")))
    fitted = F.coalesce(mean_y + slope * (F.col("g") - mean_x), mean_y)
    return sums.select(F.col("point").cast("int"), F.col("g").alias("rain"), fitted.alias("fitted_yield"),
                       F.col("sw").alias("weight")).orderBy("point")


# ---------------------------------------------------------------------------
# Scenario search.


def _environment_model(spark: SparkSession, root: str):
    # Stored once: the forest's rows and the fences both read it.
    fused = _stored(fused_inputs(spark, root, YIELD_PLOT_COLUMNS))
    rows = usable_yield(fused)
    num = models.usable_columns(rows, ENVIRONMENT_FEATURES)
    model = Pipeline(stages=[TableFeatures(num, scale=False), _forest()]).fit(rows)
    bounds = [b for b in fitted_bounds(feature_bounds(fused)) if b[0] in num and b[1] is not None]
    return model, bounds


def best_scenario_search(spark: SparkSession, root: str) -> DataFrame:
    """The grid combination of the six environment predictors with the highest predicted yield."""
    model, bounds = _environment_model(spark, root)
    best = scenarios.best_scenario(model, scenarios.scenario_grid(spark, bounds, points=5))
    names = [b[0] for b in bounds]
    return spark.createDataFrame(
        [(int(best["id"]), *[float(best[n]) for n in names], float(best["prediction"]))],
        "id bigint, " + ", ".join(f"{n} double" for n in names) + ", predicted_yield double",
    )


def refine_scenario(spark: SparkSession, root: str, rounds: int = 3) -> DataFrame:
    """The best scenario refined on shrinking grids around the best point; one row per round."""
    model, bounds = _environment_model(spark, root)
    names = [b[0] for b in bounds]
    history = scenarios.refine_scenario(spark, model, bounds, rounds=rounds, points=5)
    return spark.createDataFrame(
        [(h["round"], int(h["id"]), *[float(h[n]) for n in names], float(h["prediction"])) for h in history],
        "round int, id bigint, " + ", ".join(f"{n} double" for n in names) + ", predicted_yield double",
    )


# ---------------------------------------------------------------------------
# End-to-end analyses.


def cultivar_stability_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank cultivars by the stability of forest-predicted yield, with clusters and PCA, exported as CSV.

    Fit the yield forest on training plots, predict every plot, compute each
    cultivar's CV of predicted yield, cluster cultivars on those statistics,
    project them on two components, and write the three tables.
    """
    rows = yield_rows(spark, root)
    model, _ = _fit_yield(rows, _forest(), scale=False)
    # Stored, as the ranking, the clusters and the components each read the predictions several times.
    predicted = model.transform(rows).select("PlotID", "CultivarID", F.col("prediction").alias("GrainYield_gm2")).checkpoint()
    ranking = stats.stability(predicted.where(F.col("CultivarID").isNotNull()), "CultivarID", "GrainYield_gm2", k=None)
    z = cultivar_statistics(spark, root, predicted)
    zs = [f"z_{c}" for c in _STATS]
    clusters = clustering.kmeans_clusters(z, zs, k=4, order_by=0).select("CultivarID", "cluster")
    pcs = clustering.pca_scores(z.join(clusters, "CultivarID"), zs, k=2).select("CultivarID", "cluster", "pc1", "pc2")
    out = ranking.join(pcs, "CultivarID", "left").orderBy("rank")
    stored = _stored(out)
    write_tables(
        {"ranking": stored.select("rank", "CultivarID", "n", "mean_yield", "sd_yield", "cv"),
         "clusters": stored.select("CultivarID", "cluster"), "pca": stored.select("CultivarID", "cluster", "pc1", "pc2")},
        output_dir(spark, "cultivar_stability"),
    )
    return stored


def frost_damage_job(spark: SparkSession, root: str) -> DataFrame:
    """Frost classification end to end: labels, encoding, stratified split, weights, two models, reports, export."""
    rows = frost_rows(spark, root)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    prep = _frost_prep(train)
    tr, te = prep.transform(train), prep.transform(test)
    logistic = _fit_logistic(tr)
    forest = _frost_forest().fit(tr)
    lp, fp = logistic.transform(te), forest.transform(te)
    reports = _report(lp, "logistic").unionByName(_report(fp, "random_forest"))
    probs = vector_to_array(F.col("probability"))
    export = lp.select(
        "PlotID", F.col("frost_class").alias("true"), features.index_to_label("prediction", FROST_CLASSES).alias("pred"),
        *[probs[i].alias(f"prob_{k}") for i, k in enumerate(FROST_CLASSES)],
    )
    stored = _stored(reports)
    write_tables({"reports": stored, "predictions": export}, output_dir(spark, "frost_damage"))
    return stored


def best_environment_job(spark: SparkSession, root: str) -> DataFrame:
    """Yield models, feature shortlist, IQR bounds, grid search and refinement, exported as CSV.

    The forest and lasso each nominate their five strongest numeric features;
    the shortlisted features are bounded by Tukey fences and searched on a
    five-point grid while the other features sit at their training medians. Fences
    beyond the measured range are drawn in to it: no soil holds negative phosphorus.
    """
    fused = _stored(fused_inputs(spark, root, YIELD_PLOT_COLUMNS))
    rows = yield_rows(spark, root, fused)
    train = rows.where(F.col("split") == "train")
    num = models.usable_columns(train, YIELD_NUMERIC)
    forest_model = Pipeline(stages=[TableFeatures(num, scale=False), _forest()]).fit(train)
    imp = sorted(zip(num, forest_model.stages[-1].featureImportances.toArray(), strict=True), key=lambda t: (-t[1], t[0]))
    fit, lnames = _lasso(rows)
    coef = sorted(zip(lnames, fit["coefficients"], strict=True), key=lambda t: (-abs(t[1]), t[0]))
    short = sorted({n for n, _ in imp[:5]} | {n for n, _ in coef[:5]})
    bounds_df = feature_bounds(fused, tuple(short))
    seen = fused.agg(*[F.min(F.nanvl(c, F.lit(None))).alias(f"lo_{c}") for c in short], *[F.max(F.nanvl(c, F.lit(None))).alias(f"hi_{c}") for c in short]).first()
    bounds = [(r["feature"], max(r["lower"], seen[f"lo_{r['feature']}"]), min(r["upper"], seen[f"hi_{r['feature']}"]))
              for r in bounds_df.collect() if r["lower"] is not None]
    medians = features.fit_medians(train, [c for c in num if c not in short])
    search = [b[0] for b in bounds]

    class WithMedians:
        """The forest pipeline applied to grid rows, other features at training medians."""

        def transform(self, grid):
            filled = grid.select("*", *[F.lit(v).cast("double").alias(c) for c, v in medians.items()])
            filled = filled.select("*", *[F.lit(None).cast("double").alias(c) for c in num
                                          if c not in medians and c not in search])
            return forest_model.transform(filled)

    history = scenarios.refine_scenario(spark, WithMedians(), bounds, rounds=2, points=5)
    out = [("shortlist", n, None) for n in short]
    out += [("bound_lower", n, lo) for n, lo, _ in bounds] + [("bound_upper", n, hi) for n, _, hi in bounds]
    for h in history:
        out += [(f"round_{h['round']}", n, h[n]) for n in search] + [(f"round_{h['round']}", "predicted_yield", h["prediction"])]
    table = _long(spark, out)
    write_tables({"summary": table}, output_dir(spark, "best_environment"))
    return table

