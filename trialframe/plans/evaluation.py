"""Evaluation reports over plot records.

The plot table carries both an observed frost score and the anthesis day, and
both an observed yield and the harvest needed to recompute it, so each report
here scores a simple rule-based predictor built from those columns. The same
operators score model predictions in the modelling jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable
from trialframe.operators import features, metrics
from trialframe.sources.tables import distinct_rows, plots

FROST_CLASSES = [1, 2, 3, 4]


def yield_from_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Observed yield next to yield recomputed from harvested grain and plot area (g/m2)."""
    rows = distinct_rows(plots(spark, root), ["GrainYield_gm2", "KgPerPlot", "HarvestLength", "HarvestWidth"])
    area = col("HarvestLength") * col("HarvestWidth")
    ok = is_usable("GrainYield_gm2") & is_usable("KgPerPlot") & is_usable("HarvestLength") & is_usable("HarvestWidth")
    return rows.where(ok & (area != 0)).select(
        col("GrainYield_gm2").alias("truth"), (col("KgPerPlot") * 1000 / area).alias("pred")
    )


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R^2, MSE and RMSE of yield recomputed from harvest against recorded yield."""
    return metrics.regression_metrics(yield_from_harvest(spark, root), "truth", "pred")


REGRESSION_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
t AS (SELECT GrainYield_gm2 AS truth, KgPerPlot * 1000 / (HarvestLength * HarvestWidth) AS pred FROM d
      WHERE GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2) AND KgPerPlot IS NOT NULL AND NOT isnan(KgPerPlot)
        AND HarvestLength IS NOT NULL AND NOT isnan(HarvestLength) AND HarvestWidth IS NOT NULL AND NOT isnan(HarvestWidth)
        AND HarvestLength * HarvestWidth <> 0),
a AS (SELECT count(*) AS n, avg((truth - pred) * (truth - pred)) AS mse, var_pop(truth) AS v FROM t)
SELECT n, CASE WHEN v <> 0 THEN 1 - mse / v END AS r2, mse, sqrt(mse) AS rmse FROM a
"""


def anthesis_frost_rule(spark: SparkSession, root: str) -> DataFrame:
    """Frost class observed, and predicted from anthesis day (later flowering, worse frost)."""
    rows = distinct_rows(plots(spark, root), ["FrostDamage", "AnthesisYearday"])
    rows = rows.where(col("FrostDamage").isin(1.0, 2.0, 3.0, 4.0) & is_usable("AnthesisYearday"))
    day = col("AnthesisYearday")
    pred = F.when(day > 270, 4).when(day > 260, 3).when(day > 250, 2).otherwise(1)
    return rows.select(col("FrostDamage").cast("int").alias("truth"), pred.alias("pred"))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and per-class precision, recall, F1 and support of the anthesis-day frost rule."""
    return metrics.classification_report(anthesis_frost_rule(spark, root), "truth", "pred", FROST_CLASSES)


_RULE_SQL = """
SELECT CAST(FrostDamage AS INTEGER) AS truth,
  CASE WHEN AnthesisYearday > 270 THEN 4 WHEN AnthesisYearday > 260 THEN 3 WHEN AnthesisYearday > 250 THEN 2 ELSE 1 END AS pred
FROM (SELECT DISTINCT * FROM plot_records)
WHERE FrostDamage IN (1, 2, 3, 4) AND AnthesisYearday IS NOT NULL AND NOT isnan(AnthesisYearday)
"""

LABEL_CONFUSION_SQL = f"""
WITH r AS ({_RULE_SQL}),
g AS (SELECT t.range AS truth, p.range AS pred FROM range(1, 5) t, range(1, 5) p)
SELECT CAST(g.truth AS INTEGER) AS truth, CAST(g.pred AS INTEGER) AS pred, count(r.truth) AS count
FROM g LEFT JOIN r ON r.truth = g.truth AND r.pred = g.pred GROUP BY g.truth, g.pred
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH r AS ({_RULE_SQL}),
c AS (SELECT CAST(k.range AS INTEGER) AS label,
        count_if(r.truth = k.range AND r.pred = k.range) AS tp,
        count_if(r.pred = k.range) AS pp, count_if(r.truth = k.range) AS sup
      FROM range(1, 5) k, r GROUP BY k.range),
m AS (SELECT label, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
        CASE WHEN sup > 0 THEN tp / sup ELSE 0.0 END AS recall, sup FROM c),
f AS (SELECT label, precision, recall,
        CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1, sup FROM m),
tot AS (SELECT count(*) AS n, count_if(truth = pred) AS correct FROM r)
SELECT CAST(label AS VARCHAR) AS label, precision, recall, f1, sup AS support FROM f
UNION ALL SELECT 'macro', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted', sum(precision * sup) / sum(sup), sum(recall * sup) / sum(sup), sum(f1 * sup) / sum(sup),
  (SELECT n FROM tot) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN correct / n ELSE 0.0 END, n FROM tot
"""


def label_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Counts per (observed, predicted) frost class of the anthesis-day rule, zero cells included."""
    return metrics.confusion(anthesis_frost_rule(spark, root), "truth", "pred", FROST_CLASSES)


def davies_bouldin_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Davies-Bouldin index of z-scored yield and harvest length grouped by mega region."""
    rows = distinct_rows(plots(spark, root), ["METAnalysisMegaRegion", "GrainYield_gm2", "HarvestLength"])
    rows = rows.where(
        col("METAnalysisMegaRegion").isNotNull() & is_usable("GrainYield_gm2") & is_usable("HarvestLength")
    )
    z = features.standardise(rows, ["GrainYield_gm2", "HarvestLength"], names=["_zy", "_zl"], ddof=0)
    return metrics.davies_bouldin(z, ["_zy", "_zl"], "METAnalysisMegaRegion")


DAVIES_BOULDIN_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
u AS (SELECT METAnalysisMegaRegion AS k, GrainYield_gm2 AS y, HarvestLength AS l FROM d
      WHERE METAnalysisMegaRegion IS NOT NULL AND GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)
        AND HarvestLength IS NOT NULL AND NOT isnan(HarvestLength)),
s AS (SELECT avg(y) AS ay, stddev_pop(y) AS sy, avg(l) AS al, stddev_pop(l) AS sl FROM u),
z AS (SELECT k, CASE WHEN sy = 0 THEN 0.0 ELSE (y - ay) / sy END AS zy,
        CASE WHEN sl = 0 THEN 0.0 ELSE (l - al) / sl END AS zl FROM u, s),
c AS (SELECT k, avg(zy) AS cy, avg(zl) AS cl FROM z GROUP BY k),
sc AS (SELECT c.k, c.cy, c.cl, avg(sqrt((z.zy - c.cy) ^ 2 + (z.zl - c.cl) ^ 2)) AS s FROM z JOIN c ON c.k = z.k
       GROUP BY c.k, c.cy, c.cl),
w AS (SELECT a.k, max((a.s + b.s) / sqrt((a.cy - b.cy) ^ 2 + (a.cl - b.cl) ^ 2)) AS worst
      FROM sc a JOIN sc b ON a.k <> b.k GROUP BY a.k)
SELECT CAST((SELECT count(*) FROM sc) AS INTEGER) AS clusters, avg(worst) AS index FROM w
"""
