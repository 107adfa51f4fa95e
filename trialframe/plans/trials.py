"""Per-trial and per-season reports of the plot measures.

Trials are compared on four measures: harvest length, harvest width,
kilograms per plot and grain yield. Each is described per trial, the trials
with the largest mean of each are ranked, and harvest length is averaged per
sowing year and per mega region. Repeated plot rows (copies) are removed
first, and missing or NaN values are skipped.

Each function takes ``(spark, root)``; the ``*_SQL`` constants state the same
result over the tables as views, for the test suite to run in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable, lenient_date, nan_to_null
from trialframe.operators import stats
from trialframe.plans.preparation import _SQL_DATE
from trialframe.sources.tables import distinct_rows, plots

# The plot measures compared across trials.
TRIAL_MEASURES = ("HarvestLength", "HarvestWidth", "KgPerPlot", "GrainYield_gm2")


def measure_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(TrialCode, measure, value)`` for every usable measure value of a plot with a trial."""
    rows = distinct_rows(plots(spark, root), ["TrialCode", *TRIAL_MEASURES])
    entries = F.array(*[
        F.struct(F.lit(m).alias("measure"), nan_to_null(col(m)).alias("value")) for m in TRIAL_MEASURES
    ])
    long = rows.where(col("TrialCode").isNotNull()).select("TrialCode", F.inline(entries))
    return long.where(F.col("value").isNotNull())


def _sql_measures() -> str:
    return " UNION ALL ".join(
        f"SELECT TrialCode, '{m}' AS measure, {m} AS v FROM d" for m in TRIAL_MEASURES
    )


def trial_measure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each measure per trial."""
    return stats.describe_by(measure_rows(spark, root), ["TrialCode", "measure"], "value")


TRIAL_MEASURE_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM plot_records),
u AS ({_sql_measures()})
SELECT TrialCode, measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM u WHERE TrialCode IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
GROUP BY TrialCode, measure
"""


def top_trials_by_measure(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` trials with the largest mean of each measure; ties by trial code.

    The ranking window is partitioned by measure over one row per trial, and
    Spark keeps only the first ``k`` rows per measure in each task before the
    rows meet.
    """
    means = measure_rows(spark, root).groupBy("measure", "TrialCode").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")
    )
    order = Window.partitionBy("measure").orderBy(F.desc("mean"), F.asc("TrialCode"))
    ranked = means.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("measure", "rank", "TrialCode", "n", "mean")


TOP_TRIALS_BY_MEASURE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM plot_records),
u AS ({_sql_measures()}),
g AS (SELECT measure, TrialCode, count(*) AS n, avg(v) AS mean FROM u
      WHERE TrialCode IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY measure, TrialCode),
r AS (SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY mean DESC, TrialCode) AS INTEGER) AS rank,
      TrialCode, n, mean FROM g)
SELECT * FROM r WHERE rank <= 50
"""


def harvest_length_by_sowing_year(spark: SparkSession, root: str) -> DataFrame:
    """Plots and mean harvest length per year of the sowing date; plots without a readable date are left out."""
    rows = distinct_rows(plots(spark, root), ["SowingDate", "HarvestLength"])
    rows = rows.select(F.year(lenient_date("SowingDate")).alias("sow_year"), "HarvestLength")
    rows = rows.where(F.col("sow_year").isNotNull() & is_usable("HarvestLength"))
    return rows.groupBy("sow_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("HarvestLength").alias("mean_harvest_length")
    )


HARVEST_LENGTH_BY_SOWING_YEAR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM plot_records),
y AS (SELECT CAST(year({_SQL_DATE.format(c='SowingDate')}) AS INTEGER) AS sow_year, HarvestLength FROM d)
SELECT sow_year, count(*) AS n, avg(HarvestLength) AS mean_harvest_length FROM y
WHERE sow_year IS NOT NULL AND HarvestLength IS NOT NULL AND NOT isnan(HarvestLength)
GROUP BY sow_year
"""


def harvest_length_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Plots and mean harvest length per mega region; plots without a region are left out."""
    rows = distinct_rows(plots(spark, root), ["METAnalysisMegaRegion", "HarvestLength"])
    rows = rows.where(col("METAnalysisMegaRegion").isNotNull() & is_usable("HarvestLength"))
    return rows.groupBy("METAnalysisMegaRegion").agg(
        F.count(F.lit(1)).alias("n"), F.avg("HarvestLength").alias("mean_harvest_length")
    )


HARVEST_LENGTH_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records)
SELECT METAnalysisMegaRegion, count(*) AS n, avg(HarvestLength) AS mean_harvest_length FROM d
WHERE METAnalysisMegaRegion IS NOT NULL AND HarvestLength IS NOT NULL AND NOT isnan(HarvestLength)
GROUP BY METAnalysisMegaRegion
"""
