"""How cultivars respond to rain, to better environments and to frost, and what each trial's season was like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable, lenient_date
from trialframe.operators import lines, smoothing, stats
from trialframe.plans.fusion import FUSED_TABLE_SQL, MONTHS, WEATHER_FILE_INGEST_SQL, daily_weather, fused_inputs, usable_yield
from trialframe.session import checkpoint_dir
from trialframe.sources.tables import distinct_rows, plots, read_table
from trialframe.sources.weather import MEASURES, summarise_weather

YIELD = "GrainYield_gm2"
# Days before and after flowering in which frost harms the grain.
FLOWERING_DAYS = 7


def _finite(name: str) -> Column:
    return is_usable(name) & (F.abs(col(name)) < float("inf"))


def rain_effects(rows: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Cultivars whose yield at average rain differs from the first cultivar's, largest difference first.

    Least squares of yield on cultivar, rain and their interaction gives every
    cultivar its own line, with one residual variance for all. ``rows`` has
    ``CultivarID``, ``rain_total`` and the yield. A difference is returned when
    its two-sided p is below ``alpha``; none is when no degree of freedom is left.
    """
    checkpoint_dir(rows.sparkSession)
    fitted = lines.fit_lines(rows, "CultivarID", "rain_total", YIELD).checkpoint()
    total = fitted.agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean_x")) / F.sum("n")).alias("rain"), F.sum("rss").alias("rss"),
        (F.count("*") + F.count("slope")).alias("terms"),
    ).first()
    free = (total["n"] or 0) - total["terms"]
    off_centre = F.lit(total["rain"]) - F.col("mean_x")
    spread = 1 / F.col("n") + F.when(F.col("slope").isNotNull(), off_centre * off_centre / F.col("sxx")).otherwise(0.0)
    levels = fitted.select("CultivarID", lines.line_value(F.lit(total["rain"])).alias("level"), spread.alias("spread"))
    first = levels.orderBy("CultivarID").first()
    if free <= 0:
        return rows.sparkSession.createDataFrame([], "term string, estimate double, std_error double, t_value double, p_value double")
    error = F.sqrt((F.col("spread") + first["spread"]) * (total["rss"] / free))
    compared = levels.where(F.col("CultivarID") != first["CultivarID"]).select(
        F.concat(F.lit("CultivarID["), "CultivarID", F.lit("]")).alias("term"), (F.col("level") - first["level"]).alias("estimate"),
        error.alias("std_error"))
    tested = compared.where("std_error > 0").withColumn("t_value", F.col("estimate") / F.col("std_error"))
    return tested.withColumn("p_value", lines.p_value(F.col("t_value"), free)).where(F.col("p_value") < alpha).orderBy(
        F.desc("estimate"), "term")


def cultivar_rain_effects(spark: SparkSession, root: str) -> DataFrame:
    """Cultivars that yield differently from the first one at average rain, over all cultivars, from the cultivar-by-rain model (p below 0.05)."""
    fused = usable_yield(fused_inputs(spark, root, ["CultivarID", YIELD], present=YIELD))
    return rain_effects(fused.where(F.col("CultivarID").isNotNull()).select("CultivarID", "rain_total", YIELD))


def yield_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted yield and residual of every plot under the cultivar-by-rain model, to judge whether lines are fair."""
    rows = fused_inputs(spark, root, ["CultivarID", YIELD], present=YIELD).where(F.col("CultivarID").isNotNull() & _finite(YIELD))
    rows = rows.select("PlotID", "CultivarID", "rain_total", YIELD)
    value = lines.line_value(F.col("rain_total"))
    return rows.join(lines.fit_lines(rows, "CultivarID", "rain_total", YIELD), "CultivarID").select(
        "PlotID", "CultivarID", "rain_total", YIELD, F.round(value, 4).alias("fitted"), F.round(F.col(YIELD) - value, 4).alias("residual"))


YIELD_RESIDUALS_SQL = f"""
WITH f AS (SELECT PlotID, CultivarID, rain_total, GrainYield_gm2 FROM ({FUSED_TABLE_SQL})
           WHERE CultivarID IS NOT NULL AND isfinite(GrainYield_gm2)),
m AS (SELECT CultivarID, avg(rain_total) AS x, avg(GrainYield_gm2) AS y,
        CASE WHEN min(rain_total) < max(rain_total) THEN regr_slope(GrainYield_gm2, rain_total) ELSE 0 END AS b
      FROM f GROUP BY CultivarID)
SELECT PlotID, CultivarID, rain_total, GrainYield_gm2, round(y + b * (rain_total - x), 4) AS fitted,
  round(GrainYield_gm2 - (y + b * (rain_total - x)), 4) AS residual
FROM f JOIN m USING (CultivarID)
"""


def residual_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the cultivar-by-rain model's residuals at the 1st to 99th percentile of its fitted yields.

    Where lines are fair the trend stays near zero. Plots far off the trend don't bend it.
    """
    rows = yield_residuals(spark, root).select("fitted", "residual")
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    quantiles = stats.column_quantiles(rows, ["fitted"], [p / 100 for p in range(1, 100)]).first()
    table = []
    if quantiles and quantiles["q0"] is not None:
        places = [quantiles[f"q{i}"] for i in range(99)]
        table = [(i + 1, place, float(t)) for i, (place, t) in enumerate(zip(places, smoothing.robust_trend(rows, "fitted", "residual", places), strict=True))]
    return spark.createDataFrame(table, "percentile int, fitted double, trend double")


def cultivar_adaptability(spark: SparkSession, root: str) -> DataFrame:
    """Each cultivar's yield advantage over its trials' levels and its response to better environments.

    A trial's level is the mean over its cultivars, each counting once; trials
    with a single cultivar compare nothing and are left out. ``response`` is the
    slope of the cultivar's yields on the levels: below 1 it gains less from a good
    season and loses less in a bad one. NULL when all its levels are equal.
    """
    rows = distinct_rows(plots(spark, root), ["TrialCode", "CultivarID", YIELD]).where(
        F.col("TrialCode").isNotNull() & F.col("CultivarID").isNotNull() & _finite(YIELD))
    grown = rows.groupBy("TrialCode", "CultivarID").agg(F.avg(YIELD).alias("y"))
    levels = grown.groupBy("TrialCode").agg(F.avg("y").alias("level"), F.count("*").alias("_n")).where("_n > 1")
    fitted = lines.fit_lines(grown.join(levels, "TrialCode"), "CultivarID", "level", "y")
    return fitted.select("CultivarID", F.col("n").alias("trials"), F.col("mean_y").alias("mean_yield"),
                         (F.col("mean_y") - F.col("mean_x")).alias("advantage"), F.col("slope").alias("response"))


CULTIVAR_ADAPTABILITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records WHERE TrialCode IS NOT NULL AND CultivarID IS NOT NULL AND isfinite(GrainYield_gm2)),
g AS (SELECT TrialCode, CultivarID, avg(GrainYield_gm2) AS y FROM d GROUP BY ALL),
t AS (SELECT TrialCode, avg(y) AS level FROM g GROUP BY TrialCode HAVING count(*) > 1)
SELECT CultivarID, count(*) AS trials, avg(y) AS mean_yield, avg(y - level) AS advantage,
  CASE WHEN min(level) < max(level) THEN regr_slope(y, level) END AS response
FROM g JOIN t USING (TrialCode) GROUP BY CultivarID
"""


def cultivar_stability_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Cultivars ranked by the coefficient of variation of their yield inside each mega region.

    Ranking inside a region keeps differences between regions from passing for
    instability. Only one row per region and cultivar is ranked.
    """
    region = "METAnalysisMegaRegion"
    rows = distinct_rows(plots(spark, root), [region, "CultivarID", YIELD]).where(
        F.col(region).isNotNull() & F.col("CultivarID").isNotNull() & _finite(YIELD))
    ranked = stats.group_stats(rows, [region, "CultivarID"], YIELD).withColumn("cv", F.round("cv", 9))
    order = Window.partitionBy(region).orderBy(F.asc_nulls_last("cv"), "CultivarID")
    return ranked.withColumn("rank_in_region", F.row_number().over(order))


CULTIVAR_STABILITY_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records
           WHERE METAnalysisMegaRegion IS NOT NULL AND CultivarID IS NOT NULL AND isfinite(GrainYield_gm2)),
g AS (SELECT METAnalysisMegaRegion, CultivarID, count(*) AS n, avg(GrainYield_gm2) AS mean_yield,
        stddev_samp(GrainYield_gm2) AS sd_yield FROM d GROUP BY ALL),
c AS (SELECT *, CASE WHEN mean_yield <> 0 THEN round(sd_yield / mean_yield, 9) END AS cv FROM g)
SELECT *, CAST(row_number() OVER (PARTITION BY METAnalysisMegaRegion ORDER BY cv NULLS LAST, CultivarID) AS INTEGER) AS rank_in_region
FROM c
"""


def flowering_frost_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Cold nights within a week of each plot's flowering, beside its frost damage score.

    Plots of a trial share few flowering days, so the days around each distinct
    one are joined to the trial's daily minima once, not per plot.
    """
    day = F.col("AnthesisYearday")
    rows = distinct_rows(plots(spark, root), ["TrialCode", "Year", "AnthesisYearday", "FrostDamage"]).where(
        F.col("TrialCode").isNotNull() & F.col("Year").isNotNull() & day.between(1, 365) & (day == F.floor(day)))
    rows = rows.withColumn("flowering", F.date_add(F.make_date("Year", F.lit(1), F.lit(1)), day.cast("int") - 1))
    minima = daily_weather(spark, root)[0].where("trial is not null and obs_date is not null and t_min is not null").groupBy(
        F.col("trial").alias("TrialCode"), F.col("obs_date").alias("night")).agg(F.min("t_min").alias("low"))
    days = F.sequence(F.date_sub("flowering", FLOWERING_DAYS), F.date_add("flowering", FLOWERING_DAYS))
    around = rows.select("TrialCode", "flowering").distinct().withColumn("night", F.explode(days))
    cold = around.join(minima, ["TrialCode", "night"]).groupBy("TrialCode", "flowering").agg(
        F.count("*").alias("nights"), F.count_if(F.col("low") < 0).alias("frost_nights"), F.min("low").alias("coldest"))
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("nights", "frost_nights")]
    return rows.join(cold, ["TrialCode", "flowering"], "left").select(
        "PlotID", "flowering", *counts, "coldest", F.col("FrostDamage").alias("frost_damage"))


FLOWERING_FROST_EXPOSURE_SQL = f"""
WITH w AS (SELECT trial, obs_date, min(t_min) AS low FROM ({WEATHER_FILE_INGEST_SQL}) WHERE t_min IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT PlotID, TrialCode, FrostDamage, make_date(Year, 1, 1) + CAST(AnthesisYearday - 1 AS INTEGER) AS flowering
      FROM plot_records WHERE TrialCode IS NOT NULL AND Year IS NOT NULL AND AnthesisYearday BETWEEN 1 AND 365
      AND AnthesisYearday = floor(AnthesisYearday))
SELECT PlotID, flowering, CAST(count(low) AS INTEGER) AS nights, CAST(coalesce(count_if(low < 0), 0) AS INTEGER) AS frost_nights,
  min(low) AS coldest, any_value(FrostDamage) AS frost_damage
FROM p LEFT JOIN w ON w.trial = p.TrialCode AND w.obs_date BETWEEN p.flowering - 7 AND p.flowering + 7 GROUP BY PlotID, flowering
"""


def weather_growing_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """The eight weather measures of each trial from its first sowing to its last harvest.

    Trials need a sowing date, a harvest date and a daily row, in the season or not.
    """
    seasons = plots(spark, root).where("TrialCode is not null").groupBy("TrialCode").agg(
        F.min(lenient_date("SowingDate")).alias("season_start"), F.max(lenient_date("HarvestDate")).alias("season_end"),
    ).where("season_start is not null and season_end is not null")
    daily = daily_weather(spark, root)[0].withColumnRenamed("trial", "TrialCode").join(seasons, "TrialCode")
    growing = F.col("obs_date").between(F.col("season_start"), F.col("season_end"))
    inside = daily.select("TrialCode", *[F.when(growing, F.col(m)).alias(m) for m in MEASURES.values()])
    return seasons.join(summarise_weather(inside, "TrialCode"), "TrialCode")


_SQL_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN TRY_CAST(substr(trim({c}), 1, 10) AS DATE) END"
)

WEATHER_GROWING_SEASON_SUMMARY_SQL = f"""
WITH s AS (SELECT TrialCode, min({_SQL_DATE.format(c="SowingDate")}) AS season_start, max({_SQL_DATE.format(c="HarvestDate")}) AS season_end
           FROM plot_records WHERE TrialCode IS NOT NULL GROUP BY TrialCode),
j AS (SELECT s.*, d.*, coalesce(obs_date BETWEEN season_start AND season_end, false) AS growing
      FROM s JOIN ({WEATHER_FILE_INGEST_SQL}) d ON d.trial = s.TrialCode WHERE season_start IS NOT NULL AND season_end IS NOT NULL)
SELECT TrialCode, season_start, season_end, avg(t_max) FILTER (growing) AS Avg_Temp_Max, avg(t_min) FILTER (growing) AS Avg_Temp_Min,
  coalesce(sum(rain) FILTER (growing), 0.0) AS Total_Rain, coalesce(sum(evap) FILTER (growing), 0.0) AS Total_Evap,
  avg(radn) FILTER (growing) AS Avg_Radn, avg(vp) FILTER (growing) AS Avg_VP, avg(rh_max_t) FILTER (growing) AS Avg_RHMaxT,
  avg(rh_min_t) FILTER (growing) AS Avg_RHMinT
FROM j GROUP BY TrialCode, season_start, season_end
"""


def trial_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What plots, weather files, soil tests and monthly rain delivered for every trial, to show gaps before fusing."""
    counts = {"plots": "bigint", "plots_with_yield": "bigint", "weather_days": "bigint", "soil_layers": "bigint", "rain_months": "int"}
    soil = read_table(spark, root, "soil_tests").select("TrialCode", "SoilTestID").distinct()
    rain = read_table(spark, root, "trial_rain").select("TrialCode", *MONTHS).distinct()
    days = daily_weather(spark, root)[0].where("obs_date is not null or trial is not null").select(F.col("trial").alias("TrialCode"), "obs_date")
    months = F.size(F.filter(F.array(*[F.nanvl(m, F.lit(None)) for m in MONTHS]), lambda v: v.isNotNull()))
    sources = [
        distinct_rows(plots(spark, root), ["TrialCode", YIELD]).groupBy("TrialCode").agg(
            F.count("*").alias("plots"), F.count_if(is_usable(YIELD)).alias("plots_with_yield")),
        days.distinct().groupBy("TrialCode").agg(F.count("obs_date").alias("weather_days")),
        soil.groupBy("TrialCode").agg(F.count("*").alias("soil_layers")),
        rain.select("TrialCode", months.alias("rain_months")),
    ]
    every = sources[0]
    for source in sources[1:]:
        every = every.unionByName(source, allowMissingColumns=True)
    return every.where("TrialCode is not null").groupBy("TrialCode").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in counts.items()])


TRIAL_SOURCE_COVERAGE_SQL = f"""
WITH p AS (SELECT TrialCode, count(*) AS plots, count_if(GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)) AS plots_with_yield
           FROM (SELECT DISTINCT * FROM plot_records) GROUP BY TrialCode),
w AS (SELECT trial AS TrialCode, count(DISTINCT obs_date) AS weather_days FROM ({WEATHER_FILE_INGEST_SQL}) GROUP BY trial),
s AS (SELECT TrialCode, count(DISTINCT SoilTestID) AS soil_layers FROM soil_tests GROUP BY TrialCode),
r AS (SELECT DISTINCT TrialCode, {" + ".join(f"CAST({m} IS NOT NULL AND NOT isnan({m}) AS INTEGER)" for m in MONTHS)} AS rain_months FROM trial_rain),
k AS (SELECT TrialCode FROM p UNION SELECT TrialCode FROM w UNION SELECT TrialCode FROM s UNION SELECT TrialCode FROM r)
SELECT TrialCode, coalesce(plots, 0) AS plots, coalesce(plots_with_yield, 0) AS plots_with_yield, coalesce(weather_days, 0) AS weather_days,
  coalesce(soil_layers, 0) AS soil_layers, coalesce(rain_months, 0) AS rain_months
FROM k LEFT JOIN p USING (TrialCode) LEFT JOIN w USING (TrialCode) LEFT JOIN s USING (TrialCode) LEFT JOIN r USING (TrialCode)
WHERE TrialCode IS NOT NULL
"""
