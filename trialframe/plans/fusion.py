"""Ingest weather files and fuse plots with weather, soil and monthly rain.

The fused table is what the stability, frost and environment analyses read:
one row per distinct plot with its trial's season weather, its topsoil test
and its monthly rain. Aggregation happens before each join (weather per trial,
rain deduplicated per trial), so every right side has one row per key and no
plot row is multiplied.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable, plain_number, row_total
from trialframe.operators import joins, scenarios
from trialframe.session import output_dir
from trialframe.sources.sinks import write_parquet
from trialframe.sources.tables import drop_copies, plots, read_table
from trialframe.sources.weather import MEASURES, parse_weather_lines, summarise_weather

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Soil lab results delivered as text.
SOIL_CHEMISTRY = (
    "Boron", "Conductivity_EC", "Copper", "Exchangeable_Ca", "Exchangeable_K", "Exchangeable_Mg",
    "Exchangeable_Na", "Manganese", "Organic_Carbon", "pH_CaCl2", "pH_water", "Phosphorous",
    "Potassium_K", "Sulphur", "Zinc",
)

WEATHER_SUMMARY = (
    "Avg_Temp_Max", "Avg_Temp_Min", "Total_Rain", "Total_Evap", "Avg_Radn", "Avg_VP", "Avg_RHMaxT", "Avg_RHMinT",
)

# The six predictors the environment search bounds and varies.
ENVIRONMENT_FEATURES = ("Total_Rain", "Avg_Temp_Min", "Organic_Carbon", "pH_water", "Phosphorous", "rain_total")


def daily_weather(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(daily rows, rejected files) parsed from the weather station lines."""
    return parse_weather_lines(read_table(spark, root, "weather_lines"))


def weather_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily weather rows per station file, written with the list of rejected files."""
    daily, rejects = daily_weather(spark, root)
    out = output_dir(spark, "weather_ingest")
    write_parquet(rejects, f"{out}/quarantine")
    return write_parquet(daily, f"{out}/daily")


_SQL_NUMBER = (
    "CASE WHEN regexp_full_match(trim({v}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND NOT isinf(TRY_CAST(trim({v}) AS DOUBLE)) THEN TRY_CAST(trim({v}) AS DOUBLE) END"
)


def _sql_field(name: str) -> str:
    return f"CASE WHEN list_position(hdr, '{name}') > 0 THEN tok[list_position(hdr, '{name}')] END"


WEATHER_FILE_INGEST_SQL = """
WITH t AS (SELECT file_name, line_no, string_split_regex(trim(line), '\\s+') AS tok FROM weather_lines),
h AS (SELECT file_name, tok AS hdr FROM t WHERE line_no = 32),
ok AS (SELECT DISTINCT file_name FROM weather_lines WHERE line_no = 34),
d AS (SELECT t.file_name, t.line_no, t.tok, h.hdr FROM t JOIN ok ON ok.file_name = t.file_name
      LEFT JOIN h ON h.file_name = t.file_name WHERE t.line_no >= 34)
SELECT file_name, line_no,
  CASE WHEN regexp_full_match(split_part(file_name, '_', 2), '[0-9]+')
    THEN 'trial_' || CAST(CAST(split_part(file_name, '_', 2) AS DECIMAL(38, 0)) AS VARCHAR) END AS trial,
  CAST(try_strptime(""" + _sql_field("Date") + """, '%Y%m%d') AS DATE) AS obs_date,
""" + ",\n".join(
    f"  {_SQL_NUMBER.format(v=_sql_field(src))} AS {dst}" for src, dst in MEASURES.items()
) + "\nFROM d"


def weather_summary_by_trial(spark: SparkSession, root: str) -> DataFrame:
    """The eight season weather measures per trial, pooling all its station files."""
    daily, _ = daily_weather(spark, root)
    return summarise_weather(daily)


WEATHER_SUMMARY_BY_TRIAL_SQL = f"""
WITH d AS ({WEATHER_FILE_INGEST_SQL})
SELECT trial AS TrialCode, avg(t_max) AS Avg_Temp_Max, avg(t_min) AS Avg_Temp_Min,
  coalesce(sum(rain), 0.0) AS Total_Rain, coalesce(sum(evap), 0.0) AS Total_Evap, avg(radn) AS Avg_Radn,
  avg(vp) AS Avg_VP, avg(rh_max_t) AS Avg_RHMaxT, avg(rh_min_t) AS Avg_RHMinT
FROM d WHERE trial IS NOT NULL GROUP BY trial
"""


def plot_weather_fusion(spark: SparkSession, root: str) -> DataFrame:
    """Every plot record with its trial's weather summary (NULL when none), written as a table."""
    summary = weather_summary_by_trial(spark, root)
    fused = joins.fuse(plots(spark, root), summary, "TrialCode")
    stored = write_parquet(fused, output_dir(spark, "plot_weather"))
    return stored.select("PlotID", "TrialCode", "CultivarID", "Year", "GrainYield_gm2", *WEATHER_SUMMARY)


PLOT_WEATHER_FUSION_SQL = f"""
WITH w AS ({WEATHER_SUMMARY_BY_TRIAL_SQL})
SELECT p.PlotID, p.TrialCode, p.CultivarID, p.Year, p.GrainYield_gm2,
  w.Avg_Temp_Max, w.Avg_Temp_Min, w.Total_Rain, w.Total_Evap, w.Avg_Radn, w.Avg_VP, w.Avg_RHMaxT, w.Avg_RHMinT
FROM plot_records p LEFT JOIN w ON w.TrialCode = p.TrialCode
"""


def soil_values(soil: DataFrame) -> DataFrame:
    """Soil tests with every chemistry result read as a number and texture trimmed."""
    return soil.select(
        "SoilTestID", "TrialCode", "MinDepth", "MaxDepth",
        *[plain_number(col(c)).alias(c) for c in SOIL_CHEMISTRY],
        F.trim(col("Texture")).alias("Texture"),
    )


def soil_numeric_coercion(spark: SparkSession, root: str) -> DataFrame:
    """One row per soil test and chemistry measure with the value read as a number."""
    soil = read_table(spark, root, "soil_tests")
    return soil.select(
        "SoilTestID",
        F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), plain_number(col(c)).alias("value"))
                           for c in SOIL_CHEMISTRY])),
    )


SOIL_NUMERIC_COERCION_SQL = " UNION ALL ".join(
    f"SELECT SoilTestID, '{c}' AS measure, {_SQL_NUMBER.format(v=c)} AS value FROM soil_tests" for c in SOIL_CHEMISTRY
)


def rain_row_total(spark: SparkSession, root: str) -> DataFrame:
    """Annual rain per trial_rain row: the twelve months summed, a missing month as 0."""
    rain = read_table(spark, root, "trial_rain")
    return rain.select("TrialCode", "Year", row_total(MONTHS).alias("total_rain"))


RAIN_ROW_TOTAL_SQL = "SELECT TrialCode, Year, " + " + ".join(f"coalesce({m}, 0.0)" for m in MONTHS) + (
    " AS total_rain FROM trial_rain"
)


def stack_trial_tables(spark: SparkSession, root: str) -> DataFrame:
    """Trial keys of monthly rain and soil tests stacked by column name with a source label."""
    rain = read_table(spark, root, "trial_rain").select("TrialCode", "Year")
    soil = read_table(spark, root, "soil_tests").select("TrialCode", "SoilTestID")
    return joins.stack({"rain": rain, "soil": soil}, tag="source").select("TrialCode", "Year", "SoilTestID", "source")


STACK_TRIAL_TABLES_SQL = """
SELECT TrialCode, Year, CAST(NULL AS BIGINT) AS SoilTestID, 'rain' AS source FROM trial_rain
UNION ALL SELECT TrialCode, CAST(NULL AS INTEGER), SoilTestID, 'soil' FROM soil_tests
"""


def null_safe_trial_join(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain rows joined to soil tests on trial, a missing key matching a missing key."""
    rain = read_table(spark, root, "trial_rain").select("TrialCode", "Year")
    soil = read_table(spark, root, "soil_tests").select("TrialCode", "SoilTestID")
    joined = joins.join_null_safe(rain, soil, ["TrialCode"])
    return joined.select(rain["TrialCode"], rain["Year"], soil["SoilTestID"])


NULL_SAFE_TRIAL_JOIN_SQL = """
SELECT r.TrialCode, r.Year, s.SoilTestID FROM trial_rain r JOIN soil_tests s ON r.TrialCode IS NOT DISTINCT FROM s.TrialCode
"""


def build_fused_table(plot_rows: DataFrame, weather: DataFrame, soil: DataFrame, rain: DataFrame,
                      columns: list[str] | None = None, present: str | None = None) -> DataFrame:
    """Distinct plots with season weather, topsoil values and monthly rain.

    Rows holding nothing but the key are dropped. Each right side has one
    row per join key: the weather summary per trial, soil tests per test id,
    and monthly rain after removing repeats. ``columns`` names the plot columns
    to keep beside the keys (all by default). With ``present``, plots lacking that
    column are dropped, and the scan reads no column that isn't kept.
    """
    others = [f.name for f in plot_rows.schema.fields if f.name != "PlotID"]
    has_value = reduce(lambda a, b: a | b, [col(c).isNotNull() for c in ([present] if present else others)])
    kept = plot_rows.where(has_value)
    if columns is not None:
        kept = kept.select(*dict.fromkeys(["PlotID", "TrialCode", "SoilTestID", *columns]))
    # Rows sharing a plot id (monthly rain rows sharing a trial) are copies,
    # so whole-row distinct keeps one of each; it runs as a hash aggregate,
    # where keeping the first row per key needs a sort over wide text rows.
    base = drop_copies(kept, plot_rows)
    soil_v = soil_values(soil).drop("TrialCode")
    rain_v = rain.select("TrialCode", *MONTHS).dropDuplicates()
    fused = joins.look_up(base, weather, "TrialCode", "PlotID")
    fused = joins.look_up(joins.look_up(fused, soil_v, "SoilTestID", "PlotID"), rain_v, "TrialCode", "PlotID")
    return fused.withColumn("rain_total", row_total(MONTHS))


def fused_inputs(spark: SparkSession, root: str, columns: list[str] | None = None, present: str | None = None) -> DataFrame:
    """The fused plot, weather, soil and rain table built from the raw tables (see ``build_fused_table``)."""
    daily, _ = daily_weather(spark, root)
    return build_fused_table(
        plots(spark, root), summarise_weather(daily), read_table(spark, root, "soil_tests"),
        read_table(spark, root, "trial_rain"), columns, present,
    )


FUSED_COLUMNS = (
    "PlotID", "TrialCode", "CultivarID", "Year", "GrainYield_gm2", "frost_damage", "Total_Rain", "Avg_Temp_Min",
    "Organic_Carbon", "pH_water", "Phosphorous", "Texture", "rain_total",
)


def fused_trial_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the fused table, and write the plots lacking a soil or weather match."""
    fused = fused_inputs(spark, root)
    out = output_dir(spark, "fused_trial_table")
    stored = write_parquet(fused, f"{out}/fused")
    unmatched = stored.select(
        "PlotID", "TrialCode", "SoilTestID",
        F.col("Avg_Temp_Max").isNotNull().alias("has_weather"),
        F.col("MinDepth").isNotNull().alias("has_soil"),
    ).where(~F.col("has_weather") | ~F.col("has_soil"))
    write_parquet(unmatched, f"{out}/unmatched")
    return stored.withColumn("frost_damage", F.col("FrostDamage")).select(*FUSED_COLUMNS)


_SOIL_SQL = "SELECT SoilTestID, " + ", ".join(f"{_SQL_NUMBER.format(v=c)} AS {c}" for c in SOIL_CHEMISTRY) + (
    ", trim(Texture) AS Texture FROM soil_tests"
)

_NON_KEY_PLOT_COLUMNS = (
    "TrialCode", "Year", "CultivarName", "CultivarID", "State", "METAnalysisMegaRegion",
    "RegionName", "SiteDescription", "SowingDate", "HarvestDate", "Abandoned", "GPSCoordsLatitude",
    "GPSCoordsLongitude", "RowSpacing2", "Range", "Row", "HarvestLength", "HarvestWidth", "KgPerPlot",
    "GrainYield_gm2", "Residual", "Flowering50", "Establishment", "FrostDamage", "AnthesisYearday",
    "HeightCm", "LodgingScore", "HeadLossPct", "ScreeningsPct", "SoilTestID", "GeneralCommentsDoNotUse",
    "PlotNotes", "EmptyColumn",
)

FUSED_TABLE_SQL = f"""
WITH w AS ({WEATHER_SUMMARY_BY_TRIAL_SQL}),
s AS ({_SOIL_SQL}),
r AS (SELECT DISTINCT * FROM trial_rain),
p AS (SELECT DISTINCT * FROM plot_records WHERE {" OR ".join(f"{c} IS NOT NULL" for c in _NON_KEY_PLOT_COLUMNS)})
SELECT p.*, w.* EXCLUDE (TrialCode), s.* EXCLUDE (SoilTestID), {", ".join(f"r.{m}" for m in MONTHS)},
  {" + ".join(f"coalesce(r.{m}, 0.0)" for m in MONTHS)} AS rain_total
FROM p LEFT JOIN w ON w.TrialCode = p.TrialCode LEFT JOIN s ON s.SoilTestID = p.SoilTestID
LEFT JOIN r ON r.TrialCode = p.TrialCode
"""

FUSED_TRIAL_TABLE_SQL = f"""
SELECT PlotID, TrialCode, CultivarID, Year, GrainYield_gm2, FrostDamage AS frost_damage, Total_Rain, Avg_Temp_Min,
  Organic_Carbon, pH_water, Phosphorous, Texture, rain_total FROM ({FUSED_TABLE_SQL})
"""


def feature_bounds(fused: DataFrame, features: tuple = ENVIRONMENT_FEATURES, k: float = 1.5) -> DataFrame:
    """Tukey fences q1 - k IQR and q3 + k IQR of each feature (exact quartiles)."""
    from trialframe.operators.stats import column_quantiles

    names = fused.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    quart = column_quantiles(fused, list(features), [0.25, 0.75]).select(
        F.col("column_name").alias("feature"), F.col("q0").alias("q1"), F.col("q1").alias("q3")
    )
    q = names.join(quart, "feature", "left")
    iqr = F.col("q3") - F.col("q1")
    return q.select("feature", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def iqr_feature_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Tukey fences of the six environment predictors over the fused table."""
    return feature_bounds(fused_inputs(spark, root, []))


IQR_FEATURE_BOUNDS_SQL = " UNION ALL ".join(
    f"""SELECT feature, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM (
  SELECT '{c}' AS feature, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM ({FUSED_TABLE_SQL}))"""
    for c in ENVIRONMENT_FEATURES
)


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Variance inflation factor of each environment predictor over complete fused rows.

    VIF_j = 1 / (1 - R^2_j) is the j-th diagonal entry of the inverse
    correlation matrix, which comes from one aggregation of centred sums.
    NULL when the predictor is an exact linear function of the others.
    """
    fused = fused_inputs(spark, root, [])
    cols = list(ENVIRONMENT_FEATURES)
    complete = fused.where(F.lit(True) if not cols else
                           F.expr(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in cols)))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    row = complete.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.covar_pop(col(a), col(b)).alias(f"_c_{a}_{b}") for a, b in pairs],
    ).first()
    p = len(cols)
    flags = []
    if row["_n"] and row["_n"] > p:
        cov = np.zeros((p, p))
        for a, b in pairs:
            i, j = cols.index(a), cols.index(b)
            cov[i, j] = cov[j, i] = row[f"_c_{a}_{b}"]
        sd = np.sqrt(np.diag(cov))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = cov / np.outer(sd, sd)
        usable = [i for i in range(p) if sd[i] > 0]
        for i, c in enumerate(cols):
            others = [j for j in usable if j != i]
            left = 0.0
            if i in usable:
                weights = np.linalg.lstsq(corr[np.ix_(others, others)], corr[others, i], rcond=1e-10)[0]
                left = 1.0 - float(corr[others, i] @ weights)
            flags.append((c, 1.0 / left if left > 1e-10 else None))
    else:
        flags = [(c, None) for c in cols]
    table = fused.sparkSession.createDataFrame(flags, "column_name string, vif double")
    return table.withColumn(
        "flag",
        F.when(F.col("vif") > 10, "high").when(F.col("vif") > 4, "moderate").otherwise("ok"),
    )


def fitted_bounds(bounds: DataFrame) -> list[tuple[str, float, float]]:
    """The fences as Python numbers, in feature order (one row per feature)."""
    rows = {r["feature"]: (r["lower"], r["upper"]) for r in bounds.collect()}
    return [(f, *rows[f]) for f in ENVIRONMENT_FEATURES if f in rows]


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of five evenly spaced values of each bounded environment predictor."""
    bounds = fitted_bounds(iqr_feature_bounds(spark, root))
    return scenarios.scenario_grid(spark, bounds, points=5)


SCENARIO_GRID_SQL = f"""
WITH b AS ({IQR_FEATURE_BOUNDS_SQL}),
g AS (SELECT range AS id FROM range(0, 15625))
SELECT g.id, """ + ",\n  ".join(
    f"(SELECT lower FROM b WHERE feature = '{c}') + CAST(floor(g.id / {5 ** (5 - j)}) AS BIGINT) % 5 * "
    f"(((SELECT upper FROM b WHERE feature = '{c}') - (SELECT lower FROM b WHERE feature = '{c}')) / 4) AS {c}"
    for j, c in enumerate(ENVIRONMENT_FEATURES)
) + "\nFROM g"


def usable_yield(df: DataFrame) -> DataFrame:
    """Rows whose yield is a plausible measurement: present, positive and not the 9999 sentinel."""
    y = col("GrainYield_gm2")
    return df.where(is_usable(y) & (y > 0) & (y < 9999))


def weather_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Station files that hold no data lines, with their last line number and the reason."""
    _, rejects = daily_weather(spark, root)
    return rejects


WEATHER_FILE_REJECTS_SQL = """
SELECT file_name, max(line_no) AS last_line, 'no data lines' AS reason FROM weather_lines
GROUP BY file_name HAVING count_if(line_no = 34) = 0
"""


def plots_without_matches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plots of the fused table lacking a weather summary or a soil test, and which is missing."""
    fused = fused_inputs(spark, root, [])
    return fused.select(
        "PlotID", "TrialCode", "SoilTestID",
        F.col("Avg_Temp_Max").isNotNull().alias("has_weather"),
        F.col("MinDepth").isNotNull().alias("has_soil"),
    ).where(~F.col("has_weather") | ~F.col("has_soil"))
