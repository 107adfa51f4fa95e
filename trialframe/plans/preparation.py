"""Preparing plot records for analysis: fills, scaling, encodings, dates and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import col, is_usable, lenient_date, nan_to_null
from trialframe.operators import features, sampling, stats
from trialframe.plans.profiling import _MISSING_LONG_SQL
from trialframe.session import checkpoint_dir, output_dir
from trialframe.sources.sinks import write_by_class, write_parquet
from trialframe.sources.tables import distinct_rows, plots

TRAITS = ("HeightCm", "LodgingScore", "HeadLossPct", "ScreeningsPct", "Establishment")
TRAIT_NAMES = ("height_cm", "lodging_score", "head_loss_pct", "screenings_pct", "establishment")


def median_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing plot traits replaced by each trait's exact median over all rows."""
    df = plots(spark, root).select("PlotID", *TRAITS)
    filled = features.fill_median(df, list(TRAITS), rename=dict(zip(TRAITS, TRAIT_NAMES, strict=True)))
    return filled.select("PlotID", *TRAIT_NAMES)


MEDIAN_FILL_SQL = "WITH m AS (SELECT " + ", ".join(
    f"quantile_cont(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0.5) AS m_{c}" for c in TRAITS
) + " FROM plot_records) SELECT PlotID, " + ", ".join(
    f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, m_{c}) AS {n}" for c, n in zip(TRAITS, TRAIT_NAMES, strict=True)
) + " FROM plot_records, m"

CATEGORIES = ("State", "RegionName", "METAnalysisMegaRegion", "CultivarName")
CATEGORY_NAMES = ("State", "RegionName", "mega_region", "CultivarName")


def mode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing categories replaced by each column's most frequent value (smallest on ties)."""
    df = plots(spark, root).select("PlotID", *CATEGORIES)
    out = features.fill_mode(df, list(CATEGORIES), rename=dict(zip(CATEGORIES, CATEGORY_NAMES, strict=True)))
    return out.select("PlotID", *CATEGORY_NAMES)


MODE_FILL_SQL = "WITH " + ", ".join(
    f"m_{c} AS (SELECT {c} AS v FROM plot_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
    for c in CATEGORIES
) + " SELECT PlotID, " + ", ".join(
    f"coalesce({c}, (SELECT v FROM m_{c})) AS {n}" for c, n in zip(CATEGORIES, CATEGORY_NAMES, strict=True)
) + " FROM plot_records"

SCALED = ("GrainYield_gm2", "HarvestLength", "HarvestWidth", "Establishment")
SCALED_NAMES = ("yield_z", "length_z", "width_z", "establishment_z")


def standardise_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of four plot measures using the population deviation."""
    df = plots(spark, root).select("PlotID", *SCALED)
    out = features.standardise(df, list(SCALED), names=list(SCALED_NAMES), ddof=0)
    return out.select("PlotID", *SCALED_NAMES)


STANDARDISE_NUMERIC_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS a_{c}, "
    f"stddev_pop(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS s_{c}"
    for c in SCALED
) + " FROM plot_records) SELECT PlotID, " + ", ".join(
    f"CASE WHEN isnan({c}) OR {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - a_{c}) / s_{c} END AS {n}"
    for c, n in zip(SCALED, SCALED_NAMES, strict=True)
) + " FROM plot_records, s"


def one_hot_state(spark: SparkSession, root: str) -> DataFrame:
    """Indicator array over the sorted State levels for every plot row."""
    df = plots(spark, root).select("PlotID", "State")
    levels = features.fit_levels(df, "State")
    lv, flags = features.one_hot_array(df, "State", levels)
    return df.select("PlotID", lv.alias("state_levels"), flags.alias("state_onehot"))


ONE_HOT_STATE_SQL = """
WITH l AS (SELECT list(State ORDER BY State) AS levels FROM (SELECT DISTINCT State FROM plot_records WHERE State IS NOT NULL))
SELECT p.PlotID, l.levels AS state_levels,
  list_transform(l.levels, lambda x: CASE WHEN x = p.State THEN 1 ELSE 0 END) AS state_onehot
FROM plot_records p, l
"""


def _dates(spark: SparkSession, root: str) -> DataFrame:
    df = plots(spark, root).select("PlotID", "SowingDate", "HarvestDate")
    return df.select("PlotID", lenient_date("SowingDate").alias("sown"), lenient_date("HarvestDate").alias("harvested"))


def parse_plot_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sowing and harvest dates read leniently from text, with the sowing year."""
    return _dates(spark, root).withColumn("sow_year", F.year("sown"))


_SQL_DATE = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN try_strptime(substr(trim({c}), 1, 10), '%Y-%m-%d')::DATE END"
)
_SQL_DATES = (
    f"SELECT PlotID, {_SQL_DATE.format(c='SowingDate')} AS sown, {_SQL_DATE.format(c='HarvestDate')} AS harvested "
    "FROM plot_records"
)

PARSE_PLOT_DATES_SQL = f"SELECT PlotID, sown, harvested, CAST(year(sown) AS INTEGER) AS sow_year FROM ({_SQL_DATES})"


def season_length_days(spark: SparkSession, root: str) -> DataFrame:
    """Whole calendar days from sowing to harvest per plot (negative kept)."""
    d = _dates(spark, root)
    return d.select("PlotID", features.days_between("sown", "harvested").alias("days"))


SEASON_LENGTH_DAYS_SQL = f"SELECT PlotID, CAST(harvested - sown AS INTEGER) AS days FROM ({_SQL_DATES})"


def days_since_first_sowing(spark: SparkSession, root: str) -> DataFrame:
    """Days since the earliest parsed sowing date in the table, per plot."""
    d = _dates(spark, root)
    return features.days_since_first(d, "sown", "days").select("PlotID", F.col("days").cast("int"))


DAYS_SINCE_FIRST_SOWING_SQL = (
    f"WITH d AS ({_SQL_DATES}) SELECT PlotID, CAST(sown - (SELECT min(sown) FROM d) AS INTEGER) AS days FROM d"
)


def plot_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one thousand distinct plots with a usable yield, chosen by a seeded hash."""
    rows = distinct_rows(plots(spark, root), ["GrainYield_gm2"]).where(is_usable("GrainYield_gm2"))
    return sampling.sample_n(rows.select("PlotID"), "PlotID", 1000).select("PlotID", "h")


_SQL_HASH = "('0x' || substr(md5('42:' || CAST({k} AS VARCHAR)), 1, 15))::BIGINT"

PLOT_SAMPLE_SQL = f"""
WITH d AS (SELECT DISTINCT PlotID FROM plot_records WHERE GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2))
SELECT PlotID, {_SQL_HASH.format(k='PlotID')} AS h FROM d ORDER BY h, PlotID LIMIT 1000
"""


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 train/test split of the distinct plots."""
    rows = plots(spark, root).select("PlotID").distinct()
    return sampling.holdout_split(rows, "PlotID", test=0.2).select("PlotID", "split")


HOLDOUT_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT PlotID FROM plot_records),
r AS (SELECT PlotID, row_number() OVER (ORDER BY {_SQL_HASH.format(k='PlotID')}, PlotID) - 1 AS pos,
        count(*) OVER () AS n FROM d)
SELECT PlotID, CASE WHEN pos < ceil(n * 0.2) THEN 'test' ELSE 'train' END AS split FROM r
"""


def stratified_frost_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of frost-scored plots that keeps each class's share."""
    rows = distinct_rows(plots(spark, root), ["FrostDamage"]).where(col("FrostDamage").isin(1.0, 2.0, 3.0, 4.0))
    rows = rows.select("PlotID", col("FrostDamage").cast("int").alias("label"))
    return sampling.stratified_split(rows, "PlotID", "label", test=0.2).select("PlotID", "label", "split")


STRATIFIED_FROST_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT PlotID, CAST(FrostDamage AS INTEGER) AS label FROM plot_records WHERE FrostDamage IN (1, 2, 3, 4)),
r AS (SELECT PlotID, label,
        row_number() OVER (PARTITION BY label ORDER BY {_SQL_HASH.format(k='PlotID')}, PlotID) - 1 AS pos,
        count(*) OVER (PARTITION BY label) AS n FROM d)
SELECT PlotID, label, CASE WHEN pos < floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""


def frost_class_split_write(spark: SparkSession, root: str) -> DataFrame:
    """Plots with frost score exactly 1-4 written as one output per class; returns the union."""
    df = plots(spark, root)
    kept = df.where(col("FrostDamage").isin(1.0, 2.0, 3.0, 4.0)).withColumn(
        "frost_class", col("FrostDamage").cast("int")
    )
    stored = write_by_class(kept, "frost_class", (1, 2, 3, 4), output_dir(spark, "frost_classes"))
    return stored.select("PlotID", F.col("frost_class").cast("int"), "TrialCode")


FROST_CLASS_SPLIT_WRITE_SQL = """
SELECT PlotID, CAST(FrostDamage AS INTEGER) AS frost_class, TrialCode FROM plot_records WHERE FrostDamage IN (1, 2, 3, 4)
"""


def normalise_names(df: DataFrame) -> DataFrame:
    """Column names trimmed with inner spaces turned into '_'; a collision raises."""
    names = [f.name.strip().replace(" ", "_") for f in df.schema.fields]
    if len(set(names)) != len(names):
        raise ValueError("normalised column names collide")
    return df.toDF(*names)


def clean_table(df: DataFrame, key: str | None = None, limit: float = 0.5, dedupe: bool = True) -> tuple[DataFrame, dict]:
    """Generic cleaning: tidy names, drop empty rows and columns, fill text, drop sparse columns, fill numbers.

    Order: names; rows with every value missing; columns with every value
    missing; text filled with its mode; columns more than ``limit`` missing
    dropped; numbers filled left to right by least squares on complete columns
    (the key is not a predictor); exact repeats removed last.
    """
    df = normalise_names(df)
    fields = df.schema.fields
    any_value = None
    for f in fields:
        present = ~F.isnan(col(f.name)) & col(f.name).isNotNull() if isinstance(
            f.dataType, (T.DoubleType, T.FloatType)) else col(f.name).isNotNull()
        any_value = present if any_value is None else (any_value | present)
    rows = df.where(any_value)
    counts = stats.missing_counts(rows).collect()  # one row per column
    n_rows = counts[0]["rows"] if counts else 0
    empty = {r["column_name"] for r in counts if r["missing"] == n_rows}
    kept = [f for f in fields if f.name not in empty]
    text = [f.name for f in kept if isinstance(f.dataType, T.StringType)]
    filled = features.fill_mode(rows.select(*[col(f.name) for f in kept]), text)
    share = {r["column_name"]: (r["missing"] / n_rows if n_rows else 0.0) for r in counts}
    final = [f for f in kept if f.name in text or share[f.name] <= limit]
    out = filled.select(*[col(f.name) for f in final])
    numeric = [f.name for f in final if isinstance(f.dataType, stats.NUMERIC_TYPES) and f.name != key]
    out, report = features.regression_fill(out, numeric)
    if dedupe:
        out = out.dropDuplicates()
    return out, {"columns": [f.name for f in final], "dropped_empty": sorted(empty), "fill_report": report}


def clean_plot_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned plot records written as a table; returns key columns and the kept-column count."""
    cleaned, info = clean_table(plots(spark, root), key="PlotID")
    stored = write_parquet(cleaned, output_dir(spark, "clean_plot_table"))
    return stored.select("PlotID", "TrialCode", "CultivarName", F.lit(len(info["columns"])).cast("int").alias("n_columns"))


def regression_fill(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fill of numeric plot columns, left to right.

    The plot table has no numeric column complete over all rows besides its
    key, so the plot position (``Range``, ``Row``) is first filled with its
    median, as a trial sheet lays plots out on a grid. Each later column is
    regressed, with an intercept, on the complete columns and becomes a
    predictor once filled. One row per distinct plot.
    """
    cols = ["Range", "Row", *TRAITS, "GrainYield_gm2", "KgPerPlot"]
    checkpoint_dir(spark)
    # Stored, as every fit reads the rows again.
    df = distinct_rows(plots(spark, root), cols).checkpoint()
    seeded = features.fill_median(df, ["Range", "Row"])
    filled, _ = features.regression_fill(seeded, cols)
    return filled.select("PlotID", *cols)


_TEXT_COLUMNS_SQL = ", ".join(f"'{c}'" for c in (
    "TrialCode", "CultivarName", "CultivarID", "State", "METAnalysisMegaRegion", "RegionName",
    "SiteDescription", "SowingDate", "HarvestDate", "GeneralCommentsDoNotUse", "PlotNotes", "EmptyColumn",
))

CLEAN_PLOT_TABLE_SQL = f"""
WITH m AS ({_MISSING_LONG_SQL}),
k AS (SELECT CAST(count(*) AS INTEGER) AS n FROM m
      WHERE missing < rows AND (column_name IN ({_TEXT_COLUMNS_SQL}) OR CAST(missing AS DOUBLE) / rows <= 0.5)),
mt AS (SELECT TrialCode AS v FROM plot_records WHERE TrialCode IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mc AS (SELECT CultivarName AS v FROM plot_records WHERE CultivarName IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT DISTINCT PlotID, coalesce(TrialCode, (SELECT v FROM mt)) AS TrialCode,
  coalesce(CultivarName, (SELECT v FROM mc)) AS CultivarName, (SELECT n FROM k) AS n_columns
FROM plot_records
"""


# What an exported frost table holds as indicators: two dates, then the cultivar.
EXPORTED_VALUES = ("SowingDate", "HarvestDate", "CultivarID")


def decode_frost_export(export: DataFrame) -> DataFrame:
    """Sowing date, harvest date, cultivar and days to harvest of every plot in an exported frost table, written as a table.

    ``export`` has ``PlotID``, ``FrostDamage`` and the map ``indicators`` with names such as ``CultivarID_CV00012``
    (see ``features.pack_indicators``). A plot without a true indicator of each of the three kinds is left out; an
    unreadable date is a value, so its plot stays with a null.
    """
    values = export.select("PlotID", "FrostDamage", *[features.decode_indicator("indicators", f"{c}_").alias(c) for c in EXPORTED_VALUES])
    decoded = values.dropna(subset=list(EXPORTED_VALUES)).select(
        "PlotID", "FrostDamage", *[features.first_token_date(c).alias(c) for c in EXPORTED_VALUES[:2]], "CultivarID")
    decoded = decoded.withColumn("DaysToHarvest", features.days_between("SowingDate", "HarvestDate"))
    return write_parquet(decoded, output_dir(export.sparkSession, "frost_export"))
