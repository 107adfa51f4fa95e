"""Profiles and summaries of the plot table.

Each function takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame. The ``*_SQL`` constants state the same result
in plain SQL over the tables (as views named after them); the test suite runs
them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import col, is_usable
from trialframe.operators import stats
from trialframe.sources.tables import distinct_rows, plots

# The double-typed measure columns of the plot table, in schema order.
PLOT_MEASURES = (
    "GPSCoordsLatitude", "GPSCoordsLongitude", "RowSpacing2", "HarvestLength", "HarvestWidth",
    "KgPerPlot", "GrainYield_gm2", "Residual", "Flowering50", "Establishment", "FrostDamage",
    "AnthesisYearday", "HeightCm", "LodgingScore", "HeadLossPct", "ScreeningsPct",
)

# The text columns of the plot table, in schema order.
PLOT_TEXT = (
    "TrialCode", "CultivarName", "CultivarID", "State", "METAnalysisMegaRegion", "RegionName",
    "SiteDescription", "SowingDate", "HarvestDate", "GeneralCommentsDoNotUse", "PlotNotes", "EmptyColumn",
)

# Identifiers and positions that are numbers but not measures.
PLOT_IDENTIFIERS = ("PlotID", "Range", "Row", "SoilTestID")


def _sql_usable(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def _sql_nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, Spark type and non-null count per column of the plot table."""
    return stats.profile(plots(spark, root))


TABLE_PROFILE_SQL = """
WITH cols AS (
  SELECT column_name, ordinal_position, data_type FROM information_schema.columns
  WHERE table_name = 'plot_records'
), counts AS (
  UNPIVOT (SELECT count(COLUMNS(*)) AS "\\0" FROM plot_records) ON COLUMNS(*) INTO NAME column_name VALUE non_null
), total AS (SELECT count(*) AS rows FROM plot_records)
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
  CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(c.data_type) END AS data_type,
  n.non_null, t.rows
FROM cols c JOIN counts n ON n.column_name = c.column_name, total t
"""


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and percent per column with any missing value, most missing first."""
    return stats.missing_report(plots(spark, root))


def _missing_sql_expr(c: str) -> str:
    return f"count_if({c} IS NULL OR isnan({c}))" if c in PLOT_MEASURES else f"count_if({c} IS NULL)"


_ALL_PLOT_COLUMNS = (
    "PlotID", "TrialCode", "Year", "CultivarName", "CultivarID", "State", "METAnalysisMegaRegion",
    "RegionName", "SiteDescription", "SowingDate", "HarvestDate", "Abandoned", "GPSCoordsLatitude",
    "GPSCoordsLongitude", "RowSpacing2", "Range", "Row", "HarvestLength", "HarvestWidth", "KgPerPlot",
    "GrainYield_gm2", "Residual", "Flowering50", "Establishment", "FrostDamage", "AnthesisYearday",
    "HeightCm", "LodgingScore", "HeadLossPct", "ScreeningsPct", "SoilTestID", "GeneralCommentsDoNotUse",
    "PlotNotes", "EmptyColumn",
)

_MISSING_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_missing_sql_expr(c)} AS missing, count(*) AS rows FROM plot_records"
    for c in _ALL_PLOT_COLUMNS
)

MISSING_REPORT_SQL = f"""
WITH m AS ({_MISSING_LONG_SQL})
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank,
  column_name, missing, 100.0 * missing / rows AS pct_missing
FROM m WHERE missing > 0
"""


def sparse_column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing values per plot column, and whether the column is kept (share <= 0.5)."""
    return stats.sparse_columns(plots(spark, root), limit=0.5)


SPARSE_COLUMN_DROP_SQL = f"""
WITH m AS ({_MISSING_LONG_SQL})
SELECT column_name, CAST(missing AS DOUBLE) / rows AS share_missing,
  CAST(missing AS DOUBLE) / rows <= 0.5 AS kept
FROM m
"""


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric plot column."""
    df = plots(spark, root)
    numeric = stats.columns_of_type(df, (T.DoubleType, T.IntegerType), exclude=PLOT_IDENTIFIERS)
    return stats.describe(df, numeric)


_DESCRIBE_COLUMNS = ("Year", *PLOT_MEASURES)

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM plot_records) WHERE v IS NOT NULL AND NOT isnan(v)"""
    for c in _DESCRIBE_COLUMNS
)


def yield_by_trial_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of grain yield per trial."""
    rows = distinct_rows(plots(spark, root), ["TrialCode", "GrainYield_gm2"])
    rows = rows.where(F.col("TrialCode").isNotNull() & is_usable("GrainYield_gm2"))
    return stats.describe_by(rows, ["TrialCode"], "GrainYield_gm2")


YIELD_BY_TRIAL_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
u AS (SELECT TrialCode, GrainYield_gm2 AS v FROM d
      WHERE TrialCode IS NOT NULL AND GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2))
SELECT TrialCode, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM u GROUP BY TrialCode
"""


def mean_yield_by_year_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of grain yield per year and region (NULL keys form groups)."""
    rows = distinct_rows(plots(spark, root), ["Year", "RegionName", "GrainYield_gm2"])
    out = stats.group_stats(rows, ["Year", "RegionName"], "GrainYield_gm2")
    return out.select("Year", "RegionName", "n", "mean_yield", "sd_yield")


MEAN_YIELD_BY_YEAR_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records)
SELECT Year, RegionName, count(*) AS n, avg(GrainYield_gm2) AS mean_yield, stddev_samp(GrainYield_gm2) AS sd_yield
FROM d WHERE GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)
GROUP BY Year, RegionName
"""


def frost_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each frost damage score below 5 (0 and fractions included)."""
    df = plots(spark, root)
    usable = df.where(col("FrostDamage").isNotNull() & (col("FrostDamage") < 5))
    return stats.value_counts(usable, "FrostDamage", label="label")


FROST_LABEL_COUNTS_SQL = """
SELECT FrostDamage AS label, count(*) AS count FROM plot_records
WHERE FrostDamage IS NOT NULL AND FrostDamage < 5
GROUP BY FrostDamage ORDER BY count DESC, label
"""


def frost_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights n / (classes x class count) for frost classes 1 to 4."""
    rows = distinct_rows(plots(spark, root), ["FrostDamage"])
    rows = rows.where(col("FrostDamage").isin(1.0, 2.0, 3.0, 4.0))
    rows = rows.withColumn("FrostDamage", col("FrostDamage").cast("int"))
    return stats.class_weights(rows, "FrostDamage")


FROST_CLASS_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
l AS (SELECT CAST(FrostDamage AS INTEGER) AS label FROM d WHERE FrostDamage IN (1, 2, 3, 4)),
c AS (SELECT label, count(*) AS count FROM l GROUP BY label)
SELECT label, count, (SELECT count(*) FROM l) / ((SELECT count(*) FROM c) * count) AS weight FROM c
"""


def distinct_text_values(spark: SparkSession, root: str) -> DataFrame:
    """First ten distinct values of each text column by first appearance (smallest PlotID)."""
    df = plots(spark, root)
    text = stats.columns_of_type(df, (T.StringType,))
    return stats.distinct_values(df, text, key="PlotID", n=10)


_TEXT_LONG_SQL = " UNION ALL ".join(
    f"SELECT PlotID, '{c}' AS column_name, {c} AS value FROM plot_records" for c in PLOT_TEXT
)

DISTINCT_TEXT_VALUES_SQL = f"""
WITH long AS ({_TEXT_LONG_SQL}),
firsts AS (SELECT column_name, value, min(PlotID) AS first FROM long GROUP BY column_name, value),
ranked AS (
  SELECT column_name, value,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY first, value ASC NULLS FIRST) AS INTEGER) AS rank
  FROM firsts),
nd AS (SELECT column_name, count(value) AS n_distinct FROM firsts GROUP BY column_name)
SELECT r.column_name, r.rank, r.value, nd.n_distinct
FROM ranked r JOIN nd ON nd.column_name = r.column_name WHERE r.rank <= 10
"""


def _measures(df: DataFrame) -> list[str]:
    return stats.columns_of_type(df, (T.DoubleType,))


def pairwise_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of double plot columns over pairwise-complete rows."""
    df = plots(spark, root)
    return stats.correlation_pairs(df, _measures(df))


def _pair_sql(a: str, b: str) -> str:
    n = f"regr_count({b}, {a})"
    sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({n} AS BIGINT) AS n, "
        f"CASE WHEN {n} >= 2 AND {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END AS r FROM t"
    )


_CLEAN_MEASURES_SQL = "SELECT " + ", ".join(f"{_sql_nan_null(c)} AS {c}" for c in PLOT_MEASURES) + " FROM plot_records"

PAIRWISE_CORRELATIONS_SQL = f"WITH t AS ({_CLEAN_MEASURES_SQL}) " + " UNION ALL ".join(
    _pair_sql(a, b) for i, a in enumerate(PLOT_MEASURES) for b in PLOT_MEASURES[i + 1 :]
)


def strongest_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most strongly correlated pairs of double plot columns, sign kept."""
    df = plots(spark, root)
    return stats.strongest_pairs(df, _measures(df), k=10)


STRONGEST_PAIRS_SQL = f"""
WITH p AS ({PAIRWISE_CORRELATIONS_SQL}),
r AS (SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, r
      FROM p WHERE r IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""


def yield_target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each double plot column with grain yield, strongest first."""
    df = plots(spark, root)
    return stats.target_correlations(df, _measures(df), "GrainYield_gm2")


YIELD_TARGET_CORRELATIONS_SQL = f"WITH t AS ({_CLEAN_MEASURES_SQL}) " + " UNION ALL ".join(
    _pair_sql(c, "GrainYield_gm2").replace(f"'{c}' AS col_a, 'GrainYield_gm2' AS col_b", f"'{c}' AS column_name")
    for c in PLOT_MEASURES
    if c != "GrainYield_gm2"
)


def _yield_values(spark: SparkSession, root: str) -> DataFrame:
    return plots(spark, root).select("GrainYield_gm2")


def yield_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of grain yield between its minimum and maximum."""
    return stats.histogram(_yield_values(spark, root), "GrainYield_gm2", bins=20)


YIELD_HISTOGRAM_SQL = """
WITH v AS (SELECT GrainYield_gm2 AS v FROM plot_records WHERE GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM v),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((v.v - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper, coalesce(c.count, 0) AS count
FROM g LEFT JOIN c ON c.bin = g.bin, s
"""


def yield_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of grain yield on 200 grid points (Scott's bandwidth)."""
    return stats.density(_yield_values(spark, root), "GrainYield_gm2", points=200)


YIELD_DENSITY_SQL = """
WITH v AS (SELECT GrainYield_gm2 AS v FROM plot_records WHERE GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(range AS INTEGER) AS point,
        (s.lo - 3 * s.h) + (range - 1) * (((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199) AS x, s.h, s.n
      FROM range(1, 201), s)
SELECT g.point, g.x, sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g, v GROUP BY g.point, g.x, g.n, g.h
"""


def yield_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of grain yield per year."""
    rows = distinct_rows(plots(spark, root), ["Year", "GrainYield_gm2"])
    rows = rows.where(col("Year").isNotNull() & is_usable("GrainYield_gm2"))
    return stats.box_stats(rows, "Year", "GrainYield_gm2")


YIELD_BOX_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plot_records),
u AS (SELECT Year, GrainYield_gm2 AS v FROM d
      WHERE Year IS NOT NULL AND GrainYield_gm2 IS NOT NULL AND NOT isnan(GrainYield_gm2)),
q AS (SELECT Year, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM u GROUP BY Year),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.Year, f.q1, f.median, f.q3,
  min(CASE WHEN u.v >= f.lo AND u.v <= f.hi THEN u.v END) AS lower_whisker,
  max(CASE WHEN u.v >= f.lo AND u.v <= f.hi THEN u.v END) AS upper_whisker,
  count_if(u.v < f.lo OR u.v > f.hi) AS outliers
FROM u JOIN f ON f.Year = u.Year GROUP BY f.Year, f.q1, f.median, f.q3
"""
