"""Feature preparation: fills, scaling, indicator encodings, dates and labels.

Each preparation is fitted on one table (a few aggregated numbers: medians,
modes, means, level lists) and applied to any table as plain column
expressions, so applying it never shuffles. Fitted values are collected to the
driver only when they are model-sized: one number per column, or one entry
per category level behind an explicit size check.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import col, is_usable, lenient_date, nan_to_null
from trialframe.operators.stats import modes

MAX_LEVELS = 10_000


def fit_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact medians (linear interpolation) of the usable values of each column."""
    from trialframe.operators.stats import column_quantiles

    found = {r["column_name"]: r["q0"] for r in column_quantiles(df, list(cols), [0.5]).collect()}  # one row per column
    return {c: found.get(c) for c in cols}


def fill_values(df: DataFrame, fills: dict[str, object], rename: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by the fitted value of each column."""
    rename = rename or {}
    out = df
    for c, value in fills.items():
        filled = F.coalesce(nan_to_null(col(c).cast("double")), F.lit(value).cast("double")) if (
            value is None or isinstance(value, float)
        ) else F.coalesce(col(c), F.lit(value))
        out = out.withColumn(rename.get(c, c), filled)
    return out


def fill_median(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Fill missing numeric values with each column's exact median.

    A column without any value stays missing.
    """
    return fill_values(df, {c: (float(m) if m is not None else None) for c, m in fit_medians(df, cols).items()}, rename)


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null text of each column (smallest value on ties)."""
    rows = modes(df, list(cols)).collect()  # one row per column
    found = {r["column_name"]: r["value"] for r in rows}
    return {c: found.get(c) for c in cols}


def fill_mode(df: DataFrame, cols: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Fill missing text with each column's most frequent value."""
    rename = rename or {}
    out = df
    for c, m in fit_modes(df, cols).items():
        out = out.withColumn(rename.get(c, c), F.coalesce(col(c), F.lit(m)))
    return out


def fit_scaling(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, tuple]:
    """Mean and deviation (population for ddof=0, sample for ddof=1) of each column."""
    dev = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(col(c).cast("double"))
        aggs += [F.avg(v).alias(f"_a{i}"), dev(v).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"_a{i}"], row[f"_s{i}"]) for i, c in enumerate(cols)}


def standardise(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None, ddof: int = 0) -> DataFrame:
    """Z-scores; a constant column becomes 0 and missing stays missing."""
    names = list(names or cols)
    out = df
    for (c, (mean, sd)), name in zip(fit_scaling(df, cols, ddof).items(), names, strict=True):
        v = nan_to_null(col(c).cast("double"))
        if mean is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.when(v.isNotNull(), F.lit(0.0))
        else:
            z = (v - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(name, z)
    return out


def fit_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Sorted distinct non-null values of a category column.

    The list becomes part of the fitted encoding, so its size is checked.
    """
    levels = df.where(col(column).isNotNull()).select(col(column).cast("string").alias("v")).distinct()
    top = levels.orderBy("v").limit(max_levels + 1).collect()
    if len(top) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels; index it instead of naming indicators")
    return [r["v"] for r in top]


def one_hot_array(df: DataFrame, column: str, levels: Sequence[str]) -> tuple[Column, Column]:
    """(level list, 0/1 indicator array) columns; all zeros for a missing or unseen value."""
    lv = F.array(*[F.lit(x) for x in levels]) if levels else F.array().cast("array<string>")
    flags = F.transform(lv, lambda x: F.when(x == col(column), F.lit(1)).otherwise(F.lit(0)))
    return lv, flags


def pack_indicators(df: DataFrame, prefixes: Sequence[str], name: str = "indicators") -> DataFrame:
    """Gather all indicator columns that begin with one of ``prefixes`` in one map, from column name to true or false.

    An export has a column for every value that its table held, often thousands; one map is read and passed on as one column.
    """
    flags = [f.name for f in df.schema.fields if f.name.startswith(tuple(prefixes))]
    packed = F.map_from_arrays(F.array(*map(F.lit, flags)), F.array(*[col(c).cast("boolean") for c in flags])) if flags else (
        F.create_map().cast("map<string,boolean>"))
    return df.select(*[col(c) for c in df.columns if c not in set(flags)], packed.alias(name))


def decode_indicator(indicators: str | Column, prefix: str, baseline: str | None = None) -> Column:
    """The value whose indicator ``<prefix><value>`` is true, read from the indicator's name.

    ``indicators`` is a map from names to true or false, where a missing name is false. Of several true ones the first by
    name counts. Without any the result is ``baseline``, the level that an encoding leaves out, or null.
    """
    flags = col(indicators) if isinstance(indicators, str) else indicators
    true = F.map_keys(F.map_filter(flags, lambda name, flag: name.startswith(prefix) & flag))
    return F.coalesce(F.array_min(true).substr(F.lit(len(prefix) + 1), F.lit(1 << 30)), F.lit(baseline))


def first_token_date(text: str | Column) -> Column:
    """The date at the beginning of a text that may go on with a time or a remark; null if there is none."""
    return lenient_date(F.regexp_extract(text, r"^\s*(\S*)", 1))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from ``start`` to ``end`` (negative kept)."""
    s = col(start) if isinstance(start, str) else start
    e = col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def days_since_first(df: DataFrame, date_col: str, name: str = "days") -> DataFrame:
    """Days since the column's earliest date, fitted on this table."""
    first = df.agg(F.min(col(date_col))).first()[0]
    if first is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    return df.withColumn(name, F.datediff(col(date_col), F.lit(first)))


def label_to_index(label: str | Column, labels: Sequence[int]) -> Column:
    """Zero-based position of the label in the fitted label list (NULL if unseen)."""
    c = col(label) if isinstance(label, str) else label
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), c.cast("int"))
    return F.when(pos > 0, (pos - 1).cast("double"))


def index_to_label(index: str | Column, labels: Sequence[int]) -> Column:
    """The label at a zero-based index."""
    c = col(index) if isinstance(index, str) else index
    return F.element_at(F.array(*[F.lit(x) for x in labels]), c.cast("int") + 1)


def _ols_from_moments(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from X'X and X'y; minimum-norm when singular."""
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def regression_fill(df: DataFrame, cols: Sequence[str], checkpoint_every: int = 4) -> tuple[DataFrame, list[dict]]:
    """Fill numeric columns left to right by least squares on complete columns.

    Predictors are the columns (of ``cols``) complete over all rows. Each
    column with gaps is regressed, with an intercept, on the current
    predictors over its usable rows; its gaps get the fitted values, and it
    then becomes a predictor for the columns after it. A column with no
    complete predictor is left alone. Each fit is one Spark aggregation of the
    moment matrix (sums of products), solved on the driver; the lineage is
    checkpointed every few columns so a lost executor does not replay every
    earlier fit. Returns the filled table and one report entry per column.
    """
    from trialframe.session import checkpoint_dir

    cols = list(cols)
    missing = df.agg(*[F.count_if(~is_usable(col(c).cast("double"))).alias(f"_m{i}") for i, c in enumerate(cols)])
    counts = missing.first()
    complete = [c for i, c in enumerate(cols) if counts[f"_m{i}"] == 0]
    out = df.select(*[col(f.name) for f in df.schema.fields])
    report = []
    filled_since_checkpoint = 0
    for i, c in enumerate(cols):
        if c in complete:
            report.append({"column_name": c, "missing": 0, "predictors": "", "filled": False})
            continue
        if not complete:
            report.append({"column_name": c, "missing": counts[f"_m{i}"], "predictors": "", "filled": False})
            continue
        xs = [F.lit(1.0)] + [col(p).cast("double") for p in complete]
        y = nan_to_null(col(c).cast("double"))
        rows = out.where(y.isNotNull())
        aggs = [F.sum(a * b).alias(f"_xx{j}_{k}") for j, a in enumerate(xs) for k, b in enumerate(xs) if k >= j]
        aggs += [F.sum(a * y).alias(f"_xy{j}") for j, a in enumerate(xs)]
        m = rows.agg(*aggs).first()
        p = len(xs)
        if m["_xx0_0"] is None:
            report.append({"column_name": c, "missing": counts[f"_m{i}"], "predictors": "", "filled": False})
            continue
        xtx = np.zeros((p, p))
        for j in range(p):
            for k in range(j, p):
                xtx[j, k] = xtx[k, j] = m[f"_xx{j}_{k}"]
        xty = np.array([m[f"_xy{j}"] for j in range(p)])
        beta = _ols_from_moments(xtx, xty)
        fitted = F.lit(float(beta[0]))
        for b, pcol in zip(beta[1:], complete, strict=True):
            fitted = fitted + F.lit(float(b)) * col(pcol).cast("double")
        out = out.withColumn(c, F.coalesce(y, fitted))
        report.append(
            {"column_name": c, "missing": counts[f"_m{i}"], "predictors": ",".join(complete), "filled": True}
        )
        complete.append(c)
        filled_since_checkpoint += 1
        if filled_since_checkpoint >= checkpoint_every:
            checkpoint_dir(out.sparkSession)
            out = out.checkpoint()
            filled_since_checkpoint = 0
    return out, report
