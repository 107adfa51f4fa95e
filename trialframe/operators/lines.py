"""Least-squares lines per group and the chance of a Student t value."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_lines(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """One least-squares line of ``y`` on ``x`` per group, from one aggregation.

    Gives ``n``, ``mean_x``, ``mean_y``, ``sxx`` (squared deviations of ``x``),
    ``slope`` and ``rss`` (squared residuals). Where ``x`` never varies ``slope``
    is NULL and the line is the mean of ``y``.
    """
    sums = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("_sxy"), F.regr_syy(y, x).alias("_syy"), (F.min(x) < F.max(x)).alias("_varies"),
    )
    with_slope = sums.withColumn("slope", F.when(F.col("_varies"), F.try_divide("_sxy", "sxx")))
    rss = F.greatest(F.lit(0.0), F.col("_syy") - F.coalesce("slope", F.lit(0.0)) * F.col("_sxy"))
    return with_slope.select(by, "n", "mean_x", "mean_y", "sxx", "slope", rss.alias("rss"))


def line_value(x: Column) -> Column:
    """The value at ``x`` of a line from ``fit_lines``."""
    return F.col("mean_y") + F.coalesce("slope", F.lit(0.0)) * (x - F.col("mean_x"))


def two_sided_p(t: np.ndarray, df: int) -> np.ndarray:
    """Chance that Student's t with ``df`` degrees of freedom lies at least ``|t|`` from 0.

    With t = sqrt(df) tan(angle) the density is a power of the cosine, which is
    integrated from the angle of ``|t|`` on and from 0 on.
    """
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def tail(start: np.ndarray) -> np.ndarray:
        # Twelve deviations further on nothing is left to add.
        half = (np.minimum(np.pi / 2, start + 12 / np.sqrt(df)) - start) / 2
        return half * (np.cos(start[:, None] + half[:, None] * (nodes + 1)) ** (df - 1) @ weights)

    return tail(np.arctan(np.abs(t) / np.sqrt(df))) / tail(np.zeros(1))


def p_value(t: Column, df: int) -> Column:
    """``two_sided_p`` of a column."""

    @F.pandas_udf("double")
    def chance(values: pd.Series) -> pd.Series:
        return pd.Series(two_sided_p(values.to_numpy(np.float64), df))

    return chance(t)
