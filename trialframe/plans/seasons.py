"""How well yield can be predicted for a season that the model has never seen.

One pass over the plots sums the products of all predictors for each season. A season is
held out by leaving its sums out of the total, so every model, its fills and its
scaling come from the other seasons, and no season needs a pass of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col, finite_or_null, is_usable
from trialframe.operators.features import fit_levels
from trialframe.operators.stats import pairwise_moments
from trialframe.plans.fusion import fused_inputs
from trialframe.plans.modelling import YIELD_CATEGORICAL, YIELD_NUMERIC

# Ridge penalties, as a share of the plots; the one that predicts the other seasons best from each other is taken.
PENALTIES = tuple(10.0**k for k in range(-4, 4))


def season_products(rows: DataFrame, numeric: list[str], categorical: list[str], target: str, season: str) -> dict[int, np.ndarray]:
    """Sums of products for each season of 1, the numbers (missing as 0), their gaps, the indicators and the target.

    A number filled with ``m`` is itself plus ``m`` times its gap, so sums for any fill follow from these.
    """
    values = [finite_or_null(col(c).cast("double")) for c in numeric]
    columns = [F.lit(1.0), *[F.coalesce(v, F.lit(0.0)) for v in values], *[v.isNull().cast("double") for v in values]]
    columns += [F.coalesce((col(c) == level).cast("double"), F.lit(0.0)) for c in categorical for level in fit_levels(rows, c)]
    columns.append(col(target).cast("double"))
    names = [f"v{i}" for i in range(len(columns))]
    design = rows.select(col(season).alias("season"), *[c.alias(n) for c, n in zip(columns, names, strict=True)])
    return {int(s): products for s, (_, _, _, products) in pairwise_moments(design, names, group="season", center=False).items()}


def _filled(products: np.ndarray, fills: np.ndarray) -> np.ndarray:
    """Sums of products once every gap holds its fill; the columns of gaps are gone."""
    size, k = len(products), len(fills)
    change = np.delete(np.eye(size), np.s_[k + 1 : 2 * k + 1], axis=1)
    change[np.arange(k + 1, 2 * k + 1), np.arange(1, k + 1)] = fills
    return change.T @ products @ change


def _squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    """Summed squared error of predicting the last column by ``weights`` of the others."""
    signed = np.append(weights, -1.0)
    return max(0.0, float(signed @ products @ signed))


def ridge_from_products(products: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and weights of a ridge regression of the last column on the standardised others."""
    n, sums = products[0, 0], products[0]
    centred = (products - np.outer(sums, sums) / n)[1:, 1:] / n
    spread = np.diag(centred)[:-1]
    # Differences of large sums leave traces where a column is constant.
    varies = spread > 1e-9 * np.maximum(np.diag(products)[1:-1] / n, 1e-300)
    deviation = np.sqrt(np.where(varies, spread, 1.0))
    gram = centred[:-1, :-1] / np.outer(deviation, deviation) + penalty * np.eye(len(spread))
    weights = np.zeros(len(spread))
    used = np.flatnonzero(varies)
    weights[used] = np.linalg.solve(gram[np.ix_(used, used)], (centred[:-1, -1] / deviation)[used]) / deviation[used]
    return np.append((sums[-1] - weights @ sums[1:-1]) / n, weights)


def fit_seasons(seasons: list[np.ndarray], k: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Fills of the ``k`` numbers (their means) and ridge weights from some seasons' sums of products."""
    total = sum(seasons)
    fills = total[0, 1 : k + 1] / np.maximum(total[0, 0] - total[0, k + 1 : 2 * k + 1], 1.0)
    return fills, ridge_from_products(_filled(total, fills), penalty)


def held_out_error(seasons: list[np.ndarray], held_out: np.ndarray, k: int, penalty: float) -> float:
    """Summed squared error over a season of the model fitted on ``seasons``."""
    fills, weights = fit_seasons(seasons, k, penalty)
    return _squared_error(_filled(held_out, fills), weights)


def choose_penalty(seasons: list[np.ndarray], k: int) -> float:
    """The penalty with which these seasons predict each other best; the strongest if there is only one."""
    if len(seasons) < 2:
        return PENALTIES[-1]
    errors = [sum(held_out_error(seasons[:i] + seasons[i + 1 :], s, k, p) for i, s in enumerate(seasons)) for p in PENALTIES]
    return PENALTIES[int(np.argmin(errors))]


def unseen_season_errors(rows: DataFrame, numeric: list[str], categorical: list[str], target: str, season: str) -> DataFrame:
    """``Year``, ``plots``, ``baseline_rmse`` and ``model_rmse`` for every ``season`` of ``rows``, predicted from all others.

    The baseline predicts the other seasons' mean. Both errors are null if there is no other season. Rows with gaps
    or categories that the other seasons lack are predicted too.
    """
    products, k, table = season_products(rows, numeric, categorical, target, season), len(numeric), []
    for year, own in sorted(products.items()):
        others = [p for y, p in sorted(products.items()) if y != year]
        n, errors = int(own[0, 0]), (None, None)
        if others:
            total = sum(others)
            mean = np.zeros(len(own) - 1)
            mean[0] = total[0, -1] / total[0, 0]
            found = (_squared_error(own, mean), held_out_error(others, own, k, choose_penalty(others, k)))
            errors = tuple(float(np.sqrt(e / n)) for e in found)
        table.append((year, n, *errors))
    return rows.sparkSession.createDataFrame(table, "Year int, plots bigint, baseline_rmse double, model_rmse double")


def unseen_season_yield(spark: SparkSession, root: str) -> DataFrame:
    """Error of yield predicted for each season from weather, soil, rain and place by a model of the other seasons."""
    fused = fused_inputs(spark, root, ["Year", "GrainYield_gm2", "GPSCoordsLatitude", "GPSCoordsLongitude", *YIELD_CATEGORICAL],
                         present="GrainYield_gm2")
    usable = is_usable("GrainYield_gm2") & (F.abs("GrainYield_gm2") < float("inf")) & F.col("Year").isNotNull()
    return unseen_season_errors(fused.where(usable), list(YIELD_NUMERIC), list(YIELD_CATEGORICAL), "GrainYield_gm2", "Year")
