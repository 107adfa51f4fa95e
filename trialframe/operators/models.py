"""Model fitting on trial tables with MLlib, plus the pieces MLlib lacks.

* The lasso path is chosen by cross-validation from per-fold moment matrices:
  one Spark aggregation gathers X'X, X'y and y'y for every fold, and the 100 x
  5 fits run on those p x p matrices on the driver (they are model-sized).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.operators.features import fit_scaling


def usable_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """The columns holding at least one usable value (an all-missing column cannot be filled)."""
    row = df.agg(*[F.count(F.nanvl(col(c).cast("double"), F.lit(None))).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if row[f"_{i}"]]


def importances_table(spark, names: Sequence[str], values) -> DataFrame:
    """Named importances (or coefficients) as a DataFrame, largest first."""
    arr = values.toArray() if hasattr(values, "toArray") else np.asarray(values)
    rows = [(n, float(v)) for n, v in zip(names, arr, strict=True)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


# ---------------------------------------------------------------------------
# Lasso path from per-fold moments.


def standardised_design(df: DataFrame, features: Sequence[str], target: str) -> tuple[DataFrame, dict]:
    """Features median-filled and z-scored (population), as columns ``x0..`` and ``y``."""
    from trialframe.operators.features import fit_medians

    med = fit_medians(df, features)
    filled = df.select(
        *[F.coalesce(F.nanvl(col(c).cast("double"), F.lit(None)), F.lit(med[c])).alias(c) for c in features],
        col(target).cast("double").alias("y"), *[c for c in df.columns if c not in features and c != target],
    )
    scaling = fit_scaling(filled, features, ddof=0)
    xs = []
    for i, c in enumerate(features):
        mean, sd = scaling[c]
        xs.append(((col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0)).alias(f"x{i}"))
    return filled.select(*xs, "y", *[c for c in filled.columns if c not in features and c != "y"]), {
        "medians": med, "scaling": scaling,
    }


def fold_moments(design: DataFrame, p: int, fold: str = "fold") -> dict[int, dict]:
    """Per fold: n, sums of x and y, and the products x'x, x'y, y'y.

    The partial products come from numpy over each task's Arrow batches and
    are summed by Spark (see ``stats.pairwise_moments``).
    """
    from trialframe.operators.stats import pairwise_moments

    names = [f"x{i}" for i in range(p)] + ["y"]
    out = {}
    for g, (n, sx, _, sxy) in pairwise_moments(design, names, group=fold, center=False).items():
        out[int(g)] = {
            "n": int(round(n[p, p])), "sy": sx[p, p], "syy": sxy[p, p],
            "sx": np.diag(sx)[:p].copy(), "sxy": sxy[:p, p].copy(), "sxx": sxy[:p, :p].copy(),
        }
    return out


def _combine(parts: list[dict]) -> dict:
    return {k: sum(p[k] for p in parts) for k in parts[0]}


def lasso_from_moments(m: dict, alphas: Sequence[float], tol: float = 1e-6, max_iter: int = 2_000) -> list[tuple]:
    """Lasso path (coordinate descent with warm starts) for the objective
    (1 / 2n) ||y - b0 - X b||^2 + alpha ||b||_1, from sums of products only.

    A sweep stops the search for one penalty when no coefficient moved by
    more than ``tol`` times the largest coefficient. Returns
    ``[(alpha, intercept, coefficients), ...]``.
    """
    n = m["n"]
    mx, my = m["sx"] / n, m["sy"] / n
    gram = m["sxx"] / n - np.outer(mx, mx)
    corr = m["sxy"] / n - mx * my
    p = len(mx)
    b = np.zeros(p)
    path = []
    for a in alphas:
        for _ in range(max_iter):
            biggest = 0.0
            for j in range(p):
                if gram[j, j] <= 0:
                    continue
                rho = corr[j] - gram[j] @ b + gram[j, j] * b[j]
                new = np.sign(rho) * max(abs(rho) - a, 0.0) / gram[j, j]
                biggest = max(biggest, abs(new - b[j]))
                b[j] = new
            if biggest <= tol * max(1.0, float(np.max(np.abs(b)))):
                break
        path.append((a, my - mx @ b, b.copy()))
    return path


def mse_from_moments(m: dict, b0: float, b: np.ndarray) -> float:
    """Mean squared error of y - b0 - x b over the rows summarised by ``m``."""
    n = m["n"]
    sse = (m["syy"] - 2 * b @ m["sxy"] - 2 * b0 * m["sy"] + b @ m["sxx"] @ b + 2 * b0 * (b @ m["sx"]) + n * b0 * b0)
    return float(sse / n)


def lasso_cv(moments: dict[int, dict], n_alphas: int = 100, eps: float = 1e-3) -> dict:
    """Penalty chosen by cross-validated MSE over ``n_alphas`` log-spaced values, then the full-data fit."""
    folds = sorted(moments)
    full = _combine([moments[f] for f in folds])
    n = full["n"]
    mx, my = full["sx"] / n, full["sy"] / n
    alpha_max = float(np.max(np.abs(full["sxy"] / n - mx * my))) or 1.0
    alphas = np.logspace(np.log10(alpha_max), np.log10(alpha_max * eps), n_alphas)
    errors = np.zeros((len(folds), n_alphas))
    for i, f in enumerate(folds):
        train = _combine([moments[g] for g in folds if g != f])
        for k, (_, b0, b) in enumerate(lasso_from_moments(train, alphas)):
            errors[i, k] = mse_from_moments(moments[f], b0, b)
    mean_err = errors.mean(axis=0)
    best = int(np.argmin(mean_err))
    _, b0, b = lasso_from_moments(full, alphas[: best + 1])[-1]
    return {"alpha": float(alphas[best]), "intercept": float(b0), "coefficients": b, "cv_mse": mean_err, "alphas": alphas}


# Deep enough for nodes to be split as long as their rows differ.
FULL_DEPTH = 30
