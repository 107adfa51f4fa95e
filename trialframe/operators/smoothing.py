"""Smooth trends by local lines that outliers don't bend.

Rows are summed in narrow bins of x, so a pass over any number of rows brings a few
thousand sums to the driver, and the local lines are fitted there. Each further pass
weighs every row by its distance from the trend so far.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.operators.features import fit_medians
from trialframe.session import checkpoint_dir

BINS = 2048
SUMS = ("n", "w", "wx", "wy", "wxx", "wxy")
# A row this many median distances away from the trend counts for nothing.
OUTLIER = 6.0


def robustness(distance: np.ndarray, median: float) -> np.ndarray:
    """Weight of rows by their distance from the trend, whose median over all rows is ``median``."""
    if not median:
        return (distance == 0).astype(float)
    return np.maximum(0.0, 1 - (distance / (OUTLIER * median)) ** 2) ** 2


def bin_sums(rows: DataFrame, edges: np.ndarray, trend: tuple[np.ndarray, np.ndarray] | None = None, median: float = 0.0) -> np.ndarray:
    """``SUMS`` of the columns ``x`` and ``y`` in the bins between ``edges``; all rows weigh 1 without a ``trend`` (places and values)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SUMS), len(edges) + 1))
        for batch in batches:
            x, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            w = np.ones(len(x)) if trend is None else robustness(np.abs(y - np.interp(x, *trend)), median)
            place = np.searchsorted(edges, x, "right")
            total += [np.bincount(place, v, len(edges) + 1) for v in (np.ones(len(x)), w, w * x, w * y, w * x * x, w * x * y)]
        held = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), *[pa.array(t[held]) for t in total]], ["bin", *SUMS])

    partial = rows.select("x", "y").mapInArrow(add_up, "bin bigint, " + ", ".join(f"{s} double" for s in SUMS))
    found = partial.groupBy("bin").agg(*[F.sum(s) for s in SUMS]).orderBy("bin").collect()  # at most one row for each bin
    return np.array([r[1:] for r in found]).T


def local_lines(sums: np.ndarray, centres: np.ndarray, places: np.ndarray, share: float) -> np.ndarray:
    """Value at each place of the line through the nearest ``share`` of the rows, nearer ones weighing more."""
    n, w, wx, wy, wxx, wxy = sums
    nearest = max(1, int(np.floor(share * n.sum() + 1e-9)))
    values = []
    for place in places:
        distance = np.abs(centres - place)
        order = np.argsort(distance, kind="stable")
        reach = distance[order][np.searchsorted(np.cumsum(n[order]), nearest)]
        weight = np.where(distance < reach, (1 - (distance / reach) ** 3) ** 3, 0.0) if reach else (distance == 0).astype(float)
        if not weight @ w:
            weight = (distance == distance[w > 0].min()).astype(float)
        total = weight @ w
        x, y = weight @ wx / total, weight @ wy / total
        spread = weight @ wxx / total - x * x
        values.append(y + (weight @ wxy / total - x * y) / spread * (place - x) if spread > 1e-12 * max(1.0, x * x) else y)
    return np.array(values)


def robust_trend(df: DataFrame, x: str, y: str, places: Sequence[float], share: float = 2 / 3, rounds: int = 3, bins: int = BINS) -> np.ndarray:
    """Trend of ``y`` along ``x`` at ``places``, by local lines over the nearest ``share`` of the rows.

    After each of ``rounds`` passes every row is weighed anew by its distance from the trend, relative to the
    exact median distance. Rows lacking a finite ``x`` or ``y`` take no part; there must be one that has both. The trend is exact
    where ``x`` has no more than ``bins`` values, else rows of one bin share their distance to a place.
    """
    checkpoint_dir(df.sparkSession)
    finite = [F.abs(col(c).cast("double")) < float("inf") for c in (x, y)]
    rows = df.where(finite[0] & finite[1]).select(col(x).cast("double").alias("x"), col(y).cast("double").alias("y"))
    middle = rows.agg(F.avg("x")).first()[0]
    rows = rows.select((F.col("x") - middle).alias("x"), "y").checkpoint()
    few = [r["x"] for r in rows.select("x").distinct().limit(bins + 1).collect()]
    edges = np.unique(few if len(few) <= bins else rows.approxQuantile("x", np.linspace(0, 1, bins).tolist(), 0.1 / bins))
    sums = bin_sums(rows, edges)
    centres = sums[2] / sums[0]
    trend = (centres, local_lines(sums, centres, centres, share))
    for _ in range(rounds):
        step = F.arrow_udf(lambda a, b, at=trend: pa.array(np.abs(b.to_numpy() - np.interp(a.to_numpy(), *at))), "double")
        median = fit_medians(rows.select(step("x", "y").alias("distance")), ["distance"])["distance"]
        sums = bin_sums(rows, edges, trend, median)
        trend = (centres, local_lines(sums, centres, centres, share))
    return local_lines(sums, centres, np.asarray(places, float) - middle, share)
