"""Robust trends against a plain row-by-row version, and a planted outlier that mustn't bend them."""

from __future__ import annotations

import numpy as np
import pytest

from trialframe.operators.smoothing import robust_trend


def plain_trend(x: np.ndarray, y: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Local lines with a neighbourhood of two thirds, reweighted three times."""
    robust = np.ones(len(x))

    def at(place):
        far = np.abs(x - place)
        reach = np.sort(far)[2 * len(x) // 3 - 1]
        weight = np.where(far < reach, (1 - (far / reach) ** 3) ** 3, 0) * robust
        return np.polyval(np.polyfit(x - place, y, 1, w=np.sqrt(weight)), 0)

    for _ in range(3):
        distance = np.abs(y - [at(p) for p in x])
        robust = np.maximum(0, 1 - (distance / (6 * np.median(distance))) ** 2) ** 2
    return np.array([at(p) for p in places])


def made_up_rows(n: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(8)
    x = np.round(draw.uniform(100, 500, n), 1)
    return x, np.sin(x / 60) * 20 + draw.normal(0, 3, n)


@pytest.mark.parametrize("bins,allowed", [(2048, 1e-6), (150, 0.3)])
def test_trend_equals_plain_version(spark, bins, allowed):
    x, y = made_up_rows(600)
    y[::50] += 400
    rows = [*zip(x.tolist(), y.tolist(), strict=True), (None, 1.0), (1.0, None), (float("nan"), 2.0), (300.0, float("inf"))]
    places = np.array([100.0, 180.0, 333.3, 500.0])
    found = robust_trend(spark.createDataFrame(rows, "x double, y double").repartition(4), "x", "y", places, bins=bins)
    assert np.abs(found - plain_trend(x, y, places)).max() < allowed


def test_outliers_do_not_bend_the_trend(spark):
    x, _ = made_up_rows(300)
    y = 2 * x + np.where(np.arange(300) % 10 == 0, 1e5, np.arange(300) % 3 - 1)
    found = robust_trend(spark.createDataFrame(list(zip(x.tolist(), y.tolist(), strict=True)), "x double, y double"), "x", "y", [200.0, 400.0])
    assert found == pytest.approx([400, 800], abs=1)


def test_trend_of_equal_rows_is_their_value(spark):
    assert robust_trend(spark.createDataFrame([(1.0, 5.0)] * 4, "x double, y double"), "x", "y", [1.0, 3.0]) == pytest.approx([5, 5])
