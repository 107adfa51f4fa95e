"""Predictions of unseen seasons against a plain numpy model that holds each season out, fills and scaling included."""

from __future__ import annotations

import numpy as np
import pytest

from trialframe.plans import seasons

SCHEMA = "season int, a double, b double, c double, place string, y double"


def made_up_plots(n: int = 400) -> list[tuple]:
    draw = np.random.default_rng(1)
    rows = []
    for i in range(n):
        a, b = draw.normal(50, 10), draw.normal(-1, 0.1)
        place = "xyz"[i % 3] if i % 11 else None
        year = 2015 + i % 4
        y = 3 * a - 40 * b + (20 if place == "x" else 0) + draw.normal()
        rows.append((year, float(a) if i % 5 else None, float(b) if i % 7 else float("nan"), 7.0, "only 2018" if year == 2018 and i % 9 == 0 else place, float(y)))
    return rows


def plain_error(rows: list[tuple], year: int, penalty: float) -> float:
    """Root mean squared error over one season of a ridge regression on standardised columns of the others."""
    def numbers(part):
        return np.array([[np.nan if v is None else v for v in r[1:4]] for r in part], float)

    train, test = [r for r in rows if r[0] != year], [r for r in rows if r[0] == year]
    means = np.nanmean(numbers(train), axis=0)
    places = sorted({r[4] for r in train if r[4]})

    def design(part):
        x = numbers(part)
        return np.column_stack([np.where(np.isnan(x), means, x), [[float(r[4] == p) for p in places] for r in part]])

    x, y = design(train), np.array([r[5] for r in train])
    centre, deviation = x.mean(axis=0), np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1)
    z = (x - centre) / deviation
    weights = np.linalg.solve(z.T @ z / len(z) + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
    predicted = y.mean() + (design(test) - centre) / deviation @ weights
    return float(np.sqrt(np.mean((predicted - [r[5] for r in test]) ** 2)))


def errors(spark, rows):
    found = seasons.unseen_season_errors(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c"], ["place"], "y", "season").collect()
    return {r.Year: r for r in found}


def test_every_season_equals_a_plain_model_without_it(spark):
    rows = made_up_plots()
    found = errors(spark, rows)
    products = seasons.season_products(spark.createDataFrame(rows, SCHEMA), ["a", "b", "c"], ["place"], "y", "season")
    for year in range(2015, 2019):
        penalty = seasons.choose_penalty([p for y, p in sorted(products.items()) if y != year], 3)
        assert found[year].model_rmse == pytest.approx(plain_error(rows, year, penalty), rel=1e-5)
        y, other = [np.array([r[5] for r in rows if (r[0] == year) == own]) for own in (True, False)]
        assert found[year].plots == len(y)
        assert found[year].baseline_rmse == pytest.approx(np.sqrt(np.mean((y - other.mean()) ** 2)))
        assert found[year].model_rmse < found[year].baseline_rmse


def test_held_out_yields_do_not_reach_the_model(spark):
    rows = made_up_plots()
    changed = [(*r[:5], r[5] + 1000) if r[0] == 2016 else r for r in rows]
    models = []
    for table in (rows, changed):
        products = seasons.season_products(spark.createDataFrame(table, SCHEMA), ["a", "b", "c"], ["place"], "y", "season")
        others = [p for y, p in sorted(products.items()) if y != 2016]
        models.append(np.concatenate(seasons.fit_seasons(others, 3, seasons.choose_penalty(others, 3))))
    assert np.allclose(models[0], models[1], rtol=1e-9)


def test_a_single_season_has_no_error(spark):
    found = errors(spark, [r for r in made_up_plots(40) if r[0] == 2015])
    assert list(found) == [2015] and found[2015].baseline_rmse is None and found[2015].model_rmse is None
