"""Training-log parsing, fold sections and early stopping agree with their SQL statements."""

from __future__ import annotations

import pytest
from trialframe.operators.runs import early_stopping_report


def test_tie_improves_and_patience_stops(spark):
    losses = [0.5, 0.4, 0.4, 0.45, 0.41]
    rows = [("run", 1, i + 1, i + 1, 0.0, v) for i, v in enumerate(losses)]
    df = spark.createDataFrame(rows, "log_name string, fold int, line_no int, epoch int, train_loss double, val_loss double")
    out = early_stopping_report(df, patience=2).first()
    assert out["best_epoch"] == 3
    assert out["stop_epoch"] == 5
    assert out["final_counter"] == 2


def test_replayed_stopping_follows_the_counter(spark):
    from trialframe.operators.runs import replay_stopping

    losses = {"a": [1.0, 0.9, 0.895, 0.894, 0.5, 0.6], "b": [0.3], "c": [0.5, 0.6, 0.4, 0.41, 0.42, 0.43]}
    rows = [(name, 1, i, v) for name, values in losses.items() for i, v in enumerate(values)]
    epochs = spark.createDataFrame(rows, "log_name string, fold int, line_no int, val_loss double").repartition(5)
    settings = [(2, 0.0), (2, 0.01), (9, 0.2)]
    got = {(t["log_name"], t["patience"], t["delta"]): (t["epochs_run"], t["best_loss"]) for t in replay_stopping(epochs, settings).collect()}
    for name, values in losses.items():
        for patience, delta in settings:
            best, waited, ran = values[0], 0, 1
            for v in values[1:]:
                if waited == patience:
                    break
                ran += 1
                best, waited = (best, waited + 1) if v > best - delta else (v, 0)
            assert got[name, patience, delta] == (ran, best)
