"""Work on large plot tables stays spread over tasks, whatever their keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from trialframe.operators import joins
from trialframe.sources import tables


def with_conf(spark, settings, run):
    """``run()`` under ``settings``, which are put back afterwards."""
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return run()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_plots_without_soil_test_are_spread(spark):
    plots = spark.createDataFrame([(i, i % 3 if i % 2 else None) for i in range(400)], "PlotID bigint, SoilTestID bigint")
    soil = spark.createDataFrame([(0, 1.5), (1, 2.5), (None, 9.0)], "SoilTestID bigint, pH double")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    found = with_conf(spark, plain, lambda: joins.look_up(plots, soil, "SoilTestID", "PlotID").withColumn("task", F.spark_partition_id()).collect())
    values = {0: 1.5, 1: 2.5}
    assert sorted((r.PlotID, r.pH) for r in found) == [(i, values.get(i % 3) if i % 2 else None) for i in range(400)]
    assert len({r.task for r in found if r.SoilTestID is None}) > 4


def test_repeats_are_removed_in_small_tasks(spark, monkeypatch):
    rows = [(i % 300, 0.0 if i < 300 else -0.0, float("nan"), None) for i in range(600)]
    table = spark.createDataFrame(rows, "PlotID bigint, a double, b double, c string").coalesce(1)
    monkeypatch.setattr(tables, "TASK_ROWS", 20)
    found = tables.distinct_rows(table, ["a", "b", "c"]).withColumn("task", F.spark_partition_id())
    found = with_conf(spark, {"spark.sql.adaptive.enabled": "false"}, found.collect)
    assert sorted(r.PlotID for r in found) == list(range(300))
    sizes = [sum(r.task == t for r in found) for t in {r.task for r in found}]
    assert len(sizes) > 20 and max(sizes) <= 40
