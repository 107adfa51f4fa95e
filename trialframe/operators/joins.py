"""Joins and set operations between trial tables.

Joins are left to the planner: adaptive execution turns a join into a
broadcast when the smaller side proves small at run time and splits skewed
partitions otherwise, so a cultivar holding a large share of the plots does
not end up in one task. Only sides with a bound known in advance (a top-k
list) are broadcast explicitly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.operators.stats import group_stats

# Rows without a key are dealt out to so many places in a join.
KEYLESS_PARTS = 1000


def fuse(plots: DataFrame, summary: DataFrame, on: str | list[str]) -> DataFrame:
    """Left equi-join: every plot row stays, plots without a match keep NULLs."""
    return plots.join(summary, on, "left")


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left equi-join on ``key`` that spreads rows without a key by their ``spread_by``.

    They match nothing, yet a plain join brings all of them to one task.
    """
    place = F.when(col(key).isNull(), F.pmod(F.xxhash64(col(spread_by)), F.lit(KEYLESS_PARTS))).otherwise(F.lit(0)).cast("long")
    # Always 0, but not a constant: Spark would take a constant out of the join's keys.
    same = F.pmod(F.xxhash64(col(key)), F.lit(1)).cast("long")
    return rows.withColumn("_place", place).join(table.withColumn("_place", same), [key, "_place"], "left").drop("_place")


def attach_group_stats(df: DataFrame, stats_rows: DataFrame, by: str, value: str) -> DataFrame:
    """Put each group's mean, deviation and CV (over ``stats_rows``) on the rows of ``df``."""
    stats = group_stats(stats_rows.where(col(by).isNotNull()), [by], value).drop("n")
    return df.join(stats, by, "left")


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join on several columns where a missing key matches a missing key."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in on])
    return left.join(right, cond, how)


def keep_frequent_groups(df: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Rows of the ``k`` most frequent non-null groups (ties by group key).

    The top-k list has at most ``k`` rows, so it is broadcast for a
    shuffle-free semi join.
    """
    counts = df.where(col(by).isNotNull()).groupBy(col(by)).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc(by)).limit(k).select(col(by))
    return df.join(F.broadcast(top), by, "left_semi")


def stack(frames: dict[str, DataFrame] | list[DataFrame], tag: str | None = None) -> DataFrame:
    """Union all by column name; absent columns become NULL; optional source label."""
    items = list(frames.items()) if isinstance(frames, dict) else [(None, f) for f in frames]
    parts = [f.withColumn(tag, F.lit(name)) if tag else f for name, f in items]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def one_side_only(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Keys present on exactly one side, labelled with that side."""
    lk = left.select(col(key)).distinct()
    rk = right.select(col(key)).distinct()
    only_left = lk.join(rk, key, "left_anti").withColumn("side", F.lit(left_name))
    only_right = rk.join(lk, key, "left_anti").withColumn("side", F.lit(right_name))
    return only_left.unionByName(only_right)
