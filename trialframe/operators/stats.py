"""Profiles, summaries, correlations, histograms and rankings of tables.

Every operator here is one or two Spark aggregations. Wide summaries are
computed for all columns in a single pass and then turned into long form with
``inline`` of an array of structs, so the number of columns never multiplies
the number of scans. Where a result needs a data-dependent constant (a range,
a bandwidth), that constant is aggregated first and used as a literal, the way
a fitted model would be.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import col, is_usable, nan_to_null
from trialframe.session import checkpoint_dir

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def columns_of_type(df: DataFrame, types: tuple, exclude: tuple = ()) -> list[str]:
    """Names of the columns whose type is one of ``types``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types) and f.name not in exclude]


def _missing(df: DataFrame, name: str) -> Column:
    """True when the value is missing: NULL, or NaN in a floating column."""
    c = col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unpivot_one_row(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Explode one aggregated row holding an array of per-column structs."""
    return df.select(F.inline(F.array(*entries)))


def profile(df: DataFrame) -> DataFrame:
    """Row count, Spark type and non-null count per column, in schema order.

    NaN counts as a value here (it is not NULL).
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot_one_row(agg, entries)


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: missing count (NULL, or NaN for floating columns) and total rows."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"_m{i}").alias("missing"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot_one_row(agg, entries)


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with any missing value, most missing first, with their share in percent."""
    counts = missing_counts(df).where(F.col("missing") > 0)
    # One row per column of the table: a window over it is bounded by the schema.
    order = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    return counts.select(
        F.row_number().over(order).alias("rank"),
        "column_name",
        "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("pct_missing"),
    )


def sparse_columns(df: DataFrame, limit: float = 0.5) -> DataFrame:
    """Share of missing values per column and whether it is kept (share <= limit)."""
    counts = missing_counts(df)
    share = F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double"))
    return counts.select(
        "column_name",
        share.alias("share_missing"),
        (F.coalesce(share, F.lit(0.0)) <= F.lit(limit)).alias("kept"),
    )


QUARTILES = [0.25, 0.5, 0.75]


def _moments(v: Column) -> list[Column]:
    return [
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    ]


def _quartile_columns(keys: list[str]) -> list[Column]:
    return [
        *[col(k) for k in keys], "count", "mean", "std", "min",
        F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max",
    ]


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each column.

    NULL and NaN are skipped. Quartiles interpolate linearly between order
    statistics (``exact_quantiles``); the moments are computed in the same
    aggregation as the group sizes the quantiles need, over the columns
    turned into (column, value) rows. A column with no value has count 0.
    """
    long = _long_values(df, cols)
    summary = exact_quantiles(long, ["column_name"], "value", QUARTILES, extra=_moments).select(
        *_quartile_columns(["column_name"])
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = names.join(summary, "column_name", "left")
    return joined.select("column_name", F.coalesce("count", F.lit(0)).alias("count"), *joined.columns[2:])


def describe_by(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """``describe`` of one column per group; quartiles exact without gathering a group.

    Groups without a usable value are left out.
    """
    quartiles = exact_quantiles(df, by, value, QUARTILES, extra=_moments)
    return quartiles.select(*_quartile_columns(by))


def group_stats(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group: rows, mean, sample deviation and CV = deviation / mean.

    Only usable values (not NULL, not NaN) count. The deviation is NULL for a
    single row, and the CV is NULL when the deviation is NULL or the mean is 0.
    Partial aggregation runs before the shuffle, so a group holding a large
    share of the rows costs no more than any other.
    """
    v = col(value)
    stats = (
        df.where(is_usable(v))
        .groupBy(*[col(b) for b in by])
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(v).alias("mean_yield"),
            F.stddev_samp(v).alias("sd_yield"),
        )
    )
    return stats.withColumn("cv", F.try_divide(F.col("sd_yield"), F.col("mean_yield")))


def stability(df: DataFrame, by: str, value: str, k: int | None = 10) -> DataFrame:
    """Rank groups by coefficient of variation, most stable first.

    Ties in CV are broken by the group key; groups without a CV come last.
    With ``k`` set, only the first ``k`` ranks are returned (a top-k report).
    """
    stats = group_stats(df, [by], value)
    order = [F.asc_nulls_last("cv"), F.asc_nulls_first(by)]
    if k is not None:
        stats = stats.orderBy(*order).limit(k)
    # The window runs over the aggregated table, one row per group (k rows
    # after the top-k); ``by`` is a cultivar- or trial-like key, not a row id.
    ranked = stats.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", col(by), "n", "mean_yield", "sd_yield", "cv")


def top_groups(df: DataFrame, by: str, value: str, k: int = 50) -> DataFrame:
    """Groups with the largest mean of ``value``; ties by group key."""
    v = col(value)
    means = (
        df.where(col(by).isNotNull() & is_usable(v))
        .groupBy(col(by))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean_yield"))
    )
    order = [F.desc("mean_yield"), F.asc(by)]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), col(by), "n", "mean_yield")


def value_counts(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """Frequency of each non-missing value, most frequent first, ties by value."""
    c = col(column)
    counts = df.where(c.isNotNull()).groupBy(c.alias(label)).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc(label))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n / (classes x class count), one row per class present."""
    counts = df.groupBy(col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    totals = Window.partitionBy(F.lit(1))
    # The window runs over one row per class, a table bounded by the labels.
    n = F.sum("count").over(totals)
    k = F.count(F.lit(1)).over(totals)
    return counts.select("label", "count", (n / (k * F.col("count"))).alias("weight"))


def pairwise_moments(df: DataFrame, cols: list[str], group: str | None = None, center: bool = True) -> dict:
    """Sums over pairwise-complete rows for every ordered column pair, per group.

    Returns ``{group: (n, sx, sxx, sxy)}``, four k x k arrays where, for
    columns a and b, only rows with both values present count: ``n[a, b]``
    rows, ``sx[a, b]`` the sum of a, ``sxx[a, b]`` the sum of a squared and
    ``sxy[a, b]`` the sum of a x b. With ``center`` the values are shifted by
    each column's mean first, so the sums stay well conditioned.

    Each task turns its Arrow batches into numpy arrays and adds up four
    k x k matrix products; Spark then sums those partial matrices by entry.
    Only ``4 k^2`` numbers per task and group are shuffled, and the result
    is model-sized.
    """
    k = len(cols)
    clean = [nan_to_null(col(c).cast("double")) for c in cols]
    shift = np.zeros(k)
    if center:
        means = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(clean)]).first()
        shift = np.array([means[f"_m{i}"] or 0.0 for i in range(k)])
    names = [f"_x{i}" for i in range(k)]
    keyed = df.select(
        (col(group).cast("long") if group else F.lit(0).cast("long")).alias("_g"),
        *[c.alias(n) for c, n in zip(clean, names, strict=True)],
    )

    def partial(batches):
        acc: dict = {}
        for b in batches:
            for g, part in b.groupby("_g", sort=False):
                x = part[names].to_numpy(dtype=np.float64) - shift
                present = ~np.isnan(x)
                xz = np.where(present, x, 0.0)
                m = present.astype(np.float64)
                stack = np.stack([m.T @ m, xz.T @ m, (xz * xz).T @ m, xz.T @ xz])
                acc[g] = acc[g] + stack if g in acc else stack
        for g, stack in acc.items():
            yield pd.DataFrame({"_g": np.int64(g), "_i": np.arange(stack.size, dtype=np.int32), "_v": stack.ravel()})

    sums = keyed.mapInPandas(partial, "_g long, _i int, _v double").groupBy("_g", "_i").agg(F.sum("_v").alias("_v"))
    out: dict = {}
    for r in sums.collect():  # 4 k^2 numbers per group
        out.setdefault(r["_g"], np.zeros(4 * k * k))[r["_i"]] = r["_v"]
    return {g: tuple(v.reshape(4, k, k)) for g, v in out.items()}


# Variance below this share of the mean square counts as none.
CONSTANT_SHARE = 1e-12


def correlation_pairs(df: DataFrame, cols: list[str], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson correlation of column pairs, each over the rows complete for that pair.

    ``r`` is NULL for fewer than two rows or a constant column. The sums come
    from ``pairwise_moments`` in one pass over the table.
    """
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    needed = {c for p in pairs for c in p}
    used = [c for c in cols if c in needed] + sorted(needed - set(cols))
    moments = pairwise_moments(df, used).get(0)
    k = len(used)
    n, sx, sxx, sxy = moments if moments else (np.zeros((k, k)),) * 4
    rows = []
    for a, b in pairs:
        i, j = used.index(a), used.index(b)
        cnt = int(round(n[i, j]))
        r = None
        if cnt >= 2:
            va = sxx[i, j] - sx[i, j] ** 2 / cnt
            vb = sxx[j, i] - sx[j, i] ** 2 / cnt
            cov = sxy[i, j] - sx[i, j] * sx[j, i] / cnt
            # A column that is constant within the pair leaves only rounding noise.
            if va > CONSTANT_SHARE * sxx[i, j] and vb > CONSTANT_SHARE * sxx[j, i]:
                r = float(cov / np.sqrt(va * vb))
        rows.append((a, b, cnt, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n bigint, r double")


def strongest_pairs(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` unordered pairs with the largest absolute correlation, sign kept."""
    pairs = correlation_pairs(df, cols).where(F.col("r").isNotNull())
    order = [F.desc(F.abs(F.col("r"))), F.asc("col_a"), F.asc("col_b")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "col_a", "col_b", "r")


def target_correlations(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Correlation of each column with ``target``, strongest first, NULLs last."""
    others = [c for c in cols if c != target]
    pairs = correlation_pairs(df, [target, *others], [(c, target) for c in others])
    return pairs.select(F.col("col_a").alias("column_name"), "n", "r").orderBy(
        F.desc_nulls_last(F.abs(F.col("r"))), F.asc("column_name")
    )


def value_range(df: DataFrame, value: str) -> tuple:
    """(count, min, max, sample deviation) of the usable values, as Python numbers."""
    v = nan_to_null(col(value).cast("double"))
    row = df.agg(F.count(v), F.min(v), F.max(v), F.stddev_samp(v)).first()
    return tuple(row)


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width counts between the minimum and maximum, empty bins included.

    A value lands in bin ``floor((v - min) / width) + 1``; the maximum goes in
    the last bin, and with a zero range every value is in bin 1.
    """
    _, lo, hi, _ = value_range(df, value)
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    v = nan_to_null(col(value).cast("double"))
    width = F.lit((hi - lo) / bins)
    raw = F.floor((v - F.lit(lo)) / width).cast("int") + 1
    bin_of = F.when(F.lit(hi == lo), F.lit(1)).otherwise(F.least(raw, F.lit(bins)))
    counts = df.where(v.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
        (F.lit(lo) + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)``; the grid runs from ``min - 3h`` to
    ``max + 3h``. Equal values are counted first, so each distinct value
    meets every grid point once, and only ``points`` partial sums per task
    leave the executor.
    """
    n, lo, hi, s = value_range(df, value)
    spark = df.sparkSession
    if not n or s is None or s == 0:
        return spark.range(1, points + 1).select(
            F.col("id").cast("int").alias("point"),
            F.lit(None).cast("double").alias("x"),
            F.lit(None).cast("double").alias("density"),
        )
    h = s * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    v = nan_to_null(col(value).cast("double"))
    point = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    expanded = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("n")).select("v", "n", point)
    x = F.lit(start) + (F.col("point") - 1) * F.lit(step)
    u = (x - F.col("v")) / F.lit(h)
    kernel = F.exp(F.lit(-0.5) * u * u) / F.lit((2 * 3.141592653589793) ** 0.5)
    sums = expanded.groupBy("point").agg(F.sum(kernel * F.col("n")).alias("_k"))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(start) + (F.col("point") - 1) * F.lit(step)).alias("x"),
        (F.col("_k") / F.lit(n * h)).alias("density"),
    ).orderBy("point")


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group."""
    v = col(value)
    quart = exact_quantiles(df, [by], value, QUARTILES).select(
        col(by), F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fences = quart.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One row per group on the right: the planner broadcasts it when small.
    joined = df.select(col(by), v.alias("_v")).join(fences, by)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return joined.groupBy(col(by), "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def distinct_values(df: DataFrame, cols: list[str], key: str, n: int = 10) -> DataFrame:
    """First ``n`` distinct values of each column by first appearance (smallest key).

    NULL is a value here; ties in first appearance go to the smaller value,
    NULL first. ``n_distinct`` counts the column's non-null distinct values.
    The per-column top-n is a ranked window whose limit Spark applies before
    the shuffle, so each task sends at most ``n`` rows per column.
    """
    long = df.select(
        col(key).alias("_key"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols])
        ).alias("_e"),
    ).select("_key", "_e.column_name", "_e.value")
    first_seen = long.groupBy("column_name", "value").agg(F.min("_key").alias("_first"))
    order = Window.partitionBy("column_name").orderBy(F.asc("_first"), F.asc_nulls_first("value"))
    top = first_seen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    distinct_counts = first_seen.groupBy("column_name").agg(F.count("value").alias("n_distinct"))
    return top.join(distinct_counts, "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "n_distinct"
    )


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column; ties go to the smallest value.

    Values are counted with a distributed grouped count, then the first value
    per column is taken with a window whose limit runs before the shuffle.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols])
        ).alias("_e")
    ).select("_e.column_name", "_e.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def _bucket_index(df: DataFrame, edges: str, value: str, buckets: int) -> DataFrame:
    """Add ``_b``: how many of the sorted ``edges`` lie below ``value``.

    A binary search of log2(buckets) array lookups, one projection per step,
    so it stays inside generated code (a lambda over all edges does not).
    """
    step = buckets // 2
    out = df.withColumn("_b", F.lit(0))
    while step >= 1:
        probe = F.element_at(F.col(edges), F.col("_b") + step)
        out = out.withColumn("_b", F.col("_b") + F.when(probe < F.col(value), step).otherwise(0))
        step //= 2
    return out


def _refine(rows: DataFrame, targets: DataFrame, names: list[str], buckets: int, accuracy: int) -> DataFrame:
    """Narrow every target's value range to the one bucket holding its rank.

    A range is ``[_lo, _hi]`` with ``_below`` values of its group under it;
    ranges of one group are disjoint, so (group, ``_below``) names a range.
    Approximate quantiles of the rows in the range cut it into ``buckets``
    parts; exact counts per part then locate the rank.

    Only large groups have ranges to narrow, so these are few and go to the rows: shuffled by group,
    the rows of a large one would meet in one task.
    """
    ranges = targets.select(*names, "_lo", "_hi", "_below").distinct()
    inside = rows.join(F.broadcast(ranges), names).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
    cut = [i / buckets for i in range(1, buckets)]
    edges = inside.groupBy(*names, "_below").agg(F.percentile_approx("_v", cut, accuracy).alias("_e"))
    placed = _bucket_index(inside.join(F.broadcast(edges), [*names, "_below"]), "_e", "_v", buckets)
    counts = placed.groupBy(*names, "_below", "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
    )
    # At most ``buckets`` rows per range.
    before = Window.partitionBy(*names, "_below").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.select(
        *names, "_below", "_c", "_bmin", "_bmax",
        (F.col("_below") + F.coalesce(F.sum("_c").over(before), F.lit(0))).alias("_start"),
    )
    hit = targets.join(cum, [*names, "_below"]).where(
        (F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_c"))
    )
    return hit.select(
        *names, "_n", "_q", "_side", "_r", "_frac",
        F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"), F.col("_start").alias("_below"),
        F.col("_c").alias("_size"),
    )


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float], window_rows: int = 2_000_000,
                    buckets: int = 256, accuracy: int = 10_000,
                    extra: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Exact quantiles per group (linear interpolation at position p x (n - 1)), computed distributed.

    Each wanted order statistic is found by ranking the distinct values of a
    value range that holds it. Ranges start as whole groups; while a range
    has more than ``window_rows`` rows it is cut into ``buckets`` parts by
    approximate quantiles and only the part holding the rank is kept, so no
    task ever ranks more than about ``window_rows`` rows of one group, however
    large the group. The approximation only decides where parts start; the
    answer is exact. Small data (every group within ``window_rows``) takes a
    single ranking pass.

    Returns one row per group holding a usable value, with ``n`` and one
    column ``q<i>`` per probability. ``extra`` gives further aggregates of
    the usable values (a function of the value column); they are computed in
    the same pass as the group sizes and returned as columns.
    """
    if buckets < 2 or buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    grouped = bool(by)
    keys = [col(b) for b in by] if grouped else [F.lit(0)]
    names = list(by) if grouped else ["_all"]
    v = nan_to_null(col(value).cast("double"))
    rows = df.select(*[k.alias(n) for k, n in zip(keys, names, strict=True)], v.alias("_v")).where(
        F.col("_v").isNotNull()
    )
    extras = extra(F.col("_v")) if extra else []
    sizes = rows.groupBy(*names).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), *extras
    )
    # One row per group, read by every later step: stored once, so the input
    # is read twice in all (sizes, then ranking), not once per use.
    checkpoint_dir(df.sparkSession)
    sizes = sizes.checkpoint()
    extra_names = sizes.columns[len(names) + 3:]
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(
                F.lit(i).alias("_q"), F.lit(side).alias("_side"), rank.cast("long").alias("_r"),
                (pos - F.floor(pos)).alias("_frac"),
            ))
    targets = sizes.select(
        *names, "_n", "_lo", "_hi", F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_size"),
        F.inline(F.array(*wanted)),
    )
    largest = sizes.agg(F.max("_n")).first()[0] or 0  # one number
    levels, span = 0, float(largest)
    while span > window_rows:
        span = span / buckets * 1.1 + 1
        levels += 1
    for _ in range(levels):
        small = targets.where(F.col("_size") <= window_rows)
        large = targets.where(F.col("_size") > window_rows)
        # The target table is small (a few rows per group); storing it cuts
        # the lineage, so a lost executor recomputes one level, not all.
        targets = small.unionByName(_refine(rows, large, names, buckets, accuracy)).checkpoint()
    # Groups of up to ``window_rows`` are ranked whole; of the few others only the rows inside a range go on.
    inside = rows.withColumn("_below", F.lit(0).cast("long"))
    if levels:
        ranges = targets.where(F.col("_n") > window_rows).select(*names, "_lo", "_hi", F.col("_below").alias("_start")).distinct()
        inside = rows.join(F.broadcast(ranges), names, "left").where(
            F.col("_start").isNull() | F.col("_v").between(F.col("_lo"), F.col("_hi"))
        ).select(*names, "_v", F.coalesce("_start", F.lit(0)).alias("_below"))
    per_value = inside.groupBy(*names, "_below", "_v").agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy(*names, "_below").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.select(
        *names, "_below", "_v", (F.col("_below") + F.sum("_k").over(upto)).alias("_to"), "_k",
    )
    hit = targets.join(ranked, [*names, "_below"]).where(
        (F.col("_r") >= F.col("_to") - F.col("_k")) & (F.col("_r") < F.col("_to"))
    )
    picked = hit.groupBy(*names, "_n", "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    )
    value_at = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    wide = picked.groupBy(*names, "_n").agg(
        *[F.max(F.when(F.col("_q") == i, value_at)).alias(f"q{i}") for i in range(len(probs))]
    )
    wide = wide.withColumnRenamed("_n", "n")
    if extra_names:
        wide = wide.join(sizes.select(*names, *extra_names), names)
    return wide if grouped else wide.drop("_all")


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows: every column's values as doubles, one generated row each."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), nan_to_null(col(c).cast("double")).alias("value")) for c in cols]
    )
    return df.select(F.inline(entries))


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles of several columns: one row per column with ``n`` and ``q0..``."""
    return exact_quantiles(_long_values(df, cols), ["column_name"], "value", probs)
