"""Reproducible samples, holdout splits, stratified splits and folds.

All of them order rows by a seeded hash of a key (see
``trialframe.functions.seeded_hash``), so membership does not depend on how the
data is partitioned, and the same split can be recomputed in any SQL engine.

Exact positions in hash order are needed for exact split sizes. A single
``row_number`` over the whole table (or over one class) would put every row
in one task, so positions are computed in two levels: rows are bucketed by the
leading bits of their hash (uniform whatever the key distribution), ranked
inside their bucket, and offset by the sizes of the earlier buckets, which
come from a small table of bucket counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions import col, seeded_hash

HASH_BITS = 60


def hash_positions(
    df: DataFrame,
    key: str,
    by: list[str] | None = None,
    seed: int = 42,
    bucket_bits: int = 12,
) -> DataFrame:
    """Add ``h`` (seeded hash of ``key``), ``_pos`` and ``_n``.

    ``_pos`` is the 0-based position of the row in order of ``(h, key)``
    within its ``by`` group, and ``_n`` the size of that group. ``by`` should
    be a low-cardinality label (a class), since the table of bucket offsets
    grows with the number of its groups and is broadcast.
    """
    by = list(by or [])
    with_h = df.withColumn("h", seeded_hash(col(key), seed))
    with_h = with_h.withColumn("_bucket", F.shiftright(F.col("h"), HASH_BITS - bucket_bits))
    keys = [col(b) for b in by]
    local = Window.partitionBy(*keys, F.col("_bucket")).orderBy(F.col("h"), col(key))
    ranked = with_h.withColumn("_local", F.row_number().over(local) - 1)
    # Counted from the ranked rows, which are already partitioned by bucket:
    # both branches share one shuffle, so the input is computed only once.
    counts = ranked.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # One row per (group, bucket): at most 2**bucket_bits rows per group.
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys,
        "_bucket",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_c").over(whole).alias("_n"),
    )
    # The offsets table has at most (groups of ``by``) x 2**bucket_bits rows; ``by`` is a
    # class label here, so it is broadcast and the ranked rows never move again.
    small = F.broadcast(offsets)
    joined = ranked.join(small, [*by, "_bucket"]) if by else ranked.join(small, "_bucket")
    return joined.withColumn("_pos", F.col("_offset") + F.col("_local")).drop("_bucket", "_local", "_offset")


def sample_n(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all if fewer): the first ``n`` in order of (hash, key).

    This is a top-n, which Spark computes with a per-task top-n and a merge.
    """
    return df.withColumn("h", seeded_hash(col(key), seed)).orderBy("h", col(key)).limit(n)


def holdout_split(df: DataFrame, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: the first ceil(test x n) rows in hash order are 'test'.

    The share is applied in decimal arithmetic, so the size never depends on
    binary rounding of the fraction.
    """
    pos = hash_positions(df, key, seed=seed)
    n_test = F.ceil(F.lit(Decimal(str(test))) * F.col("_n"))
    return pos.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_pos", "_n")


def stratified_split(df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: within each class, the first round(test x n) rows (halves up) are 'test'."""
    pos = hash_positions(df, key, by=[label], seed=seed)
    n_test = F.floor(F.lit(Decimal(str(test))) * F.col("_n") + F.lit(Decimal("0.5")))
    return pos.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_pos", "_n")


def assign_folds(df: DataFrame, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 1..k: position i in hash order gets fold (i mod k) + 1.

    The first n mod k folds get one more row. Usable as a ``foldCol``.
    """
    pos = hash_positions(df, key, seed=seed)
    return pos.withColumn("fold", (F.col("_pos") % k + 1).cast("int")).drop("_pos", "_n")
