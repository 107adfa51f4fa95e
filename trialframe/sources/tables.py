"""Readers for the Parquet tables of a trial data set.

A data set is a folder holding one ``<name>.parquet`` per table:
``plot_records``, ``weather_lines``, ``soil_tests``, ``trial_rain``,
``class_palette``, ``field_images``, ``field_masks``, ``mask_logits`` and
``training_logs``. Reads are lazy, so filters and column choices made later
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions import col

# So many rows at most, on average, meet in a task that removes repeats.
TASK_ROWS = 1 << 19


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data-set folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def plots(spark: SparkSession, root: str) -> DataFrame:
    """Plot records: one row per field plot (the largest table)."""
    return read_table(spark, root, "plot_records")


def distinct_rows(df: DataFrame, cols: list[str], key: str = "PlotID") -> DataFrame:
    """Exact repeats removed, keeping only ``cols``.

    Plot records that share a ``PlotID`` are copies of one another, so the
    distinct projection that includes the key equals the projection of the
    distinct table. Projecting first lets the scan skip every other column.
    """
    keep = cols if key in cols else [key, *cols]
    return drop_copies(df.select(*[col(c) for c in keep]), df)


def drop_copies(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` of ``table`` without exact repeats, in tasks of bounded size.

    Spark first looks for repeats in what one task scans. Files are compact, so that can be millions of rows,
    nearly all different, and all are held in memory. Here rows are dealt out first, to more tasks the longer the
    table is. Its length comes from the files' footers.
    """
    tasks = table.count() // TASK_ROWS + 1
    if tasks == 1:
        return rows.dropDuplicates()
    # Equal numbers can differ in their bits (0.0 and -0.0), so fractions don't say where a row goes.
    exact = [col(name) for name, kind in rows.dtypes if kind not in ("double", "float")]
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *exact).dropDuplicates()


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread CPU-heavy per-row work over the cluster when the scan yields too few partitions.

    A small table stored as one row group is scanned by one task; parsing
    text or decoding images in that one task leaves every other core idle.
    When the scan has fewer partitions than the default parallelism the rows
    are redistributed round-robin; a large, many-file input is left as it is.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
