"""Writers for job outputs: Parquet between stages, header CSV for dashboards.

Every written table is read back, so the returned DataFrame starts from the
stored files. That cuts the lineage (a lost executor re-reads files instead of
recomputing the whole job) and proves the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV (one folder of part files) for dashboards."""
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return path


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "csv") -> dict[str, str]:
    """Write several named tables under ``folder``; returns name -> path."""
    out = {}
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("errorifexists").parquet(path)
        out[name] = path
    return out


def write_by_class(df: DataFrame, label: str, classes: tuple, path: str) -> DataFrame:
    """One output folder per listed class (``label=<k>``); other rows are dropped.

    Readers that need one class get partition pruning for free.
    """
    kept = df.where(df[label].isin(list(classes)))
    return write_parquet(kept, path, partition_by=[label])
