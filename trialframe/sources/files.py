"""Readers for raw files: header CSV, text files as numbered lines, palette JSON and image folders.

They produce the same table shapes the analyses read, so a data team can
start from delivered files instead of prepared tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import col
from trialframe.operators.joins import stack

# Text that spreadsheets and lab exports use for a missing value.
NA_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "-", "#N/A")

PALETTE_SCHEMA = "array<struct<id:int,name:string,color:array<int>>>"


def read_csv(spark: SparkSession, paths: str | list[str], na_tokens: tuple = NA_TOKENS) -> DataFrame:
    """Header CSV files with inferred types; several files are stacked by column name.

    Text cells holding a missing-value token become NULL.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [
        spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(p) for p in paths
    ]
    df = stack(frames) if len(frames) > 1 else frames[0]
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(F.trim(c).isin(list(na_tokens)), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def read_text_lines(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """Text files as (file name, 1-based line number, line) rows.

    Each file is read whole by one task (station files and training logs are
    small) and its lines are numbered there, so no ordering across tasks is
    needed. A trailing newline does not make an extra line.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias(name_col), F.regexp_replace("value", r"\r?\n$", "").alias("_text")
    )
    lines = whole.select(name_col, F.posexplode(F.split("_text", r"\r?\n")).alias("_pos", "line"))
    return lines.select(name_col, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_palette_json(spark: SparkSession, path: str) -> DataFrame:
    """Class palette from a JSON list of {id, name, color}; for a repeated colour the last entry wins."""
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.posexplode(F.from_json("value", PALETTE_SCHEMA)).alias("pos", "e"))
    last = entries.groupBy(F.col("e.color").alias("color")).agg(F.max_by("e", "pos").alias("e"))
    return last.select(F.col("e.id").alias("class_id"), F.col("e.name").alias("name"), "color")


@F.pandas_udf(T.BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for d, c in zip(data.to_numpy(), channels.to_numpy(), strict=True):
        if c <= 0:  # an undecodable file
            out.append(b"")
            continue
        a = np.frombuffer(d, dtype=np.uint8).reshape(-1, c)
        if c >= 3:
            a = a.copy()
            a[:, [0, 2]] = a[:, [2, 0]]
        out.append(a.tobytes())
    return pd.Series(out)


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded images (jpg, jpeg, png in any case) as rows of raw channels-last RGB bytes.

    Spark's image source decodes in parallel and gives BGR channel order and
    -1 sizes for files it cannot decode; channels are put back in RGB order
    and undecodable files keep empty data, so ``readable`` checks catch them.
    """
    raw = (
        spark.read.format("image").option("dropInvalid", False).option("recursiveFileLookup", True).load(folder)
        .select(F.col("image.*"))
    )
    named = raw.where(F.col("origin").rlike(r"(?i)\.(jpg|jpeg|png)$"))
    return named.select(
        F.element_at(F.split("origin", "/"), -1).alias("file_name"),
        F.col("height").cast("int"), F.col("width").cast("int"), F.col("nChannels").cast("int").alias("n_channels"),
        F.when(F.col("nChannels") > 0, _bgr_to_rgb("data", "nChannels")).otherwise(F.lit(b"")).alias("data"),
    )
