"""A segmentation model learnt from image and mask pairs: each pixel's class by its colour.

Colours are rounded to cells of the colour cube. Tasks count the classes of each cell's pixels and
Spark adds the counts up, so the model's size depends on the rounding, not on the images. Counts are
kept by fold: taking one fold's away gives the model that never saw its images.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import pixels as px

# Bits kept of each colour channel: 32,768 cells.
BITS = 5


def colour_cells(rgb: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Number of the colour cell of every pixel of an image with 8 bits a channel."""
    r, g, b = np.moveaxis(rgb.astype(np.int64) >> (8 - bits), -1, 0)
    return (r << 2 * bits) | (g << bits) | b


def class_colour_counts(pairs: DataFrame, palette: list[tuple[int, list[int]]], bits: int = BITS) -> DataFrame:
    """Pixels by ``fold``, colour ``cell`` and ``class_id``.

    ``pairs`` holds ``fold``, an image (``data``, ``n_channels``) and its mask (``mask``, ``mask_channels``), both
    of ``height`` x ``width``. Mask pixels in a colour that the palette lacks are left out.
    """
    keys, values = px.palette_lookup(palette)
    classes = max((c for c, _ in palette), default=0) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                cells = colour_cells(px.to_rgb(row.data, row.height, row.width, row.n_channels), bits).ravel()
                truth = px.class_map(px.to_rgb(row.mask, row.height, row.width, row.mask_channels), keys, values, -1)
                found, pixels = np.unique(cells[truth >= 0] * classes + truth[truth >= 0], return_counts=True)
                yield pd.DataFrame({"fold": row.fold, "cell": found // classes, "class_id": found % classes, "pixels": pixels})

    columns = ["fold", "height", "width", "n_channels", "data", "mask_channels", "mask"]
    counts = pairs.select(*columns).mapInPandas(count, "fold int, cell int, class_id int, pixels bigint")
    return counts.groupBy("fold", "cell", "class_id").agg(F.sum("pixels").alias("pixels"))


def likeliest_classes(counts: np.ndarray) -> np.ndarray:
    """The likeliest class of every cell, from ``counts`` by cell and class.

    The cube is halved again and again. Each part's shares are those of its own pixels and of one more pixel
    spread like the part around it, so that a colour never seen takes the class of colours near it.
    """
    side = round(len(counts) ** (1 / 3))
    cube, shares = counts.reshape(side, side, side, -1), np.full((1, 1, 1, counts.shape[1]), 1 / counts.shape[1])
    parts = 1
    while parts <= side:
        step = side // parts
        here = cube.reshape(parts, step, parts, step, parts, step, -1).sum(axis=(1, 3, 5))
        around = shares if parts == 1 else shares.repeat(2, 0).repeat(2, 1).repeat(2, 2)
        shares = (here + around) / (here.sum(axis=-1, keepdims=True) + 1)
        parts *= 2
    return shares.argmax(axis=-1).ravel().astype(np.int32)


def fit_colour_classes(counts: DataFrame, classes: int, folds: int, bits: int = BITS) -> np.ndarray:
    """Class by cell from all folds (row 0) and from all but fold 1, 2, ... (the rows after it)."""
    by_fold = np.zeros((folds + 1, 8**bits, classes), np.int64)
    for fold, cell, class_id, pixels in counts.toLocalIterator():  # at most folds x cells x classes rows
        by_fold[fold, cell, class_id] = pixels
    return np.array([likeliest_classes(by_fold.sum(axis=0) - (by_fold[fold] if fold else 0)) for fold in range(folds + 1)])


def colour_class_predictor(table: np.ndarray, bits: int = BITS) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """Makes a model from an H x W x 3 image to its classes by ``table``, one row of the fitted ones."""
    return lambda: lambda rgb: table[colour_cells(rgb, bits)]


def held_out_classes(tables: np.ndarray, bits: int = BITS) -> Column:
    """Class map of each image by the model that never saw its ``fold``."""

    @F.pandas_udf("array<int>")
    def classes(fold: pd.Series, data: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.Series:
        return pd.Series([tables[f][colour_cells(px.to_rgb(*image), bits)].ravel()
                          for f, *image in zip(fold, data, height, width, channels, strict=True)])

    return classes("fold", "data", "height", "width", "n_channels")
