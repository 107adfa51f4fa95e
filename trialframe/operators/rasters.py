"""Image and mask tables: decoding checks, class maps, colour audits, pixel
statistics, dataset preparation and scoring of predicted masks.

One row per image. Pixel work runs in Arrow-batched pandas UDFs over numpy
(``trialframe.functions.pixels``) and is reduced inside each image, so only
per-image vectors (colour sets, class counts, a C x C confusion) are shuffled,
never pixel rows. The palette is a small fixed table; it is read once and
closed over by the UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import pixels as px
from trialframe.functions import seeded_hash

IMAGE_NAME = r"(?i)\.(jpg|jpeg|png)$"
MAX_PALETTE = 65_536
# Rasters made in Python go back to Spark after so many bytes, so they don't pile up however many images a batch holds.
RESULT_BYTES = 4 << 20

# Per-channel normalisation constants of ImageNet-trained backbones (mean, then deviation, RGB).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def readable() -> Column:
    """True when the pixel data is present and matches height x width x channels."""
    size = F.col("height").cast("long") * F.col("width") * F.col("n_channels")
    return (F.length("data") > 0) & (F.col("height") > 0) & (F.col("width") > 0) & (F.length("data") == size)


def image_named() -> Column:
    """True for names ending in .jpg, .jpeg or .png in any case."""
    return F.col("file_name").rlike(IMAGE_NAME)


def read_palette(palette: DataFrame) -> list[tuple[int, list[int]]]:
    """The palette entries in class-id order (a fixed, small table)."""
    rows = palette.select("class_id", "color").orderBy("class_id").limit(MAX_PALETTE + 1).collect()
    if len(rows) > MAX_PALETTE:
        raise ValueError("palette is larger than any colour-coded mask can use")
    return [(r["class_id"], list(r["color"])) for r in rows]


def _rows(*series: pd.Series):
    return zip(*[s.to_numpy() for s in series], strict=True)


def _value(scalar: pa.Scalar) -> object:
    """A value of a row: pixel data and lists as numpy arrays that share the batch's memory."""
    if pa.types.is_binary(scalar.type):
        return np.frombuffer(scalar.as_buffer(), np.uint8)
    return scalar.values.to_numpy(zero_copy_only=False) if pa.types.is_list(scalar.type) else scalar.as_py()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays as a column of lists; those of two dimensions as lists of lists."""
    offsets = pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32())
    inner = _lists([row for a in arrays for row in a]) if arrays[0].ndim > 1 else pa.array(np.concatenate(arrays))
    return pa.ListArray.from_arrays(offsets, inner)


def per_image(kernel: Callable[..., np.ndarray], kind: str) -> Callable[..., Column]:
    """A column function of type ``kind`` (``binary`` or lists of numbers) that runs ``kernel`` on one image after the other.

    Memory is bounded by a batch of its arguments and ``RESULT_BYTES`` of results, or one image if that is larger.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        def column(arrays: list[np.ndarray]) -> pa.Array:
            return pa.array([a.tobytes() for a in arrays], pa.binary()) if kind == "binary" else _lists(arrays)

        for batch in batches:
            ready, size = [], 0
            for row in zip(*batch, strict=True):
                ready.append(kernel(*map(_value, row)))
                size += ready[-1].nbytes
                if size >= RESULT_BYTES:
                    yield column(ready)
                    ready, size = [], 0
            if ready:
                yield column(ready)

    return F.arrow_udf(run, kind)


def class_maps(masks: DataFrame, palette: list[tuple[int, list[int]]], unknown: int = 0) -> Column:
    """Row-major class ids of a readable mask by exact colour match (unknown colours -> ``unknown``)."""
    keys, values = px.palette_lookup(palette)

    def classes(*image) -> np.ndarray:
        return px.class_map(px.to_rgb(*image), keys, values, unknown)

    return per_image(classes, "array<int>")("data", "height", "width", "n_channels")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _colour_set(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series([px.distinct_colours(px.to_rgb(d, hh, ww, cc)) for d, hh, ww, cc in _rows(data, h, w, c)])


def colour_set() -> Column:
    """Sorted distinct packed colours (r << 16 | g << 8 | b) of each readable image."""
    return _colour_set("data", "height", "width", "n_channels")


def unpack(packed: Column) -> Column:
    """[r, g, b] of a packed colour."""
    return F.array(
        F.shiftright(packed, 16).bitwiseAND(255).cast("int"),
        F.shiftright(packed, 8).bitwiseAND(255).cast("int"),
        packed.bitwiseAND(255).cast("int"),
    )


def palette_keys(palette: list[tuple[int, list[int]]]) -> Column:
    keys, _ = px.palette_lookup(palette)
    return F.array(*[F.lit(int(k)) for k in keys]) if len(keys) else F.array().cast("array<bigint>")


def colour_census(masks: DataFrame) -> DataFrame:
    """For each colour, the number of readable masks containing it, most common first."""
    per_mask = masks.where(readable()).select(F.explode(colour_set()).alias("_c"))
    counts = per_mask.groupBy("_c").agg(F.count(F.lit(1)).alias("masks"))
    rgb = unpack(F.col("_c"))
    return counts.select(rgb[0].alias("r"), rgb[1].alias("g"), rgb[2].alias("b"), "masks").orderBy(
        F.desc("masks"), "r", "g", "b"
    )


def undeclared_colours(masks: DataFrame, palette: list[tuple[int, list[int]]]) -> DataFrame:
    """Per readable mask, its distinct colours absent from the palette (sorted)."""
    keys = palette_keys(palette)
    odd = F.array_except(colour_set(), keys)
    return masks.where(readable()).select("file_name", F.array_sort(odd).alias("_odd"))


def class_counts(palette: list[tuple[int, list[int]]]) -> Column:
    """Pixels per class id (0..max id) of each readable mask, unknown colours counted as 0."""
    keys, values = px.palette_lookup(palette)
    n = int(values.max()) + 1 if len(values) else 1

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def counts(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(
            [np.bincount(px.class_map(px.to_rgb(d, hh, ww, cc), keys, values), minlength=n)[:n].astype(np.int64)
             for d, hh, ww, cc in _rows(data, h, w, c)]
        )

    return counts("data", "height", "width", "n_channels")


@F.pandas_udf(T.ArrayType(T.LongType()))
def _channel_value_counts(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    out = []
    for d, hh, ww, cc in _rows(data, h, w, c):
        rgb = px.to_rgb(d, hh, ww, cc).reshape(-1, 3)
        out.append(np.concatenate([np.bincount(rgb[:, k], minlength=256) for k in range(3)]).astype(np.int64))
    return pd.Series(out)


def channel_histograms(images: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each RGB channel over all pixels of readable images.

    Each image contributes 3 x 256 value counts; their sum (768 rows at most)
    gives each channel's range and the binned counts. Empty bins included.
    """
    spark = images.sparkSession
    counts = images.where(readable()).select(F.posexplode(_channel_value_counts("data", "height", "width", "n_channels")))
    per_value = counts.where(F.col("col") > 0).groupBy(
        (F.col("pos") / 256).cast("int").alias("channel"), (F.col("pos") % 256).cast("int").alias("value")
    ).agg(F.sum("col").alias("n"))
    ranges = per_value.groupBy("channel").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")).cast("double") / bins
    binned = per_value.join(ranges, "channel").select(
        "channel",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
        .alias("bin"),
        "n",
    ).groupBy("channel", "bin").agg(F.sum("n").alias("count"))
    grid = spark.range(0, 3).select(F.col("id").cast("int").alias("channel")).join(ranges, "channel", "left").select(
        "channel", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(binned, ["channel", "bin"], "left").select(
        "channel",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def normalised(mean=IMAGENET_MEAN, std=IMAGENET_STD) -> Column:
    """Pixels scaled to 0..1, channels first, then (x - mean_c) / std_c, as doubles."""
    m = np.array(mean, dtype=np.float64).reshape(3, 1, 1)
    s = np.array(std, dtype=np.float64).reshape(3, 1, 1)

    def values(*image) -> np.ndarray:
        return ((px.to_rgb(*image).transpose(2, 0, 1).astype(np.float64) / 255.0 - m) / s).ravel()

    return per_image(values, "array<double>")("data", "height", "width", "n_channels")


def flip_decision(name: Column, seed: int = 42) -> Column:
    """True for about half the names: the seeded hash of the name is odd."""
    return (seeded_hash(name, seed) % 2) == 1


def mirror(data: str, flip: Column) -> Column:
    """Raw pixels with every row reversed where ``flip`` is true."""

    def mirrored(pixels: np.ndarray, height: int, width: int, channels: int, flipped: bool) -> np.ndarray:
        a = pixels.reshape(height, width, channels)
        return a[:, ::-1, :] if flipped else a

    return per_image(mirrored, "binary")(F.col(data), F.col("height"), F.col("width"), F.col("n_channels"), flip)


def resized(size: int, nearest: bool, data: str = "data", n_channels: str = "n_channels") -> Column:
    """RGB pixels resized to size x size: nearest neighbour for masks, antialiased bilinear for images."""

    def resize(*image) -> np.ndarray:
        return (px.resize_nearest if nearest else px.resize_bilinear)(px.to_rgb(*image), size)

    return per_image(resize, "binary")(data, "height", "width", n_channels)


def predicted_classes(logits: str = "logits", n_classes: str = "n_classes") -> Column:
    """Per pixel the class with the largest logit (lowest index on ties), row-major."""
    return per_image(lambda z, k: px.argmax_classes(px.logits_matrix(z, k)), "array<int>")(logits, n_classes)


def probabilities(logits: str = "logits", n_classes: str = "n_classes") -> Column:
    """Softmax class probabilities per pixel, in class, row, column order."""
    return per_image(lambda z, k: px.softmax(px.logits_matrix(z, k)).ravel(), "array<double>")(logits, n_classes)


def truth_prediction_pairs(masks: DataFrame, logits: DataFrame, palette: list[tuple[int, list[int]]]) -> DataFrame:
    """Truth class maps of readable masks joined to model logits by exact file name.

    Pairs whose height or width differ are skipped. The truth map (one int
    per pixel) is computed before the join, so the mask side shuffles its
    compact class map rather than its colour pixels. ``logits`` may hold any
    columns beside ``file_name``, ``height`` and ``width``.
    """
    truth = masks.where(readable()).select(
        "file_name", F.col("height").alias("_th"), F.col("width").alias("_tw"),
        class_maps(masks, palette).alias("truth"),
    )
    joined = logits.join(truth, "file_name")
    return joined.where((F.col("_th") == F.col("height")) & (F.col("_tw") == F.col("width"))).drop("_th", "_tw")


def resized_and_back(size: int, classes: str = "truth") -> Column:
    """A class map after resizing to ``size`` x ``size`` by nearest neighbour and back."""
    return per_image(lambda m, h, w: px.resize_and_back(m.reshape(h, w), size).ravel(), "array<int>")(classes, "height", "width")


def enlarged_classes(logits: str = "logits", n_classes: str = "n_classes", size: tuple[str, str] = ("height", "width"),
                     target: tuple[str, str] = ("target_height", "target_width")) -> Column:
    """Class map at the ``target`` size from logits at a smaller ``size``, each class plane enlarged linearly first."""

    def classes(z: np.ndarray, k: int, height: int, width: int, *to: int) -> np.ndarray:
        return px.argmax_classes(px.enlarge(px.logits_matrix(z, k).reshape(k, height, width), *to).reshape(k, -1))

    return per_image(classes, "array<int>")(logits, n_classes, *size, *target)


def confusion_counts(n_labels: int) -> Column:
    """Per pair of class maps, the n_labels x n_labels pixel counts (truth-major); labels outside are ignored."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def cells(truth: pd.Series, pred: pd.Series) -> pd.Series:
        out = []
        for t, p in _rows(truth, pred):
            t, p = np.asarray(t, dtype=np.int64), np.asarray(p, dtype=np.int64)
            ok = (t >= 0) & (t < n_labels) & (p >= 0) & (p < n_labels)
            out.append(np.bincount(t[ok] * n_labels + p[ok], minlength=n_labels * n_labels).astype(np.int64))
        return pd.Series(out)

    return cells("truth", "pred")


def cross_entropy_parts(weights: tuple) -> Column:
    """Per pair: pixels, sum of -ln p(true class), sum of w * -ln p, and sum of w."""
    w = np.asarray(weights, dtype=np.float64)

    @F.pandas_udf("struct<pixels:bigint,nll:double,wnll:double,w:double>")
    def parts(truth: pd.Series, logits: pd.Series, k: pd.Series) -> pd.DataFrame:
        rows = []
        for t, z, kk in _rows(truth, logits, k):
            t = np.asarray(t, dtype=np.int64)
            ls = px.log_softmax(px.logits_matrix(z, kk))
            nll = -ls[t, np.arange(t.size)]
            wt = w[t]
            rows.append((t.size, float(nll.sum()), float((wt * nll).sum()), float(wt.sum())))
        return pd.DataFrame(rows, columns=["pixels", "nll", "wnll", "w"])

    return parts("truth", "logits", "n_classes")


def boundary_loss(weights: tuple, focus_class: int, strength: float = 2.0) -> Column:
    """Per pair: (pixels, loss) with loss = weighted CE + strength x (B + 2 x Bf).

    B is the mean over classes and pixels of edge x -ln(p + 1e-8) on the
    truth map's class planes; Bf is that mean for ``focus_class`` alone.
    """
    w = np.asarray(weights, dtype=np.float64)

    @F.pandas_udf("struct<pixels:bigint,loss:double>")
    def parts(truth: pd.Series, logits: pd.Series, k: pd.Series, h: pd.Series, wd: pd.Series) -> pd.DataFrame:
        rows = []
        for t, z, kk, hh, ww in _rows(truth, logits, k, h, wd):
            t = np.asarray(t, dtype=np.int64)
            zz = px.logits_matrix(z, kk)
            ls = px.log_softmax(zz)
            nll = -ls[t, np.arange(t.size)]
            ce_w = float((w[t] * nll).sum() / w[t].sum())
            p = np.exp(ls)
            e = px.edges(t, hh, ww, kk).reshape(kk, -1)
            term = e * -np.log(p + 1e-8)
            b = float(term.mean())
            bf = float(term[focus_class].mean())
            rows.append((t.size, ce_w + strength * (b + 2.0 * bf)))
        return pd.DataFrame(rows, columns=["pixels", "loss"])

    return parts("truth", "logits", "n_classes", "height", "width")


def iou_table(confusion: DataFrame, by: str, n_labels: int) -> DataFrame:
    """Per group and class: tp, fp, fn and IoU = tp / (tp + fp + fn), NULL when that is 0."""
    per_class = []
    for c in range(n_labels):
        per_class.append(
            F.struct(
                F.lit(c).alias("class_id"),
                F.sum(F.when((F.col("truth") == c) & (F.col("pred") == c), F.col("count")).otherwise(0)).alias("tp"),
                F.sum(F.when((F.col("truth") != c) & (F.col("pred") == c), F.col("count")).otherwise(0)).alias("fp"),
                F.sum(F.when((F.col("truth") == c) & (F.col("pred") != c), F.col("count")).otherwise(0)).alias("fn"),
            )
        )
    agg = confusion.groupBy(by).agg(F.array(*per_class).alias("_c"))
    rows = agg.select(by, F.inline("_c"))
    union = F.col("tp") + F.col("fp") + F.col("fn")
    return rows.select(by, "class_id", "tp", "fp", "fn", F.try_divide(F.col("tp").cast("double"), F.when(union > 0, union)).alias("iou"))
