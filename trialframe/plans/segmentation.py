"""Segmentation data: audits of image and mask collections, dataset preparation,
and scoring of model runs' predicted masks against truth masks.

Truth masks are colour-coded with the class palette; an undeclared colour
counts as class 0. Predictions are per-pixel class logits at the image's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.functions import pixels as px, seeded_hash
from trialframe.operators import joins, pixel_classes, rasters, sampling
from trialframe.session import output_dir
from trialframe.sources.sinks import write_parquet
from trialframe.sources.tables import read_table as _read, spread

# Class weights of the boundary-aware loss (Background, Stem, Head, Leaf).
CLASS_WEIGHTS = (1.0, 3.0, 3.0, 2.0)
HEAD_CLASS = 2
TRAINING_SIZES = (256, 512)
# Size of a row's raster.
RASTER_BYTES = {
    **dict.fromkeys(("field_images", "field_masks", "camera_masks"), "bigint(height) * width * n_channels"),
    "mask_logits": "8 * bigint(height) * width * n_classes",
}
# A task takes rasters of about this size: class maps and the like made from them are several times as large.
TASK_BYTES = 8 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Image, mask and logit tables spread over the cluster for per-image work; small tables as they are.

    Flat colours compress so well that a few MB of a file may hold GB of pixels, so the size of the
    rasters sets the number of partitions.
    """
    df = _read(spark, root, name)
    if name not in RASTER_BYTES:
        return df
    total = df.agg(F.sum(F.greatest(F.expr(RASTER_BYTES[name]), F.lit(0)))).first()[0] or 0
    return spread(df, max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES)))


def _palette(spark: SparkSession, root: str) -> list[tuple[int, list[int]]]:
    return rasters.read_palette(read_table(spark, root, "class_palette"))


def _n_labels(palette: list[tuple[int, list[int]]]) -> int:
    return max(c for c, _ in palette) + 1 if palette else 1


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Width, height and width / height of every readable image file."""
    images = read_table(spark, root, "field_images").select("file_name", "height", "width", "n_channels", "data")
    ok = images.where(rasters.image_named() & rasters.readable())
    return ok.select("file_name", "width", "height", (F.col("width") / F.col("height")).alias("ratio"))


IMAGE_DIMENSIONS_SQL = """
SELECT file_name, width, height, width / height AS ratio FROM field_images
WHERE regexp_matches(file_name, '\\.(jpg|jpeg|png)$', 'i') AND octet_length(data) > 0 AND height > 0 AND width > 0
  AND octet_length(data) = height * width * n_channels
"""


def mask_class_maps(spark: SparkSession, root: str) -> DataFrame:
    """Class map of every readable mask by exact palette colour (unknown colours are class 0)."""
    masks = read_table(spark, root, "field_masks")
    palette = _palette(spark, root)
    return masks.where(rasters.readable()).select(
        "file_name", "height", "width", rasters.class_maps(masks, palette).alias("classes")
    )


def mask_colour_census(spark: SparkSession, root: str) -> DataFrame:
    """For each RGB colour, the number of readable masks containing it."""
    return rasters.colour_census(read_table(spark, root, "field_masks"))


def unexpected_mask_colours(spark: SparkSession, root: str) -> DataFrame:
    """Readable masks holding colours absent from the palette, with those colours."""
    odd = rasters.undeclared_colours(read_table(spark, root, "field_masks"), _palette(spark, root))
    return odd.where(F.size("_odd") > 0).select(
        "file_name", F.size("_odd").cast("int").alias("n"), F.transform("_odd", rasters.unpack).alias("colours")
    )


def class_pixel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total pixels per palette class over all readable masks (0 when absent)."""
    masks = read_table(spark, root, "field_masks")
    palette_rows = read_table(spark, root, "class_palette").select("class_id", "name")
    palette = _palette(spark, root)
    counts = masks.where(rasters.readable()).select(F.posexplode(rasters.class_counts(palette)))
    totals = counts.groupBy(F.col("pos").cast("int").alias("class_id")).agg(F.sum("col").alias("pixels"))
    return palette_rows.join(totals, "class_id", "left").select(
        "class_id", "name", F.coalesce("pixels", F.lit(0)).cast("bigint").alias("pixels")
    )


def channel_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin histogram of each colour channel over all readable images."""
    return rasters.channel_histograms(read_table(spark, root, "field_images"), bins=50)


def normalise_images(spark: SparkSession, root: str) -> DataFrame:
    """Readable images as channels-first doubles standardised by the ImageNet constants."""
    images = read_table(spark, root, "field_images")
    return images.where(rasters.readable()).select("file_name", "height", "width", rasters.normalised().alias("values"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    """Readable image and mask with the same name and the same height and width."""
    images = read_table(spark, root, "field_images").where(rasters.readable())
    masks = read_table(spark, root, "field_masks").where(rasters.readable())
    m = masks.select(
        "file_name", F.col("height").alias("_mh"), F.col("width").alias("_mw"),
        F.col("n_channels").alias("_mc"), F.col("data").alias("_mdata"),
    )
    joined = images.join(m, "file_name")
    return joined.where((F.col("height") == F.col("_mh")) & (F.col("width") == F.col("_mw")))


def flip_image_mask_pairs(spark: SparkSession, root: str) -> DataFrame:
    """About half of the image and mask pairs mirrored left-right, chosen by a seeded hash of the name.

    Image and mask are flipped together; the result carries the mask's class
    map after the flip.
    """
    palette = _palette(spark, root)
    pairs = _pairs(spark, root).withColumn("flipped", rasters.flip_decision(F.col("file_name")))
    flipped = pairs.select(
        "file_name", "flipped",
        rasters.mirror("data", F.col("flipped")).alias("image"),
        F.col("height"), F.col("width"), F.col("_mc").alias("n_channels"),
        F.col("_mdata").alias("data"),
    ).withColumn("data", rasters.mirror("data", F.col("flipped")))
    return flipped.select("file_name", "flipped", rasters.class_maps(flipped, palette).alias("classes"))


def resize_image_mask_pairs(spark: SparkSession, root: str, size: int = 256) -> DataFrame:
    """Image and mask pairs resized to size x size: bilinear (antialiased) images, nearest masks."""
    return _pairs(spark, root).select(
        "file_name", F.lit(size).alias("height"), F.lit(size).alias("width"), rasters.resized(size, nearest=False).alias("image"),
        rasters.resized(size, nearest=True, data="_mdata", n_channels="_mc").alias("mask"),
    )


def logits_to_masks(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class map per image and run: the largest logit per pixel, lowest index on ties."""
    logits = read_table(spark, root, "mask_logits")
    return logits.select("file_name", "run_name", rasters.predicted_classes().alias("classes"))


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Softmax class probabilities and predicted class per pixel from the logits."""
    logits = read_table(spark, root, "mask_logits")
    return logits.select(
        "file_name", "run_name", rasters.probabilities().alias("probs"), rasters.predicted_classes().alias("pred")
    )


def _scored_pairs(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    palette = _palette(spark, root)
    pairs = rasters.truth_prediction_pairs(
        read_table(spark, root, "field_masks"), read_table(spark, root, "mask_logits"), palette
    )
    return pairs, _n_labels(palette)


def pooled_confusion(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """Pixel counts per run, truth and predicted class, and the number of classes.

    Each pixel's class is chosen before the join, which then moves one number a
    pixel instead of one logit per class.
    """
    palette = _palette(spark, root)
    n = _n_labels(palette)
    predicted = read_table(spark, root, "mask_logits").select(
        "file_name", "run_name", "height", "width", rasters.predicted_classes().alias("pred"))
    pairs = rasters.truth_prediction_pairs(read_table(spark, root, "field_masks"), predicted, palette)
    cells = pairs.select("run_name", F.posexplode(rasters.confusion_counts(n)))
    pooled = cells.groupBy("run_name", F.col("pos").cast("int").alias("_cell")).agg(F.sum("col").alias("count"))
    return pooled.select(
        "run_name",
        (F.col("_cell") / n).cast("int").alias("truth"),
        (F.col("_cell") % n).cast("int").alias("pred"),
        F.col("count").cast("bigint").alias("count"),
    ), n


def coarse_logits_iou(masks: DataFrame, logits: DataFrame, palette: DataFrame) -> DataFrame:
    """IoU per run and class of models whose ``logits`` are smaller than the masks.

    Logits are enlarged to their mask's size before each pixel's class is
    chosen. A class that neither masks nor predictions have scores 0. Unreadable
    masks and rows without logits are left out.
    """
    entries = rasters.read_palette(palette)
    n = _n_labels(entries)
    truth = masks.where(rasters.readable()).select(
        "file_name", F.col("height").alias("target_height"), F.col("width").alias("target_width"),
        rasters.class_maps(masks, entries).alias("truth"))
    pairs = logits.where("size(logits) > 0").join(truth, "file_name").select(
        "run_name", "truth", rasters.enlarged_classes().alias("pred"))
    cells = pairs.select("run_name", F.posexplode(rasters.confusion_counts(n)))
    counts = cells.select("run_name", (F.col("pos") / n).cast("int").alias("truth"), (F.col("pos") % n).alias("pred"), F.col("col").alias("count"))
    scores = rasters.iou_table(counts, "run_name", n).where(F.col("class_id").isin([c for c, _ in entries]))
    return scores.select("run_name", "class_id", (F.col("tp") + F.col("fn")).alias("truth_pixels"), F.coalesce("iou", F.lit(0.0)).alias("iou"))


def resized_mask_label_loss(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of each class that resizing the camera masks to each training size loses and gains.

    Masks are resized by nearest neighbour and back, then compared with themselves,
    which shows how much of thin stems and leaves a network can still learn.
    """
    palette = _palette(spark, root)
    n = _n_labels(palette)
    masks = read_table(spark, root, "camera_masks").where(rasters.readable())
    maps = masks.select("height", "width", rasters.class_maps(masks, palette).alias("truth"))
    sizes = F.array(*[F.struct(F.lit(s).alias("size"), rasters.resized_and_back(s).alias("pred")) for s in TRAINING_SIZES])
    cells = maps.select("truth", F.inline(sizes)).select("size", F.posexplode(rasters.confusion_counts(n)))
    counts = cells.select("size", (F.col("pos") / n).cast("int").alias("truth"), (F.col("pos") % n).alias("pred"), F.col("col").alias("count"))
    scores = rasters.iou_table(counts, "size", n).where(F.col("class_id").isin([c for c, _ in palette]))
    return scores.select("size", "class_id", (F.col("tp") + F.col("fn")).alias("pixels"), F.col("fn").alias("lost"), F.col("fp").alias("gained"), "iou")


def pixel_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Pooled pixel counts of truth against predicted class per model run, zero cells included."""
    return pooled_confusion(spark, root)[0]


def segmentation_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Pooled tp, fp, fn and IoU per run and class, plus a mean-IoU row (class_id NULL) per run."""
    confusion, n = pooled_confusion(spark, root)
    per_class = rasters.iou_table(confusion, "run_name", n)
    means = per_class.groupBy("run_name").agg(F.avg("iou").alias("iou"))
    summary = means.select(
        "run_name", F.lit(None).cast("int").alias("class_id"), F.lit(None).cast("bigint").alias("tp"),
        F.lit(None).cast("bigint").alias("fp"), F.lit(None).cast("bigint").alias("fn"), "iou",
    )
    return per_class.unionByName(summary)


def iou_both_modes(spark: SparkSession, root: str) -> DataFrame:
    """Per-run mean IoU, skipping classes absent from truth and prediction, and counting them as 0."""
    confusion, n = pooled_confusion(spark, root)
    per_class = rasters.iou_table(confusion, "run_name", n)
    return per_class.groupBy("run_name").agg(
        F.avg("iou").alias("miou_skip"), (F.sum(F.coalesce("iou", F.lit(0.0))) / n).alias("miou_zero")
    )


def mask_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Per readable mask and class, edge strength of each pixel from its four neighbours."""
    masks = read_table(spark, root, "field_masks")
    palette = _palette(spark, root)
    n = _n_labels(palette)
    planes = rasters.per_image(lambda c, h, w: px.edges(c, h, w, n).reshape(n, -1), "array<array<int>>")
    maps = masks.where(rasters.readable()).select("file_name", "height", "width", rasters.class_maps(masks, palette).alias("c"))
    return maps.select("file_name", F.posexplode(planes("c", "height", "width"))).select(
        "file_name", F.col("pos").cast("int").alias("class_id"), F.col("col").alias("edges")
    )


def pixel_cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Pooled pixel cross-entropy per run, unweighted and with class weights 1, 3, 3, 2."""
    pairs, _ = _scored_pairs(spark, root)
    parts = pairs.select("run_name", rasters.cross_entropy_parts(CLASS_WEIGHTS).alias("p")).select("run_name", "p.*")
    return parts.groupBy("run_name").agg(
        F.sum("pixels").alias("pixels"),
        (F.sum("nll") / F.sum("pixels")).alias("ce"),
        (F.sum("wnll") / F.sum("w")).alias("ce_weighted"),
    )


def boundary_weighted_loss(spark: SparkSession, root: str) -> DataFrame:
    """Boundary-focused loss per run (focus class Head), pixel-weighted over images."""
    pairs, _ = _scored_pairs(spark, root)
    parts = pairs.select("run_name", rasters.boundary_loss(CLASS_WEIGHTS, HEAD_CLASS).alias("p")).select("run_name", "p.*")
    return parts.groupBy("run_name").agg((F.sum(F.col("loss") * F.col("pixels")) / F.sum("pixels")).alias("loss"))


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Image-named files present on only one side (images or masks), readable or not."""
    images = read_table(spark, root, "field_images").where(rasters.image_named()).select("file_name")
    masks = read_table(spark, root, "field_masks").where(rasters.image_named()).select("file_name")
    return joins.one_side_only(images, masks, "file_name", "image", "mask")


UNMATCHED_FILES_SQL = """
WITH i AS (SELECT DISTINCT file_name FROM field_images WHERE regexp_matches(file_name, '\\.(jpg|jpeg|png)$', 'i')),
m AS (SELECT DISTINCT file_name FROM field_masks WHERE regexp_matches(file_name, '\\.(jpg|jpeg|png)$', 'i'))
SELECT file_name, 'image' AS side FROM i WHERE file_name NOT IN (SELECT file_name FROM m)
UNION ALL SELECT file_name, 'mask' FROM m WHERE file_name NOT IN (SELECT file_name FROM i)
"""


def dataset_audit(images: DataFrame, masks: DataFrame, palette: list[tuple[int, list[int]]]) -> DataFrame:
    """One row per image-named file on either side: presence, decodability, shape match, odd colours."""
    i = images.where(rasters.image_named()).select(
        "file_name", F.lit(True).alias("has_image"), rasters.readable().alias("_ir"),
        F.col("height").alias("_ih"), F.col("width").alias("_iw"),
    )
    keys = rasters.palette_keys(palette)
    m = masks.where(rasters.image_named()).select(
        "file_name", F.lit(True).alias("has_mask"), rasters.readable().alias("_mr"),
        F.col("height").alias("_mh"), F.col("width").alias("_mw"),
    )
    # Only readable masks reach the pixel function: it can't take corrupt data.
    odd = masks.where(rasters.image_named() & rasters.readable()).select(
        "file_name", F.size(F.array_except(rasters.colour_set(), keys)).alias("odd_colours"))
    m = m.join(odd, "file_name", "left")
    both = i.join(m, "file_name", "full_outer")
    has_i = F.coalesce("has_image", F.lit(False))
    has_m = F.coalesce("has_mask", F.lit(False))
    readable = (~has_i | F.coalesce("_ir", F.lit(False))) & (~has_m | F.coalesce("_mr", F.lit(False)))
    same = has_i & has_m & F.coalesce("_ir", F.lit(False)) & F.coalesce("_mr", F.lit(False)) & (
        F.col("_ih") == F.col("_mh")) & (F.col("_iw") == F.col("_mw"))
    return both.select(
        "file_name", has_i.alias("has_image"), has_m.alias("has_mask"), readable.alias("readable"),
        F.coalesce(same, F.lit(False)).alias("same_shape"), F.col("odd_colours").cast("int").alias("odd_colours"),
    )


def segmentation_dataset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the image and mask collection, written with a quarantine list of unreadable files."""
    images = read_table(spark, root, "field_images")
    masks = read_table(spark, root, "field_masks")
    audit = dataset_audit(images, masks, _palette(spark, root))
    out = output_dir(spark, "segmentation_audit")
    stored = write_parquet(audit, f"{out}/audit")
    bad = images.where(~rasters.readable()).select("file_name", F.lit("image").alias("side")).unionByName(
        masks.where(~rasters.readable()).select("file_name", F.lit("mask").alias("side"))
    )
    write_parquet(bad, f"{out}/quarantine")
    return stored


def image_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every readable image assigned to one of five folds by a seeded hash of its name."""
    images = read_table(spark, root, "field_images").where(rasters.image_named() & rasters.readable())
    return sampling.assign_folds(images.select("file_name"), "file_name", k=5).select("file_name", "fold")


IMAGE_FOLD_ASSIGNMENT_SQL = """
WITH d AS (SELECT file_name FROM field_images WHERE regexp_matches(file_name, '\\.(jpg|jpeg|png)$', 'i')
           AND octet_length(data) > 0 AND height > 0 AND width > 0 AND octet_length(data) = height * width * n_channels),
r AS (SELECT file_name, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || file_name), 1, 15))::BIGINT, file_name) - 1 AS i
      FROM d)
SELECT file_name, CAST(i % 5 + 1 AS INTEGER) AS fold FROM r
"""


def model_classes(make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]]) -> Column:
    """Class map of each readable image by a caller-supplied model.

    ``make_predictor()`` builds the model once per task; the model maps an
    H x W x 3 uint8 image to an H x W array of class ids. Images are handed
    over in Arrow batches and the result is one class map per image.
    """

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def predict(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = make_predictor()
        for batch in batches:
            yield pd.Series([np.asarray(model(px.to_rgb(*image)), dtype=np.int32).ravel()
                             for image in zip(*[column.to_numpy() for column in batch], strict=True)])

    return predict("data", "height", "width", "n_channels")


def predict_masks(images: DataFrame, make_predictor: Callable[[], Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """Run a caller-supplied model (see ``model_classes``) over every readable image."""
    return images.where(rasters.readable()).select("file_name", "height", "width", model_classes(make_predictor).alias("classes"))


def nearest_colour_predictor(palette: list[tuple[int, list[int]]]) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A baseline segmentation model: each pixel gets the class of the nearest palette colour."""
    ids = np.array([c for c, _ in palette], dtype=np.int32)
    colours = np.array([col for _, col in palette], dtype=np.float64)

    def make():
        def model(rgb: np.ndarray) -> np.ndarray:
            flat = rgb.reshape(-1, 3).astype(np.float64)
            d = ((flat[:, None, :] - colours[None, :, :]) ** 2).sum(axis=2)
            return ids[np.argmin(d, axis=1)].reshape(rgb.shape[:2])

        return model

    return make


def _training_pairs(spark: SparkSession, root: str, folds: int) -> DataFrame:
    """Image and mask pairs with a fold from 1 to ``folds`` by the hash of their name."""
    return _pairs(spark, root).select(
        "file_name", (F.pmod(seeded_hash("file_name"), F.lit(folds)) + 1).cast("int").alias("fold"), "height", "width",
        "n_channels", "data", F.col("_mc").alias("mask_channels"), F.col("_mdata").alias("mask"))


def batch_mask_inference(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class maps for every readable image, by a model learnt from all image and mask pairs."""
    palette = _palette(spark, root)
    counts = pixel_classes.class_colour_counts(_training_pairs(spark, root, 1), palette)
    table = pixel_classes.fit_colour_classes(counts, _n_labels(palette), 1)[0]
    return predict_masks(read_table(spark, root, "field_images"), pixel_classes.colour_class_predictor(table))


def held_out_mask_scores(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """IoU per class of a model learnt from pixel colours, on images it never saw, beside the nearest palette colour.

    Each image is predicted by the model of the other folds. All folds are counted in one pass.
    """
    palette = _palette(spark, root)
    n = _n_labels(palette)
    pairs = _training_pairs(spark, root, folds)
    tables = pixel_classes.fit_colour_classes(pixel_classes.class_colour_counts(pairs, palette), n, folds)
    predicted = pairs.select(
        F.col("height"), F.col("width"), F.col("mask_channels").alias("n_channels"), F.col("mask").alias("data"), F.array(*[F.struct(F.lit(name).alias("model"), classes.alias("pred")) for name, classes in (
            ("nearest_colour", model_classes(nearest_colour_predictor(palette))),
            ("learnt_colours", pixel_classes.held_out_classes(tables)))]).alias("found"))
    found = predicted.select(rasters.class_maps(predicted, palette).alias("truth"), F.inline("found"))
    counts = found.select("model", F.posexplode(rasters.confusion_counts(n))).select(
        "model", (F.col("pos") / n).cast("int").alias("truth"), (F.col("pos") % n).alias("pred"), F.col("col").alias("count"))
    return rasters.iou_table(counts, "model", n).select("model", "class_id", (F.col("tp") + F.col("fn")).alias("truth_pixels"), "iou")
