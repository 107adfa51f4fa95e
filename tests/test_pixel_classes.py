"""The pixel classifier against counts in plain Python, and on images it never saw."""

from __future__ import annotations

from collections import Counter

import numpy as np

from trialframe.operators import pixel_classes
from trialframe.plans import segmentation

PALETTE = [(0, [0, 0, 0]), (1, [255, 0, 0]), (2, [0, 255, 0])]
COLOURS = np.array([c for _, c in PALETTE], np.uint8)
# What the classes look like in the field: none is nearest to its own palette colour.
LOOKS = np.array([[40, 200, 60], [30, 40, 50], [210, 60, 40]])


def planted(images, seed=0):
    draw = np.random.default_rng(seed)
    for i in range(images):
        truth = draw.integers(0, 3, (6, 7))
        yield f"field {i}.png", truth, np.clip(LOOKS[truth] + draw.integers(-15, 16, (6, 7, 3)), 0, 255).astype(np.uint8)


def test_counts_equal_plain_counts(spark):
    rows, expected = [], Counter()
    for i, (_, truth, image) in enumerate(planted(4)):
        mask = COLOURS[truth]
        mask[0, 0] = [9, 9, 9]  # not in the palette
        rows.append((i % 2 + 1, 6, 7, 3, bytearray(image.tobytes()), 3, bytearray(mask.tobytes())))
        for y, x in np.ndindex(6, 7):
            r, g, b = (int(v) // 8 for v in image[y, x])
            if (y, x) != (0, 0):
                expected[i % 2 + 1, (r * 32 + g) * 32 + b, int(truth[y, x])] += 1
    pairs = spark.createDataFrame(rows, "fold int, height int, width int, n_channels int, data binary, mask_channels int, mask binary")
    assert {tuple(r)[:3]: r.pixels for r in pixel_classes.class_colour_counts(pairs, PALETTE).collect()} == expected


def test_unseen_colours_take_the_class_around_them():
    counts = np.zeros((8**3, 2), int)
    counts[0, 0], counts[-1, 1] = 50, 60
    found = pixel_classes.likeliest_classes(counts).reshape(8, 8, 8)
    assert (found[:4, :4, :4] == 0).all() and (found[4:, 4:, 4:] == 1).all()
    assert found[0, 7, 0] == 1  # nothing seen nearby: the class that is more frequent overall


def write_tables(spark, folder, images):
    schema = "file_name string, height int, width int, n_channels int, data binary"
    spark.createDataFrame([(n, 6, 7, 3, bytearray(i.tobytes())) for n, _, i in images], schema).write.parquet(f"{folder}/field_images.parquet")
    masks = [(n, 6, 7, 3, bytearray(COLOURS[t].tobytes())) for n, t, _ in images]
    spark.createDataFrame(masks, schema).write.parquet(f"{folder}/field_masks.parquet")
    spark.createDataFrame([(c, str(c), rgb) for c, rgb in PALETTE], "class_id int, name string, color array<int>").write.parquet(
        f"{folder}/class_palette.parquet")


def test_learnt_classes_on_unseen_images(spark, tmp_path):
    images = list(planted(12))
    write_tables(spark, tmp_path, images)
    scores = {(r.model, r.class_id): r for r in segmentation.held_out_mask_scores(spark, str(tmp_path)).collect()}
    for c in range(3):
        assert scores["learnt_colours", c].iou > 0.95 > scores["nearest_colour", c].iou
        assert scores["learnt_colours", c].truth_pixels == sum((t == c).sum() for _, t, _ in images)
    predicted = {r.file_name: r.classes for r in segmentation.batch_mask_inference(spark, str(tmp_path)).collect()}
    assert np.mean([predicted[n] == t.ravel() for n, t, _ in images]) > 0.97
