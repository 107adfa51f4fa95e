"""Corrupt images and constant columns give defined results."""

from __future__ import annotations

from trialframe.operators.stats import correlation_pairs
from trialframe.plans.segmentation import dataset_audit
from trialframe.sources.files import read_images

FILES = "file_name string, height int, width int, n_channels int, data binary"


def test_audit_reports_corrupt_masks(spark):
    pixels = bytearray([1, 2, 3] * 4)
    images = spark.createDataFrame([("a.png", 2, 2, 3, pixels), ("b.png", 2, 2, 3, pixels)], FILES)
    masks = spark.createDataFrame([("a.png", 2, 2, 3, pixels), ("b.png", -1, -1, -1, bytearray())], FILES)
    rows = {r.file_name: r for r in dataset_audit(images, masks, [(0, [0, 0, 0])]).collect()}
    assert rows["a.png"].readable and rows["a.png"].odd_colours == 1
    assert not rows["b.png"].readable and rows["b.png"].odd_colours is None


def test_undecodable_image_has_empty_data(spark, tmp_path):
    (tmp_path / "broken.png").write_bytes(b"not an image")
    row = read_images(spark, str(tmp_path)).first()
    assert row.file_name == "broken.png" and row.data == b""


def test_column_constant_within_a_pair_has_no_correlation(spark):
    rows = [(0.1 if i % 2 else float(i), float(i) if i % 2 else None) for i in range(200)]
    found = correlation_pairs(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).first()
    assert found.n == 100 and found.r is None
