"""Enlarged logits and the smoothed yield trend against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_root
from trialframe.functions import pixels as px
from trialframe.plans import modelling
from trialframe.plans import segmentation as g

COLOURS = [[0, 0, 0], [255, 0, 0], [0, 255, 0]]


def enlarged(plane, height, width):
    """One class plane read between its pixel centres, the ends held."""
    def places(small, large):
        return [min(max((i + 0.5) * small / large - 0.5, 0), small - 1) for i in range(large)]

    rows = places(plane.shape[0], height)
    across = [[np.interp(x, range(plane.shape[1]), row) for x in places(plane.shape[1], width)] for row in plane]
    return np.array([[np.interp(y, range(plane.shape[0]), column) for column in zip(*across, strict=True)] for y in rows])


def test_coarse_logits_iou(spark):
    draw = np.random.default_rng(1)
    planes, truth = draw.standard_normal((3, 3, 4)), draw.integers(0, 2, (9, 14))
    large = np.stack([enlarged(p, 9, 14) for p in planes])
    assert np.allclose(px.enlarge(planes, 9, 14), large)
    mask = bytearray(np.array(COLOURS, np.uint8)[truth].tobytes())
    masks = spark.createDataFrame([("a", 9, 14, 3, mask), ("bad", -1, -1, 3, bytearray())],
                                  "file_name string, height int, width int, n_channels int, data binary")
    logits = spark.createDataFrame([(n, "r", 3, 4, 3, z) for n, z in (("a", planes.ravel().tolist()), ("bad", [0.0] * 36), ("a", None))],
                                   "file_name string, run_name string, height int, width int, n_classes int, logits array<double>")
    palette = spark.createDataFrame([(i, str(i), c) for i, c in enumerate(COLOURS)], "class_id int, name string, color array<int>")
    chosen = large.argmax(axis=0)
    found = {r.class_id: r for r in g.coarse_logits_iou(masks, logits, palette).collect()}
    assert set(found) == {0, 1, 2}
    for c, row in found.items():
        either = ((truth == c) | (chosen == c)).sum()
        assert row.truth_pixels == (truth == c).sum()
        assert row.iou == pytest.approx(((truth == c) & (chosen == c)).sum() / max(1, either))


def test_smooth_trend_equals_weighted_lines(spark, monkeypatch):
    draw = np.random.default_rng(2)
    rain = np.repeat(draw.uniform(100, 500, 30), draw.integers(1, 9, 30))
    grain = 200 + 0.5 * rain + draw.standard_normal(len(rain))
    rows = spark.createDataFrame(list(zip(range(len(rain)), rain.tolist(), grain.tolist(), strict=True)), "PlotID bigint, Total_Rain double, GrainYield_gm2 double")
    monkeypatch.setattr(modelling, "fused_inputs", lambda *_, **__: rows)
    found = modelling.smooth_yield_trend(spark, data_root("sf0.001"), points=7).collect()
    assert [r.point for r in found] == list(range(1, 8))
    for r, at in zip(found, np.linspace(rain.min(), rain.max(), 7), strict=True):
        far = np.abs(rain - at)
        reach = np.sort(far)[int(np.ceil(2 / 3 * len(far))) - 1]
        weight = np.where(far < reach, (1 - (far / reach) ** 3) ** 3, 0)
        slope, level = np.polyfit(rain, grain, 1, w=np.sqrt(weight))
        assert r.fitted_yield == pytest.approx(slope * at + level) and r.weight == pytest.approx(weight.sum())


def test_label_loss_of_resized_masks(spark):
    folder = data_root("sf0.001")
    colours = {tuple(r.color): r.class_id for r in spark.read.parquet(f"{folder}/class_palette.parquet").collect()}
    expected = {(s, c): [0, 0, 0] for s in (256, 512) for c in colours.values()}
    for r in spark.read.parquet(f"{folder}/camera_masks.parquet").where("height > 0").collect():
        rgb = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.n_channels)[:, :, :3]
        before = np.zeros((r.height, r.width), int)
        for colour, c in colours.items():
            before[(rgb == colour).all(axis=2)] = c
        for s in (256, 512):
            small = before[[(2 * i + 1) * r.height // (2 * s) for i in range(s)]][:, [(2 * i + 1) * r.width // (2 * s) for i in range(s)]]
            after = small[[(2 * i + 1) * s // (2 * r.height) for i in range(r.height)]][:, [(2 * i + 1) * s // (2 * r.width) for i in range(r.width)]]
            for c in colours.values():
                old, new = before == c, after == c
                expected[s, c] = [a + int(b.sum()) for a, b in zip(expected[s, c], (old, old & ~new, new & ~old), strict=True)]
    found = {(r.size, r.class_id): [r.pixels, r.lost, r.gained] for r in g.resized_mask_label_loss(spark, folder).collect()}
    assert found == expected
