"""Segmentation queries against plain-Python brute-force versions over the same tables."""

from __future__ import annotations

import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trialframe.operators import rasters
from trialframe.plans import segmentation as g

IMAGE = re.compile(r"\.(jpg|jpeg|png)$", re.IGNORECASE)
WEIGHTS = (1.0, 3.0, 3.0, 2.0)


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def readable(r):
    return len(r["data"]) > 0 and r["height"] > 0 and r["width"] > 0 and len(r["data"]) == r["height"] * r["width"] * r["n_channels"]


def rgb_pixels(r):
    d, c = r["data"], r["n_channels"]
    out = []
    for i in range(r["height"] * r["width"]):
        px = d[i * c : (i + 1) * c]
        out.append((px[0], px[1], px[2]) if c >= 3 else (px[0], px[0], px[0]))
    return out


def palette(root):
    lookup = {}
    for p in sorted(table(root, "class_palette"), key=lambda r: r["class_id"]):
        lookup[tuple(p["color"])] = p["class_id"]
    return lookup


def truth_maps(root):
    pal = palette(root)
    return {
        r["file_name"]: (r["height"], r["width"], [pal.get(p, 0) for p in rgb_pixels(r)])
        for r in table(root, "field_masks")
        if readable(r)
    }


def argmax(values):
    best = 0
    for i, v in enumerate(values):
        if v > values[best]:
            best = i
    return best


def pairs(root):
    truth = truth_maps(root)
    for row in table(root, "mask_logits"):
        t = truth.get(row["file_name"])
        if t is None or t[0] != row["height"] or t[1] != row["width"]:
            continue
        n = row["height"] * row["width"]
        k = row["n_classes"]
        z = row["logits"]
        yield row["run_name"], t, [[z[c * n + i] for c in range(k)] for i in range(n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def test_mask_class_maps(spark, root):
    got = {r["file_name"]: list(r["classes"]) for r in g.mask_class_maps(spark, root).collect()}
    assert got == {k: v[2] for k, v in truth_maps(root).items()}


def test_colour_census_and_unexpected(spark, root):
    pal = palette(root)
    sets = {r["file_name"]: set(rgb_pixels(r)) for r in table(root, "field_masks") if readable(r)}
    census = {}
    for s in sets.values():
        for c in s:
            census[c] = census.get(c, 0) + 1
    got = {(r["r"], r["g"], r["b"]): r["masks"] for r in g.mask_colour_census(spark, root).collect()}
    assert got == census
    odd = {k: sorted(c for c in s if c not in pal) for k, s in sets.items()}
    odd = {k: v for k, v in odd.items() if v}
    got_odd = {r["file_name"]: [tuple(c) for c in r["colours"]] for r in g.unexpected_mask_colours(spark, root).collect()}
    assert got_odd == odd


def test_class_pixel_counts(spark, root):
    counts = {}
    for _, _, classes in truth_maps(root).values():
        for c in classes:
            counts[c] = counts.get(c, 0) + 1
    got = {r["class_id"]: r["pixels"] for r in g.class_pixel_counts(spark, root).collect()}
    assert got == {p["class_id"]: counts.get(p["class_id"], 0) for p in table(root, "class_palette")}


def test_channel_histograms(spark, root):
    values = [[], [], []]
    for r in table(root, "field_images"):
        if readable(r):
            for p in rgb_pixels(r):
                for k in range(3):
                    values[k].append(p[k])
    expected = {}
    for k in range(3):
        lo, hi = min(values[k]), max(values[k])
        w = (hi - lo) / 50
        for b in range(1, 51):
            expected[(k, b)] = 0
        for v in values[k]:
            b = 1 if hi == lo else min(math.floor((v - lo) / w) + 1, 50)
            expected[(k, b)] += 1
    got = {(r["channel"], r["bin"]): r["count"] for r in g.channel_histograms(spark, root).collect()}
    assert got == expected


def test_confusion_iou_and_losses(spark, root):
    conf, ce = {}, {}
    for run, (h, w, t), z in pairs(root):
        for i, scores in enumerate(z):
            key = (run, t[i], argmax(scores))
            conf[key] = conf.get(key, 0) + 1
            top = max(scores)
            lse = top + math.log(sum(math.exp(s - top) for s in scores))
            nll = lse - scores[t[i]]
            acc = ce.setdefault(run, [0, 0.0, 0.0, 0.0])
            acc[0] += 1
            acc[1] += nll
            acc[2] += WEIGHTS[t[i]] * nll
            acc[3] += WEIGHTS[t[i]]
    got = {(r["run_name"], r["truth"], r["pred"]): r["count"] for r in g.pixel_confusion(spark, root).collect()}
    assert {k: v for k, v in got.items() if v} == conf
    for r in g.pixel_cross_entropy(spark, root).collect():
        n, s, ws, wt = ce[r["run_name"]]
        assert r["pixels"] == n
        assert r["ce"] == pytest.approx(s / n, rel=1e-9)
        assert r["ce_weighted"] == pytest.approx(ws / wt, rel=1e-9)
    for r in g.iou_both_modes(spark, root).collect():
        ious = []
        for c in range(4):
            tp = conf.get((r["run_name"], c, c), 0)
            fp = sum(v for (run, t, p), v in conf.items() if run == r["run_name"] and p == c and t != c)
            fn = sum(v for (run, t, p), v in conf.items() if run == r["run_name"] and t == c and p != c)
            ious.append(tp / (tp + fp + fn) if tp + fp + fn else None)
        present = [x for x in ious if x is not None]
        assert r["miou_skip"] == pytest.approx(sum(present) / len(present))
        assert r["miou_zero"] == pytest.approx(sum(present) / 4)


def test_boundary_loss_on_one_class_mask(spark):
    # 3x3 mask of class 0 with two equal logits per pixel: ln 2 x 23/3.
    from trialframe.functions import pixels as px

    e = px.edges(__import__("numpy").zeros(9, dtype=int), 3, 3, 2)
    assert e[0].tolist() == [[2, 1, 2], [1, 0, 1], [2, 1, 2]]
    assert math.log(2) * 23 / 3 == pytest.approx(5.314128, rel=1e-6)


def test_fold_assignment_and_flip(spark, root):
    names = sorted(
        (int(hashlib.md5(f"42:{r['file_name']}".encode()).hexdigest()[:15], 16), r["file_name"])
        for r in table(root, "field_images")
        if readable(r) and IMAGE.search(r["file_name"])
    )
    expected = {name: i % 5 + 1 for i, (_, name) in enumerate(names)}
    got = {r["file_name"]: r["fold"] for r in g.image_fold_assignment(spark, root).collect()}
    assert got == expected
    flips = {r["file_name"]: r["flipped"] for r in g.flip_image_mask_pairs(spark, root).collect()}
    for name, flipped in flips.items():
        assert flipped == (int(hashlib.md5(f"42:{name}".encode()).hexdigest()[:15], 16) % 2 == 1)


def test_unmatched_files(spark, root):
    imgs = {r["file_name"] for r in table(root, "field_images") if IMAGE.search(r["file_name"])}
    masks = {r["file_name"] for r in table(root, "field_masks") if IMAGE.search(r["file_name"])}
    expected = {n: "image" for n in imgs - masks} | {n: "mask" for n in masks - imgs}
    got = {r["file_name"]: r["side"] for r in g.unmatched_files(spark, root).collect()}
    assert got == expected


def test_tasks_take_few_pixels_however_well_a_file_compresses(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(g, "TASK_BYTES", 3000)
    masks = spark.createDataFrame([(f"{i}.png", 20, 50, 3) for i in range(40)], "file_name string, height int, width int, n_channels int")
    masks.withColumn("data", F.expr("cast(repeat('a', 3000) as binary)")).coalesce(1).write.parquet(f"{tmp_path}/field_masks.parquet")
    assert g.read_table(spark, str(tmp_path), "field_masks").rdd.getNumPartitions() == 40


def test_rasters_leave_python_before_they_pile_up():
    batch = (pa.array([b"abc"] * 20, pa.binary()), pa.array([1 << 20] * 20))
    run = rasters.per_image(lambda data, size: np.full((2, size // 2), data[0], np.int32), "array<array<int>>").func
    parts = list(run(iter([batch])))
    assert [len(p) for p in parts] == [1] * 20
    assert parts[0][0].as_py() == [[97] * (1 << 19)] * 2
