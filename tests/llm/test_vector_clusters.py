"""Clusters and codes of vectors against plain Python, with odd rows among the vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from trialframe.llm import centroids, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, `meta.url` string, cluster string, code string"


def vectors(width: int, n: int = 300) -> list[tuple]:
    """Random vectors around a few centres, with ties, repeated rows and unusable ones."""
    draw = random.Random(width)
    centres = [[draw.uniform(-1, 1) for _ in range(width)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in centres[i % 5]], i % 3 if i % 7 else None) for i in range(n)]
    rows += [rows[3], rows[3], (n, [0.5] * width, 1), (n + 1, [-0.5] * width, 1)]
    odd = [None, [], [1.0], [None] * width, [float("nan")] * width, [float("inf")] * width, [1e30] * width]
    rows += [(n + 10 + i, vector, 0) for i, vector in enumerate(odd)]
    return [(*row, "u", "c", "x") for row in rows]


def whole(row: tuple, scale: int) -> list[int]:
    return [int(np.floor(np.float64(np.float32(x)) * scale)) for x in row[1]]


def gap(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def moved(points: list[list[int]], chosen: list[int], places: list[list[int]]) -> list[list[int]]:
    """Every place at the mean of the points that chose it, rounded down."""
    groups = {i: [p for p, c in zip(points, chosen, strict=True) if c == i] for i in set(chosen)}
    return [[sum(column) // len(groups[i]) for column in zip(*groups[i], strict=True)] if i in groups else place
            for i, place in enumerate(places)]


def usable(rows: list[tuple], width: int) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == width and all(x is not None and abs(x) < 1e6 for x in r[1])]


@pytest.mark.parametrize("clusters", [7, 1000])
def test_clusters_equal_plain_python(spark, clusters):
    rows = vectors(6)
    found, places = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=clusters, rounds=3, components=6)
    kept = usable(rows, 6)
    points = [whole(r, centroids.SCALE) for r in kept]
    order = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest(), points[i]))
    expected = [points[i] for i in order[:clusters]]
    for _ in range(3):
        chosen = [min(range(len(expected)), key=lambda i, p=p: (gap(p, expected[i]), i)) for p in points]
        expected = moved(points, chosen, expected)
    nearest = [min((gap(p, c), i) for i, c in enumerate(expected)) for p in points]
    assert places == expected
    assert sorted(map(tuple, found.collect())) == sorted((r[0], i, d) for r, (d, i) in zip(kept, nearest, strict=True))


def test_codes_equal_plain_python_and_restore(spark):
    rows = vectors(8)
    found, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=20, rounds=3)
    kept = sorted(usable(rows, 8), key=lambda r: r[0])
    points = [whole(r, vector_codes.SCALE) for r in kept]
    codes, errors = [""] * len(kept), [0] * len(kept)
    for part in range(4):
        parts = [p[2 * part : 2 * part + 2] for p in points]
        entries = parts[:20]
        for step in range(4):
            nearest = [min((gap(p, e), i) for i, e in enumerate(entries)) for p in parts]
            if step < 3:
                entries = moved(parts, [i for _, i in nearest], entries)
        assert books[part].tolist() == entries
        codes = [c + f"{i:02x}" for c, (_, i) in zip(codes, nearest, strict=True)]
        errors = [e + d for e, (d, _) in zip(errors, nearest, strict=True)]
    expected = sorted((r[0], c, e) for r, c, e in zip(kept, codes, errors, strict=True))
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == expected
    restored = found.select("vec_id", "error", vector_codes.restore_vectors("code", books).alias("v")).collect()
    by_id = {r[0]: p for r, p in zip(kept, points, strict=True)}
    assert all(gap(by_id[r.vec_id], [round(x * vector_codes.SCALE) for x in r.v]) == r.error for r in restored)


def test_list_search_equals_full_search():
    draw = np.random.default_rng(3)
    entries = draw.integers(-9, 9, (256, 3))
    parts = draw.integers(-12, 12, (5000, 3))
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    best, distance = vector_codes.Codebook(entries).nearest(parts)
    assert (best == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None, None, "u", "c", "x"), (None, [float("nan")] * 64, 2, "u", "c", "x")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert centroids.cluster_vectors(table)[0].count() == 0
        assert vector_codes.compress_vectors(table)[0].count() == 0


def test_analyses_cover_every_vector_and_their_sums_agree(spark, tmp_path):
    rows = vectors(64, 400)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = usable(rows, 64)
    clusters = centroids.clustered_embeddings(spark, str(tmp_path)).toPandas()
    assert len(clusters) == len(kept)
    assert (clusters.groupby("cluster").distance.transform("sum") == clusters.cluster_inertia).all()
    assert (clusters.inertia == clusters.distance.sum()).all() and clusters.groupby("cluster").centroid_sha256.nunique().eq(1).all()
    codes = vector_codes.compressed_embeddings(spark, str(tmp_path)).toPandas()
    assert len(codes) == len(kept) and codes.code.str.len().eq(8).all()
    labels = {r[0]: r[2] for r in kept}
    sums = codes.groupby(codes.vec_id.map(lambda i: str(labels[i]))).error.transform("sum")
    assert (sums == codes.label_error).all()
