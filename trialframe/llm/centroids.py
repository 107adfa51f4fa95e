"""Clusters of vectors around integer centroids, with Spark's own expressions only.

Vectors are scaled to integers, so distances, means and ties are exact and every rerun
gives the same clusters. The centroids are a few numbers: they reach the tasks as literals,
and only their vectors' sums come back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
# Squared distances of larger scaled components could exceed a bigint.
LARGEST = 1 << 26
LARGEST_SUM = (1 << 63) - 1


def scaled(embedding: Column | str, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def nearest(vector: Column | str, centroids: list[list[int]]) -> Column:
    """Squared ``distance`` to the nearest centroid and its number ``cluster``; ties go to the smaller number."""

    places = F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")

    def candidate(centroid: Column, number: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, y: (x - y) * (x - y))
        distance = F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, square: total + square)
        return F.struct(distance.alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(places, candidate))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every usable vector, and the scaled centroids.

    ``vectors`` has ``vec_id`` and ``embedding``. The centroids start as the vectors with the smallest hashes of
    ``seed`` and ``vec_id`` (rows without ``vec_id`` last) and move ``rounds`` times to their vectors' means, rounded down;
    those without vectors stay. With fewer vectors than ``clusters``, each is a centroid.
    Vectors take no part if they are null, don't have ``components`` components, or hold null, non-finite or huge ones (2^26
    and more when scaled). Repeated rows stay and each counts.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = vectors.where((F.size("embedding") == components) & usable).select("vec_id", scaled("embedding", scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = [r.vector for r in rows.orderBy(order, "vector").limit(clusters).collect()]
    if not centroids:
        return vectors.sparkSession.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), []
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(components)]
    for _ in range(rounds):
        moved = rows.select("vector", nearest("vector", centroids)["cluster"].alias("cluster"))
        for cluster, n, *totals in moved.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[cluster] = [total // n for total in totals]
    found = rows.select("vec_id", nearest("vector", centroids).alias("nearest"))
    return found.select("vec_id", "nearest.cluster", "nearest.distance").checkpoint(), centroids


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, with the summed distances of its cluster and of all.

    ``centroid_sha256`` tells which centroid it is; a sum that exceeds a bigint is null.
    """
    found, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    if not centroids:
        return found.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string"))])
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    inertia = [int(sums.get(i, 0)) for i in range(len(centroids))]

    def each(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), "cluster")

    def fitting(value: int) -> int | None:
        return value if value <= LARGEST_SUM else None

    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select("*", each([fitting(v) for v in inertia], "bigint").alias("cluster_inertia"),
                        F.lit(fitting(sum(inertia))).cast("bigint").alias("inertia"), each(names, "string").alias("centroid_sha256"))
