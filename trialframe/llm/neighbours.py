"""Nearest vectors by inner product, found by counting collisions of projections.

Vectors are lifted to the unit sphere, where the largest inner product is the
smallest distance. Each block of vectors keeps one sorted array per random
projection. A query opens a window around its own projection in every array and
widens all windows together; a vector inside enough of them is verified with its
exact inner product. The search ends when the found distances lie within the radius
that the windows cover.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

NEIGHBOURS = 20
PROJECTIONS = 48
# A vector at the covered radius falls into a window with probability 0.68; of 48
# windows it then reaches 27 in 97 of 100 cases.
COLLISIONS = 27
FIRST_RADIUS = 0.1
WIDENING = 1.66
BLOCK_ROWS = 8192
QUERY_EVERY = 20


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.longest = ids[order], vectors[order], longest
        scaled = self.vectors / longest
        lift = np.sqrt(np.maximum(0.0, 1.0 - (scaled * scaled).sum(axis=1)))
        self.axes = np.random.default_rng(0).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        places = np.column_stack([scaled, lift]) @ self.axes
        self.order = np.ascontiguousarray(np.argsort(places, axis=0, kind="stable").T.astype(np.int32))
        self.sorted = np.ascontiguousarray(np.sort(places, axis=0).T)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of about the ``k`` nearest vectors of each query, itself left out."""
        lengths = np.sqrt((queries * queries).sum(axis=1))
        centres = (queries / lengths[:, None]) @ self.axes[:-1]
        n = len(self.ids)
        state = [(np.zeros(n, np.int64), np.zeros(0, np.int64), np.zeros(0)) for _ in ids]
        low = np.stack([np.searchsorted(s, c) for s, c in zip(self.sorted, centres.T, strict=True)], axis=1)
        high = low.copy()
        active, radius = np.arange(len(ids)), FIRST_RADIUS
        while len(active):
            wide_low = np.stack([np.searchsorted(s, c - radius) for s, c in zip(self.sorted, centres[active].T, strict=True)], axis=1)
            wide_high = np.stack([np.searchsorted(s, c + radius, "right") for s, c in zip(self.sorted, centres[active].T, strict=True)], axis=1)
            going = []
            for q, new_low, new_high in zip(active.tolist(), wide_low, wide_high, strict=True):
                hits, found, scores = state[q]
                parts = [row[a:b] for row, a, b in zip(self.order, new_low.tolist(), low[q].tolist(), strict=True) if a < b]
                parts += [row[a:b] for row, a, b in zip(self.order, high[q].tolist(), new_high.tolist(), strict=True) if a < b]
                if parts:
                    before = hits >= COLLISIONS
                    hits = hits + np.bincount(np.concatenate(parts), minlength=n)
                    fresh = np.flatnonzero((hits >= COLLISIONS) & ~before & (self.ids != ids[q]))
                    found = np.concatenate([found, fresh])
                    scores = np.concatenate([scores, np.einsum("ij,j->i", self.vectors[fresh], queries[q])])
                    best = np.lexsort((found, -scores))[:k]
                    found, scores = found[best], scores[best]
                state[q] = (hits, found, scores)
                everything = not new_low.any() and (new_high == n).all()
                reached = len(found) == k and 2 - 2 * scores[-1] / (lengths[q] * self.longest) <= radius * radius
                if not everything and not reached:
                    going.append(q)
            low[active], high[active] = wide_low, wide_high
            active, radius = np.array(going, np.int64), radius * WIDENING
        return [(self.ids[found], scores) for _, found, scores in state]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Nearness is the inner product in double precision, ties to the
    smaller ``vec_id``. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without ``vec_id``; vectors are compared with those
    of their own length. Blocks of queries meet blocks of vectors, so memory is
    bounded by the block size.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("width"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest, n, n_queries = usable.agg(F.max(F.sqrt(squares)), F.count("*"), F.count_if(F.expr(is_query))).first()
    n_blocks, query_blocks = -(-n // block_rows) or 1, -(-n_queries // block_rows) or 1

    def numbers(count: int) -> DataFrame:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    spread = F.xxhash64("vec_id")
    rows = usable.select("*", F.pmod(spread, F.lit(n_blocks)).cast("int").alias("block"), numbers(query_blocks).alias("query_block"))
    queries = usable.where(is_query).select("*", numbers(n_blocks).alias("block"), F.pmod(F.shiftright(spread, 20), F.lit(query_blocks)).cast("int").alias("query_block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = ProjectionIndex(block["vec_id"].to_numpy(), np.stack(block["embedding"]), longest)
        found = index.search(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k)
        return pd.DataFrame({
            "query_id": np.repeat(asked["vec_id"].to_numpy(), [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]), "score": np.concatenate([scores for _, scores in found])})

    keys = ["width", "query_block", "block"]
    found = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, root, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
