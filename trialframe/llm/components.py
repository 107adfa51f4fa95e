"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every linked node except each component's smallest.

    ``links`` has two bigint columns ``a`` and ``b``. The component is the
    smallest node that can be reached. Each pass points every node's larger
    neighbours at its smallest neighbour, then every node at its own smallest;
    the number of links never grows, and the passes needed grow with the
    logarithm of the component size. Each pass is checkpointed, so a lost
    executor costs one pass at most.
    """
    checkpoint_dir(links.sparkSession)
    pairs = (
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high != low").distinct().checkpoint()
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        pairs = _small_star(_large_star(pairs)).checkpoint()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("to"))
    return both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("to").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("to"))
    moved = pairs.join(smallest, "high").select(F.col("low").alias("high"), F.col("to").alias("low"))
    return moved.union(smallest).where("high != low").distinct()
