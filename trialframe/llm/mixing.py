"""Mixes sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key divided by its quality weight, so that
better documents tend to come first. A source first passes whole as often as its
target allows; the words still missing are taken from the start of its key order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.llm.text import text_blocks, word_bounds
from trialframe.session import checkpoint_dir
from trialframe.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
KEY_BINS = 4096
HASH_STEPS = 1 << 52
# Up to this many sources their limits are sent to every task; beyond it they are joined.
BROADCAST_SOURCES = 50_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def size_and_quality(text: Column | str) -> Column:
    """Number of words of a text, and its share of letters among non-blank bytes (0.5 without any)."""
    kind = pa.struct([("size", pa.int64()), ("quality", pa.float64())])

    def column(texts: pa.Array) -> pa.Array:
        sizes, shares = [], []
        for data, offsets in text_blocks(texts):
            starts, ends = word_bounds(data, offsets)
            cuts = np.searchsorted(starts, offsets)
            letters = np.concatenate([[0], np.cumsum(LETTER[data])])[offsets]
            solid = np.concatenate([[0], np.cumsum(ends - starts)])[cuts]
            solid = np.diff(solid)
            sizes.append(np.diff(cuts))
            shares.append(np.where(solid > 0, np.diff(letters) / np.maximum(solid, 1), 0.5))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([*sizes, np.zeros(0)]).astype(np.int64)), pa.array(np.concatenate([*shares, np.zeros(0)]))],
            fields=list(kind))

    return F.arrow_udf(column, "size bigint, quality double")(text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. They share
    the words of all sources by weight, but none more than ``max_epochs`` times
    its own; what is over goes to the others by weight. That is the level at
    which ``min(max_epochs * source_size, level * weight)`` adds up to all words.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    full = max_epochs * F.col("source_size")
    weighted = sizes.withColumn("turn", F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") + 1).cast("int")))
    # Sources reach their limit in the order of limit by weight: the level follows from those before.
    filling = Window.orderBy(full / F.col("weight"), "source")
    everyone = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - before) / left
    staged = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= full)
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everyone)
    return staged.withColumn("final", final).select(
        "source", "source_size", F.least(full.cast("double"), F.coalesce(F.col("final") * F.col("weight"), full.cast("double"))).alias("target"))


def draw_keys(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``_mix_size``, the words, and ``_mix_draw``, the document's place in its source's random order, in [0, 1).

    The exponential key is ``-ln(u) / quality`` with ``u`` hashed from the
    document id; the draw is ``1 - exp(-key)``, which keeps the order.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(HASH_STEPS)) + 0.5) / HASH_STEPS
    return docs.withColumn("_mix_measure", size_and_quality("text")).withColumns({
        "_mix_size": F.col("_mix_measure.size"),
        "_mix_draw": 1 - F.pow(u, 1 / F.greatest("_mix_measure.quality", F.lit(0.01))),
    }).drop("_mix_measure")


def mixing_plan(drawn: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: size, target, whole ``epochs``, and the last ``(draw, doc_id)`` that the part pass takes.

    ``drawn`` has ``doc_id``, ``source``, ``_mix_size`` and ``_mix_draw``. Running totals are
    taken in two steps, over bins of the draw and inside the bin where the target
    is met, so no task sorts a whole source. The part pass ends where its
    words come nearest to what is missing.
    """
    binned = drawn.select("doc_id", "source", F.col("_mix_size").alias("size"), F.col("_mix_draw").alias("draw")).withColumn(
        "bin", F.floor(F.col("draw") * KEY_BINS))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9), F.lit(max_epochs))
    targets = targets.withColumn("epochs", epochs).withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size")).checkpoint()
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    reached = (
        bins.withColumn("before", up_to - F.col("words"))
        .join(targets.select(F.col("source").alias("of"), "missing"), F.col("source").eqNullSafe(F.col("of")))
        .where("before < missing and before + words >= missing").select("of", F.col("bin").alias("at"), "before", "missing")
    )
    inside = binned.join(F.broadcast(reached) if targets.count() <= BROADCAST_SOURCES else reached,
                         F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("at")))
    so_far = F.col("before") + F.sum("size").over(
        Window.partitionBy("of").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (
        inside.withColumn("middle", so_far - F.col("size") / 2).where("middle <= missing")
        .groupBy("of").agg(F.max(F.struct("draw", "doc_id")).alias("last"))
    )
    whole_bins = reached.select(F.col("of").alias("source_of"), (F.col("at") / KEY_BINS).alias("floor"))
    plan = F.struct("source_size", "target", "epochs", "floor", "last")
    return (
        targets.join(whole_bins, F.col("source").eqNullSafe(F.col("source_of")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        .select(F.col("source").alias("_mix_source"), plan.alias("_mix_plan")).checkpoint()
    )


def times_taken(draw: Column, doc_id: Column) -> Column:
    """How often the mix takes a document, from its draw and its source's plan."""
    plan = F.col("_mix_plan")
    by_bin = draw < F.coalesce(plan["floor"], F.lit(0.0))
    last = plan["last"]
    by_key = (draw < last["draw"]) | ((draw == last["draw"]) & F.coalesce(doc_id <= last["doc_id"], F.lit(True)))
    return (plan["epochs"] + F.coalesce(by_bin | by_key, by_bin).cast("int")).cast("int")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return docs.join(F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan,
                     F.col("source").eqNullSafe(F.col("_mix_source")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each of ``documents``, with its source's size and target.

    Null texts have no words. Rows that repeat a ``doc_id`` are drawn together.
    """
    checkpoint_dir(spark)
    drawn = draw_keys(read_table(spark, root, "documents")).select("doc_id", "source", "_mix_size", "_mix_draw").checkpoint()
    taken = times_taken(F.col("_mix_draw"), F.col("doc_id")) * F.col("_mix_size")
    return _with_plan(drawn, mixing_plan(drawn)).select(
        "doc_id", F.col("_mix_size").alias("size"), "_mix_plan.source_size", "_mix_plan.target", taken.alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; rows not taken are gone.

    Empty documents hold no words, so they follow their place in the draw. Column names
    that begin with ``_mix_`` are reserved.
    """
    checkpoint_dir(docs.sparkSession)
    drawn = draw_keys(docs)
    plan = mixing_plan(drawn.select("doc_id", "source", "_mix_size", "_mix_draw").checkpoint())
    times = times_taken(F.col("_mix_draw"), F.col("doc_id"))
    return _with_plan(drawn, plan).withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), times))).select(*map(col, docs.columns))
