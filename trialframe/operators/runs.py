"""Training-run summaries from per-epoch loss tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def early_stopping_report(epochs: DataFrame, patience: int = 10, by: tuple = ("log_name", "fold")) -> DataFrame:
    """Best epoch, wait counter and stop epoch per run and fold (improvement delta 0).

    An epoch improves when its validation loss is at most the best so far (a
    tie improves) and resets the counter; otherwise the counter rises. The
    stop epoch is the first whose counter reaches ``patience``; the best
    epoch is the last improving one up to the stop. Each fold is one window
    partition, sized by the number of epochs trained.
    """
    keys = [F.col(b) for b in by]
    ordered = Window.partitionBy(*keys).orderBy("line_no")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    e = epochs.withColumn("_i", F.row_number().over(ordered))
    e = e.withColumn("_best_before", F.min("val_loss").over(before))
    e = e.withColumn("_improves", F.col("_best_before").isNull() | (F.col("val_loss") <= F.col("_best_before")))
    e = e.withColumn("_last", F.max(F.when(F.col("_improves"), F.col("_i"))).over(upto))
    e = e.withColumn("_counter", F.col("_i") - F.col("_last"))
    e = e.withColumn("_stop_i", F.min(F.when(F.col("_counter") >= patience, F.col("_i"))).over(whole))
    e = e.withColumn("_end_i", F.coalesce(F.col("_stop_i"), F.max("_i").over(whole)))
    upto_stop = e.where(F.col("_i") <= F.col("_end_i"))
    return upto_stop.groupBy(*keys).agg(
        F.max_by(F.when(F.col("_improves"), F.col("epoch")), F.when(F.col("_improves"), F.col("_i"))).alias("best_epoch"),
        F.max_by(F.when(F.col("_improves"), F.col("val_loss")), F.when(F.col("_improves"), F.col("_i"))).alias(
            "best_val_loss"
        ),
        F.max_by(F.col("_counter"), F.col("_i")).cast("int").alias("final_counter"),
        F.max(F.when(F.col("_i") == F.col("_stop_i"), F.col("epoch"))).alias("stop_epoch"),
    )


def replay_stopping(epochs: DataFrame, settings: list[tuple[int, float]], by: tuple = ("log_name", "fold")) -> DataFrame:
    """Each run and fold stopped under every ``(patience, delta)``: epochs logged and run, best loss then and overall.

    The first epoch sets the best loss. A later one whose validation loss is above
    ``best - delta`` raises the counter, and training stops where it reaches
    ``patience``; any other sets the best loss and clears the counter. The best loss
    depends on every decision before it, so each fold's losses are folded in order;
    a fold holds as many as it has epochs.
    """
    folds = epochs.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "val_loss"))), lambda e: e["val_loss"]).alias("losses"))
    choices = F.array(*[F.struct(F.lit(p).cast("int").alias("patience"), F.lit(float(d)).alias("delta")) for p, d in settings])
    tried = folds.select(*by, "losses", F.inline(choices))

    def state(best: Column, waited: Column, ran: Column) -> Column:
        return F.struct(best.cast("double").alias("best"), waited.cast("int").alias("waited"), ran.cast("int").alias("ran"))

    def step(s: Column, loss: Column) -> Column:
        worse = loss > s["best"] - F.col("delta")
        after = state(F.when(worse, s["best"]).otherwise(loss), F.when(worse, s["waited"] + 1).otherwise(0), s["ran"] + 1)
        return F.when(s["waited"] >= F.col("patience"), s).otherwise(after)

    end = F.aggregate("losses", state(F.lit(None), F.lit(0), F.lit(0)), step)
    return tried.withColumn("_end", end).select(
        *by, "patience", "delta", F.size("losses").alias("epochs"), F.col("_end.ran").alias("epochs_run"),
        F.col("_end.best").alias("best_loss"), F.array_min("losses").alias("lowest_loss"))
