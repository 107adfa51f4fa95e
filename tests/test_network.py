"""The neural network: gradients, rare classes, and training shared by several tasks."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from trialframe.operators import network


def test_gradients_equal_differences():
    rng = np.random.default_rng(5)
    shapes = network.layer_shapes([3, 5, 4, 3])
    flat = rng.normal(size=sum(int(np.prod(shape)) for shape in shapes))
    x, label, weight = rng.normal(size=(12, 3)), rng.integers(0, 3, 12), rng.uniform(0.5, 2, 12)
    kept = [np.where(rng.random((12, n)) < 0.3, 0, 1 / 0.7) for n in (5, 4)]

    def loss(values):
        parts = network.views(values, shapes)
        out = x
        for i, keep in enumerate(kept):
            z = out @ parts[3 * i]
            z = (z - z.mean(axis=0)) / np.sqrt(z.var(axis=0) + network.TINY)
            out = np.maximum(z * parts[3 * i + 1] + parts[3 * i + 2], 0) * keep
        chance = network.softmax(out @ parts[-2] + parts[-1])
        return -(weight * np.log(chance[np.arange(12), label])).sum() / weight.sum()

    found = np.concatenate([part.ravel() for part in network.gradient(network.views(flat, shapes), x, label, weight, kept)[0]])
    step = 1e-6 * np.eye(len(flat))
    assert np.allclose(found, [(loss(flat + d) - loss(flat - d)) / 2e-6 for d in step], atol=1e-5)


def test_network_learns_a_ring_and_a_rare_spot(spark):
    # Class 1 is a ring that no line cuts off, class 2 a rare spot in its middle.
    draw = [F.randn(i) for i in (1, 2)]
    rows = spark.range(8000).select("id", F.array(*draw).alias("x")).withColumn("far", F.hypot(F.col("x")[0], F.col("x")[1]))
    rows = rows.withColumn("label", F.when(F.col("far") < 0.3, 2).when(F.col("far") < 1.2, 1).otherwise(0))
    rows = rows.withColumn("weight", F.when(F.col("label") == 2, 4.0).otherwise(1.0)).withColumn("features", array_to_vector("x")).localCheckpoint()
    net = network.Network(classes=3, hidden=(32, 16), epochs=40, rate=0.01, dropout=0.1, fewest_rows=2000)
    found = net.fit(rows).transform(rows).groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("int")).alias("share"))
    shares = {r.label: r.share for r in found.collect()}
    assert len(shares) == 3 and min(shares.values()) > 0.85
