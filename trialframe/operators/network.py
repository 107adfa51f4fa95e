"""A neural network for classes, trained in small batches by all tasks at once.

In each epoch every task takes the shared weights, trains them on its own rows, and the results are averaged by the number
of rows. So an epoch is one pass over the rows, however many batches it has, and only weights travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions import col
from trialframe.session import checkpoint_dir

# Tasks that share the training have so many rows each at least, and about a million at most.
FEWEST_ROWS, MOST_ROWS = 1 << 14, 1 << 20
# Adam's decay of both moments, and how fast a layer's running mean and variance follow the batches.
DECAY, SQUARE_DECAY, FOLLOW = 0.9, 0.999, 0.1
TINY = 1e-5


def layer_shapes(sizes: list[int]) -> list[tuple[int, ...]]:
    """Shapes of the weights: for each hidden layer its matrix, scale and shift, then the last layer's matrix and bias."""
    hidden = [shape for a, b in zip(sizes[:-2], sizes[1:-1], strict=True) for shape in ((a, b), (b,), (b,))]
    return [*hidden, (sizes[-2], sizes[-1]), (sizes[-1],)]


def views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """The parts of ``flat`` in these shapes, without copies."""
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes, strict=True)]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the classes, which are the columns of ``scores``."""
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def gradient(parts: list[np.ndarray], x: np.ndarray, label: np.ndarray, weight: np.ndarray, kept: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Gradients of the weighted log loss by all weights, and each hidden layer's mean and variance.

    ``kept`` holds for each hidden layer what its outputs are multiplied by: 0 where dropped out.
    """
    passed, seen = [], []
    for i, keep in enumerate(kept):
        matrix, scale, shift = parts[3 * i : 3 * i + 3]
        z = x @ matrix
        mean, variance = z.mean(axis=0), z.var(axis=0)
        spread = np.sqrt(variance + TINY)
        normal = (z - mean) / spread
        out = normal * scale + shift
        keep = keep * (out > 0)
        passed.append((x, normal, spread, keep))
        seen += [mean, variance]
        x = out * keep
    back = softmax(x @ parts[-2] + parts[-1])
    back[np.arange(len(label)), label] -= 1
    back *= (weight / weight.sum())[:, None]
    found = [x.T @ back, back.sum(axis=0)]
    back = back @ parts[-2].T
    for i, (x, normal, spread, keep) in reversed(list(enumerate(passed))):
        back = back * keep
        slopes = [(back * normal).sum(axis=0), back.sum(axis=0)]
        back = back * parts[3 * i + 1]
        back = (back - back.mean(axis=0) - normal * (back * normal).mean(axis=0)) / spread
        found = [x.T @ back, *slopes, *found]
        back = back @ parts[3 * i].T
    return found, seen


def chances(parts: list[np.ndarray], running: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probabilities of the classes for the rows of ``x``."""
    for i in range(len(running) // 2):
        matrix, scale, shift = parts[3 * i : 3 * i + 3]
        x = np.maximum((x @ matrix - running[2 * i]) / np.sqrt(running[2 * i + 1] + TINY) * scale + shift, 0)
    return softmax(x @ parts[-2] + parts[-1])


class Network(Estimator, HasFeaturesCol, HasLabelCol):
    """Learns the classes 0, 1, ... of the label column from a vector column, with rows weighted by the column ``weight``.

    Hidden layers are normalised by batch, cut off at zero and partly dropped out. A hash of the column ``key`` orders the rows.
    Rows without a label are left out.
    """

    settings = Param(Params._dummy(), "settings", "weight and key columns, classes, hidden layers, epochs, rows of a batch, rate, dropout, seed and a task's fewest rows")

    def __init__(self, features: str = "features", label: str = "label", weight: str = "weight", key: str = "id", *, classes: int,
                 hidden: tuple[int, ...] = (256, 128), epochs: int = 30, batch: int = 64, rate: float = 0.001, dropout: float = 0.3,
                 seed: int = 42, fewest_rows: int = FEWEST_ROWS) -> None:
        super().__init__()
        self._set(featuresCol=features, labelCol=label,
                  settings={"weight": weight, "key": key, "classes": classes, "hidden": hidden, "epochs": epochs, "batch": batch,
                            "rate": rate, "dropout": dropout, "seed": seed, "fewest_rows": fewest_rows})

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        s, sc = self.getOrDefault("settings"), dataset.sparkSession.sparkContext
        rows = dataset.where(col(self.getLabelCol()).isNotNull()).select(
            vector_to_array(col(self.getFeaturesCol()), "float32").alias("x"), col(self.getLabelCol()).cast("int").alias("label"),
            col(s["weight"]).cast("float").alias("weight"), F.xxhash64(col(s["key"]), F.lit(s["seed"])).alias("place"))
        width, size = rows.agg(F.max(F.size("x")), F.count("label")).first()
        if width is None:
            raise ValueError("no row has a label")
        tasks = max(1, min(sc.defaultParallelism, size // s["fewest_rows"]), size // MOST_ROWS)
        checkpoint_dir(dataset.sparkSession)
        rows = rows.repartition(tasks, "place").sortWithinPartitions("place", "label").drop("place").checkpoint()
        sizes = [width, *s["hidden"], s["classes"]]
        shapes, rng = layer_shapes(sizes), np.random.default_rng(s["seed"])
        weights = np.concatenate([(rng.uniform(-1, 1, shape) / np.sqrt(shape[0])).ravel() if len(shape) == 2 else np.zeros(shape) for shape in shapes])
        for scale in views(weights, shapes)[1:-2:3]:
            scale[:] = 1
        sides = [(n,) for n in s["hidden"] for _ in range(2)]
        running = np.concatenate([np.full(n, i % 2) for i, (n,) in enumerate(sides)])
        # Weights, their two moments, and the running means and variances of the hidden layers.
        state, steps = np.concatenate([weights, np.zeros(2 * len(weights)), running]).astype(np.float32), 0
        cuts = np.cumsum([len(weights)] * 3)
        for epoch in range(s["epochs"]):
            total, count, done = 0, 0, 0
            for found, n, taken in train_epoch(rows, state, steps, epoch, shapes, sides, s).collect():  # a row for each task
                total, count, done = total + n * np.frombuffer(found, np.float32).astype(float), count + n, max(done, taken)
            state, steps = (total / count).astype(np.float32), steps + done
        weights, *_, running = np.split(state, cuts)
        return NetworkModel(views(weights, shapes), views(running, sides), self.getFeaturesCol())


def train_epoch(rows: DataFrame, state: np.ndarray, steps: int, epoch: int, shapes: list[tuple], sides: list[tuple], s: dict) -> DataFrame:
    """The state after each task has trained on its rows, with their number and that of the batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, step = state.copy(), 0, steps
        weights, moment, square, running = np.split(now, np.cumsum([sum(int(np.prod(shape)) for shape in shapes)] * 3))
        parts, means = views(weights, shapes), views(running, sides)
        for block in batches:
            if not block.num_rows:
                continue
            x = block.column("x").flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
            label, weight = block.column("label").to_numpy(), block.column("weight").to_numpy()
            rng = np.random.default_rng([s["seed"], epoch, count])
            order = rng.permutation(len(x))
            for at in np.array_split(order, -(-len(x) // s["batch"])):
                kept = [(rng.random((len(at), n), np.float32) >= s["dropout"]) / np.float32(1 - s["dropout"]) for n in s["hidden"]]
                slopes, seen = gradient(parts, x[at], label[at], weight[at], kept)
                slope, step = np.concatenate([part.ravel() for part in slopes]), step + 1
                moment += (1 - DECAY) * (slope - moment)
                square += (1 - SQUARE_DECAY) * (slope * slope - square)
                weights -= s["rate"] / (1 - DECAY**step) * moment / (np.sqrt(square / (1 - SQUARE_DECAY**step)) + 1e-8)
                for mean, value in zip(means, seen, strict=True):
                    mean += FOLLOW * (value - mean)
            count += len(x)
        if count:
            yield pa.RecordBatch.from_pylist([{"state": now.tobytes(), "rows": count, "steps": step - steps}])

    return rows.mapInArrow(run, "state binary, rows long, steps long")


class NetworkModel(Model):
    """Adds ``probability`` (a vector over the classes) and ``prediction`` (the likeliest class, the smallest of equals)."""

    def __init__(self, parts: list[np.ndarray], running: list[np.ndarray], features: str) -> None:
        super().__init__()
        self.parts, self.running, self.features = parts, running, features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts, running = self.parts, self.running

        @F.pandas_udf("array<double>")
        def found(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=object)
            return pd.Series(list(chances(parts, running, np.stack(x.to_numpy()).astype(np.float32)).astype(float)))

        scored = dataset.withColumn("probability", found(vector_to_array(col(self.features))))
        likeliest = F.array_position("probability", F.array_max("probability")) - 1
        return scored.withColumn("prediction", likeliest.cast("double")).withColumn("probability", array_to_vector("probability"))
