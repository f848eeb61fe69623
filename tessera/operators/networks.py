"""A neural network for numbers, fitted by damped Gauss-Newton steps over Spark.

Each pass gives the slopes of the squared error and the products of all pairs of
output slopes, summed over the partitions.  They need room for the square of the
number of weights, whatever the number of rows, and a few dozen passes do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.extra_trees import matrix
from tessera.session import work_path
from tessera.sources.files import balanced

CHUNK = 2048


def unpacked(weights: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """The layers of a flat weight vector; each has a last row for the constant input."""
    layers, at = [], 0
    for before, after in zip(sizes, sizes[1:]):
        layers.append(weights[at:at + (before + 1) * after].reshape(before + 1, after))
        at += (before + 1) * after
    return layers


def forward(inputs: np.ndarray, layers: list[np.ndarray]) -> list[np.ndarray]:
    """The values of every layer; all but the last are squashed by tanh."""
    values = [inputs]
    for i, layer in enumerate(layers):
        total = values[-1] @ layer[:-1] + layer[-1]
        values.append(np.tanh(total) if i < len(layers) - 1 else total)
    return values


def output_slopes(values: list[np.ndarray], layers: list[np.ndarray]) -> np.ndarray:
    """How each row's output changes with each weight."""
    slopes, change = [], np.ones((len(values[0]), 1))
    for i in range(len(layers) - 1, -1, -1):
        inputs = np.column_stack([values[i], np.ones(len(values[i]))])
        slopes.append((inputs[:, :, None] * change[:, None, :]).reshape(len(inputs), -1))
        change = (change @ layers[i][:-1].T) * (1 - values[i] ** 2)
    return np.hstack(slopes[::-1])


@dataclass
class NetworkModel:
    features: list[str]
    sizes: tuple[int, ...]
    weights: np.ndarray
    middle: np.ndarray  # of the features and, last, the label
    spread: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction``."""
        model, layers = self, unpacked(self.weights, self.sizes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = (matrix(batch, model.features) - model.middle[:-1]) / model.spread[:-1]
                output = forward(inputs, layers)[-1][:, 0]
                yield batch.append_column("prediction", pa.array(output * model.spread[-1] + model.middle[-1]))

        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        return rows.mapInArrow(run, types + ", prediction double")


@dataclass
class NetworkRegressor:
    """Layers of ``hidden`` tanh units; ``decay`` keeps weights small, relative to the rows' squared error."""

    features: list[str]
    hidden: tuple[int, ...] = (20,)
    steps: int = 30
    decay: float = 1e-4
    seed: int = 0
    label: str = "label"

    def fit(self, rows: DataFrame) -> NetworkModel:
        """Standardise features and label by these rows and fit the weights; missing values count as 0."""
        names = [*self.features, self.label]
        data = balanced(rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names]),
                           work_path(rows.sparkSession, "network_rows"))
        stats = data.agg(F.count("*"), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
        if not stats[0]:
            raise ValueError("no rows to learn from")
        middle, spread = np.array(stats[1:]).reshape(2, -1)
        spread = np.where(spread > 0, spread, 1.0)
        sizes = (len(self.features), *self.hidden, 1)
        draw = np.random.default_rng(self.seed)
        weights = np.concatenate([np.vstack([draw.normal(0, before ** -0.5, (before, after)), np.zeros((1, after))]).reshape(-1)
                                  for before, after in zip(sizes, sizes[1:])])
        error, slope, bend = self._sums(data, weights, sizes, middle, spread)
        damping = 1e-2
        for _ in range(self.steps):
            step = np.linalg.solve(bend + damping * np.diag(np.diag(bend) + 1e-9), slope)
            found = self._sums(data, weights - step, sizes, middle, spread)
            if found[0] < error:
                done = error - found[0] < 1e-6 * error
                weights, (error, slope, bend), damping = weights - step, found, damping / 5
                if done:
                    break
            elif damping > 1e8:
                break
            else:
                damping *= 8
        return NetworkModel(list(self.features), sizes, weights, middle, spread)

    def _sums(self, data: DataFrame, weights: np.ndarray, sizes: tuple[int, ...], middle: np.ndarray,
              spread: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean squared error with decay, its slopes (halved) and the mean products of output slopes."""
        features, label, n = self.features, self.label, len(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, layers, rows = np.zeros((n + 1, n + 1)), unpacked(weights, sizes), 0
            for batch in batches:
                everything = (matrix(batch, [*features, label]) - middle) / spread
                rows += len(everything)
                for i in range(0, len(everything), CHUNK):
                    values = forward(everything[i:i + CHUNK, :-1], layers)
                    wrong = values[-1][:, 0] - everything[i:i + CHUNK, -1]
                    both = np.column_stack([output_slopes(values, layers), wrong])
                    total += both.T @ both
            if rows:
                flat = np.append(total, rows)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["key", "value"])

        found = data.mapInArrow(run, "key bigint, value double").groupBy("key").agg(F.sum("value").alias("value")).toArrow()
        flat = np.zeros((n + 1) ** 2 + 1)
        flat[found["key"].to_numpy()] = found["value"].to_numpy()
        total = flat[:-1].reshape(n + 1, n + 1) / flat[-1]
        return (total[-1, -1] + self.decay * weights @ weights, total[:-1, -1] + self.decay * weights,
                total[:-1, :-1] + self.decay * np.eye(n))
