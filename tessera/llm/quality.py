"""Quality: a byte-level convolutional network in numpy.

A text is cut into overlapping chunks that cover all of its bytes.  Learned
filters run over each chunk, the largest response of each filter describes the
chunk, a hidden layer reads these responses, and the mean over the chunks gives
one probability for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import limit_batches, text_blocks, text_bytes
from .labelled import labelled_sample

CHUNK, OVERLAP = 512, 64


class ByteNetwork(NamedTuple):
    """``filters``: (place, byte, filter); then the hidden layer and the output."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of ``CHUNK`` bytes, the last of a text filled with 0, and the text of each."""
    sizes = np.diff(offsets)
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // (CHUNK - OVERLAP)))
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[owner] + number * (CHUNK - OVERLAP)
    places = begin[:, None] + np.arange(CHUNK)
    inside = places < offsets[owner + 1][:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.minimum(places, len(data))], 0).astype(np.uint8), owner


def responses(filters: np.ndarray, pieces: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The largest response of each filter in each chunk, and if asked for, its place."""
    width, _, n = filters.shape
    best = np.empty((len(pieces), n), np.float32)
    at = np.empty((len(pieces), n), np.int64) if where else None
    for i in range(0, len(pieces), 32):  # small enough for the processor's cache
        block = pieces[i:i + 32]
        total = filters[0][block[:, :CHUNK - width + 1]]
        for j in range(1, width):
            total += filters[j][block[:, j:CHUNK - width + 1 + j]]
        if where:
            at[i:i + 32] = total.argmax(1)
        best[i:i + 32] = total.max(1)
    return best, at


def mean_by(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Mean of the rows of each owner; owners are in order and each has a row."""
    first = np.searchsorted(owner, np.arange(n))
    return np.add.reduceat(values, first) / np.bincount(owner, minlength=n)[:, None]


def fit(texts: list[str], labels: list[int], n_filters: int = 32, width: int = 4, n_hidden: int = 16,
        epochs: int = 10, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit by gradient descent (Adam); without two kinds of labels, the score is their share."""
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, np.float32)
    share = (y.sum() + 0.5) / (len(y) + 1)
    net = [rng.normal(0, 0.3, (width, 256, n_filters)), rng.normal(0, n_filters ** -0.5, (n_filters, n_hidden)),
           np.zeros(n_hidden), rng.normal(0, 0.1, n_hidden), np.array([np.log(share / (1 - share))])]
    net = [x.astype(np.float32) for x in net]
    if not len(y) or y.min() == y.max():
        net[3][:] = 0
        return ByteNetwork(*net)
    first, second = [np.zeros_like(x) for x in net], [np.zeros_like(x) for x in net]
    data = [t.encode() for t in texts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            offsets = np.cumsum([0, *(len(data[r]) for r in rows)])
            pieces, owner = chunks(np.frombuffer(b"".join(data[r] for r in rows), np.uint8), offsets)
            top, at = responses(net[0], pieces, True)
            pooled = np.maximum(top, 0)
            inner = np.tanh(pooled @ net[1] + net[2])
            mean = mean_by(owner, inner, len(rows))
            p = 1 / (1 + np.exp(-np.clip(mean @ net[3] + net[4], -30, 30)))
            error = (p - y[rows]) / len(rows)
            back = (error / np.bincount(owner))[owner, None] * net[3] * (1 - inner ** 2)
            top_back = (back @ net[1].T) * (top > 0)
            slope = [np.zeros_like(net[0]), pooled.T @ back, back.sum(0), error @ mean, error.sum(keepdims=True)]
            for j in range(width):  # only the place of the largest response learns
                np.add.at(slope[0][j], (np.take_along_axis(pieces, at + j, 1), np.arange(n_filters)), top_back)
            step += 1
            for x, g, m, v in zip(net, slope, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                x -= rate * 0.8 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(*net)


def score_texts(net: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each text to be of good quality."""
    pieces, owner = chunks(data, offsets)
    inner = np.tanh(np.maximum(responses(net.filters, pieces)[0], 0) @ net.hidden + net.hidden_bias)
    total = mean_by(owner, inner, len(offsets) - 1) @ net.out + net.out_bias
    return 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000,
                  max_bytes: int = 8 << 20) -> ByteNetwork:
    """Fit on a bounded sample of the labelled documents that aren't held out."""
    return fit(*labelled_sample(docs, labels, "quality", max_rows, max_bytes))


def score_quality(docs: DataFrame, net: ByteNetwork, score: str = "quality") -> DataFrame:
    """``docs`` with the probability of good quality in column ``score``, which replaces one of that name.

    Null counts as the empty text, which is one chunk of zeros.  Every row of the
    input gives one row, repeated rows too; other columns stay as they are.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(net)  # a fixed number of filters
    kept = docs.drop(score)
    schema = kept.withColumn(score, kept["text"].cast("double")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            scores = pa.array(score_texts(shared.value, *text_bytes(texts)), pa.float64())
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, score])

    return kept.mapInArrow(run, schema)
