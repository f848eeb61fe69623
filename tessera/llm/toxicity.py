"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's features are the distinct n-grams of its lower-cased characters,
hashed into a fixed number of slots.  Each feature is scaled by the logarithm of
how much likelier it is in toxic than in other texts, and a logistic regression
weighs the scaled features.  Features that say next to nothing are left out of
the model, so scoring looks only at the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import limit_batches, text_blocks
from .labelled import labelled_sample


class NGramModel(NamedTuple):
    """``weights`` by slot (ratio times coefficient; 0: not a feature) and the intercept."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]


def ngram_slots(texts: list[str], sizes: tuple[int, ...], slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the number of the text and the slot of every n-gram.

    Every text is framed by a space, so that words at its ends look like others.
    """
    framed = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in framed])
    shift = np.uint32(32 - (slots - 1).bit_length())
    for size in sizes:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        grams = np.full(n, size, np.uint32)
        for j in range(size):
            grams = (grams ^ codes[j:j + n]) * np.uint32(0x9E3779B1)
            grams ^= grams >> np.uint32(15)
        whole = owner[:n] == owner[size - 1:]
        yield owner[:n][whole], ((grams * np.uint32(0x85EBCA6B)) >> shift)[whole]


def text_features(texts: list[str], sizes: tuple[int, ...], slots: int,
                  used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs in order; only slots that are ``used``, if given."""
    pairs = [np.zeros(0, np.int64)]
    for owner, slot in ngram_slots(texts, sizes, slots):
        if used is not None:
            keep = used[slot]
            owner, slot = owner[keep], slot[keep]
        pairs.append(owner.astype(np.int64) * slots + slot)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return pairs // slots, pairs % slots


def fit(texts: list[str], labels: list[int], sizes: tuple[int, ...] = (4, 5), slots: int = 1 << 20,
        min_texts: int = 4, min_ratio: float = 1.0, penalty: float = 1e-3, steps: int = 150) -> NGramModel:
    """Fit ratios and coefficients; with labels of one kind only, the score is their share.

    A slot is a feature if at least ``min_texts`` texts have it and its log-count
    ratio is ``min_ratio`` or more on either side.
    """
    y = np.asarray(labels, np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if not len(y) or y.min() == y.max():
        return NGramModel(np.zeros(slots, np.float32), float(np.log(share / (1 - share))), sizes)
    toxic, other = np.zeros(slots), np.zeros(slots)
    for i in range(0, len(texts), 32):  # few at a time, since a text has thousands of n-grams
        text, slot = text_features(texts[i:i + 32], sizes, slots)
        toxic += np.bincount(slot, y[i + text], slots)
        other += np.bincount(slot, 1 - y[i + text], slots)
    ratio = np.log((toxic + 1) / (y.sum() + 2)) - np.log((other + 1) / (len(y) - y.sum() + 2))
    feature = (toxic + other >= min_texts) & (np.abs(ratio) >= min_ratio)
    number = np.cumsum(feature) - 1
    parts = [text_features(texts[i:i + 32], sizes, slots, feature) for i in range(0, len(texts), 32)]
    text = np.concatenate([text + 32 * i for i, (text, _) in enumerate(parts)])
    column, ratio = number[np.concatenate([slot for _, slot in parts])], ratio[feature]
    value = ratio[column]
    w, b = np.zeros(len(ratio)), float(np.log(share / (1 - share)))
    first, second = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        p = 1 / (1 + np.exp(-np.clip(b + np.bincount(text, w[column] * value, len(y)), -30, 30)))
        error = (p - y) / len(y)
        slope = np.append(np.bincount(column, error[text] * value, len(w)) + penalty * w, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(slots, np.float32)
    weights[feature] = w * ratio
    return NGramModel(weights, float(b), sizes)


def score_texts(model: NGramModel, texts: list[str]) -> np.ndarray:
    """The probability of each text to be toxic."""
    text, slot = text_features(texts, model.sizes, len(model.weights), model.weights != 0)
    total = model.intercept + np.bincount(text, model.weights[slot], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4000,
                   max_bytes: int = 16 << 20) -> NGramModel:
    """Fit on a bounded sample of the labelled documents that aren't held out."""
    return fit(*labelled_sample(docs, labels, "toxic", max_rows, max_bytes))


def score_toxicity(docs: DataFrame, model: NGramModel, score: str = "toxicity") -> DataFrame:
    """``docs`` with the probability to be toxic in column ``score``, which replaces one of that name.

    Null counts as the empty text, whose score is the intercept's.  Every row of
    the input gives one row, repeated rows too; other columns stay as they are.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # a fixed number of slots

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [score_texts(shared.value, texts.to_pylist())
                     for _, texts in text_blocks(iter([pa.RecordBatch.from_arrays([batch], ["text"])]))]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return docs.drop(score).withColumn(score, scores("text"))  # only the text goes to Python
