"""Shared pieces of the corpus operators: stored tables, batches and word hashing.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Hashing works on the bytes of
an Arrow column, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_written: list[str] = []  # folders that ``stored`` made and that still exist


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and continue from the written copy.

    Its shuffle files go as soon as the copy is complete, since nothing reads them any more.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then delete the tables that ``stored`` wrote on the way to it."""
    begin = len(_written)
    result = stored(make(), name)
    spark = result.sparkSession
    for path in _written[begin:-1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    del _written[begin:-1]
    return result


def limit_batches(spark: SparkSession, rows: int = 1000, size: int = 4 << 20) -> None:
    """Let Arrow batches hold at most ``rows`` rows and about ``size`` bytes, so that long texts fit in a worker."""
    spark.conf.set(BATCH_BYTES, str(size))
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with about ``size`` bytes of text (at least one row).

    Gives each run with its texts, in which null has become the empty text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, offsets = text_bytes(texts)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), texts.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()  # the worker lives on for other stages


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_string`` column without nulls, and where each text begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2 ** 63, 256, np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, kept for later calls."""
    global _powers
    if len(_powers) < n:
        table = np.full(max(n, 64), _BASE)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers[:n]


class Words(NamedTuple):
    """``hashes`` of all words; text i has words ``first[i]`` to ``first[i + 1]``.

    ``starts`` and ``stops`` are byte positions in the concatenated texts, in
    which text i begins at ``offsets[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text; see ``text_blocks`` for the kind of column."""
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.append(_IN_WORD[data], False)
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (edge | ~before))
    stops = np.flatnonzero(before & (edge | ~inside))
    lengths = stops - starts
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, stops, offsets)
    at = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(at, lengths)
    values = _BYTE_VALUES[data[inside[:-1]]] * powers(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, at) + lengths.astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words, by where it begins."""
    n = max(0, len(words) - k + 1)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(powers(k + 1)[1:]):
        total += words[j:j + n] * factor
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
