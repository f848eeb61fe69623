"""Packing: concatenate all documents and cut the stream into sequences of one length.

The first pass encodes the documents and notes, for each, its task and how many
tokens came before it there.  The tasks' totals, summed up in order, say where
each task's stream begins, so the second pass knows every document's place in
the whole stream and cuts it at the multiples of the sequence length.  No text
is shuffled, and all sequences but the last are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import limit_batches, stored, text_blocks
from .encoding import encoder


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, ids (little-endian, in the encoder's width), task, and tokens of the task before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, task, before = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], code.kind).tobytes()
        for rows, texts in text_blocks(batches):
            ids = [found + end for found in code.encode(texts.to_pylist())]
            sizes = np.array([len(i) // len(end) for i in ids], np.int64)
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes),
                pa.array(np.full(len(ids), task, np.int32)), pa.array(ends - sizes)],
                ["doc_id", "ids", "doc_tokens", "task", "before"])
            before = int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, ids binary, doc_tokens bigint, task int, before bigint")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece: doc_id, start in the document, length, ids (little-endian,
    32 bits each), doc_tokens, sequence_id, and offset in the sequence.

    Each document is followed by ``end_id``; null counts as the empty text, which
    is that id alone.  Rows that repeat a doc_id are packed each for itself.
    """
    limit_batches(docs.sparkSession)
    tokens = stored(encoded(docs, tokenizer, end_id), "tokens")
    totals = tokens.groupBy("task").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    placed = tokens.join(F.broadcast(begins), "task").select(  # a row for each task of the first pass
        "doc_id", "ids", "doc_tokens", (F.col("begin") + F.col("before")).alias("at"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            at, size = (rows.column(c).to_numpy() for c in ("at", "doc_tokens"))
            count = (at + size - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), count)
            sequence = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(at[row], sequence * length)
            end = np.minimum(at[row] + size[row], (sequence + 1) * length)
            ids, pieces = rows.column("ids").to_pylist(), []
            for r, a, b in zip(row.tolist(), (begin - at[row]).tolist(), (end - at[row]).tolist()):
                width = len(ids[r]) // int(size[r])
                pieces.append(np.frombuffer(ids[r], f"<u{width}", b - a, a * width).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").take(pa.array(row)), pa.array(begin - at[row]), pa.array(end - begin),
                pa.array(pieces, pa.binary()), pa.array(size[row]), pa.array(sequence),
                pa.array(begin - sequence * length)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                  "sequence_id bigint, offset bigint")
