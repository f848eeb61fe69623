"""Token counts by part of a document, from one encoding of the whole document.

Byte-level tokens cover a text without gaps, so the running sum of their lengths
maps every token to its bytes.  These spans are joined to the parts' spans.  A
token across a boundary belongs to the part with most of its bytes, and of
several to the first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import limit_batches, text_blocks

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def ranked(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the number of bytes of each token."""
    if path not in _loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        _loaded[path] = tiktoken.Encoding("ranked", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), sizes
    return _loaded[path]


def tokens_by_part(sizes: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
    """How many tokens belong to each part; parts end at ``part_ends`` and leave no gaps."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.searchsorted(part_ends, starts, "right")
    for t in np.flatnonzero(ends > part_ends[np.minimum(owner, len(part_ends) - 1)]):
        touched = np.arange(owner[t], np.searchsorted(part_ends, ends[t]) + 1)
        inside = np.diff(np.minimum(part_ends[touched], ends[t]), prepend=starts[t])
        owner[t] = touched[inside.argmax()]
    return np.bincount(owner, minlength=len(part_ends))


def paragraphs(text: Column) -> Column:
    """The lines of a text, each with the line feed that ends it."""
    return F.split(text, r"(?<=\n)")


def count_tokens(docs: DataFrame, parts: Column, ranks: str) -> DataFrame:
    """doc_id, part (from 0), n_bytes and n_tokens of every part of every document.

    ``parts`` is an array of texts which together are the document.  A null array
    is one empty part, a null part is an empty one; empty parts have no tokens.
    The counts of a document add up to the tokens of the whole document.
    """
    limit_batches(docs.sparkSession)
    parts = F.transform(F.coalesce(parts, F.array(F.lit(""))), lambda p: F.coalesce(p, F.lit("")))
    rows = docs.select("doc_id", parts.alias("parts")).select(
        "doc_id", F.array_join("parts", "").alias("text"), F.transform("parts", F.octet_length).alias("sizes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, token_bytes = ranked(ranks)
        for block, texts in text_blocks(batches):
            sizes = [np.array(s, np.int64) for s in block.column("sizes").to_pylist()]
            counts = [tokens_by_part(token_bytes[code.encode_to_numpy(text, disallowed_special=())], np.cumsum(s))
                      if len(s) else s for text, s in zip(texts.to_pylist(), sizes)]
            lengths = np.array([len(s) for s in sizes])
            row = np.repeat(np.arange(len(sizes)), lengths)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id").take(pa.array(row)),
                pa.array((np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)),
                pa.array(np.concatenate(sizes)), pa.array(np.concatenate(counts).astype(np.int64))],
                ["doc_id", "part", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, "doc_id bigint, part int, n_bytes bigint, n_tokens bigint")
