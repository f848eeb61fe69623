"""Benchmark passages in documents, also reworded ones, by latent semantic retrieval.

1. Terms are weighed by how few documents hold them, counted over all documents.
2. A randomised singular value decomposition of the benchmark's TF-IDF passages
   gives the latent space.  Documents are folded into it, so a passage of the
   benchmark stays in view however rare it is in the corpus.  Long passages count
   as overlapping pieces of a window's length, and every ``SPACE`` pieces have a
   space of their own, since one for many can't tell them apart.
3. Overlapping windows that cover every document are compared with all benchmark
   passages by cosine.
4. A candidate counts if its longest common subsequence with the passage is long
   enough, both in all and in the passage's end, which holds the answer.

The benchmark is worked through in blocks of a fixed number of pieces, so what
each task keeps of it is bounded.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, hash_words, limit_batches, stored, text_blocks

BLOCK, SPACE = 2000, 200
STRIDE, STRIDES = 24, 3


class Passages(NamedTuple):
    """A block of benchmark passages: ids, word hashes, and how many words the answer has."""

    ids: list
    words: list[np.ndarray]
    answers: list[int]


class Space(NamedTuple):
    """``terms`` (sorted hashes) with their latent vectors; the pieces' unit vectors, lengths and passages."""

    terms: np.ndarray
    vectors: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


def passages(items: list[tuple]) -> Passages:
    """Passages of (id, text); the answer is the last sentence, a third of the words at least."""
    texts = [text for _, text in items]
    words = folded(texts)
    lists = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    last = [len(t.rstrip(" .!?\n").replace("?", ".").replace("!", ".").rpartition(". ")[2].split()) for t in texts]
    return Passages([i for i, _ in items], lists, [max(n, -(-len(w) // 3)) for n, w in zip(last, lists)])


def pieces(words: np.ndarray) -> list[np.ndarray]:
    """A passage cut into pieces of a window's length, each at most half a window after the one before."""
    width = STRIDE * STRIDES
    more = max(0, len(words) - width)
    return [words[at:at + width] for at in np.linspace(0, more, 1 - (-more // (width // 2))).astype(int)]


def known_words(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are terms, and which terms they are."""
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    here = np.flatnonzero(terms[at] == words.hashes)
    return here, at[here]


def document_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for rows, texts in text_blocks(batches):
            words = folded(texts)
            here, term = known_words(words, shared.value)
            seen = np.sort((np.searchsorted(words.first, here, "right") << 32) + term)
            counts[:-1] += np.bincount(seen[np.append(True, seen[1:] != seen[:-1])[:len(seen)]] & 0xFFFFFFFF, minlength=len(counts) - 1)
            counts[-1] += len(texts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1)
    counts[found["term"]] = found["n"]
    return counts[:-1], int(counts[-1])


def latent_spaces(docs: DataFrame, block: Passages, rank: int) -> list[Space]:
    """The spaces of all pieces of the block's passages."""
    terms = np.unique(np.concatenate(block.words))
    counts, n = document_counts(docs, terms)
    weights = np.log((n + 1) / (counts + 0.5)).clip(0.01)
    cut = [(i, piece) for i, words in enumerate(block.words) for piece in pieces(words)]
    spaces = []
    for at in range(0, len(cut), SPACE):
        owners, parts = zip(*cut[at:at + SPACE])
        own = np.unique(np.concatenate(parts))
        spaces.append(latent_space(docs.sparkSession, parts, np.array(owners), own, weights[np.searchsorted(terms, own)], rank))
    return spaces


def latent_space(spark: SparkSession, parts: Sequence[np.ndarray], owners: np.ndarray, terms: np.ndarray,
                 weights: np.ndarray, rank: int, seed: int = 3, rounds: int = 2) -> Space:
    """Randomised SVD of the TF-IDF matrix of these pieces; each product runs over all of them in Spark."""
    rows = [np.unique(np.searchsorted(terms, w), return_counts=True) for w in parts]
    table = spark.createDataFrame([(t.tolist(), (c * weights[t]).tolist()) for t, c in rows], "terms array<int>, weights array<double>")
    table = table.repartition(max(1, len(rows) // 500))
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(terms), min(rank, len(terms)))))[0]
    for _ in range(rounds + 1):
        shared = spark.sparkContext.broadcast(basis)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shared.value.shape)  # the matrix, transposed, times itself times the basis
            for batch in batches:
                for t, w in zip(*(c.to_pylist() for c in batch.columns)):
                    norm = np.linalg.norm(w) or 1.0
                    unit = np.array(w) / norm
                    total[t] += np.outer(unit, unit @ shared.value[t])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = table.mapInArrow(run, "part binary").toLocalIterator()
        basis = np.linalg.qr(sum(np.frombuffer(p.part).reshape(basis.shape) for p in parts))[0]
    vectors = (basis * weights[:, None]).astype(np.float32)
    latent = np.array([vectors[t].T @ c for t, c in rows], np.float32)
    lengths = np.linalg.norm(latent, axis=1).clip(1e-9)
    return Space(terms, vectors, latent / lengths[:, None], lengths, owners)


def folded(words: list[str] | pa.Array) -> Words:
    """The words of texts in lower case, in any script."""
    return hash_words(pc.utf8_lower(pa.array(words, pa.large_string())))


def candidates(words: Words, space: Space, least: float) -> tuple[np.ndarray, ...]:
    """Text, window's first word in it, passage and cosine, for all pairs with at least this cosine.

    The window must also have that share of a piece's length along its direction,
    since a few common words can have the direction, but not the length.
    Windows of ``STRIDES * STRIDE`` words begin at every ``STRIDE``-th word of a text.
    """
    here, term = known_words(words, space.terms)
    empty = np.zeros(0, np.int64)
    if not len(here):
        return empty, empty, empty, np.zeros(0)
    text = np.searchsorted(words.first, here, "right") - 1
    cell = (here - words.first[text]) // STRIDE
    filled = -(-np.diff(words.first) // STRIDE)
    counts = filled + STRIDES - 1  # with empty cells after each text
    base = np.cumsum(counts) - counts
    place = base[text] + cell
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    number = np.arange(len(place)) - np.repeat(first, np.diff(np.append(first, len(place))))
    turn = np.argsort(number.astype(np.int8), kind="stable")  # the first term of each cell, the second of each, ...
    cells = np.zeros((counts.sum(), space.vectors.shape[1]), np.float32)
    for now in np.split(turn, np.cumsum(np.bincount(number))[:-1]):
        cells[place[now]] += space.vectors[term[now]]
    starts = np.repeat(base, filled) + np.arange(filled.sum()) - np.repeat(np.cumsum(filled) - filled, filled)
    windows = sum(cells[starts + j] for j in range(STRIDES))
    norm = np.linalg.norm(windows, axis=1)
    full = np.flatnonzero(norm > 0)
    along = windows[full] @ space.pieces.T
    cosine = along / norm[full, None]
    window, piece = np.nonzero((cosine >= least) & (along >= least * space.lengths))
    at = starts[full[window]]
    owner = np.repeat(np.arange(len(filled)), filled)[full[window]]
    return owner, (at - base[owner]) * STRIDE, space.owners[piece], cosine[window, piece]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Set bits mark the words of ``a`` that a longest common subsequence with ``b`` can use.

    Their number is its length, and the count among the first words is that of the prefix.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if hit := masks.get(word, 0) & free:
            free = ((free + hit) | (free - hit)) & full
    return full ^ free


def matches(document: np.ndarray, begin: int, passage: np.ndarray, answer: int) -> tuple[float, float]:
    """Shares of the passage and of its answer that a document has in order, near the word ``begin``."""
    n = len(passage)
    wide = document[max(0, begin - n):begin + STRIDE * STRIDES + n]
    order = np.argsort(passage, kind="stable")
    at = np.minimum(np.searchsorted(passage[order], wide), n - 1)
    hit = np.flatnonzero(passage[order][at] == wide)
    if not len(hit):
        return 0.0, 0.0
    # Words that occur once in the passage vote for where it would begin.
    unique = np.append(np.diff(passage[order]) != 0, True) & np.append(True, np.diff(passage[order]) != 0)
    sure = hit[unique[at[hit]]]
    sure = sure if len(sure) else hit
    start = int(np.median(sure - order[at[sure]]))
    near = wide[max(0, start - n // 4):max(0, start + n + n // 4)].tolist()
    whole = common_subsequence(passage.tolist(), near).bit_count()
    return whole / n, common_subsequence(passage[n - answer:].tolist(), near).bit_count() / answer


def blocks(items: Iterator[tuple]) -> Iterator[Passages]:
    """Passages in blocks of ``BLOCK`` pieces, or a few more if the last passage has several."""
    chunk, n = [], 0
    for item in items:
        chunk.append(item)
        n += 1 + len(item[1].split()) // (STRIDE * STRIDES // 2)
        if n >= BLOCK:
            yield passages(chunk)
            chunk, n = [], 0
    if chunk:
        yield passages(chunk)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 128, least_cosine: float = 0.45,
               least_share: float = 0.6, least_answer: float = 0.5) -> DataFrame:
    """doc_id, item_id, cosine, share and answer_share of every benchmark passage found in a document.

    Each pair of rows appears once, with its best match.  Null and blank texts
    hold nothing and are held by nothing, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    schema = "doc_id bigint, item_id bigint, cosine double, share double, answer_share double"
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).distinct()
    found = spark.createDataFrame([], schema)
    numbered = items.toLocalIterator()
    for block in blocks((r.item_id, r.text) for r in numbered):
        shared = spark.sparkContext.broadcast((block, latent_spaces(docs, block, rank)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, spaces = shared.value
            for rows, texts in text_blocks(batches):
                words = folded(texts)
                near: dict[tuple[int, int, int], float] = {}  # several pieces may propose one place
                for space in spaces:
                    for *place, cosine in zip(*(x.tolist() for x in candidates(words, space, least_cosine))):
                        near[tuple(place)] = max(near.get(tuple(place), 0.0), cosine)
                best: dict[tuple[int, int], tuple] = {}
                for (row, begin, item), cosine in near.items():
                    document = words.hashes[words.first[row]:words.first[row + 1]]
                    share, answer = matches(document, begin, block.words[item], block.answers[item])
                    if share >= least_share and answer >= least_answer:
                        best[row, item] = max(best.get((row, item), ()), (share, answer, cosine))
                ids = rows.column("doc_id").to_pylist()
                out = [(ids[row], block.ids[item], c, s, a) for (row, item), (s, a, c) in best.items()]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, k) for x, k in zip(zip(*out), [pa.int64()] * 2 + [pa.float64()] * 3)],
                        ["doc_id", "item_id", "cosine", "share", "answer_share"])

        found = found.union(stored(docs.select("doc_id", "text").mapInArrow(run, schema), "leaks"))
    return found
