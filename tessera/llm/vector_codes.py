"""Short codes for vectors: one codebook per part of the vector, learnt with metric trees.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Blocks of vectors are turned into one
metric tree per part, once.  A tree is built from the middle: about sqrt(n)
anchors share out the points, anchors are merged upwards into balls and split
downwards into smaller ones, and every ball keeps the sum and the number of its
points.  To assign points, a ball inherits the list of entries that may be
nearest to any of its points and strikes off those that cannot be.  When one
entry is left, it owns the ball, whose sum and count are added without a look at
its points.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

BLOCK = 4096
LEAF = 128
SMALL_ROWS = 1_000_000


class Tree(NamedTuple):
    """Balls over points: ball i holds ``points[start[i]:stop[i]]``; ``left`` is -1 for a leaf.

    ``order`` has the place that each point had in its block.  Ball 0 is the root.
    """

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def shared_out(points: np.ndarray) -> list[np.ndarray]:
    """Places of the points of each anchor; every new anchor is the point farthest from its own."""
    owner = np.zeros(len(points), np.int64)
    pivots = points[:1]
    far = np.sqrt(((points - pivots[0]) ** 2).sum(1))
    for _ in range(int(np.sqrt(len(points)))):
        new = int(far.argmax())
        if far[new] == 0:
            break
        # A point nearer to its anchor than half the way to the new one stays.
        between = np.sqrt(((pivots - points[new]) ** 2).sum(1))
        maybe = np.flatnonzero(far > between[owner] / 2)
        distance = np.sqrt(((points[maybe] - points[new]) ** 2).sum(1))
        won = distance < far[maybe]
        owner[maybe[won]], far[maybe[won]] = len(pivots), distance[won]
        pivots = np.vstack([pivots, points[new]])
    order = np.argsort(owner, kind="stable")
    return [part for part in np.split(order, np.cumsum(np.bincount(owner))[:-1]) if len(part)]


def nested(points: np.ndarray, places: np.ndarray) -> tuple | np.ndarray:
    """A binary tree of the points at ``places``: a pair of trees, or the places of a leaf."""
    if len(places) <= LEAF:
        return places
    parts = shared_out(points[places])
    if len(parts) == 1:  # all points are equal
        return places
    trees = [nested(points, places[part]) for part in parts]
    count = np.array([len(part) for part in parts], float)
    centre = np.array([points[places[part]].mean(0) for part in parts])
    radius = np.array([np.sqrt(((points[places[part]] - c) ** 2).sum(1).max()) for part, c in zip(parts, centre)])
    # Merge upwards, always the two balls that fit into the smallest common one.
    size = np.sqrt(((centre[:, None] - centre) ** 2).sum(2)) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    for _ in range(len(parts) - 1):
        a, b = divmod(int(size.argmin()), len(parts))
        merged = (centre[a] * count[a] + centre[b] * count[b]) / (count[a] + count[b])
        radius[a] = max(np.linalg.norm(merged - centre[a]) + radius[a], np.linalg.norm(merged - centre[b]) + radius[b])
        trees[a], centre[a], count[a] = (trees[a], trees[b]), merged, count[a] + count[b]
        size[b], size[:, b] = np.inf, np.inf
        open_ = np.isfinite(size[a])
        size[a, open_] = size[open_, a] = (np.sqrt(((centre[open_] - merged) ** 2).sum(1)) + radius[open_] + radius[a])
    return trees[a]


def metric_tree(points: np.ndarray) -> Tree:
    """The tree of some points with whole-number components."""
    order, balls = [], []
    todo, at = [(nested(points, np.arange(len(points))), -1, False)], 0
    while todo:  # balls in the order of their first point, parents first
        node, parent, is_right = todo.pop()
        if parent >= 0:
            balls[parent][3 if is_right else 2] = len(balls)
        if isinstance(node, tuple):
            balls.append([at, -1, -1, -1])
            todo += [(node[1], len(balls) - 1, True), (node[0], len(balls) - 1, False)]
        else:
            order.append(node)
            balls.append([at, at := at + len(node), -1, -1])
    start, stop, left, right = np.array(balls, np.int64).T
    for i in range(len(balls) - 1, -1, -1):
        if left[i] >= 0:
            stop[i] = stop[right[i]]
    order = np.concatenate(order)
    points = points[order]
    sums = np.vstack([np.zeros(points.shape[1]), np.cumsum(points, 0)])
    total = sums[stop] - sums[start]
    centre = total / (stop - start)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, stop, centre)])
    return Tree(order, points, start, stop, left, right, centre, radius, total)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """All squared distances; exact for whole numbers below 2^24."""
    return (points ** 2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(1)


def owned(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Share out the points of a tree among the nearest entries; equally near ones go to the first.

    Gives (start, stop, entry, total) of runs of points with one entry each.
    """
    first = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # an entry equal to an earlier one gets nothing
    entries = entries[first]
    apart = np.sqrt(np.maximum(squared_distances(entries, entries), 0))
    slack = 1e-6 + 1e-12 * ((entries ** 2).sum(1).max() + (tree.centre[0] ** 2).sum() + tree.radius[0] ** 2)  # for rounding
    balls, maybe = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(balls):
        near = np.where(maybe, squared_distances(tree.centre[balls], entries), np.inf)
        best = near.argmin(1)
        lead = near - near[np.arange(len(balls)), best][:, None]
        # Beyond this lead, the bisector of the two entries misses the ball.
        reach = 2 * tree.radius[balls][:, None] * apart[best]
        maybe = maybe & (lead <= reach * (1 + 1e-9) + slack)
        whole = maybe.sum(1) == 1
        mine = balls[whole]
        yield tree.start[mine], tree.stop[mine], first[best[whole]], tree.total[mine]
        leaf = ~whole & (tree.left[balls] < 0)
        if leaf.any():
            lengths = (tree.stop - tree.start)[balls[leaf]]
            at = np.repeat(tree.start[balls[leaf]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            points = tree.points[at]
            near = np.where(np.repeat(maybe[leaf], lengths, 0), squared_distances(points, entries), np.inf)
            yield at, at + 1, first[near.argmin(1)], points
        inner = ~whole & ~leaf
        balls = np.concatenate([tree.left[balls[inner]], tree.right[balls[inner]]])
        maybe = np.vstack([maybe[inner], maybe[inner]])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    return vectors.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def scaled(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, vectors filled up with zeros to ``width``."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches to tables of ``BLOCK`` rows; the last one may be shorter."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            table = pa.Table.from_batches(waiting)
            while len(table) >= BLOCK:
                yield table.slice(0, BLOCK)
                table = table.slice(BLOCK)
            waiting, rows = table.to_batches(), len(table)
    if rows:
        yield pa.Table.from_batches(waiting)


def tree_table(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """One row per block of vectors: their ids, their labels and the trees of all parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            points = scaled(block["embedding"].combine_chunks(), width, scale)
            trees = [tuple(metric_tree(part)) for part in np.split(points, parts, 1)]
            yield pa.RecordBatch.from_pylist([{
                "ids": block["vec_id"].to_pylist(), "labels": block["label"].to_pylist(), "trees": pickle.dumps(trees)}],
                pa.schema({"ids": pa.list_(pa.int64()), "labels": pa.list_(pa.int64()), "trees": pa.binary()}))

    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "embedding")
    return rows.mapInArrow(run, "ids array<bigint>, labels array<bigint>, trees binary")


def refined(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, component) after one round; an entry without points stays."""
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(row.as_py())):
                    for start, stop, entry, total in owned(Tree(*tree), books[part]):
                        np.add.at(sums[part], entry, total)
                        np.add.at(counts[part], entry, stop - start)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(part * n_entries + entry, width)), pa.array(np.tile(np.arange(width), len(part))),
            pa.array(sums[part, entry].astype(np.int64).reshape(-1)), pa.array(np.repeat(counts[part, entry], width))],
            ["entry", "place", "total", "n"])

    found = (trees.select("trees").mapInArrow(run, "entry bigint, place bigint, total bigint, n bigint")
             .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())  # a row per component of the codebooks
    entry, place, total, n = (found[c].to_numpy() for c in ("entry", "place", "total", "n"))
    books = books.reshape(-1, width).copy()
    books[entry, place] = total // n
    return books.reshape(n_parts, n_entries, width)


def encoded(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits a part) and error (squared distance to the coded vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*batch.columns):
                codes = np.zeros((len(ids), len(books)), np.uint8)
                error = np.zeros(len(ids))
                for part, tree in enumerate(pickle.loads(row.as_py())):
                    tree = Tree(*tree)
                    code = np.zeros(len(ids), np.int64)
                    for start, stop, entry, _ in owned(tree, books[part]):
                        lengths = stop - start
                        at = np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                        code[at] = np.repeat(entry, lengths)
                    codes[tree.order, part] = code
                    error[tree.order] += ((tree.points - books[part][code]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([
                    ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(error.astype(np.int64))],
                    ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(run, "vec_id bigint, label bigint, code string, error bigint")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks (part, entry, component).

    Components count as ``floor(scale * x)``.  Codebooks start as the vectors of
    the ``entries`` smallest ids (at most 256) and are refined ``rounds`` times.
    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors, and all if their length is no multiple of ``parts``, are
    filled up with zeros.  Repeated ids each give a row; rows without id come last
    among the starting entries.  Without any usable vector both results are
    empty.  Results are exact while scaled components stay below 2^24 in size.
    """
    vectors = usable(vectors)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-width // parts)) * parts
    start = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    books = scaled(start["embedding"].combine_chunks(), width, scale) if len(start) else np.zeros((0, width))
    books = books.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    trees = stored(tree_table(vectors, width, parts, scale), "metric_trees")
    for _ in range(rounds if len(start) else 0):
        books = refined(trees, books)
    return encoded(trees, books), books.astype(np.int64)


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label (nulls together)."""
    codes = stored(codes, "vector_codes")
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    if totals.count() <= SMALL_ROWS:
        totals = F.broadcast(totals)
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"])).drop("of")


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks in order."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
