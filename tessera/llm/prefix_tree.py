"""The tree of shared beginnings of conversations, built as a burst trie.

A conversation is the path of its turns, 16 bytes each.  At first one container
holds all different paths.  As long as a container is too large, it bursts: its
common beginning becomes a node of the trie's head, and its paths move on to one
container per next turn.  The containers that remain are bounded; each is sorted
and swept once, so that every node below the head is made from neighbouring paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

TURN = 16
MAX_PATHS, MAX_BYTES = 4096, 16 << 20
RUN_IDS = 50_000

PATHS = "conv_id bigint, path binary, n_chars array<int>"
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
NOTHING = hashlib.sha256().hexdigest()


def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, path (16 bytes a turn) and n_chars (code points of each turn's text) of every conversation.

    Turns are ordered by ``turn``, null first; equal numbers by role and text.
    Null roles and texts count as empty.  A task holds the path of one conversation
    at a time, not its texts.
    """
    schema = pa.schema({"conv_id": pa.int64(), "path": pa.binary(), "n_chars": pa.list_(pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, turns in groupby(values(batches), itemgetter(0)):
                path, lengths = bytearray(), []
                for _, role, text in turns:
                    path += hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=TURN).digest()
                    lengths.append(len(text))
                yield conv_id, bytes(path), lengths
        yield from in_batches(rows(), schema)

    empty = F.lit("")
    return (turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, PATHS))


def different_paths(paths: DataFrame) -> DataFrame:
    """Each different path once: its conversations' number, smallest id and digest of all ids in order.

    A path may belong to a large share of all conversations.  So ids are first
    joined in runs, which range partitions cut anywhere, and then run by run.
    """
    runs_schema = pa.schema({"path": pa.binary(), "n_chars": pa.list_(pa.int32()), "first": pa.int64(),
                             "n": pa.int64(), "ids": pa.string()})
    schema = pa.schema({"path": pa.binary(), "n_chars": pa.list_(pa.int32()), "first": pa.int64(),
                        "n": pa.int64(), "ends": pa.string()})

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            path, lengths, ids = None, None, []
            for conv_id, own, n_chars in values(batches):
                if own != path or len(ids) == RUN_IDS:
                    if ids:
                        yield path, lengths, ids[0], len(ids), ",".join(map(str, ids))
                    path, lengths, ids = own, n_chars, []
                ids.append(conv_id)
            if ids:
                yield path, lengths, ids[0], len(ids), ",".join(map(str, ids))
        yield from in_batches(rows(), runs_schema, 200)

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for path, runs in groupby(values(batches), itemgetter(0)):
                _, lengths, first, n, ids = next(runs)
                digest = hashlib.sha256(ids.encode())
                for *_, more, ids in runs:
                    digest.update(f",{ids}".encode())
                    n += more
                yield path, lengths, first, n, digest.hexdigest()
        yield from in_batches(rows(), schema)

    runs = (paths.select("conv_id", "path", "n_chars").repartitionByRange("path", "conv_id")
            .sortWithinPartitions("path", "conv_id")
            .mapInArrow(join_ids, "path binary, n_chars array<int>, first bigint, n bigint, ids string"))
    return (runs.repartition("path").sortWithinPartitions("path", "first")
            .mapInArrow(join_runs, "path binary, n_chars array<int>, first bigint, n bigint, ends string"))


def swept(rows: list[tuple], top: int, above: int | None) -> Iterator[tuple]:
    """The nodes of one container, from its top node at depth ``top`` down.

    ``rows`` are (path, n_chars, first, n, ends), sorted by path; ``above`` is the
    conv_id of the node above the top.
    """
    open_: list[list] = []  # [first, n, children, leaves, saved, ends, last text's length, closed children]

    def close() -> list:
        first, n, children, leaves, saved, ends, chars, below = open_.pop()
        node = [first, top + len(open_), None, n, children, leaves or 1, saved + (n - 1) * chars, ends]
        for child in below:
            child[2] = first
        if open_:
            parent = open_[-1]
            parent[0], parent[1] = min(parent[0], first), parent[1] + n
            parent[2], parent[3], parent[4] = parent[2] + 1, parent[3] + node[5], parent[4] + node[6]
            parent[7].append(node)
        done.extend(below)
        return node

    done: list[list] = []
    before = b""
    for path, n_chars, first, n, ends in rows:
        depth = len(path) // TURN
        shared = len(commonprefix([before, path])) // TURN if open_ else top - 1
        while top + len(open_) - 1 > shared:
            close()
        yield from map(tuple, done)
        done.clear()
        for at in range(top + len(open_), depth + 1):
            open_.append([first, 0, 0, 0, 0, NOTHING, n_chars[at - 1] if at else 0, []])
        here = open_[-1]
        here[0], here[1], here[5] = min(here[0], first), here[1] + n, ends
        before = path
    while open_:
        node = close()
    node[2] = above
    yield from map(tuple, [*done, node])


def beginning(depth: F.Column | int) -> F.Column:
    return F.substring("path", F.lit(1), F.lit(TURN) * depth)


def burst(paths: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The bounded containers (rows with ``head``, ``depth`` and ``above``) and the nodes of the trie's head.

    A container is named by its common beginning ``head`` of ``depth`` turns.  Each
    pass bursts those of over ``MAX_PATHS`` paths or ``MAX_BYTES``.
    """
    depth, heads, kept = 0, None, None
    rows = paths.withColumns({"head": F.lit(b""), "above": F.lit(None).cast("bigint")})
    while True:
        ended = F.length("path") == TURN * depth
        sizes = stored(rows.groupBy("head").agg(
            F.count("*").alias("paths"), F.sum(F.length("path") + F.lit(64)).alias("bytes"), F.min("first").alias("conv_id"),
            F.first("above").alias("parent_conv_id"), F.sum("n").alias("n_convs"),
            F.max(F.get("n_chars", F.lit(depth - 1))).alias("chars"), F.max(F.when(ended, F.col("ends"))).alias("ends"))
            .where(f"paths > {MAX_PATHS} or (paths > 1 and bytes > {MAX_BYTES})").withColumn("depth", F.lit(depth)), "heads")
        large = sizes.count()  # at most one in MAX_PATHS paths, or one for each MAX_BYTES
        mark = sizes.select("head", F.col("conv_id").alias("parent"))
        if 0 < large <= 100_000:
            mark = F.broadcast(mark)
        small = rows.join(mark, "head", "left_anti") if large else rows
        small = small.withColumn("depth", F.lit(depth))
        kept = small if kept is None else kept.union(small)
        if not large:
            return kept, heads
        heads = sizes if heads is None else heads.union(sizes)
        rows = stored(rows.join(mark, "head").where(~ended).withColumns({"head": beginning(depth + 1), "above": F.col("parent")})
                      .drop("parent"), "paths")
        depth += 1


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``paths`` is what ``conversation_paths`` returns; a conversation without turns
    has an empty path.  A node is named by ``conv_id``, the smallest of its
    conversations, and ``depth``, its number of turns.  ``parent_conv_id`` is that
    of the node above, ``n_children`` and ``n_leaves`` count the nodes right below
    and the childless ones in the subtree.  ``saved_tokens`` adds up, over the
    subtree, the characters of a node's last text for each conversation but one.
    ``ends_sha256`` is the digest of the ids of all conversations that end here,
    ascending and joined by commas.  No conversations give no rows.
    """
    paths = stored(different_paths(paths), "paths")
    containers, heads = burst(paths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (head, depth), own in groupby(values(batches), itemgetter(0, 1)):
                own = list(own)
                for node in swept([row[3:] for row in own], depth, own[0][2]):
                    yield *node, head if node[1] == depth else None
        yield from in_batches(rows(), schema)

    schema = pa.schema({name: pa.string() if name == "ends_sha256" else pa.int64()
                        for name in (field.split()[0] for field in NODES.split(", "))} | {"head": pa.binary()})
    nodes = (containers.select("head", "depth", "above", "path", "n_chars", "first", "n", "ends")
             .repartition("head", "depth").sortWithinPartitions("head", "depth", "path")
             .mapInArrow(run, NODES + ", head binary"))
    if heads is None:
        return nodes.drop("head")
    nodes = stored(nodes, "nodes")
    # Every beginning of a container's head, and of a head itself, is a node of the trie's head.
    own = heads.select("head", "depth", F.lit(0).alias("n_leaves"), ((F.col("n_convs") - 1) * F.coalesce("chars", F.lit(0))).alias("saved"))
    below = own.union(nodes.where("head is not null").select("head", "depth", "n_leaves", F.col("saved_tokens").alias("saved")))
    sums = (below.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("depth"))))
            .select(F.substring("head", F.lit(1), TURN * F.col("at")).alias("head"), "n_leaves", "saved",
                    (F.col("at") == F.col("depth") - 1).cast("int").alias("child"))
            .groupBy("head").agg(F.sum("child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    top = heads.join(sums, "head").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
    return nodes.drop("head").union(top)
