"""Near-duplicate documents by SuperMinHash signatures.

A document is its set of distinct word shingles.  Each shingle gives the slots
of the signature ranks in the order of a permutation of its own, so no two of
its ranks are alike, which makes signatures vary less than independent hashes;
ranks grow from step to step, so a document stops as soon as no later step can
lower a slot.  Bands of slots propose pairs, full shingle sets decide them, and
a union-find over the links gives the groups.

No pairs of copies are listed: documents with equal sets count as one, and in a
band's bucket all documents are first compared with the smallest one only.  What
this leaves apart is then compared with everything else in the bucket.  A bucket of
more than ``CROWD`` documents would make that costly, for instance when many share a
passage.  Its documents meet by their rarest shingles instead: two sets that are alike
enough always share one of those, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import distinct, gram_hashes, hash_words, limit_batches, mix, powers, stored, text_blocks
from .graph import components

BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
CROWD = 64
COUNTERS = 1 << 18
GOLDEN = 0x9E3779B97F4A7C15


def shingles(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``k``-word shingles of every text.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = hash_words(texts)
    grams = gram_hashes(words.hashes, k)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= k:
            sets.append(distinct(grams[begin:end - k + 1]))
        else:
            whole = (words.hashes[begin:end] * powers(k + 1)[1:end - begin + 1]).sum(dtype=np.uint64)
            sets.append(mix(np.full(min(1, end - begin), whole + np.uint64(end - begin))))
    return sets


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row per set: step number and random rank in 8 + 24 bits."""
    sizes = np.array([len(s) for s in sets], np.int64)
    best = np.full((len(sets), slots), 0xFFFFFFFF, np.uint32)
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None  # a permutation of the slots for each value, shuffled as far as the steps have come
    for step in range(slots):
        if not len(values):
            break
        draw = mix(values + np.uint64((step + 1) * GOLDEN % 2 ** 64))
        other = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = other
        else:
            row = np.arange(len(values))
            slot = order[row, other].astype(np.int64)
            order[row, other] = order[row, step]
        rank = np.uint32(step << 24) + (draw >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(best.reshape(-1), owner * slots + slot, rank)
        is_open = best.max(1) >= (step + 1) << 24
        keep = is_open[owner]
        values, owner = values[keep], owner[keep]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(values), 1))
            order[np.arange(len(values)), other[keep]] = 0
        elif not keep.all():
            order = order[keep]
    return best


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """A hash of each band of a signature; the band's number is part of it."""
    parts = signature.reshape(len(signature), bands, -1).astype(np.uint64)
    total = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for j in range(parts.shape[2]):
        total = mix(total * np.uint64(GOLDEN) + parts[:, :, j])
    return total


def signed(docs: DataFrame, k: int) -> DataFrame:
    """doc_id, size of the shingle set, a 128-bit hash of the set (``high``, ``low``), and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sets = shingles(texts, k)
            keys = band_keys(signatures(sets)).view(np.int64)
            whole = [[np.bitwise_xor.reduce(mix(s ^ np.uint64(GOLDEN))), s.sum(dtype=np.uint64)] for s in sets]
            whole = np.array(whole, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.reshape(-1))],
                ["doc_id", "n_shingles", "high", "low", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, high bigint, low bigint, bands array<bigint>")


def shingle_table(docs: DataFrame, k: int) -> DataFrame:
    """doc_id and the shingle set as an array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sets = shingles(texts, k)
            ends = np.cumsum([0, *(len(s) for s in sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(
                ends, np.concatenate(sets).view(np.int64))], ["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, grams array<bigint>")


def buckets(marked: DataFrame) -> DataFrame:
    """(bucket, id, crowded) for every band that two documents or more have in common."""
    single = marked.select("id", F.explode("bands").alias("bucket"))
    counts = single.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return stored(single.join(counts, "bucket").select("bucket", "id", (F.col("n") > CROWD).alias("crowded")), "buckets")


def slot_of(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(46)).astype(np.int64)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, in a fixed number of counters that several shingles share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(slot_of(batch.column("grams").flatten().to_numpy()), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = sets.select("grams").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, id, rest): so many of each set's rarest shingles that sets with ``percent`` in common share one.

    ``rest`` counts the shingles of the set from this one on.  From their first common
    shingle on, two sets can't have more in common than either has left.

    The order, by counter and hash, is the same for all documents; that alone makes it
    exact.  Counters only keep common shingles, which make crowds, at the end.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(sets))  # COUNTERS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rest = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for grams in batch.column("grams"):
                own = grams.values.to_numpy()
                order = np.lexsort((own, counts.value[slot_of(own)]))
                first.append(own[order[:len(own) - -(-percent * len(own) // 100) + 1]])
                rest.append(len(own) - np.arange(len(first[-1])))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in first[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first)), pa.array(ids), pa.array(np.concatenate(rest))],
                                             ["bucket", "id", "rest"])

    return sets.mapInArrow(run, "bucket bigint, id bigint, rest bigint")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("left"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return (pairs.join(two, "b").join(one, "a").select("a", "b", shared.alias("n"), (F.size("left") + F.size("right")).alias("both"))
            .where(F.expr(f"100 * n >= {percent} * (both - n)")).select("a", "b"))


def not_joined(members: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents that share a bucket, have different roots so far and may be alike enough.

    Pairs within the bucket's largest group are left out, so copies give none.  A
    pair of sets of n and m shingles needs percent / (100 + percent) * (n + m) in common.
    """
    enough = F.expr(f"{100 + percent} * least(rest, rest_of_a) >= {percent} * (n + m)")
    placed = stored(members.join(roots, members["id"] == roots["node"], "left").select(
        "bucket", "id", "n", "rest", F.coalesce("root", "id").alias("root")), "placed")
    groups = placed.groupBy("bucket", "root").agg(F.count("*").alias("size"))
    largest = groups.groupBy("bucket").agg(F.max_by("root", F.col("size") * 1.0).alias("main"), F.count("*").alias("parts"))
    apart = placed.join(largest.where("parts > 1"), "bucket").where("root <> main").select(
        "bucket", F.col("id").alias("a"), F.col("n").alias("m"), F.col("rest").alias("rest_of_a"), F.col("root").alias("other"), "main")
    return (placed.join(apart, "bucket").where("root <> other and (root = main or id > a)").where(enough)
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of its group) and kept (is that document).

    Two documents are linked if they share at least ``percent`` of the shingles
    that either has.  Null and blank texts have no shingles and no links.  Rows
    that repeat a doc_id give a row each and count as one document with the
    texts of all; rows without doc_id link nothing, and are kept.
    """
    limit_batches(docs.sparkSession)
    marks = stored(signed(docs, k), "signatures")
    ids = marks.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one class, named by its smallest document.
    classes = stored(ids.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("id")), "classes")
    marked = (ids.join(classes.select(F.col("id").alias("doc_id"), "high", "low"), ["doc_id", "high", "low"])
              .dropDuplicates(["doc_id", "high", "low"]).select(F.col("doc_id").alias("id"), "n_shingles", "bands"))
    shared = buckets(marked)
    wanted = shared.groupBy(F.col("id").alias("doc_id")).agg(F.max("crowded").alias("crowded"))
    sets = stored(shingle_table(docs.join(wanted.select("doc_id"), "doc_id", "left_semi"), k), "sets")
    crowd = stored(sets.join(wanted.where("crowded"), "doc_id", "left_semi"), "crowd")
    close = F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")
    sizes = marked.select("id", F.col("n_shingles").alias("n"))
    first = shared.join(sizes, "id").groupBy("bucket").agg(F.min("id").alias("a"), F.min_by("n", "id").alias("m"))
    pairs = stored(shared.join(first, "bucket").where("id <> a").join(sizes, "id").where(close)
                   .select("a", F.col("id").alias("b")).distinct(), "pairs")
    links = stored(confirmed(pairs, sets, percent), "links")
    # In each bucket, the largest group is now joined; everything else is compared with all others.
    meeting = shared.where("not crowded").join(sizes, "id").select("bucket", "id", "n", F.col("n").alias("rest")).union(
        rarest_shingles(crowd, percent).join(sizes, "id").select("bucket", "id", "n", "rest"))
    left = not_joined(meeting, components(links), percent)
    left = left.join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    more = stored(confirmed(left, sets, percent), "links")
    same = ids.join(classes, ["high", "low", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    # Rows that repeat a doc_id tie the classes of their texts together.
    several = ids.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    tied = same.join(several, same["a"] == several["doc_id"], "left_semi")
    found = components(links.union(more).union(tied))
    named = classes.join(found, classes["id"] == found["node"], "left").select(
        "high", "low", "n_shingles", F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "doc_id")
    return marks.join(named, ["high", "low", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
