"""Repeatable samples, holdouts and folds.

Randomness comes from a seeded hash of row content rather than from
``rand()``: the same seed and input give the same rows however the table is
partitioned or re-read after a lost executor.  With a ``key`` only those columns
count, so tables that hold the same rows in different forms are split alike.  Exact sizes (per class quotas,
"the last tenth") come from exact global positions (``ordering``), never
from a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import global_position, hash_order_key


def _with_hash(df: DataFrame, seed: int, key: list[str]) -> DataFrame:
    return df.withColumn("__h", hash_order_key(seed, key))


def exact_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    Rows are ordered by a seeded hash of their content (ties by content) and the
    first ``n`` are kept; Spark takes the top ``n`` per partition before merging,
    so only ``n`` rows per task move.  Identical rows are interchangeable, so a
    repeated row may be drawn up to as often as it occurs.
    """
    cols = df.columns
    hashed = _with_hash(df, seed, cols)
    return hashed.orderBy("__h", *cols).limit(n).drop("__h")


def stratified_split(df: DataFrame, label: str, test_share: float, seed: int,
                     part_col: str = "part", key: list[str] | None = None) -> DataFrame:
    """Tag each row 'train' or 'test' so that exactly ceil(share * c) rows of
    each class of size c are 'test'."""
    cols = df.columns
    hashed = _with_hash(df, seed, key or cols)
    pos = global_position(hashed, ["__h", *(key or cols)], [label], name="__pos")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    quota = F.ceil(F.col("__c") * F.lit(test_share)).cast("long")
    tagged = pos.join(F.broadcast(sizes), label, "left")
    return tagged.withColumn(part_col, F.when(F.col("__pos") < quota, "test").otherwise("train")) \
                 .drop("__h", "__pos", "__c").select(*cols, part_col)


def stratified_folds(df: DataFrame, label: str, k: int, seed: int,
                     fold_col: str = "fold", key: list[str] | None = None) -> DataFrame:
    """Assign folds 0..k-1 so that, within each class, fold sizes differ by at
    most one (position in a seeded order, modulo k)."""
    cols = df.columns
    hashed = _with_hash(df, seed, key or cols)
    pos = global_position(hashed, ["__h", *(key or cols)], [label], name="__pos")
    return pos.withColumn(fold_col, (F.col("__pos") % k).cast("int")).select(*cols, fold_col)


def random_holdout(df: DataFrame, test_share: float, seed: int,
                   part_col: str = "part", key: list[str] | None = None) -> DataFrame:
    """Seeded holdout of exactly ceil(share * rows) test rows."""
    cols = df.columns
    hashed = _with_hash(df, seed, key or cols).withColumn("__all", F.lit(0))
    pos = global_position(hashed, ["__h", *(key or cols)], ["__all"], name="__pos")
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    tagged = pos.crossJoin(F.broadcast(total))
    quota = F.ceil(F.col("__n") * F.lit(test_share)).cast("long")
    return tagged.withColumn(part_col, F.when(F.col("__pos") < quota, "test").otherwise("train")) \
                 .select(*cols, part_col)


def last_share_holdout(df: DataFrame, order_cols: list[str], test_share: float,
                       part_col: str = "part") -> DataFrame:
    """The last ceil(share * rows) rows in ``order_cols`` order are 'test'."""
    cols = df.columns
    order = list(order_cols) + [c for c in cols if c not in order_cols]
    pos = global_position(df, order, name="__pos")
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    tagged = pos.crossJoin(F.broadcast(total))
    cut = F.col("__n") - F.ceil(F.col("__n") * F.lit(test_share)).cast("long")
    return tagged.withColumn(part_col, F.when(F.col("__pos") >= cut, "test").otherwise("train")) \
                 .select(*cols, part_col)


def shuffle_splits(df: DataFrame, n_splits: int, test_share: float, seed: int) -> list[DataFrame]:
    """``n_splits`` independent seeded holdouts (one per seed offset)."""
    return [random_holdout(df, test_share, seed + i) for i in range(n_splits)]
