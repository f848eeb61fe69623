"""Global order without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task.  The helpers here give the same answers at any size:

1. range-partition the rows on the order key (one shuffle; partition ``i``
   holds only keys below those of partition ``i + 1``);
2. inside each partition, sort and take running sums with pandas on the
   Arrow batches (``mapInPandas``), carrying the total across batches;
3. total each partition (a table of one row per partition and group), turn the
   totals into offsets, and add each partition's offset back.

Running sums, exact 0-based positions, average ranks, "last n rows" cuts and
stratified splits are all built from these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import work_path
from tessera.sources.files import materialize

BUCKET = "__bucket"


def _num_buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))


def running_totals(df: DataFrame, order_cols: list[str], value_cols: list[str],
                   partition_cols: list[str] | None = None,
                   buckets: int | None = None) -> DataFrame:
    """Add ``<value>_run``: the inclusive running sum of each value column in
    ``order_cols`` order, restarting for each combination of ``partition_cols``.

    Null values count as 0.  Rows that tie on the whole order key are summed in
    an unspecified order among themselves, so make the key total when that
    matters.
    """
    part = list(partition_cols or [])
    keys = part + list(order_cols)
    nb = _num_buckets(df, buckets)

    ranged = df.repartitionByRange(nb, *[F.col(k).asc_nulls_first() for k in keys]) \
               .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])

    in_fields = ranged.schema.fields
    run_types = {}
    for v in value_cols:
        t = df.schema[v].dataType
        run_types[v] = T.DoubleType() if isinstance(t, (T.DoubleType, T.FloatType,
                                                        T.DecimalType)) else T.LongType()
    out_schema = T.StructType(in_fields
                              + [T.StructField(BUCKET, T.IntegerType(), False)]
                              + [T.StructField(f"{v}_local", run_types[v], False)
                                 for v in value_cols])

    def group_key(pdf, row):
        return tuple(None if pd.isna(v) else v for v in pdf[part].iloc[row]) if part else ()

    def local_running(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        carry_key = None
        carry = {v: 0 for v in value_cols}
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.copy()
            codes = np.zeros(len(pdf), dtype=np.int64)
            if part:
                same = np.ones(len(pdf) - 1, dtype=bool)
                for c in part:
                    now, before = pdf[c].iloc[1:].array, pdf[c].iloc[:-1].array
                    same &= np.asarray((now == before) | (pd.isna(now) & pd.isna(before)), dtype=bool)
                codes[1:] = np.cumsum(~same)
            first_key = group_key(pdf, 0)
            for v in value_cols:
                vals = pdf[v].fillna(0)
                run = vals.groupby(codes).cumsum()
                if carry_key is not None and first_key == carry_key:
                    run = run.where(codes != codes[0], run + carry[v])
                pdf[f"{v}_local"] = run.astype("float64" if isinstance(run_types[v], T.DoubleType)
                                               else "int64")
            last_key = group_key(pdf, -1)
            for v in value_cols:
                carry[v] = pdf[f"{v}_local"].iloc[-1]
            carry_key = last_key
            pdf[BUCKET] = np.int32(pid)
            yield pdf[[f.name for f in out_schema.fields]]

    # Written once: planned twice, the ranges could be cut at other keys the second time.
    local = materialize(ranged.mapInPandas(local_running, out_schema), work_path(df.sparkSession, "running_totals"))

    # Partition totals -> offsets (one row per partition and group).
    totals = local.groupBy(BUCKET, *part).agg(*[F.sum(v).alias(f"{v}_tot") for v in value_cols])
    w = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, *part, *[
        F.coalesce(F.sum(f"{v}_tot").over(w), F.lit(0)).cast(run_types[v]).alias(f"{v}_off")
        for v in value_cols])
    joined = local.join(offsets, [BUCKET, *part], "left") if part else \
        local.join(offsets, [BUCKET], "left")
    out = joined.withColumns({f"{v}_run": (F.col(f"{v}_local") + F.col(f"{v}_off"))
                              for v in value_cols})
    return out.drop(BUCKET, *[f"{v}_local" for v in value_cols],
                    *[f"{v}_off" for v in value_cols])


def global_position(df: DataFrame, order_cols: list[str],
                    partition_cols: list[str] | None = None, name: str = "position",
                    buckets: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order_cols`` order (within each partition
    group), exact across the whole table."""
    with_one = df.withColumn("__one", F.lit(1).cast("bigint"))
    out = running_totals(with_one, order_cols, ["__one"], partition_cols, buckets)
    return out.withColumn(name, F.col("__one_run") - 1).drop("__one", "__one_run")


def average_rank(df: DataFrame, col: str, name: str | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Ascending rank of ``col`` from 1 over the whole table, ties sharing their
    mean rank.  Counts per distinct value are ranked, then joined back."""
    name = name or f"{col}_rank"
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    run = running_totals(counts, [col], ["__n"], buckets=buckets)
    ranks = run.select(col, ((F.col("__n_run") - F.col("__n")).cast("double")
                             + (F.col("__n") + 1) / 2.0).alias(name))
    return df.join(ranks, col, "left")


def hash_order_key(seed: int, cols: list[str]) -> F.Column:
    """A seeded pseudo-random but repeatable sort key from row content."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
