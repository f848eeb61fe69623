"""Table profiles: null counts, numeric summaries, histograms, correlations.

Each profile is one aggregate pass over the table (all columns at once), so a
wide table costs one scan; results are small and long-form
(``column_name`` per row).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """Type name, null count and non-null count of every column."""
    aggs = []
    for f in df.schema.fields:
        aggs += [F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"),
                 F.count(F.col(f.name)).alias(f"v__{f.name}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', `n__{f.name}`, `v__{f.name}`"
                      for f in df.schema.fields)
    return wide.selectExpr(
        f"stack({len(df.schema.fields)}, {stack}) AS (column_name, data_type, nulls, non_nulls)")


def sparse_columns(df: DataFrame, min_share: float) -> DataFrame:
    """Columns whose non-null count is below ``min_share`` of the row count."""
    prof = null_profile(df)
    return prof.where(F.col("non_nulls") < (F.col("nulls") + F.col("non_nulls")) * min_share) \
               .select("column_name", "non_nulls")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column over its non-null values.

    Quartiles use the exact ``percentile`` aggregate, whose buffer holds one
    entry per distinct value, not per row.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"),
                     F.col(f"{c}__q")[2].alias("q75"), F.col(f"{c}__max").alias("max"))
            for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def equal_width_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; bin i covers
    [lo, hi), the last bin also holds the maximum; empty bins count 0.  When all
    values are equal, bin 1 holds them all."""
    x = F.col(col).cast("double")
    values = df.where(x.isNotNull()).select(x.alias("x"))
    bounds = values.agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    width = (F.col("mx") - F.col("mn")) / bins
    spine = bounds.select("mn", "mx", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select("bin", (F.col("mn") + (F.col("bin") - 1) * width).alias("lo"),
                         F.when(F.col("bin") == bins, F.col("mx"))
                          .otherwise(F.col("mn") + F.col("bin") * width).alias("hi"))
    raw_bin = F.floor((F.col("x") - F.col("mn")) / width).cast("int") + 1
    binned = values.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("mx") == F.col("mn"), F.lit(1))
         .otherwise(F.least(raw_bin, F.lit(bins))).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (spine.join(counts, "bin", "left")
                 .select(F.col("bin").cast("int"), "lo", "hi",
                         F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _pair_sums(batches, cols, centre):
    """Per Arrow batch: pairwise-complete counts and sums for every column pair,
    from four matrix products over the presence mask and the zero-filled values."""
    k = len(cols)
    for pdf in batches:
        if pdf.empty:
            continue
        x = pdf[cols].to_numpy(dtype=float, na_value=np.nan) - centre
        m = (~np.isnan(x)).astype(float)
        x0 = np.nan_to_num(x, nan=0.0)
        n = m.T @ m                    # rows where both are present
        sa = x0.T @ m                  # sum of a where b is present
        saa = (x0 * x0).T @ m          # sum of a^2 where b is present
        sab = x0.T @ x0                # sum of a*b (missing contributes 0)
        lo, hi = np.empty((k, k)), np.empty((k, k))  # of a where b is present
        for b in range(k):
            both = m[:, [b]] * m > 0
            lo[:, b] = np.where(both, x, np.inf).min(0)
            hi[:, b] = np.where(both, x, -np.inf).max(0)
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"lo": lo.ravel(), "hi": hi.ravel(), "i": i.ravel(), "j": j.ravel(), "n": n.ravel(), "sa": sa.ravel(),
                            "sb": sa.T.ravel(), "saa": saa.ravel(), "sbb": saa.T.ravel(),
                            "sab": sab.ravel()})


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Each partition reduces its rows to pairwise-complete sums for all pairs
    with numpy (a k-by-k table, whatever the row count); Spark adds the
    partitions' tables.  The coefficient is null when fewer than two rows
    remain or a column is constant over them.
    """
    src = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    # Values are taken relative to their mean, so that large ones lose no digits.
    means = src.agg(*[F.avg(c) for c in cols]).first()
    centre = np.array([0.0 if v is None else v for v in means])
    schema = ("lo double, hi double, i int, j int, n double, sa double, sb double, saa double, sbb double, "
              "sab double")
    sums = src.mapInPandas(lambda it: _pair_sums(it, cols, centre), schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        (F.min("lo") < F.max("hi")).alias("varies"))
    other = sums.select(F.col("i").alias("j"), F.col("j").alias("i"), F.col("varies").alias("other_varies"))
    sums = sums.join(F.broadcast(other), ["i", "j"])  # a row for each pair of columns
    n = F.col("n")
    cxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    cxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    cyy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    corr = F.when(F.col("varies") & F.col("other_varies") & (cxx > 0) & (cyy > 0),
                  F.least(F.greatest(cxy / F.sqrt(cxx * cyy), F.lit(-1.0)), F.lit(1.0)))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"),
                       n.cast("bigint").alias("n"), corr.alias("corr"))


def value_counts(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Frequency of each value (null as its own value), its share of all rows,
    and a position by count descending, then value ascending, null last among
    ties.  The ordering window runs over the distinct values only."""
    name = name or col
    counts = df.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    ordered = Window.orderBy(F.desc("n"), F.col(name).asc_nulls_last())
    return counts.select(name, "n", (F.col("n") / total).alias("share"),
                         F.row_number().over(ordered).cast("int").alias("position"))


def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value of each column, the smallest on ties.

    The table is unpivoted to (column, value), counted, and the best value
    picked per column; only distinct values travel after partial aggregation.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)") \
             .where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))


def text_profile(values: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Missing, malformed and distinct values and the most frequent one of each text column.

    ``rules`` maps a column to what holds for its well-formed values, as a condition
    on ``value``.  Rows are counted per column and value first, where Spark adds up a
    frequent value before it moves, so no task sees all rows of one value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in rules])
    counts = values.select(F.explode(pairs).alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    formed = F.lit(True)
    for name, rule in rules.items():
        formed = F.when(F.col("column_name") == name, F.coalesce(rule, F.lit(False))).otherwise(formed)
    there = F.col("value").isNotNull()
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(there, 0).otherwise(F.col("n"))).alias("missing"), F.sum(F.when(there & ~formed, F.col("n")).otherwise(0)).alias("malformed"),
        F.count("value").alias("distinct_values"), F.min(F.when(there, F.struct((-F.col("n")).alias("minus"), "value"))).alias("top"))
    every = values.sparkSession.createDataFrame([(c,) for c in rules], "column_name string")
    zero = F.lit(0).cast("bigint")
    return every.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("missing", "malformed", "distinct_values")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.minus"), zero).alias("top_count"))
