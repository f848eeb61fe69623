"""Split statistics for categorical and ordinal attributes.

Everything starts from one contingency table ``(feature, value, label, n)``
built by unpivoting all attributes at once and counting; the table has one
row per distinct value and class, so entropy, information gain, gain ratio
and the best Gini threshold are computed on it rather than on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def contingency(df: DataFrame, features: list[str], label: str,
                extra_keys: list[str] | None = None) -> DataFrame:
    """Counts per (extra keys..., feature, value, label)."""
    keys = list(extra_keys or [])
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    long = df.selectExpr(*[f"`{k}`" for k in keys], f"`{label}` AS __label",
                         f"stack({len(features)}, {stack}) AS (feature, value)")
    return long.groupBy(*keys, "feature", "value", "__label").agg(F.count(F.lit(1)).alias("n"))


def _plogp(p: Column) -> Column:
    return F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))


def entropy_table(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per feature: H(label), H(feature), conditional entropy, gain and gain
    ratio (0 when H(feature) is 0), with base-2 logs."""
    cont = contingency(df, features, label)
    total = cont.groupBy("feature").agg(F.sum("n").alias("tot"))
    by_value = cont.groupBy("feature", "value").agg(F.sum("n").alias("nv"))
    by_label = cont.groupBy("feature", "__label").agg(F.sum("n").alias("nl"))
    h_label = by_label.join(total, "feature").groupBy("feature").agg(
        (-F.sum(_plogp(F.col("nl") / F.col("tot")))).alias("h_label"))
    h_feature = by_value.join(total, "feature").groupBy("feature").agg(
        (-F.sum(_plogp(F.col("nv") / F.col("tot")))).alias("h_feature"))
    cond = (cont.join(by_value, ["feature", "value"]).join(total, "feature")
                .groupBy("feature").agg(
                    (-F.sum(F.col("n") / F.col("tot") * F.log2(F.col("n") / F.col("nv"))))
                    .alias("cond")))
    out = h_label.join(h_feature, "feature").join(cond, "feature")
    out = out.withColumn("gain", F.col("h_label") - F.col("cond"))
    return out.withColumn("ratio", F.when(F.col("h_feature") > 0,
                                          F.col("gain") / F.col("h_feature")).otherwise(0.0))


def mark_best(df: DataFrame, score: str, features: list[str], highest: bool,
              name: str = "best") -> DataFrame:
    """Flag the single best row by ``score``, earlier in ``features`` on ties."""
    order_idx = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    key = F.desc(score) if highest else F.asc(score)
    w = Window.orderBy(key, order_idx)
    return df.withColumn(name, F.row_number().over(w) == 1)


def best_gini_thresholds(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """For each feature the threshold v (a distinct value) minimising the
    size-weighted Gini impurity of the split x < v / x >= v, smallest v on
    ties.  Running class counts over the distinct values give every
    candidate's split in one pass."""
    cont = contingency(df, features, label).where(F.col("value").isNotNull())
    classes = cont.select("__label").distinct()
    # Fill every (feature, value, class) so running sums see all classes.
    grid = (cont.select("feature", "value").distinct().crossJoin(F.broadcast(classes))
                .join(cont, ["feature", "value", "__label"], "left")
                .withColumn("n", F.coalesce("n", F.lit(0))))
    below = (Window.partitionBy("feature", "__label").orderBy("value")
             .rowsBetween(Window.unboundedPreceding, -1))
    total_fc = Window.partitionBy("feature", "__label")
    sides = grid.select("feature", "value", "__label",
                        F.coalesce(F.sum("n").over(below), F.lit(0)).alias("left"),
                        (F.sum("n").over(total_fc)
                         - F.coalesce(F.sum("n").over(below), F.lit(0))).alias("right"))
    per_v = sides.groupBy("feature", "value").agg(
        F.sum("left").alias("L"), F.sum("right").alias("R"),
        F.collect_list(F.struct("left", "right")).alias("cls"))
    n_all = F.col("L") + F.col("R")

    def gini(side: str, size: str) -> Column:
        s = F.aggregate(F.col("cls"), F.lit(0.0),
                        lambda acc, c: acc + (c[side] / F.col(size))
                        * (1 - c[side] / F.col(size)))
        return F.when(F.col(size) > 0, s).otherwise(0.0)

    losses = per_v.select("feature", "value",
                          (F.col("L") / n_all * gini("left", "L")
                           + F.col("R") / n_all * gini("right", "R")).alias("loss"))
    best = losses.groupBy("feature").agg(
        F.min_by(F.struct("value", "loss"), F.struct("loss", "value")).alias("b"))
    return best.select("feature", F.col("b.value").alias("threshold"), F.col("b.loss").alias("loss"))


def majority_by(df: DataFrame, key: str, label: str) -> DataFrame:
    """Per key: counts of labels 0 and 1 and the more frequent label (0 on ties)."""
    agg = df.groupBy(key).agg(F.count_if(F.col(label) == 0).alias("n0"),
                              F.count_if(F.col(label) == 1).alias("n1"))
    return agg.withColumn("majority", F.when(F.col("n1") > F.col("n0"), 1).otherwise(0))
