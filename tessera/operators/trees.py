"""Hand-grown decision trees, one level at a time, as Spark jobs.

Each level is one aggregation: rows carry their current ``(tree_id, node)``,
the attributes are unpivoted and counted per (tree, node, feature, value,
label), and the winning split of every node is chosen from those counts with
running sums over the distinct values.  Rows are then routed to their child
by a join with the (small) table of this level's splits.  Only node tables
(bounded by the number of nodes) are ever collected.

* CART: binary splits ``x < v`` / ``x >= v`` minimising weighted Gini
  impurity with exact thresholds (every distinct value is a candidate);
  a node becomes a leaf when pure, smaller than ``min_size``, at
  ``max_depth``, or when its best split leaves a side empty.
* ID3 / gain ratio: multiway splits, one branch per observed value of the
  attribute with the best information gain (or gain ratio); attributes are
  used once along a path; a node becomes a leaf when pure or out of
  attributes.

Leaves predict the majority label, the smaller label on ties.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import global_position, hash_order_key
from tessera.session import work_path
from tessera.sources.files import materialize

NODE_SCHEMA = ("tree_id int, node_id long, depth int, feature string, threshold double, "
               "prediction int, n long, n_pos long, is_leaf boolean")


def _contingency(rows: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    long = rows.selectExpr(*[f"`{k}`" for k in keys], "__label",
                           f"stack({len(features)}, {stack}) AS (feature, value)")
    return long.where(F.col("value").isNotNull()).groupBy(*keys, "feature", "value", "__label") \
        .agg(F.count(F.lit(1)).alias("n"))


def _gini_splits(cont: DataFrame, keys: list[str]) -> DataFrame:
    """Best threshold and loss per (keys, feature), smallest threshold on ties."""
    classes = cont.select("__label").distinct()
    grid = (cont.select(*keys, "feature", "value").distinct().crossJoin(F.broadcast(classes))
                .join(cont, [*keys, "feature", "value", "__label"], "left")
                .withColumn("n", F.coalesce("n", F.lit(0))))
    part = [*keys, "feature", "__label"]
    below = Window.partitionBy(*part).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.sum("n").over(below), F.lit(0))
    sides = grid.select(*keys, "feature", "value", "__label", left.alias("lft"),
                        (F.sum("n").over(Window.partitionBy(*part)) - left).alias("rgt"))
    per_v = sides.groupBy(*keys, "feature", "value").agg(
        F.sum("lft").alias("nl"), F.sum("rgt").alias("nr"),
        F.sum(F.col("lft") * F.col("lft")).alias("sl2"),
        F.sum(F.col("rgt") * F.col("rgt")).alias("sr2"))
    total = F.col("nl") + F.col("nr")
    # Gini of a side = 1 - sum p^2; weighted by the side's share of the node.
    gl = F.when(F.col("nl") > 0, 1 - F.col("sl2") / (F.col("nl") * F.col("nl"))).otherwise(0.0)
    gr = F.when(F.col("nr") > 0, 1 - F.col("sr2") / (F.col("nr") * F.col("nr"))).otherwise(0.0)
    loss = per_v.select(*keys, "feature", "value", "nl", "nr",
                        (F.col("nl") / total * gl + F.col("nr") / total * gr).alias("loss"))
    best = loss.groupBy(*keys, "feature").agg(
        F.min_by(F.struct("value", "loss", "nl", "nr"), F.struct("loss", "value")).alias("b"))
    return best.select(*keys, "feature", F.col("b.value").alias("threshold"),
                       F.col("b.loss").alias("loss"), F.col("b.nl").alias("nl"),
                       F.col("b.nr").alias("nr"))


def _node_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                   F.count_if(F.col("__label") == 1).alias("n_pos"))


def grow_cart(spark: SparkSession, df: DataFrame, features: list[str], label: str,
              max_depth: int = 5, min_size: int = 10, tree_features: dict | None = None,
              tree_col: str | None = None) -> DataFrame:
    """Grow binary Gini trees; returns the node table.

    ``df`` may hold several trees' rows at once (``tree_col``), each tree
    restricted to the features in ``tree_features[tree_id]``; all trees grow in
    the same level-wise jobs.
    """
    tree = F.col(tree_col).cast("int") if tree_col else F.lit(0)
    rows = df.select(tree.alias("tree_id"), *[F.col(c) for c in features],
                     F.col(label).cast("int").alias("__label"),
                     F.lit(1).cast("long").alias("node_id"))
    keys = ["tree_id", "node_id"]
    allowed = None
    if tree_features:
        allowed = spark.createDataFrame([(t, f) for t, fs in tree_features.items() for f in fs],
                                        "tree_id int, feature string")
    nodes: list[DataFrame] = []
    rows = materialize(rows, work_path(spark, "cart_level"))
    for depth in range(max_depth + 1):
        stats = _node_stats(rows, keys)
        cont = _contingency(rows, features, keys)
        if allowed is not None:
            cont = cont.join(F.broadcast(allowed), ["tree_id", "feature"])
        splits = _gini_splits(cont, keys)
        order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
        best = splits.withColumn("__ord", order).groupBy(*keys).agg(
            F.min_by(F.struct("feature", "threshold", "nl", "nr"),
                     F.struct("loss", "__ord")).alias("b"))
        node = stats.join(best, keys, "left").select(
            *keys, F.lit(depth).alias("depth"), F.col("b.feature").alias("feature"),
            F.col("b.threshold").alias("threshold"),
            F.when(F.col("n_pos") * 2 > F.col("n"), 1).otherwise(0).alias("prediction"),
            "n", "n_pos", F.col("b.nl").alias("nl"), F.col("b.nr").alias("nr"))
        leaf = ((F.col("n_pos") == 0) | (F.col("n_pos") == F.col("n")) | (F.col("n") < min_size)
                | F.lit(depth >= max_depth) | F.col("feature").isNull()
                | (F.col("nl") == 0) | (F.col("nr") == 0))
        node = node.withColumn("is_leaf", leaf)
        node_rows = node.drop("nl", "nr").collect()
        level = spark.createDataFrame([tuple(r) for r in node_rows], NODE_SCHEMA)
        nodes.append(level)
        inner = level.where(~F.col("is_leaf")).select(*keys, F.col("feature").alias("__f"),
                                                      F.col("threshold").alias("__t"))
        if not [r for r in node_rows if not r["is_leaf"]]:
            break
        routed = rows.join(F.broadcast(inner), keys)
        value = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                                               F.array(*[F.col(f).cast("double")
                                                         for f in features])), F.col("__f"))
        child = F.col("node_id") * 2 + F.when(value >= F.col("__t"), 1).otherwise(0)
        rows = routed.withColumn("node_id", child).drop("__f", "__t")
        rows = materialize(rows, work_path(spark, "cart_level"))
    out = nodes[0]
    for level in nodes[1:]:
        out = out.unionByName(level)
    return out


def predict_cart(rows: DataFrame, nodes: DataFrame, features: list[str],
                 max_depth: int) -> DataFrame:
    """Route rows through every tree of the node table; adds ``tree_id`` and
    ``prediction`` (one output row per input row and tree)."""
    tree_ids = sorted(r["tree_id"] for r in nodes.select("tree_id").distinct().collect())
    work = rows.withColumn("tree_id", F.explode(F.array(*[F.lit(t) for t in tree_ids]))) \
        .withColumn("node_id", F.lit(1).cast("long"))
    value = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                                           F.array(*[F.col(f).cast("double") for f in features])),
                         F.col("__f"))
    slim = nodes.select("tree_id", "node_id", F.col("feature").alias("__f"),
                        F.col("threshold").alias("__t"), F.col("prediction").alias("__p"),
                        F.col("is_leaf").alias("__leaf"))
    for _ in range(max_depth + 1):
        work = work.join(F.broadcast(slim), ["tree_id", "node_id"], "left")
        work = work.withColumn("node_id", F.when(
            F.col("__leaf"), F.col("node_id")).otherwise(
            F.col("node_id") * 2 + F.when(value >= F.col("__t"), 1).otherwise(0))) \
            .withColumn("prediction", F.when(F.col("__leaf"), F.col("__p"))) \
            .drop("__f", "__t", "__leaf", "__p")
        work = work.withColumn("__done", F.col("prediction").isNotNull())
        done = work.where("__done").drop("__done")
        work = work.where(~F.col("__done")).drop("__done", "prediction")
        if _ == 0:
            finished = done
        else:
            finished = finished.unionByName(done)
    return finished


def mixed_forest(spark: SparkSession, df: DataFrame, features: list[str], label: str,
                 key_cols: list[str], n_trees: int = 5, row_share: float = 0.8,
                 feature_share: float = 0.8, max_depth: int = 5, min_size: int = 10,
                 seed: int = 42) -> tuple[DataFrame, dict]:
    """Forest of CART trees, each on an exact ``row_share`` sample of rows
    without replacement (seeded hash order per tree) and
    ``floor(feature_share * features)`` seeded features."""
    rng = np.random.default_rng(seed)
    k = int(np.floor(feature_share * len(features)))
    tree_features = {t: sorted(rng.choice(features, size=k, replace=False).tolist())
                     for t in range(n_trees)}
    exploded = df.withColumn("tree_id", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))) \
        .withColumn(
        "__h", hash_order_key(seed, ["tree_id", *key_cols]))
    pos = global_position(exploded, ["__h", *key_cols], ["tree_id"], name="__pos")
    sizes = df.agg(F.count(F.lit(1)).alias("__n"))
    sampled = pos.crossJoin(F.broadcast(sizes)).where(
        F.col("__pos") < F.floor(F.col("__n") * row_share)).drop("__h", "__pos", "__n")
    nodes = grow_cart(spark, sampled, features, label, max_depth, min_size,
                      tree_features, tree_col="tree_id")
    return nodes, tree_features


# --------------------------------------------------------------------------- multiway trees

ID3_SCHEMA = ("node string, parent string, depth int, edge_value double, feature string, "
              "prediction int, n long, n_pos long, is_leaf boolean")


def grow_multiway(spark: SparkSession, df: DataFrame, features: list[str], label: str,
                  criterion: str = "gain", max_levels: int | None = None) -> DataFrame:
    """Grow an ID3 (``gain``) or gain-ratio (``ratio``) tree; node ids are
    paths such as ``r/feature=value``.  Returns the node table."""
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features],
                     F.col(label).cast("int").alias("__label"),
                     F.lit("r").alias("node"), F.lit(None).cast("string").alias("parent"),
                     F.lit(None).cast("double").alias("edge_value"),
                     F.array().cast("array<string>").alias("__used"))
    rows = materialize(rows, work_path(spark, "id3_level"))
    out: list[DataFrame] = []
    levels = max_levels if max_levels is not None else len(features)
    for depth in range(levels + 1):
        stats = rows.groupBy("node", "parent", "edge_value").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("__label") == 1).alias("n_pos"),
            F.first("__used").alias("__used"))
        stack = ", ".join(f"'{c}', `{c}`" for c in features)
        long = rows.selectExpr("node", "__label", "__used",
                               f"stack({len(features)}, {stack}) AS (feature, value)") \
            .where(~F.array_contains("__used", F.col("feature")))
        cont = long.groupBy("node", "feature", "value", "__label").agg(
            F.count(F.lit(1)).alias("c"))
        by_v = cont.groupBy("node", "feature", "value").agg(F.sum("c").alias("cv"))
        by_l = cont.groupBy("node", "feature", "__label").agg(F.sum("c").alias("cl"))
        tot = by_v.groupBy("node", "feature").agg(F.sum("cv").alias("t"))
        h_lab = by_l.join(tot, ["node", "feature"]).groupBy("node", "feature").agg(
            (-F.sum(F.col("cl") / F.col("t") * F.log2(F.col("cl") / F.col("t")))).alias("hl"))
        h_feat = by_v.join(tot, ["node", "feature"]).groupBy("node", "feature").agg(
            (-F.sum(F.col("cv") / F.col("t") * F.log2(F.col("cv") / F.col("t")))).alias("hf"))
        cond = cont.join(by_v, ["node", "feature", "value"]).join(tot, ["node", "feature"]) \
            .groupBy("node", "feature").agg(
                (-F.sum(F.col("c") / F.col("t") * F.log2(F.col("c") / F.col("cv")))).alias("hc"))
        score = h_lab.join(h_feat, ["node", "feature"]).join(cond, ["node", "feature"])
        gain = F.col("hl") - F.col("hc")
        crit = gain if criterion == "gain" else \
            F.when(F.col("hf") > 0, gain / F.col("hf")).otherwise(0.0)
        order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
        best = score.select("node", "feature", crit.alias("crit"), order.alias("__ord")) \
            .groupBy("node").agg(F.min_by("feature", F.struct(-F.col("crit"), F.col("__ord")))
                                 .alias("feature"))
        node = stats.join(best, "node", "left").select(
            "node", "parent", F.lit(depth).alias("depth"), "edge_value", "feature",
            F.when(F.col("n_pos") * 2 > F.col("n"), 1).otherwise(0).alias("prediction"),
            "n", "n_pos",
            ((F.col("n_pos") == 0) | (F.col("n_pos") == F.col("n")) | F.col("feature").isNull()
             | F.lit(depth >= levels)).alias("is_leaf"))
        node = materialize(node, work_path(spark, "id3_nodes"))
        out.append(node)
        inner = node.where(~F.col("is_leaf")).select("node", F.col("feature").alias("__f"))
        if inner.limit(1).count() == 0:
            break
        value = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                                               F.array(*[F.col(f) for f in features])),
                             F.col("__f"))
        rows = (rows.join(inner, "node")
                    .withColumn("parent", F.col("node"))
                    .withColumn("edge_value", value)
                    .withColumn("node", F.concat(F.col("node"), F.lit("/"), F.col("__f"),
                                                 F.lit("="), value.cast("string")))
                    .withColumn("__used", F.array_union("__used", F.array(F.col("__f"))))
                    .drop("__f"))
        rows = materialize(rows, work_path(spark, "id3_level"))
    result = out[0]
    for level in out[1:]:
        result = result.unionByName(level)
    return result


def predict_multiway(rows: DataFrame, nodes: DataFrame, features: list[str],
                     max_levels: int) -> DataFrame:
    """Walk each row down a multiway tree; a value with no branch stops at the
    current node and takes its majority label."""
    work = rows.withColumn("node", F.lit("r"))
    slim = nodes.select("node", F.col("feature").alias("__f"), F.col("prediction").alias("__p"),
                        F.col("is_leaf").alias("__leaf"))
    children = nodes.select(F.col("node").alias("__child"))
    value = F.element_at(F.map_from_arrays(F.array(*[F.lit(f) for f in features]),
                                           F.array(*[F.col(f).cast("double")
                                                     for f in features])), F.col("__f"))
    finished = None
    for _ in range(max_levels + 1):
        work = work.join(slim, "node", "left")
        work = work.withColumn("__child", F.concat(F.col("node"), F.lit("/"), F.col("__f"),
                                                   F.lit("="), value.cast("string")))
        work = work.join(children.withColumn("__has", F.lit(True)), "__child", "left")
        stop = F.col("__leaf") | F.col("__has").isNull()
        done = work.where(stop).withColumn("prediction", F.col("__p")) \
            .drop("__f", "__p", "__leaf", "__child", "__has")
        work = work.where(~stop).withColumn("node", F.col("__child")) \
            .drop("__f", "__p", "__leaf", "__child", "__has")
        finished = done if finished is None else finished.unionByName(done)
    return finished
