"""Hand-grown trees on the categorical impression attributes.

Attributes keep their raw codes (-1 is an ordinary value here) and the label is
``is_trade``.  Train and test rows come from the seeded stratified 80/20 split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import log_loss
from tessera.operators.splits import stratified_split
from tessera.operators.trees import (grow_cart, grow_multiway, mixed_forest, predict_cart,
                                     predict_multiway)
from tessera.plans.ads import SEED, raw_impressions
from tessera.session import work_path
from tessera.sources.ads import CATEGORICAL_FEATURES
from tessera.sources.files import materialize

FEATURES = list(CATEGORICAL_FEATURES)
CART_DEPTH = 5
CART_MIN_SIZE = 10


def tree_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a stable row id and the stratified train/test tag, materialized."""
    raw = raw_impressions(spark, base_dir).select("instance_id", *FEATURES, "is_trade") \
        .withColumn("row_id", F.monotonically_increasing_id())
    split = stratified_split(raw, "is_trade", 0.2, SEED, key=["instance_id"])
    return materialize(split, work_path(spark, "ad_tree_rows"))


def ad_cart_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary Gini tree (exact thresholds, depth 5, minimum node 10) grown on the
    training rows, as a node table; children of node k are 2k and 2k + 1."""
    rows = tree_rows(spark, base_dir).where(F.col("part") == "train")
    return grow_cart(spark, rows, FEATURES, "is_trade", CART_DEPTH, CART_MIN_SIZE)


def ad_tree_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf label of every test row under the CART tree grown on the training rows."""
    rows = tree_rows(spark, base_dir)
    nodes = grow_cart(spark, rows.where(F.col("part") == "train"), FEATURES, "is_trade",
                      CART_DEPTH, CART_MIN_SIZE)
    pred = predict_cart(rows.where(F.col("part") == "test"), nodes, FEATURES, CART_DEPTH)
    return pred.select("instance_id", "is_trade", F.col("prediction").cast("int"))


def ad_id3_tree(spark: SparkSession, base_dir: str, criterion: str = "gain") -> DataFrame:
    """Multiway ID3 tree (information gain) on the training rows, as a node table."""
    rows = tree_rows(spark, base_dir).where(F.col("part") == "train")
    return grow_multiway(spark, rows, FEATURES, "is_trade", criterion)


def ad_mixed_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five Gini trees (depth 5, minimum node 10) on 80% of training rows and 8
    of 10 attributes each; each test row's vote is the mean leaf label.  The
    votes' log loss is written beside them."""
    rows = tree_rows(spark, base_dir)
    nodes, _ = mixed_forest(spark, rows.where(F.col("part") == "train"), FEATURES, "is_trade",
                            ["row_id"], n_trees=5, row_share=0.8, feature_share=0.8,
                            max_depth=CART_DEPTH, min_size=CART_MIN_SIZE, seed=SEED)
    pred = predict_cart(rows.where(F.col("part") == "test"), nodes, FEATURES, CART_DEPTH)
    votes = pred.groupBy("row_id", "instance_id", "is_trade").agg(
        F.avg("prediction").alias("vote"))
    votes = materialize(votes, work_path(spark, "ad_forest_votes"))
    log_loss(votes, "is_trade", "vote").write.mode("overwrite").json(
        work_path(spark, "ad_forest_log_loss"))
    return votes.select("instance_id", "vote")


def id3_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows routed through the ID3 tree (unseen values take the node's majority)."""
    rows = tree_rows(spark, base_dir)
    nodes = grow_multiway(spark, rows.where(F.col("part") == "train"), FEATURES, "is_trade")
    return predict_multiway(rows.where(F.col("part") == "test"), nodes, FEATURES, len(FEATURES))
