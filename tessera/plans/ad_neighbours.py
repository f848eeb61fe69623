"""Nearest-neighbour purchase shares on the time holdout of the impression log.

Each impression in the latest tenth (by time, then instance id) is scored by
the purchase share among its fifteen nearest earlier impressions, measured on
six item, user and shop attributes standardised with the training rows'
statistics.  The neighbour search is exact (``tessera.operators.neighbours``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import minus_one_to_null
from tessera.operators.neighbours import nearest_label_mean
from tessera.operators.splits import last_share_holdout
from tessera.plans.ads import raw_impressions
from tessera.session import work_path
from tessera.sources.files import materialize

NEIGHBOURS = 15
TEST_SHARE = 0.1
# Attributes compared, in this order; -1 (missing) counts as the training mean.
KNN_FEATURES = ["item_price_level", "item_sales_level", "item_collected_level",
                "item_pv_level", "user_star_level", "shop_score_service"]


def ad_knn_scores(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """``instance_id, share`` for every held-out impression: the mean purchase
    label of its ``k`` nearest training impressions (Euclidean on the six
    attributes standardised by the training rows' mean and population
    deviation, missing as the mean; ties by smaller instance id, then log order).

    Only the six means and deviations reach the driver; a constant attribute
    (deviation 0) adds nothing to any distance and is left out.
    """
    raw = raw_impressions(spark, base_dir).withColumn("log_order", F.monotonically_increasing_id())
    split = last_share_holdout(raw, ["context_timestamp", "instance_id"], TEST_SHARE)
    rows = split.select("instance_id", "log_order", "is_trade", "part",
                        *[minus_one_to_null(c, "double").alias(c) for c in KNN_FEATURES])
    rows = materialize(rows, work_path(spark, "ad_knn_rows"))
    train = rows.where(F.col("part") == "train")
    stats = train.agg(*[F.avg(c).alias("m_" + c) for c in KNN_FEATURES],
                      *[F.stddev_pop(c).alias("s_" + c) for c in KNN_FEATURES]).first()
    means = {c: stats["m_" + c] if stats["m_" + c] is not None else 0.0 for c in KNN_FEATURES}
    scales = {c: stats["s_" + c] for c in KNN_FEATURES if (stats["s_" + c] or 0.0) > 0}
    used = [c for c in KNN_FEATURES if c in scales]
    filled = rows.select("instance_id", "log_order", "is_trade", "part",
                         *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in used])
    scored = nearest_label_mean(
        filled.where(F.col("part") == "train"), filled.where(F.col("part") == "test"),
        used, "is_trade", ["instance_id", "log_order"], k, scales=scales)
    return scored.select("instance_id", F.col("share").cast("double"))


def _feature_sql(template: str, sep: str) -> str:
    return sep.join(template.format(i=i, c=c) for i, c in enumerate(KNN_FEATURES))


# Brute force over all (held-out, training) pairs: fine as a check on small
# tables, never as the job itself.
KNN_SCORES_SQL = f"""
WITH imp AS (SELECT *, row_number() OVER () AS log_order FROM ad_impressions),
parted AS (
  SELECT *, row_number() OVER (ORDER BY context_timestamp, instance_id, log_order)
              > count(*) OVER () - ceil({TEST_SHARE} * count(*) OVER ()) AS is_test
  FROM imp),
vals AS (
  SELECT instance_id, log_order, is_trade, is_test,
         {_feature_sql("CASE WHEN {c} <> -1 THEN CAST({c} AS DOUBLE) END AS f{i}", ", ")}
  FROM parted),
stats AS (
  SELECT {_feature_sql("avg(f{i}) AS m{i}, stddev_pop(f{i}) AS s{i}", ", ")}
  FROM vals WHERE NOT is_test),
filled AS (
  SELECT instance_id, log_order, is_trade, is_test,
         {_feature_sql("coalesce(f{i}, m{i}) AS f{i}", ", ")}
  FROM vals, stats),
pairs AS (
  SELECT q.instance_id AS qi, q.log_order AS qo, t.instance_id AS ti, t.log_order AS tlo,
         t.is_trade,
         {_feature_sql("CASE WHEN s{i} > 0 THEN ((q.f{i} - t.f{i}) / s{i}) * ((q.f{i} - t.f{i}) / s{i}) ELSE 0 END", " + ")} AS d2
  FROM filled q, filled t, stats
  WHERE q.is_test AND NOT t.is_test),
ranked AS (
  SELECT qi, qo, is_trade,
         row_number() OVER (PARTITION BY qi, qo ORDER BY d2, ti, tlo) AS r
  FROM pairs)
SELECT qi AS instance_id, CAST(avg(is_trade) AS DOUBLE) AS share
FROM ranked WHERE r <= {NEIGHBOURS} GROUP BY qi, qo"""
