"""Shop density clusters and clustering agreement on the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.clustering import agreement_scores, cluster_summary, dbscan
from tessera.plans.ads import impressions, raw_impressions

EPS = 0.3
MIN_POINTS = 10


def shop_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """One point per shop: its first present review rate and service score by
    instance id, both standardised over shops (population deviation)."""
    imp = impressions(spark, base_dir)
    first = imp.groupBy("shop_id").agg(
        F.min_by("shop_review_positive_rate",
                 F.when(F.col("shop_review_positive_rate").isNotNull(), F.col("instance_id")))
        .alias("rate"),
        F.min_by("shop_score_service",
                 F.when(F.col("shop_score_service").isNotNull(), F.col("instance_id")))
        .alias("service")).dropna(subset=["rate", "service"])
    st = first.agg(F.avg("rate").alias("mr"), F.stddev_pop("rate").alias("sr"),
                   F.avg("service").alias("ms"), F.stddev_pop("service").alias("ss"))
    z = first.crossJoin(F.broadcast(st))
    return z.select("shop_id",
                    F.when(F.col("sr") > 0, (F.col("rate") - F.col("mr")) / F.col("sr"))
                     .otherwise(0.0).alias("x"),
                    F.when(F.col("ss") > 0, (F.col("service") - F.col("ms")) / F.col("ss"))
                     .otherwise(0.0).alias("y"))


def ad_shop_density_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """DBSCAN (eps 0.3, 10 points) of shops by standardised review and service scores."""
    return dbscan(spark, shop_points(spark, base_dir), "shop_id", "x", "y", EPS, MIN_POINTS)


def ad_cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Core and non-core members of each density cluster, and the cluster count."""
    return cluster_summary(ad_shop_density_clusters(spark, base_dir))


def ad_cluster_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of purchase labels with price levels (-1 its own label)."""
    return agreement_scores(raw_impressions(spark, base_dir), "is_trade", "item_price_level")
