"""Density clustering and clustering-agreement scores as Spark jobs.

DBSCAN: points are bucketed into square cells of side ``eps``; a point's
neighbours can only lie in its own or the eight adjacent cells, so candidate
pairs come from an equi-join on cell ids instead of all pairs.  Core points
have at least ``min_points`` neighbours within ``eps`` (themselves included);
clusters are connected components of core points, found by iterative
minimum-label propagation with the working table written out every round;
a border point joins the adjacent cluster with the smallest id; others are
noise (-1).  Cluster ids number clusters from 0 by their smallest point id.

Agreement scores are computed from one contingency table of the two labelings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.files import materialize


def neighbour_pairs(points: DataFrame, key: str, x: str, y: str, eps: float) -> DataFrame:
    """All (a, b) with distance <= eps, including (a, a), via grid cells."""
    cells = points.select(key, x, y, F.floor(F.col(x) / eps).alias("cx"),
                          F.floor(F.col(y) / eps).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = cells.select(F.col(key).alias("a"), F.col(x).alias("ax"), F.col(y).alias("ay"),
                          F.explode(offsets).alias("o")) \
        .select("a", "ax", "ay", (F.floor(F.col("ax") / eps) + F.col("o.dx")).alias("cx"),
                (F.floor(F.col("ay") / eps) + F.col("o.dy")).alias("cy"))
    targets = cells.select(F.col(key).alias("b"), F.col(x).alias("bx"), F.col(y).alias("by"),
                           "cx", "cy")
    pairs = probes.join(targets, ["cx", "cy"])
    dist2 = (F.col("ax") - F.col("bx")) ** 2 + (F.col("ay") - F.col("by")) ** 2
    return pairs.where(dist2 <= eps * eps).select("a", "b")


def dbscan(spark: SparkSession, points: DataFrame, key: str, x: str, y: str, eps: float,
           min_points: int) -> DataFrame:
    """``(key, cluster, is_core)`` for every point.

    Labels spread until none changes.  After each round a point also takes the
    label of the point that its label names, so the reach doubles and the rounds
    grow with the logarithm of a cluster's length.
    """
    pairs = materialize(neighbour_pairs(points, key, x, y, eps), work_path(spark, "dbscan_pairs"))
    degree = pairs.groupBy(F.col("a").alias(key)).agg(F.count(F.lit(1)).alias("degree"))
    core = degree.where(F.col("degree") >= min_points).select(key)
    core_ids = core.select(F.col(key).alias("a"))
    edges = pairs.join(core_ids, "a").join(core_ids.withColumnRenamed("a", "b"), "b") \
        .where(F.col("a") != F.col("b"))
    edges = materialize(edges, work_path(spark, "dbscan_core_edges"))
    labels = materialize(core.select(F.col(key).alias("v"), F.col(key).alias("label")),
                         work_path(spark, "dbscan_labels"))
    while True:
        incoming = edges.join(labels.withColumnRenamed("v", "a"), "a") \
            .groupBy(F.col("b").alias("v")).agg(F.min("label").alias("nl"))
        updated = labels.join(incoming, "v", "left").select(
            "v", F.least("label", F.coalesce("nl", "label")).alias("label"),
            (F.coalesce(F.col("nl"), F.col("label")) < F.col("label")).alias("changed"))
        updated = materialize(updated, work_path(spark, "dbscan_labels"))
        if updated.where("changed").limit(1).count() == 0:
            break
        named = updated.select(F.col("v").alias("label"), F.col("label").alias("further"))
        labels = materialize(updated.join(named, "label").select("v", F.col("further").alias("label")),
                             work_path(spark, "dbscan_labels"))
    numbering = labels.select("label").distinct().withColumn(
        "cluster", (F.dense_rank().over(Window.orderBy("label")) - 1).cast("int"))
    core_cluster = labels.join(numbering, "label").select(F.col("v").alias(key), "cluster")
    border = (pairs.join(core_cluster.withColumnRenamed(key, "b"), "b")
                   .groupBy(F.col("a").alias(key)).agg(F.min("cluster").alias("bc")))
    out = points.select(key).join(core_cluster, key, "left").join(border, key, "left")
    return out.select(key, F.coalesce("cluster", "bc", F.lit(-1)).cast("int").alias("cluster"),
                      F.col("cluster").isNotNull().alias("is_core"))


def cluster_summary(assigned: DataFrame, cluster: str = "cluster",
                    core: str = "is_core") -> DataFrame:
    """Core and non-core members per cluster, with the number of clusters
    other than noise (-1) repeated on every row."""
    per = assigned.groupBy(cluster).agg(F.count_if(F.col(core)).alias("core"),
                                        F.count_if(~F.col(core)).alias("non_core"))
    n = F.count_if(F.col(cluster) != -1).over(Window.partitionBy())
    return per.select(F.col(cluster).cast("int").alias("cluster"), "core", "non_core",
                      n.cast("int").alias("n_clusters"))


def log_factorial(n: Column) -> Column:
    """ln(n!) for a whole-number column: exact sum below 10, Stirling series above."""
    nd = n.cast("double")
    exact = F.aggregate(F.sequence(F.lit(1), F.greatest(n.cast("int"), F.lit(1))),
                        F.lit(0.0), lambda acc, k: acc + F.log(k.cast("double")))
    stirling = (nd * F.log(nd) - nd + 0.5 * F.log(2 * math.pi * nd) + 1 / (12 * nd)
                - 1 / (360 * nd * nd * nd) + 1 / (1260 * F.pow(nd, 5)))
    return F.when(n <= 1, F.lit(0.0)).when(n < 10, exact).otherwise(stirling)


def agreement_scores(df: DataFrame, truth: str, labels: str) -> DataFrame:
    """Homogeneity, completeness, V-measure, adjusted Rand index and adjusted
    mutual information (normalised by the larger entropy), natural logs.

    The expected mutual information sums hypergeometric terms, one row per
    possible cell count, exploded from the contingency margins.
    """
    cont = df.groupBy(F.col(truth).alias("c"), F.col(labels).alias("k")).agg(
        F.count(F.lit(1)).alias("nij"))
    a = cont.groupBy("c").agg(F.sum("nij").alias("ai"))
    b = cont.groupBy("k").agg(F.sum("nij").alias("bj"))
    tot = cont.agg(F.sum("nij").alias("N"))
    n = F.col("N").cast("double")

    def comb2(c: str) -> Column:
        return F.col(c).cast("double") * (F.col(c) - 1) / 2

    ha = a.crossJoin(tot).agg((-F.sum(F.col("ai") / n * F.log(F.col("ai") / n))).alias("hc"),
                              F.sum(comb2("ai")).alias("sa"), F.count(F.lit(1)).alias("ka"))
    hb = b.crossJoin(tot).agg((-F.sum(F.col("bj") / n * F.log(F.col("bj") / n))).alias("hk"),
                              F.sum(comb2("bj")).alias("sb"), F.count(F.lit(1)).alias("kb"))
    cells = cont.join(a, "c").join(b, "k").crossJoin(tot)
    cell_stats = cells.agg(
        (-F.sum(F.col("nij") / n * F.log(F.col("nij") / F.col("bj")))).alias("hc_k"),
        (-F.sum(F.col("nij") / n * F.log(F.col("nij") / F.col("ai")))).alias("hk_c"),
        F.sum(F.col("nij") / n * F.log(n * F.col("nij") / (F.col("ai") * F.col("bj"))))
        .alias("mi"),
        F.sum(comb2("nij")).alias("sij"))
    # Expected mutual information under the hypergeometric model.
    margins = a.crossJoin(b).crossJoin(tot)
    lo = F.greatest(F.lit(1), F.col("ai") + F.col("bj") - F.col("N"))
    hi = F.least(F.col("ai"), F.col("bj"))
    terms = margins.where(hi >= lo).select("ai", "bj", "N", F.explode(F.sequence(lo, hi))
                                           .alias("m"))
    lf = log_factorial
    log_p = (lf(F.col("ai")) + lf(F.col("bj")) + lf(F.col("N") - F.col("ai"))
             + lf(F.col("N") - F.col("bj")) - lf(F.col("N")) - lf(F.col("m"))
             - lf(F.col("ai") - F.col("m")) - lf(F.col("bj") - F.col("m"))
             - lf(F.col("N") - F.col("ai") - F.col("bj") + F.col("m")))
    emi = terms.agg(F.sum(F.col("m") / F.col("N") * F.log(
        F.col("N") * F.col("m") / (F.col("ai") * F.col("bj"))) * F.exp(log_p)).alias("emi"))
    s = ha.crossJoin(hb).crossJoin(cell_stats).crossJoin(emi).crossJoin(tot)
    h = F.when(F.col("hc") == 0, 1.0).otherwise(1 - F.col("hc_k") / F.col("hc"))
    c = F.when(F.col("hk") == 0, 1.0).otherwise(1 - F.col("hk_c") / F.col("hk"))
    expected = F.col("sa") * F.col("sb") / (n * (n - 1) / 2)
    max_index = (F.col("sa") + F.col("sb")) / 2
    ari = F.when(max_index == expected, 1.0).otherwise(
        (F.col("sij") - expected) / (max_index - expected))
    denom = F.greatest("hc", "hk") - F.coalesce(F.col("emi"), F.lit(0.0))
    ami = F.when((F.col("ka") == 1) & (F.col("kb") == 1), 1.0) \
        .when(F.abs(denom) < 1e-15, 0.0) \
        .otherwise((F.col("mi") - F.coalesce(F.col("emi"), F.lit(0.0))) / denom)
    return s.select(h.alias("homogeneity"), c.alias("completeness"),
                    F.when(h + c > 0, 2 * h * c / (h + c)).otherwise(0.0).alias("v_measure"),
                    ari.alias("ari"), ami.alias("ami"))
