"""Ad conversion jobs over a folder of raw tables holding ``ad_impressions.parquet``.

Impressions carry item, user, context and shop attributes and an ``is_trade``
purchase label.  The jobs here profile and encode the log, split it for
validation, compute split statistics and ranking metrics; model jobs live in
``tessera.plans.ad_models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import minus_one_to_null, row_mean, row_null_count
from tessera.operators.feature_matrix import Layout, encode, learn
from tessera.operators.metrics import roc_auc, roc_points
from tessera.operators.ordering import average_rank, global_position
from tessera.operators.profile import (column_modes, correlation_matrix, describe,
                                       equal_width_histogram, null_profile, sparse_columns,
                                       value_counts)
from tessera.operators.split_stats import (best_gini_thresholds, entropy_table, majority_by,
                                           mark_best)
from tessera.operators.splits import (exact_sample, last_share_holdout, stratified_folds,
                                      stratified_split)
from tessera.session import table_path, work_path
from tessera.sources.ads import (CATEGORICAL_FEATURES, LEVEL_COLUMNS, SCORE_COLUMNS,
                                 SUMMARY_COLUMNS, impression_quarantine, read_raw_impressions,
                                 typed_impressions)

SEED = 42


def impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed impressions (see ``tessera.sources.ads``)."""
    return typed_impressions(raw_impressions(spark, base_dir))


def raw_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw_impressions(spark, table_path(base_dir, "ad_impressions"))


def ad_impressions_ingest(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the typed impressions and a quarantine of rows with a bad label."""
    out_dir = out_dir or work_path(spark, "ad_impressions_ingest")
    raw = raw_impressions(spark, base_dir)
    impression_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed_impressions(raw).write.mode("overwrite").parquet(f"{out_dir}/impressions")
    return spark.read.parquet(f"{out_dir}/impressions")


# --------------------------------------------------------------------------- profiles

def ad_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, missing and present counts of every column of the typed log."""
    return null_profile(impressions(spark, base_dir))


def ad_sparse_columns(spark: SparkSession, base_dir: str, min_share: float = 0.999) -> DataFrame:
    """Columns with fewer present values than ``min_share`` of the rows."""
    return sparse_columns(impressions(spark, base_dir), min_share)


def ad_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each level and score."""
    return describe(impressions(spark, base_dir), SUMMARY_COLUMNS)


def ad_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten equal-width bins of shop service score."""
    return equal_width_histogram(impressions(spark, base_dir), "shop_score_service", 10)


def ad_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of levels, scores and the label."""
    return correlation_matrix(impressions(spark, base_dir), SUMMARY_COLUMNS + ["is_trade"])


def ad_user_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, purchases and conversion rate per user."""
    return impressions(spark, base_dir).groupBy("user_id").agg(
        F.sum("is_trade").cast("bigint").alias("buy"), F.count(F.lit(1)).alias("click")
    ).withColumn("cvr", F.col("buy") / F.col("click"))


def ad_shop_item_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items ranked within each shop by conversion rate (dense, highest first).

    The rank window runs over the aggregated (shop, item) table, one row per
    item, so a hot shop contributes its items, not its impressions.
    """
    items = impressions(spark, base_dir).groupBy("shop_id", "item_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum("is_trade").cast("bigint").alias("buys"))
    items = items.withColumn("item_cvr", F.col("buys") / F.col("clicks"))
    w = Window.partitionBy("shop_id").orderBy(F.desc("item_cvr"))
    return items.withColumn("cvr_rank", F.dense_rank().over(w).cast("int"))


def ad_age_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of user age level, null for missing, most frequent first."""
    return value_counts(impressions(spark, base_dir), "user_age_level", "age_level")


def ad_row_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: missing attributes, and mean and max of the present shop scores."""
    df = impressions(spark, base_dir)
    scores = [F.col(c) for c in SCORE_COLUMNS]
    return df.select("instance_id", row_null_count(SUMMARY_COLUMNS).alias("n_missing"),
                     row_mean(SCORE_COLUMNS).alias("score_mean"),
                     F.greatest(*scores).alias("score_max"))


# --------------------------------------------------------------------------- encoders

def ad_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing levels filled with the column mode (smallest on ties), missing
    shop scores with the column median; statistics from all rows."""
    df = impressions(spark, base_dir)
    modes = column_modes(df, LEVEL_COLUMNS)
    mode_row = modes.groupBy().pivot("column_name", LEVEL_COLUMNS).agg(F.first("mode"))
    medians = df.agg(*[F.median(c).alias(c) for c in SCORE_COLUMNS])
    stats = mode_row.select(*[F.col(c).alias(f"__m_{c}") for c in LEVEL_COLUMNS]) \
        .crossJoin(medians.select(*[F.col(c).alias(f"__m_{c}") for c in SCORE_COLUMNS]))
    filled = df.crossJoin(F.broadcast(stats))
    return filled.select(
        "instance_id",
        *[F.coalesce(F.col(c), F.col(f"__m_{c}").cast("int")).alias(c) for c in LEVEL_COLUMNS],
        *[F.coalesce(F.col(c), F.col(f"__m_{c}")).alias(c) for c in SCORE_COLUMNS])


def ad_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard (population deviation) and min-max scaling of three shop
    scores, and their row-wise L2 normalisation."""
    df = impressions(spark, base_dir)
    cols = {"service": "shop_score_service", "delivery": "shop_score_delivery",
            "description": "shop_score_description"}
    stats = df.agg(*[f(c).alias(f"__{n}_{k}") for k, c in cols.items()
                     for n, f in (("mean", F.avg), ("sd", F.stddev_pop),
                                  ("min", F.min), ("max", F.max))])
    x = df.crossJoin(F.broadcast(stats))
    out = [F.col("instance_id")]
    for k, c in cols.items():
        sd = F.col(f"__sd_{k}")
        out.append(F.when(F.col(c).isNotNull(),
                          F.when(sd > 0, (F.col(c) - F.col(f"__mean_{k}")) / sd).otherwise(0.0))
                   .alias(f"{k}_z"))
    for k, c in cols.items():
        rng = F.col(f"__max_{k}") - F.col(f"__min_{k}")
        out.append(F.when(F.col(c).isNotNull(),
                          F.when(rng > 0, (F.col(c) - F.col(f"__min_{k}")) / rng).otherwise(0.0))
                   .alias(f"{k}_mm"))
    norm = F.sqrt(sum(F.col(c) * F.col(c) for c in cols.values()))
    for k, c in cols.items():
        out.append(F.when(norm > 0, F.col(c) / norm).alias(f"{k}_l2"))
    return x.select(*out)


def ad_level_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """City codes (rank among distinct cities, from 0) and occupation dummies
    with a level for missing occupation."""
    df = impressions(spark, base_dir)
    cities = global_position(df.select("item_city_id").distinct(), ["item_city_id"],
                             name="city_code")
    occ = F.col("user_occupation_id")
    return df.join(cities, "item_city_id", "left").select(
        "instance_id", F.col("city_code").cast("int"),
        *[F.coalesce((occ == v).cast("int"), F.lit(0)).alias(f"occ_{v}")
          for v in (2002, 2003, 2004, 2005)],
        occ.isNull().cast("int").alias("occ_missing"))


def ad_level_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales level in right-closed bins (0,5], (5,10], (10,15], (15,20] as
    1 to 4, and a flag for collection level above 10."""
    df = impressions(spark, base_dir)
    s = F.col("item_sales_level")
    sales_bin = (F.when((s > 0) & (s <= 5), 1).when((s > 5) & (s <= 10), 2)
                  .when((s > 10) & (s <= 15), 3).when((s > 15) & (s <= 20), 4))
    c = F.col("item_collected_level")
    return df.select("instance_id", sales_bin.cast("int").alias("sales_bin"),
                     F.when(c.isNotNull(), (c > 10).cast("int")).alias("collected_high"))


def ad_property_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per impression and token of its property list, the token count and the
    token's index in the sorted vocabulary.

    Counting happens inside each row with no shuffle: the tokens are sorted
    once and each run of equal tokens gives one (term, count).  Only the
    vocabulary is ordered, by the global-order helper.
    """
    df = raw_impressions(spark, base_dir).select("instance_id", "item_property_list")
    tokens = F.expr(r"regexp_extract_all(lower(item_property_list), '[\\p{L}\\p{N}_]{2,}', 0)")
    ordered = df.select("instance_id", F.array_sort(tokens).alias("tokens"))
    n = F.size("tokens")
    # 1-based positions where a run of equal tokens ends.
    ends = ordered.select("instance_id", "tokens", F.when(n > 0, F.filter(
        F.sequence(F.lit(1), n),
        lambda i: (i == n) | (F.element_at("tokens", i) != F.element_at("tokens", i + 1))))
        .alias("ends"))
    counted = ends.select("instance_id", F.explode(F.transform(
        "ends", lambda e, j: F.struct(
            F.element_at("tokens", e).alias("term"),
            (e - F.when(j == 0, F.lit(0)).otherwise(F.element_at("ends", j))).alias("count")))
    ).alias("tc")).select("instance_id", "tc.term", F.col("tc.count").cast("int").alias("count"))
    vocab = global_position(counted.select("term").distinct(), ["term"], name="term_index")
    return counted.join(vocab, "term", "left").select(
        "instance_id", "term", F.col("term_index").cast("int"), "count")


def matrix_layout() -> Layout:
    """What a row of the impression matrix holds, in order."""
    return Layout(
        ("shop_review_positive_rate", "shop_score_service", "shop_score_delivery", "shop_score_description"),
        ("user_gender_id", "user_age_level", "user_occupation_id", "user_star_level", "context_page_id"),
        F.expr(r"regexp_extract_all(lower(item_category_list), '[\\p{L}\\p{N}_]{2,}', 0)"))


def ad_feature_matrix(spark: SparkSession, base_dir: str, encoder_dir: str | None = None) -> DataFrame:
    """Impressions as one sparse matrix: scaled shop scores, user and page levels, category counts.

    Positions and statistics are stored below ``encoder_dir``, so that
    ``feature_matrix.encode`` gives later impressions the same ones.
    """
    encoder_dir, layout = encoder_dir or work_path(spark, "ad_feature_matrix"), matrix_layout()
    rows = raw_impressions(spark, base_dir).select(
        "instance_id", "is_trade", "item_category_list", *[minus_one_to_null(c, "double").alias(c) for c in layout.numbers],
        *[minus_one_to_null(c, "bigint").alias(c) for c in layout.levels])
    learn(rows, layout, encoder_dir)
    return encode(spark, rows, layout, encoder_dir, ["instance_id", "is_trade"])


# --------------------------------------------------------------------------- splits

def _split_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_impressions(spark, base_dir)


def ad_exact_sample(spark: SparkSession, base_dir: str, n: int = 1000,
                    seed: int = SEED) -> DataFrame:
    """A seeded sample of exactly min(n, rows) rows without replacement."""
    return exact_sample(_split_input(spark, base_dir), n, seed).select(
        "instance_id", "user_id", "is_trade")


def ad_stratified_split(spark: SparkSession, base_dir: str, test_share: float = 0.2,
                        seed: int = SEED) -> DataFrame:
    """Train/test tags with exactly ceil(0.2 * c) test rows per class."""
    return stratified_split(_split_input(spark, base_dir).select("instance_id", "is_trade"), "is_trade",
                            test_share, seed, key=["instance_id"]) \
        .select("instance_id", "is_trade", "part")


def ad_fold_assignment(spark: SparkSession, base_dir: str, k: int = 5,
                       seed: int = SEED) -> DataFrame:
    """Five stratified folds; within a class fold sizes differ by at most one."""
    return stratified_folds(_split_input(spark, base_dir).select("instance_id", "is_trade"), "is_trade",
                            k, seed, key=["instance_id"]) \
        .select("instance_id", "is_trade", "fold")


def ad_time_holdout(spark: SparkSession, base_dir: str, test_share: float = 0.1) -> DataFrame:
    """The latest ceil(10%) of impressions by time (then instance id) are 'test'."""
    df = _split_input(spark, base_dir).select("instance_id", "context_timestamp")
    return last_share_holdout(df, ["context_timestamp", "instance_id"], test_share) \
        .select("instance_id", "context_timestamp", "part")


# --------------------------------------------------------------------------- ranking metrics

def ad_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of shop service score against purchases."""
    df = impressions(spark, base_dir).where(F.col("shop_score_service").isNotNull())
    return roc_points(df, "is_trade", "shop_score_service")


def ad_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC of shop service score against purchases, ties counting half."""
    df = impressions(spark, base_dir).where(F.col("shop_score_service").isNotNull())
    return roc_auc(df, "is_trade", "shop_score_service")


def ad_rank_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain mean of three shop scores, and a weighted mean of their average ranks."""
    df = impressions(spark, base_dir).select(
        "instance_id", "shop_score_service",
        "shop_score_delivery", "shop_score_description").dropna(
        subset=["shop_score_service", "shop_score_delivery", "shop_score_description"])
    for c in ("shop_score_service", "shop_score_delivery", "shop_score_description"):
        df = average_rank(df, c, f"__r_{c}")
    return df.select(
        "instance_id",
        ((F.col("shop_score_service") + F.col("shop_score_delivery")
          + F.col("shop_score_description")) / 3.0).alias("mean_score"),
        (0.5 * F.col("__r_shop_score_service") + 0.25 * F.col("__r_shop_score_delivery")
         + 0.25 * F.col("__r_shop_score_description")).alias("rank_score"))


# --------------------------------------------------------------------------- split statistics

def ad_split_entropy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entropy, information gain and gain ratio of each categorical attribute."""
    raw = raw_impressions(spark, base_dir)
    table = entropy_table(raw, CATEGORICAL_FEATURES, "is_trade")
    return mark_best(table, "gain", CATEGORICAL_FEATURES, highest=True).select(
        "feature", "h_label", "h_feature", "gain", "ratio", "best")


def ad_best_gini_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best two-way Gini threshold of each attribute, and the best attribute."""
    raw = raw_impressions(spark, base_dir)
    best = best_gini_thresholds(raw, CATEGORICAL_FEATURES, "is_trade")
    return mark_best(best, "loss", CATEGORICAL_FEATURES, highest=False).select(
        "feature", F.col("threshold").cast("int"), "loss", "best")


def ad_shop_majority_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shop: label counts and the majority label (0 on ties)."""
    return majority_by(raw_impressions(spark, base_dir), "shop_id", "is_trade")


def ad_pearson_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes ranked by signed Pearson correlation with purchase."""
    df = impressions(spark, base_dir)
    corr = correlation_matrix(df, SUMMARY_COLUMNS + ["is_trade"]) \
        .where((F.col("col_b") == "is_trade") & (F.col("col_a") != "is_trade"))
    w = Window.orderBy(F.col("corr").desc_nulls_last(), "col_a")
    return corr.select(F.col("col_a").alias("feature"), F.col("corr").alias("score"),
                       F.row_number().over(w).cast("int").alias("rank"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what several jobs return, over the raw ``ad_impressions``
# view; the tests run it beside the Spark jobs.

_TYPED_SQL = ("imp AS (SELECT instance_id, item_id, user_id, shop_id, item_city_id, "
              "context_timestamp, item_property_list, CAST(is_trade AS INTEGER) AS is_trade, "
              + ", ".join(f"CAST(nullif({c}, -1) AS INTEGER) AS {c}" for c in LEVEL_COLUMNS) + ", "
              + ", ".join(f"CAST(nullif({c}, -1) AS DOUBLE) AS {c}" for c in SCORE_COLUMNS)
              + " FROM ad_impressions WHERE is_trade IN (0, 1))")

USER_CONVERSION_SQL = f"""WITH {_TYPED_SQL}
SELECT user_id, CAST(sum(is_trade) AS BIGINT) AS buy, count(*) AS click,
       sum(is_trade) / count(*) AS cvr FROM imp GROUP BY user_id"""

SHOP_ITEM_RANK_SQL = f"""WITH {_TYPED_SQL},
items AS (SELECT shop_id, item_id, count(*) AS clicks, CAST(sum(is_trade) AS BIGINT) AS buys
          FROM imp GROUP BY shop_id, item_id)
SELECT shop_id, item_id, clicks, buys, buys / clicks AS item_cvr,
       CAST(dense_rank() OVER (PARTITION BY shop_id ORDER BY buys / clicks DESC) AS INTEGER) AS cvr_rank
FROM items"""

AGE_LEVEL_COUNTS_SQL = f"""WITH {_TYPED_SQL},
c AS (SELECT user_age_level AS age_level, count(*) AS n FROM imp GROUP BY 1)
SELECT age_level, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, age_level ASC NULLS LAST) AS INTEGER) AS position
FROM c"""

ROW_MISSING_COUNTS_SQL = f"""WITH {_TYPED_SQL}
SELECT instance_id,
  CAST({' + '.join(f'({c} IS NULL)::INTEGER' for c in SUMMARY_COLUMNS)} AS INTEGER) AS n_missing,
  ({' + '.join(f'coalesce({c}, 0)' for c in SCORE_COLUMNS)})
    / nullif({' + '.join(f'({c} IS NOT NULL)::INTEGER' for c in SCORE_COLUMNS)}, 0) AS score_mean,
  greatest({', '.join(SCORE_COLUMNS)}) AS score_max
FROM imp"""

DESCRIBE_SQL = f"WITH {_TYPED_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM imp"""
    for c in SUMMARY_COLUMNS)

SCORE_HISTOGRAM_SQL = f"""WITH {_TYPED_SQL},
v AS (SELECT shop_score_service AS x FROM imp WHERE shop_score_service IS NOT NULL),
b AS (SELECT min(x) AS mn, max(x) AS mx FROM v),
spine AS (SELECT CAST(i AS INTEGER) AS bin, mn + (i - 1) * (mx - mn) / 10 AS lo,
                 CASE WHEN i = 10 THEN mx ELSE mn + i * (mx - mn) / 10 END AS hi
          FROM b, range(1, 11) t(i)),
binned AS (SELECT CASE WHEN mx = mn THEN 1
                       ELSE least(CAST(floor((x - mn) / ((mx - mn) / 10)) AS INTEGER) + 1, 10) END AS bin
           FROM v, b)
SELECT s.bin, s.lo, s.hi, CAST(count(binned.bin) AS BIGINT) AS count
FROM spine s LEFT JOIN binned ON s.bin = binned.bin GROUP BY s.bin, s.lo, s.hi"""

IMPUTE_SQL = f"""WITH {_TYPED_SQL},
""" + ",\n".join(
    f"""m_{c} AS (SELECT {c} AS v FROM imp WHERE {c} IS NOT NULL GROUP BY {c}
              ORDER BY count(*) DESC, {c} ASC LIMIT 1)""" for c in LEVEL_COLUMNS) + """,
med AS (SELECT """ + ", ".join(f"median({c}) AS {c}" for c in SCORE_COLUMNS) + """ FROM imp)
SELECT instance_id, """ + ", ".join(
    f"coalesce(imp.{c}, (SELECT CAST(v AS INTEGER) FROM m_{c})) AS {c}" for c in LEVEL_COLUMNS) + ", " + ", ".join(
    f"coalesce(imp.{c}, (SELECT {c} FROM med)) AS {c}" for c in SCORE_COLUMNS) + " FROM imp"

_SCALED = {"service": "shop_score_service", "delivery": "shop_score_delivery",
           "description": "shop_score_description"}
SCALED_FEATURES_SQL = f"""WITH {_TYPED_SQL},
s AS (SELECT {', '.join(f'avg({c}) AS mean_{k}, stddev_pop({c}) AS sd_{k}, min({c}) AS min_{k}, max({c}) AS max_{k}' for k, c in _SCALED.items())} FROM imp)
SELECT instance_id,
  {', '.join(f'CASE WHEN {c} IS NOT NULL THEN CASE WHEN sd_{k} > 0 THEN ({c} - mean_{k}) / sd_{k} ELSE 0.0 END END AS {k}_z' for k, c in _SCALED.items())},
  {', '.join(f'CASE WHEN {c} IS NOT NULL THEN CASE WHEN max_{k} - min_{k} > 0 THEN ({c} - min_{k}) / (max_{k} - min_{k}) ELSE 0.0 END END AS {k}_mm' for k, c in _SCALED.items())},
  {', '.join(f'CASE WHEN sqrt({" + ".join(f"{x} * {x}" for x in _SCALED.values())}) > 0 THEN {c} / sqrt({" + ".join(f"{x} * {x}" for x in _SCALED.values())}) END AS {k}_l2' for k, c in _SCALED.items())}
FROM imp, s"""

LEVEL_BINS_SQL = f"""WITH {_TYPED_SQL}
SELECT instance_id,
  CAST(CASE WHEN item_sales_level > 0 AND item_sales_level <= 5 THEN 1
            WHEN item_sales_level > 5 AND item_sales_level <= 10 THEN 2
            WHEN item_sales_level > 10 AND item_sales_level <= 15 THEN 3
            WHEN item_sales_level > 15 AND item_sales_level <= 20 THEN 4 END AS INTEGER) AS sales_bin,
  CAST(CASE WHEN item_collected_level IS NOT NULL THEN (item_collected_level > 10)::INTEGER END AS INTEGER) AS collected_high
FROM imp"""

LEVEL_ENCODING_SQL = f"""WITH {_TYPED_SQL},
cities AS (SELECT item_city_id, CAST(row_number() OVER (ORDER BY item_city_id) - 1 AS INTEGER) AS city_code
           FROM (SELECT DISTINCT item_city_id FROM imp))
SELECT instance_id, city_code,
  {', '.join(f'CAST(coalesce((user_occupation_id = {v})::INTEGER, 0) AS INTEGER) AS occ_{v}' for v in (2002, 2003, 2004, 2005))},
  CAST((user_occupation_id IS NULL)::INTEGER AS INTEGER) AS occ_missing
FROM imp LEFT JOIN cities USING (item_city_id)"""

ROC_AUC_SQL = f"""WITH {_TYPED_SQL},
t AS (SELECT is_trade AS y, shop_score_service AS s FROM imp WHERE shop_score_service IS NOT NULL),
c AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM t GROUP BY s),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM r"""

ROC_CURVE_SQL = f"""WITH {_TYPED_SQL},
t AS (SELECT is_trade AS y, shop_score_service AS s FROM imp WHERE shop_score_service IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM t),
c AS (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM t GROUP BY s),
r AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM c)
SELECT s AS threshold, CASE WHEN n > 0 THEN cn / n END AS fpr, CASE WHEN p > 0 THEN cp / p END AS tpr
FROM r, tot
UNION ALL
SELECT NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM tot"""

RANK_AVERAGE_SQL = f"""WITH {_TYPED_SQL},
k AS (SELECT * FROM imp WHERE shop_score_service IS NOT NULL AND shop_score_delivery IS NOT NULL
      AND shop_score_description IS NOT NULL)
SELECT instance_id,
  (shop_score_service + shop_score_delivery + shop_score_description) / 3.0 AS mean_score,
  0.5 * (rank() OVER (ORDER BY shop_score_service) + (count(*) OVER (PARTITION BY shop_score_service) - 1) / 2.0)
  + 0.25 * (rank() OVER (ORDER BY shop_score_delivery) + (count(*) OVER (PARTITION BY shop_score_delivery) - 1) / 2.0)
  + 0.25 * (rank() OVER (ORDER BY shop_score_description) + (count(*) OVER (PARTITION BY shop_score_description) - 1) / 2.0)
    AS rank_score
FROM k"""

SPLIT_ENTROPY_SQL = "WITH " + ",\n".join(
    f"""f_{c} AS (SELECT '{c}' AS feature, {i} AS ord, {c} AS v, is_trade AS y FROM ad_impressions)"""
    for i, c in enumerate(CATEGORICAL_FEATURES)) + """,
long AS (""" + " UNION ALL ".join(f"SELECT * FROM f_{c}" for c in CATEGORICAL_FEATURES) + """),
tot AS (SELECT feature, ord, count(*) AS t FROM long GROUP BY feature, ord),
hl AS (SELECT feature, -sum((c / t) * log2(c / t)) AS h_label FROM
       (SELECT feature, y, count(*) AS c FROM long GROUP BY feature, y) JOIN tot USING (feature) GROUP BY feature),
hf AS (SELECT feature, -sum((c / t) * log2(c / t)) AS h_feature FROM
       (SELECT feature, v, count(*) AS c FROM long GROUP BY feature, v) JOIN tot USING (feature) GROUP BY feature),
cv AS (SELECT feature, v, y, count(*) AS c, sum(count(*)) OVER (PARTITION BY feature, v) AS cvt
       FROM long GROUP BY feature, v, y),
cond AS (SELECT feature, -sum((c / t) * log2(c / cvt)) AS cond FROM cv JOIN tot USING (feature) GROUP BY feature),
res AS (SELECT feature, ord, h_label, h_feature, h_label - cond AS gain,
        CASE WHEN h_feature > 0 THEN (h_label - cond) / h_feature ELSE 0.0 END AS ratio
        FROM hl JOIN hf USING (feature) JOIN cond USING (feature) JOIN tot USING (feature))
SELECT feature, h_label, h_feature, gain, ratio,
       row_number() OVER (ORDER BY gain DESC, ord) = 1 AS best FROM res"""

BEST_GINI_SPLIT_SQL = "WITH " + ",\n".join(
    f"""f_{c} AS (SELECT '{c}' AS feature, {i} AS ord, {c}::DOUBLE AS v, is_trade AS y FROM ad_impressions)"""
    for i, c in enumerate(CATEGORICAL_FEATURES)) + """,
long AS (""" + " UNION ALL ".join(f"SELECT * FROM f_{c}" for c in CATEGORICAL_FEATURES) + """),
cand AS (SELECT DISTINCT feature, ord, v AS thr FROM long),
sides AS (SELECT c.feature, c.ord, c.thr,
            count(*) FILTER (WHERE l.v < c.thr) AS nl,
            count(*) FILTER (WHERE l.v < c.thr AND l.y = 1) AS nl1,
            count(*) FILTER (WHERE l.v >= c.thr) AS nr,
            count(*) FILTER (WHERE l.v >= c.thr AND l.y = 1) AS nr1
          FROM cand c JOIN long l USING (feature) GROUP BY c.feature, c.ord, c.thr),
loss AS (SELECT feature, ord, thr,
          (CASE WHEN nl > 0 THEN nl / (nl + nr) * 2 * (nl1 / nl) * (1 - nl1 / nl) ELSE 0 END
           + CASE WHEN nr > 0 THEN nr / (nl + nr) * 2 * (nr1 / nr) * (1 - nr1 / nr) ELSE 0 END) AS loss
         FROM sides),
best AS (SELECT feature, ord, arg_min(thr, (loss, thr)) AS threshold, min(loss) AS loss FROM loss GROUP BY feature, ord)
SELECT feature, CAST(threshold AS INTEGER) AS threshold, loss,
       row_number() OVER (ORDER BY loss, ord) = 1 AS best FROM best"""

SHOP_MAJORITY_LABEL_SQL = """
SELECT shop_id, count(*) FILTER (WHERE is_trade = 0) AS n0, count(*) FILTER (WHERE is_trade = 1) AS n1,
       CASE WHEN count(*) FILTER (WHERE is_trade = 1) > count(*) FILTER (WHERE is_trade = 0) THEN 1 ELSE 0 END AS majority
FROM ad_impressions GROUP BY shop_id"""

TIME_HOLDOUT_SQL = """
SELECT instance_id, context_timestamp,
  CASE WHEN row_number() OVER (ORDER BY context_timestamp, instance_id) > count(*) OVER () - ceil(0.1 * count(*) OVER ())
       THEN 'test' ELSE 'train' END AS part
FROM ad_impressions"""

PROPERTY_COUNTS_SQL = r"""
WITH toks AS (SELECT instance_id, unnest(regexp_extract_all(lower(item_property_list), '[\p{L}\p{N}_]{2,}')) AS term,
                     row_number() OVER () AS rid FROM ad_impressions),
c AS (SELECT rid, instance_id, term, CAST(count(*) AS INTEGER) AS count FROM toks GROUP BY rid, instance_id, term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index FROM (SELECT DISTINCT term FROM toks))
SELECT instance_id, term, term_index, count FROM c JOIN vocab USING (term)"""
