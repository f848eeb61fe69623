"""Coupon-redemption jobs over a folder of raw tables.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds
``coupon_log.parquet`` (receipts and purchases) and, for scoring,
``coupon_offers.parquet``.  Each returns a DataFrame; jobs that persist tables
write them below the session's shared checkpoint folder.

The default windows follow the original competition setup: history before
2016-05-16, target receipts from 2016-05-16 to 2016-06-15 inclusive, and a
redemption counted when the coupon is used within 15 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.coupon_features import (history_rows, merchant_features,
                                               pair_features, target_rows, training_rows,
                                               user_features, window_of, with_labels,
                                               with_row_features)
from tessera.operators.metrics import grouped_auc
from tessera.operators.point_in_time import receipt_history
from tessera.operators.profile import text_profile
from tessera.session import table_path, work_path
from tessera.sources.coupons import (CANONICAL_LOG_COLUMNS, CANONICAL_OFFER_COLUMNS, cleaned_text,
                                     coupon_quarantine, keep_where, log_rules, parse_coupon_rows,
                                     read_raw_coupon_log,
                                     read_raw_offers, valid_coupon_log, valid_offers,
                                     with_stable_row_id)
from tessera.sources.files import materialize, read_json_lines, write_json_lines

CUTOFF = "2016-05-16"
TARGET_END = "2016-06-15"


def coupon_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the raw coupon log, typed; repeated rows kept."""
    return valid_coupon_log(read_raw_coupon_log(spark, table_path(base_dir, "coupon_log")))


def shared_coupon_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid log written once to the shared folder, for jobs that read it
    in several branches (history, target, each feature table): the raw text is
    parsed and validated once instead of once per branch."""
    return materialize(coupon_log(spark, base_dir), work_path(spark, "coupon_log_valid"))


def coupon_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows of the raw offers to score, typed; repeated rows kept."""
    return valid_offers(read_raw_offers(spark, table_path(base_dir, "coupon_offers")))


# --------------------------------------------------------------------------- ingest

def coupon_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw log into a canonical table plus a quarantine.

    Row ids come from each row's file and position, so they are assigned
    before any split and survive reruns.  Writes ``canonical`` and
    ``quarantine`` Parquet folders and returns the canonical table read back.
    """
    out_dir = out_dir or work_path(spark, "coupon_log_ingest")
    raw = read_raw_coupon_log(spark, table_path(base_dir, "coupon_log"))
    raw = with_stable_row_id(spark, raw)
    parsed = parse_coupon_rows(raw, has_use_date=True)
    (keep_where(parsed, F.col("reason").isNotNull())
           .select(*[c for c in raw.columns], "reason")
           .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    canonical = keep_where(parsed, F.col("reason").isNull()).select(
        "user_id", "merchant_id", F.col("__coupon_id").alias("coupon_id"),
        F.col("__discount_spec").alias("discount_spec"), F.col("__distance").alias("distance"),
        F.col("__date_received").alias("date_received"),
        F.col("__date_used").alias("date_used"), "ingest_ts", "row_id")
    canonical.write.mode("overwrite").parquet(f"{out_dir}/canonical")
    return spark.read.parquet(f"{out_dir}/canonical")


def coupon_offer_ingest(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Validate the raw offers into a canonical table plus a quarantine."""
    out_dir = out_dir or work_path(spark, "coupon_offer_ingest")
    raw = read_raw_offers(spark, table_path(base_dir, "coupon_offers"))
    coupon_quarantine(raw, has_use_date=False).write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine")
    valid_offers(raw).select(*CANONICAL_OFFER_COLUMNS).write.mode("overwrite") \
        .parquet(f"{out_dir}/canonical")
    return spark.read.parquet(f"{out_dir}/canonical")


# --------------------------------------------------------------------------- profiling

def coupon_log_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw log, before loading: missing, malformed and distinct
    values and the most frequent one (of equally frequent ones the first)."""
    return text_profile(cleaned_text(read_raw_coupon_log(spark, table_path(base_dir, "coupon_log"))), log_rules())


def coupon_discount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, rate, spend threshold and saving of each distinct discount text."""
    specs = coupon_log(spark, base_dir).select("discount_spec").distinct()
    return with_row_features(specs.withColumn("date_received", F.lit(None).cast("date"))
                             .withColumn("distance", F.lit(None).cast("int"))).select(
        "discount_spec", "discount_type", "discount_rate", "discount_man", "discount_jian")


def coupon_row_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid log row with its fourteen row-level predictors."""
    return with_row_features(coupon_log(spark, base_dir)).select(
        "user_id", "merchant_id", "coupon_id", "date_received", "date_used",
        "discount_rate", "discount_type", "discount_man", "discount_jian", "distance",
        "weekday", "weekday_type", *[f"weekday_{k}" for k in range(1, 8)])


def coupon_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid log row labelled -1 (no coupon), 0 (not redeemed within 15
    days) or 1 (redeemed within 15 days, use before receipt included)."""
    return with_labels(coupon_log(spark, base_dir)).select(
        "user_id", "merchant_id", "coupon_id", "date_received", "date_used",
        "delay_days", "label")


def coupon_purchase_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts for the four combinations of coupon received and purchase made."""
    counts = coupon_log(spark, base_dir).groupBy(
        F.col("date_received").isNotNull().alias("has_coupon"),
        F.col("date_used").isNotNull().alias("has_purchase")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    grid = spark.createDataFrame([(a, b) for a in (False, True) for b in (False, True)],
                                 "has_coupon boolean, has_purchase boolean")
    return (grid.join(counts, ["has_coupon", "has_purchase"], "left")
                .select("has_coupon", "has_purchase",
                        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def coupon_date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last receipt date and purchase date."""
    return coupon_log(spark, base_dir).agg(
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
        F.min("date_used").alias("first_used"), F.max("date_used").alias("last_used"))


def daily_redemption(log: DataFrame) -> DataFrame:
    """Per receipt day: coupons received, those used at any delay, and the share."""
    return (log.where(F.col("date_received").isNotNull())
               .groupBy("date_received")
               .agg(F.count(F.lit(1)).alias("received"),
                    F.count("date_used").alias("used"))
               .withColumn("ratio", F.col("used") / F.col("received")))


def coupon_daily_redemption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per receipt day, keyed by date: received, used and their ratio."""
    return daily_redemption(coupon_log(spark, base_dir))


def coupon_purchase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per user and per merchant, stacked as ``(level, id, purchases)``."""
    bought = shared_coupon_log(spark, base_dir).where(F.col("date_used").isNotNull())
    users = bought.groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("purchases")).select(F.lit("user").alias("level"), "id",
                                                       "purchases")
    merchants = bought.groupBy(F.col("merchant_id").alias("id")).agg(
        F.count(F.lit(1)).alias("purchases")).select(F.lit("merchant").alias("level"), "id",
                                                       "purchases")
    return users.unionByName(merchants)


def coupon_history_target_split(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF,
                                end: str = TARGET_END, inclusive: bool = True) -> DataFrame:
    """Each valid row tagged 'history', 'target' or 'neither'."""
    return coupon_log(spark, base_dir).select(
        "user_id", "merchant_id", "coupon_id", "date_received", "date_used",
        window_of(cutoff, end, inclusive).alias("window"))


def coupon_user_features(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ten history features per user from rows known before the cutoff."""
    return user_features(history_rows(shared_coupon_log(spark, base_dir), cutoff))


def coupon_merchant_features(spark: SparkSession, base_dir: str,
                             cutoff: str = CUTOFF) -> DataFrame:
    """Nine history features per merchant from rows known before the cutoff."""
    return merchant_features(history_rows(coupon_log(spark, base_dir), cutoff))


def coupon_pair_features(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Seven history features per user and merchant pair."""
    return pair_features(history_rows(coupon_log(spark, base_dir), cutoff))


def coupon_training_rows(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF,
                         end: str = TARGET_END) -> DataFrame:
    """Target-window rows with label and the 40 predictors from history."""
    return training_rows(shared_coupon_log(spark, base_dir), cutoff, end)


def coupon_receipt_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every coupon receipt with its label and what was known of its user and
    merchant before that day; nothing learnt on the day or later counts."""
    return receipt_history(shared_coupon_log(spark, base_dir))


def coupon_unseen_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and merchants among the offers that never occur in the log."""
    log = shared_coupon_log(spark, base_dir)
    offers = materialize(coupon_offers(spark, base_dir), work_path(spark, "coupon_offers_valid"))
    parts = []
    for kind, key in (("user", "user_id"), ("merchant", "merchant_id")):
        counts = offers.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("offer_rows"))
        known = log.select(F.col(key).alias("id")).distinct()
        parts.append(counts.join(known, "id", "left_anti")
                           .select(F.lit(kind).alias("kind"), "id", "offer_rows"))
    return parts[0].unionByName(parts[1])


def coupon_grouped_auc_baseline(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF,
                                end: str = TARGET_END) -> DataFrame:
    """Per-coupon AUC of the fixed score -(distance, unknown as 11) on target rows."""
    target = with_labels(target_rows(coupon_log(spark, base_dir), cutoff, end))
    scored = (target.where(F.col("coupon_id").isNotNull())
                    .withColumn("score", -F.coalesce(F.col("distance"), F.lit(11))))
    return grouped_auc(scored, "coupon_id", "label", "score")


# --------------------------------------------------------------------------- approximate

def coupon_merchant_reach_approx(spark: SparkSession, base_dir: str,
                                 rsd: float = 0.01, exact_below: int = 150) -> DataFrame:
    """Approximate distinct users per merchant (HyperLogLog++), exact for small
    merchants.

    Sketches answer for large merchants in one aggregate with partial
    aggregation, so a hot merchant costs no more than any other.  Merchants
    whose estimate is small are recounted exactly from their own rows, which
    removes the sketch's collision error where it matters most.
    """
    log = materialize(coupon_log(spark, base_dir).select("merchant_id", "user_id"),
                      work_path(spark, "coupon_merchant_users"))
    approx = log.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).alias("__approx"))
    small = approx.where(F.col("__approx") <= exact_below).select("merchant_id")
    exact = (log.join(small, "merchant_id", "left_semi")
                .groupBy("merchant_id").agg(F.count_distinct("user_id").alias("__exact")))
    return (approx.join(exact, "merchant_id", "left")
                  .select("merchant_id", "rows",
                          F.coalesce("__exact", "__approx").cast("bigint").alias("users_approx")))


def coupon_delay_quantiles_approx(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of receipt-to-use delay per merchant.

    ``percentile_approx`` keeps a bounded sketch per merchant (rank error at
    most n / accuracy) and returns values that occur in the data.
    """
    log = coupon_log(spark, base_dir)
    delays = log.where(F.col("date_received").isNotNull() & F.col("date_used").isNotNull()) \
        .select("merchant_id", F.datediff("date_used", "date_received").alias("delay"))
    q = F.percentile_approx("delay", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = delays.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("merchant_id", "n", *[F.col("__q")[i].cast("int").alias(name)
                                            for i, name in enumerate(["q25", "q50", "q75", "q90"])])


# --------------------------------------------------------------------------- sinks

def coupon_scores_json_export(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the daily redemption table as JSON Lines and read it back."""
    out_dir = out_dir or work_path(spark, "daily_redemption_json")
    table = coupon_daily_redemption(spark, base_dir)
    write_json_lines(table, out_dir)
    return read_json_lines(spark, out_dir, table.schema)


__all__ = [name for name in dir() if name.startswith("coupon_")] + [
    "CANONICAL_LOG_COLUMNS", "daily_redemption"]


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what several jobs return, over the raw tables registered
# as views under their own names.  The tests run it beside the Spark jobs.

def _token_sql(c: str, number: bool = True) -> str:
    # Trim space, tab, line feed, carriage return, form feed and vertical tab.
    trimmed = f"trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    value = rf"regexp_replace({trimmed}, '\.0$', '')" if number else trimmed
    return f"(CASE WHEN lower({trimmed}) IN ('', 'null') THEN NULL ELSE {value} END)"


def _valid_rows_sql(table: str, with_use_date: bool) -> str:
    use_tok = f", {_token_sql('date')} AS u_tok" if with_use_date else ""
    use_parse = (", CASE WHEN regexp_full_match(u_tok, '[0-9]{8}') "
                 "THEN CAST(try_strptime(u_tok, '%Y%m%d') AS DATE) END AS date_used"
                 if with_use_date else "")
    use_check = ("AND NOT (u_tok IS NOT NULL AND date_used IS NULL) " if with_use_date else "")
    extra = ", date_used, ingest_ts" if with_use_date else ""
    return f"""
tok AS (
  SELECT user_id, merchant_id{', ingest_ts' if with_use_date else ''},
         {_token_sql('coupon_id')} AS c_tok, {_token_sql('discount_rate', False)} AS d_tok,
         {_token_sql('distance')} AS s_tok, {_token_sql('date_received')} AS r_tok{use_tok}
  FROM {table}),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_tok, '[0-9]+') THEN TRY_CAST(c_tok AS BIGINT) END AS coupon_id,
    CASE WHEN regexp_full_match(s_tok, '[0-9]+') AND TRY_CAST(s_tok AS INTEGER) BETWEEN 0 AND 10
         THEN TRY_CAST(s_tok AS INTEGER) END AS distance,
    CASE WHEN regexp_full_match(r_tok, '[0-9]{{8}}')
         THEN CAST(try_strptime(r_tok, '%Y%m%d') AS DATE) END AS date_received
    {use_parse},
    coalesce((regexp_full_match(d_tok, '[0-9]+:[0-9]+')
              AND TRY_CAST(split_part(d_tok, ':', 1) AS INTEGER) > 0
              AND TRY_CAST(split_part(d_tok, ':', 2) AS INTEGER)
                  <= TRY_CAST(split_part(d_tok, ':', 1) AS INTEGER))
          OR (regexp_full_match(d_tok, '[0-9]+\\.?[0-9]*|\\.[0-9]+')
              AND TRY_CAST(d_tok AS DOUBLE) > 0 AND TRY_CAST(d_tok AS DOUBLE) <= 1), false) AS d_ok
  FROM tok),
valid_{table} AS (
  SELECT user_id, merchant_id, coupon_id, d_tok AS discount_spec, distance, date_received{extra}
  FROM parsed
  WHERE NOT (c_tok IS NOT NULL AND coupon_id IS NULL)
    AND NOT (d_tok IS NOT NULL AND NOT d_ok)
    AND NOT (s_tok IS NOT NULL AND distance IS NULL)
    AND NOT (r_tok IS NOT NULL AND date_received IS NULL)
    {use_check}AND NOT (c_tok IS NOT NULL AND (d_tok IS NULL OR r_tok IS NULL)))"""


VALID_COUPON_LOG_SQL = _valid_rows_sql("coupon_log", True).replace("valid_coupon_log", "valid")
VALID_OFFERS_SQL = (_valid_rows_sql("coupon_offers", False)
                    .replace("tok AS (", "otok AS (", 1).replace("FROM tok)", "FROM otok)")
                    .replace("parsed AS (", "oparsed AS (", 1)
                    .replace("FROM parsed\n", "FROM oparsed\n")
                    .replace("valid_coupon_offers", "valid_offers"))

LABELS_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT user_id, merchant_id, coupon_id, date_received, date_used,
       CAST(date_used - date_received AS INTEGER) AS delay_days,
       CAST(CASE WHEN date_received IS NULL THEN -1
                 WHEN date_used IS NOT NULL AND date_used - date_received <= 15 THEN 1
                 ELSE 0 END AS INTEGER) AS label
FROM valid""")

_DISCOUNT_SQL = """
  CASE WHEN discount_spec IS NULL THEN 1.0
       WHEN contains(discount_spec, ':')
       THEN 1.0 - CAST(split_part(discount_spec, ':', 2) AS DOUBLE)
                  / CAST(split_part(discount_spec, ':', 1) AS DOUBLE)
       ELSE CAST(discount_spec AS DOUBLE) END AS discount_rate,
  CAST(CASE WHEN discount_spec IS NULL THEN NULL
            WHEN contains(discount_spec, ':') THEN 1 ELSE 0 END AS INTEGER) AS discount_type,
  CAST(CASE WHEN contains(discount_spec, ':') THEN CAST(split_part(discount_spec, ':', 1) AS INTEGER)
            ELSE 0 END AS INTEGER) AS discount_man,
  CAST(CASE WHEN contains(discount_spec, ':') THEN CAST(split_part(discount_spec, ':', 2) AS INTEGER)
            ELSE 0 END AS INTEGER) AS discount_jian"""

DISCOUNT_FEATURES_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """,
specs AS (SELECT DISTINCT discount_spec FROM valid)
SELECT discount_spec, discount_type, discount_rate, discount_man, discount_jian FROM (
  SELECT discount_spec, """ + _DISCOUNT_SQL + """ FROM specs)""")

_WEEKDAY_SQL = """
  CAST(isodow(date_received) AS INTEGER) AS weekday,
  CAST(coalesce(CASE WHEN isodow(date_received) >= 6 THEN 1 ELSE 0 END, 0) AS INTEGER) AS weekday_type,
""" + ",\n".join(f"  CAST(coalesce(CASE WHEN isodow(date_received) = {k} THEN 1 ELSE 0 END, 0) "
                 f"AS INTEGER) AS weekday_{k}" for k in range(1, 8))

ROW_FEATURES_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT user_id, merchant_id, coupon_id, date_received, date_used, """ + _DISCOUNT_SQL + """,
  CAST(coalesce(distance, -1) AS INTEGER) AS distance, """ + _WEEKDAY_SQL + """
FROM valid""")

PURCHASE_MATRIX_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """,
grid AS (SELECT * FROM (VALUES (false), (true)) a(has_coupon), (VALUES (false), (true)) b(has_purchase)),
counts AS (SELECT date_received IS NOT NULL AS has_coupon, date_used IS NOT NULL AS has_purchase,
                  count(*) AS n FROM valid GROUP BY 1, 2)
SELECT g.has_coupon, g.has_purchase, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM grid g LEFT JOIN counts c USING (has_coupon, has_purchase)""")

DATE_COVERAGE_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT min(date_received) AS first_received, max(date_received) AS last_received,
       min(date_used) AS first_used, max(date_used) AS last_used FROM valid""")

DAILY_REDEMPTION_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT date_received, count(*) AS received, count(date_used) AS used,
       count(date_used) / count(*) AS ratio
FROM valid WHERE date_received IS NOT NULL GROUP BY date_received""")

PURCHASE_COUNTS_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT 'user' AS level, user_id AS id, count(*) AS purchases FROM valid
WHERE date_used IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'merchant' AS level, merchant_id AS id, count(*) AS purchases FROM valid
WHERE date_used IS NOT NULL GROUP BY merchant_id""")

HISTORY_TARGET_SPLIT_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT user_id, merchant_id, coupon_id, date_received, date_used,
  CASE WHEN coalesce(date_used, date_received) < DATE '2016-05-16' THEN 'history'
       WHEN date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15' THEN 'target'
       ELSE 'neither' END AS "window"
FROM valid""")

_HISTORY_SQL = """,
history AS (SELECT * FROM valid
            WHERE coalesce(date_used, date_received) < DATE '2016-05-16')"""

_USER_FEATURES_BODY = """
users AS (
  SELECT user_id,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS u_coupon_count,
    count(*) FILTER (WHERE date_used IS NOT NULL) AS u_buy_count,
    count(*) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL) AS u_buy_with_coupon,
    count(DISTINCT merchant_id) FILTER (WHERE date_used IS NOT NULL) AS u_merchant_count,
    CAST(coalesce(min(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0) AS INTEGER) AS u_min_distance,
    CAST(coalesce(max(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0) AS INTEGER) AS u_max_distance,
    coalesce(avg(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0.0) AS u_mean_distance,
    coalesce(CAST(median(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL) AS DOUBLE), 0.0) AS u_median_distance
  FROM {src} GROUP BY user_id),
user_features AS (
  SELECT *, coalesce(u_buy_with_coupon / nullif(u_coupon_count, 0), 0.0) AS u_use_coupon_rate,
            coalesce(u_buy_with_coupon / nullif(u_buy_count, 0), 0.0) AS u_buy_with_coupon_rate
  FROM users)"""

_MERCHANT_FEATURES_BODY = """
merchants AS (
  SELECT merchant_id,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS m_coupon_count,
    count(*) FILTER (WHERE date_used IS NOT NULL) AS m_sale_count,
    count(*) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL) AS m_sale_with_coupon,
    CAST(coalesce(min(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0) AS INTEGER) AS m_min_distance,
    CAST(coalesce(max(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0) AS INTEGER) AS m_max_distance,
    coalesce(avg(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL), 0.0) AS m_mean_distance,
    coalesce(CAST(median(distance) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL) AS DOUBLE), 0.0) AS m_median_distance
  FROM history GROUP BY merchant_id),
merchant_features AS (
  SELECT *, coalesce(m_sale_with_coupon / nullif(m_coupon_count, 0), 0.0) AS m_coupon_use_rate,
            coalesce(m_sale_with_coupon / nullif(m_sale_count, 0), 0.0) AS m_sale_with_coupon_rate
  FROM merchants)"""

_PAIR_FEATURES_BODY = """
pairs AS (
  SELECT user_id, merchant_id, count(*) AS um_count,
    count(*) FILTER (WHERE date_used IS NOT NULL) AS um_buy_count,
    count(*) FILTER (WHERE date_received IS NOT NULL) AS um_coupon_count,
    count(*) FILTER (WHERE date_received IS NOT NULL AND date_used IS NOT NULL) AS um_buy_with_coupon
  FROM history GROUP BY user_id, merchant_id),
pair_features AS (
  SELECT *, coalesce(um_buy_count / nullif(um_count, 0), 0.0) AS um_buy_rate,
            coalesce(um_buy_with_coupon / nullif(um_coupon_count, 0), 0.0) AS um_coupon_use_rate,
            coalesce(um_buy_with_coupon / nullif(um_buy_count, 0), 0.0) AS um_buy_with_coupon_rate
  FROM pairs)"""

USER_FEATURES_SQL = ("WITH " + VALID_COUPON_LOG_SQL + _HISTORY_SQL + ","
                     + _USER_FEATURES_BODY.format(src="history") + """
SELECT user_id, u_coupon_count, u_buy_count, u_buy_with_coupon, u_merchant_count, u_min_distance,
       u_max_distance, u_mean_distance, u_median_distance, u_use_coupon_rate, u_buy_with_coupon_rate
FROM user_features""")

MERCHANT_FEATURES_SQL = ("WITH " + VALID_COUPON_LOG_SQL + _HISTORY_SQL + ","
                         + _MERCHANT_FEATURES_BODY + """
SELECT merchant_id, m_coupon_count, m_sale_count, m_sale_with_coupon, m_min_distance,
       m_max_distance, m_mean_distance, m_median_distance, m_coupon_use_rate,
       m_sale_with_coupon_rate
FROM merchant_features""")

PAIR_FEATURES_SQL = ("WITH " + VALID_COUPON_LOG_SQL + _HISTORY_SQL + "," + _PAIR_FEATURES_BODY + """
SELECT user_id, merchant_id, um_count, um_buy_count, um_coupon_count, um_buy_with_coupon,
       um_buy_rate, um_coupon_use_rate, um_buy_with_coupon_rate
FROM pair_features""")

TRAINING_ROWS_SQL = ("WITH " + VALID_COUPON_LOG_SQL + _HISTORY_SQL + ","
                     + _USER_FEATURES_BODY.format(src="history") + ","
                     + _MERCHANT_FEATURES_BODY + "," + _PAIR_FEATURES_BODY + """,
target AS (
  SELECT user_id, merchant_id, coupon_id, date_received, date_used,
    CAST(CASE WHEN date_used IS NOT NULL AND date_used - date_received <= 15 THEN 1 ELSE 0 END AS INTEGER) AS label,
    """ + _DISCOUNT_SQL + """,
    CAST(coalesce(distance, -1) AS INTEGER) AS distance, """ + _WEEKDAY_SQL + """
  FROM valid WHERE date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15')
SELECT t.user_id, t.merchant_id, t.coupon_id, t.date_received, t.date_used, t.label,
  t.discount_rate, t.discount_type, t.discount_man, t.discount_jian, t.distance, t.weekday,
  t.weekday_type, t.weekday_1, t.weekday_2, t.weekday_3, t.weekday_4, t.weekday_5, t.weekday_6,
  t.weekday_7,
  coalesce(u.u_coupon_count, 0) AS u_coupon_count, coalesce(u.u_buy_count, 0) AS u_buy_count,
  coalesce(u.u_buy_with_coupon, 0) AS u_buy_with_coupon,
  coalesce(u.u_merchant_count, 0) AS u_merchant_count,
  coalesce(u.u_min_distance, 0) AS u_min_distance, coalesce(u.u_max_distance, 0) AS u_max_distance,
  coalesce(u.u_mean_distance, 0.0) AS u_mean_distance,
  coalesce(u.u_median_distance, 0.0) AS u_median_distance,
  coalesce(u.u_use_coupon_rate, 0.0) AS u_use_coupon_rate,
  coalesce(u.u_buy_with_coupon_rate, 0.0) AS u_buy_with_coupon_rate,
  coalesce(m.m_coupon_count, 0) AS m_coupon_count, coalesce(m.m_sale_count, 0) AS m_sale_count,
  coalesce(m.m_sale_with_coupon, 0) AS m_sale_with_coupon,
  coalesce(m.m_min_distance, 0) AS m_min_distance, coalesce(m.m_max_distance, 0) AS m_max_distance,
  coalesce(m.m_mean_distance, 0.0) AS m_mean_distance,
  coalesce(m.m_median_distance, 0.0) AS m_median_distance,
  coalesce(m.m_coupon_use_rate, 0.0) AS m_coupon_use_rate,
  coalesce(m.m_sale_with_coupon_rate, 0.0) AS m_sale_with_coupon_rate,
  coalesce(p.um_count, 0) AS um_count, coalesce(p.um_buy_count, 0) AS um_buy_count,
  coalesce(p.um_coupon_count, 0) AS um_coupon_count,
  coalesce(p.um_buy_with_coupon, 0) AS um_buy_with_coupon,
  coalesce(p.um_buy_rate, 0.0) AS um_buy_rate,
  coalesce(p.um_coupon_use_rate, 0.0) AS um_coupon_use_rate,
  coalesce(p.um_buy_with_coupon_rate, 0.0) AS um_buy_with_coupon_rate
FROM target t
LEFT JOIN user_features u ON t.user_id = u.user_id
LEFT JOIN merchant_features m ON t.merchant_id = m.merchant_id
LEFT JOIN pair_features p ON t.user_id = p.user_id AND t.merchant_id = p.merchant_id""")

RECEIPT_HISTORY_SQL = "WITH " + VALID_COUPON_LOG_SQL + """,
r AS (SELECT *, row_number() OVER () AS id FROM valid WHERE coupon_id IS NOT NULL)
SELECT r.user_id, r.merchant_id, r.coupon_id, r.date_received,
  CAST(coalesce(date_diff('day', r.date_received, r.date_used) <= 15, FALSE) AS INTEGER) AS label,
  (SELECT count(*) FROM r o WHERE o.user_id = r.user_id AND o.coupon_id = r.coupon_id AND o.date_received = r.date_received) AS same_day_same_coupon,
  (SELECT count(*) FROM r o WHERE o.user_id = r.user_id AND o.date_received < r.date_received) AS u_received_before,
  (SELECT count(*) FROM r o WHERE o.user_id = r.user_id AND o.date_used < r.date_received) AS u_redeemed_before,
  (SELECT count(*) FROM valid o WHERE o.user_id = r.user_id AND o.date_used < r.date_received) AS u_purchases_before,
  (SELECT count(*) FROM r o WHERE o.merchant_id = r.merchant_id AND o.date_received < r.date_received) AS m_received_before,
  (SELECT count(*) FROM r o WHERE o.merchant_id = r.merchant_id AND o.date_used < r.date_received) AS m_redeemed_before,
  (SELECT count(*) FROM valid o WHERE o.merchant_id = r.merchant_id AND o.date_used < r.date_received) AS m_purchases_before,
  (SELECT count(*) FROM valid o WHERE o.user_id = r.user_id AND o.merchant_id = r.merchant_id AND o.date_used < r.date_received) AS um_purchases_before,
  CAST(date_diff('day', (SELECT max(o.date_received) FROM r o WHERE o.user_id = r.user_id AND o.date_received < r.date_received), r.date_received) AS INTEGER) AS days_since_previous
FROM r"""

UNSEEN_KEYS_SQL = ("WITH " + VALID_COUPON_LOG_SQL + "," + VALID_OFFERS_SQL + """
SELECT 'user' AS kind, user_id AS id, count(*) AS offer_rows FROM valid_offers
WHERE user_id NOT IN (SELECT user_id FROM valid) GROUP BY user_id
UNION ALL
SELECT 'merchant' AS kind, merchant_id AS id, count(*) AS offer_rows FROM valid_offers
WHERE merchant_id NOT IN (SELECT merchant_id FROM valid) GROUP BY merchant_id""")

GROUPED_AUC_BASELINE_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """,
t AS (SELECT coupon_id,
        CASE WHEN date_used IS NOT NULL AND date_used - date_received <= 15 THEN 1 ELSE 0 END AS label,
        -coalesce(distance, 11) AS score
      FROM valid WHERE date_received BETWEEN DATE '2016-05-16' AND DATE '2016-06-15'),
pairs AS (
  SELECT p.coupon_id, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5
                              ELSE 0.0 END) AS wins
  FROM t p JOIN t n ON p.coupon_id = n.coupon_id AND p.label = 1 AND n.label = 0
  GROUP BY p.coupon_id),
counts AS (SELECT coupon_id, count(*) FILTER (WHERE label = 1) AS positives,
                  count(*) FILTER (WHERE label = 0) AS negatives FROM t GROUP BY coupon_id)
SELECT c.coupon_id, c.positives, c.negatives, p.wins / (c.positives * c.negatives) AS auc
FROM counts c JOIN pairs p USING (coupon_id)
WHERE c.positives > 0 AND c.negatives > 0""")

MERCHANT_REACH_EXACT_SQL = ("WITH " + VALID_COUPON_LOG_SQL + """
SELECT merchant_id, count(*) AS rows, count(DISTINCT user_id) AS users_exact
FROM valid GROUP BY merchant_id""")


# --------------------------------------------------------------------------- incremental

def coupon_user_feature_upsert(spark: SparkSession, base_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """Keep the per-user feature table current by merging daily batches.

    Valid log rows are batched by the calendar day of ``ingest_ts``.  The days
    are merged in three runs: the first half, the second half, and a rerun of
    the last day of the first half, which must leave the table unchanged.
    """
    from tessera.operators.coupon_state import UserFeatureTable

    state_dir = state_dir or work_path(spark, "user_feature_table")
    log = coupon_log(spark, base_dir).withColumn("batch_day", F.to_date("ingest_ts"))
    days = sorted(r["batch_day"] for r in log.select("batch_day").distinct().collect())
    table = UserFeatureTable(spark, state_dir)
    if not days:
        return user_features(log.limit(0))
    half = days[: max(1, len(days) // 2)]
    rest = days[len(half):]
    table.merge(log.where(F.col("batch_day").isin(half)))
    if rest:
        table.merge(log.where(F.col("batch_day").isin(rest)))
    table.merge(log.where(F.col("batch_day") == half[-1]))
    return table.current()


USER_FEATURES_ALL_ROWS_SQL = ("WITH " + VALID_COUPON_LOG_SQL + ","
                              + _USER_FEATURES_BODY.format(src="valid") + """
SELECT user_id, u_coupon_count, u_buy_count, u_buy_with_coupon, u_merchant_count, u_min_distance,
       u_max_distance, u_mean_distance, u_median_distance, u_use_coupon_rate, u_buy_with_coupon_rate
FROM user_features""")
