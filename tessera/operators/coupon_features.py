"""Coupon-redemption features: labels, windows, row predictors and history.

All operators take and return DataFrames in the canonical log schema
(``user_id, merchant_id, coupon_id, discount_spec, distance, date_received,
date_used, ...``).  Each history table is one conditional aggregate over its key,
so the log is scanned and shuffled once per key rather than once per feature;
partial aggregation runs before the shuffle, which keeps a hot merchant or user
from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio, weekday_columns
from tessera.functions.parsing import discount_columns

ROW_PREDICTORS = [
    "discount_rate", "discount_type", "discount_man", "discount_jian", "distance",
    "weekday", "weekday_type", "weekday_1", "weekday_2", "weekday_3", "weekday_4",
    "weekday_5", "weekday_6", "weekday_7",
]
USER_FEATURES = [
    "u_coupon_count", "u_buy_count", "u_buy_with_coupon", "u_merchant_count",
    "u_min_distance", "u_max_distance", "u_mean_distance", "u_median_distance",
    "u_use_coupon_rate", "u_buy_with_coupon_rate",
]
MERCHANT_FEATURES = [
    "m_coupon_count", "m_sale_count", "m_sale_with_coupon", "m_min_distance",
    "m_max_distance", "m_mean_distance", "m_median_distance", "m_coupon_use_rate",
    "m_sale_with_coupon_rate",
]
PAIR_FEATURES = [
    "um_count", "um_buy_count", "um_coupon_count", "um_buy_with_coupon", "um_buy_rate",
    "um_coupon_use_rate", "um_buy_with_coupon_rate",
]
ALL_PREDICTORS = ROW_PREDICTORS + USER_FEATURES + MERCHANT_FEATURES + PAIR_FEATURES

# Feature sets compared by growing level: row predictors, then user, merchant
# and pair history.
FEATURE_LEVELS = {
    1: ROW_PREDICTORS,
    2: ROW_PREDICTORS + USER_FEATURES,
    3: ROW_PREDICTORS + USER_FEATURES + MERCHANT_FEATURES,
    4: ALL_PREDICTORS,
}



def _received() -> Column:
    return F.col("date_received").isNotNull()


def _used() -> Column:
    return F.col("date_used").isNotNull()


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def with_labels(log: DataFrame, days: int = 15) -> DataFrame:
    """``delay_days`` (use minus receipt) and ``label``: -1 without a coupon,
    1 when used within ``days`` days of receipt (no lower bound), else 0."""
    delay = F.datediff("date_used", "date_received")
    label = (F.when(~_received(), F.lit(-1))
             .when(_used() & (delay <= days), F.lit(1))
             .otherwise(F.lit(0)))
    return log.withColumns({"delay_days": delay.cast("int"), "label": label.cast("int")})


def window_of(cutoff, end, inclusive: bool = True) -> Column:
    """'history', 'target' or 'neither' around a cutoff date.

    History: used before the cutoff, or unused and received before it.  Target:
    received from the cutoff to ``end``.  A coupon received before the cutoff
    and used on or after it belongs to neither.
    """
    cutoff, end = _date(cutoff), _date(end)
    history = F.coalesce(F.col("date_used"), F.col("date_received")) < F.lit(cutoff)
    if inclusive:
        target = F.col("date_received").between(F.lit(cutoff), F.lit(end))
    else:
        target = (F.col("date_received") > F.lit(cutoff)) & (F.col("date_received") < F.lit(end))
    return (F.when(history, F.lit("history"))
            .when(target, F.lit("target"))
            .otherwise(F.lit("neither")))


def history_rows(log: DataFrame, cutoff) -> DataFrame:
    """Rows known before the cutoff (written as plain comparisons, so Parquet
    statistics can prune when the log is stored by date)."""
    cutoff = _date(cutoff)
    return log.where((F.col("date_used") < F.lit(cutoff))
                     | (F.col("date_used").isNull() & (F.col("date_received") < F.lit(cutoff))))


def target_rows(log: DataFrame, cutoff, end, inclusive: bool = True) -> DataFrame:
    """Rows received in the target window."""
    cutoff, end = _date(cutoff), _date(end)
    if inclusive:
        cond = (F.col("date_received") >= F.lit(cutoff)) & (F.col("date_received") <= F.lit(end))
    else:
        cond = (F.col("date_received") > F.lit(cutoff)) & (F.col("date_received") < F.lit(end))
    return log.where(cond)


def with_row_features(log: DataFrame) -> DataFrame:
    """The fourteen row-level predictors: discount type, rate, threshold and
    saving; distance (-1 when unknown); receipt weekday, weekend flag and
    seven weekday flags."""
    cols = discount_columns(F.col("discount_spec"))
    cols["distance"] = F.coalesce(F.col("distance"), F.lit(-1)).cast("int")
    cols.update(weekday_columns("date_received"))
    return log.withColumns(cols)


def _distance_stats(prefix: str) -> list[Column]:
    # Distances of redeemed coupons with a known distance band.
    d = F.when(_received() & _used(), F.col("distance"))
    return [
        F.coalesce(F.min(d), F.lit(0)).cast("int").alias(f"{prefix}_min_distance"),
        F.coalesce(F.max(d), F.lit(0)).cast("int").alias(f"{prefix}_max_distance"),
        F.coalesce(F.avg(d), F.lit(0.0)).alias(f"{prefix}_mean_distance"),
        F.coalesce(F.median(d), F.lit(0.0)).alias(f"{prefix}_median_distance"),
    ]


def user_features(history: DataFrame) -> DataFrame:
    """Ten history features per user.

    Counts and distance statistics come from one aggregate; the distinct
    merchants bought from come from a second one over distinct (user,
    merchant) pairs, joined back on the user key.  Keeping the distinct count
    out of the main aggregate avoids Spark's row expansion for distinct
    aggregates.
    """
    agg = history.groupBy("user_id").agg(
        F.count_if(_received()).alias("u_coupon_count"),
        F.count_if(_used()).alias("u_buy_count"),
        F.count_if(_received() & _used()).alias("u_buy_with_coupon"),
        *_distance_stats("u"),
    )
    merchants = (history.where(_used()).select("user_id", "merchant_id").distinct()
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("u_merchant_count")))
    agg = agg.join(merchants, "user_id", "left")
    return agg.select(
        "user_id", "u_coupon_count", "u_buy_count", "u_buy_with_coupon",
        F.coalesce("u_merchant_count", F.lit(0)).cast("bigint").alias("u_merchant_count"),
        "u_min_distance", "u_max_distance", "u_mean_distance", "u_median_distance",
        safe_ratio("u_buy_with_coupon", "u_coupon_count").alias("u_use_coupon_rate"),
        safe_ratio("u_buy_with_coupon", "u_buy_count").alias("u_buy_with_coupon_rate"),
    )


def merchant_features(history: DataFrame) -> DataFrame:
    """Nine history features per merchant, in one aggregate."""
    agg = history.groupBy("merchant_id").agg(
        F.count_if(_received()).alias("m_coupon_count"),
        F.count_if(_used()).alias("m_sale_count"),
        F.count_if(_received() & _used()).alias("m_sale_with_coupon"),
        *_distance_stats("m"),
    )
    return agg.select(
        "merchant_id", "m_coupon_count", "m_sale_count", "m_sale_with_coupon",
        "m_min_distance", "m_max_distance", "m_mean_distance", "m_median_distance",
        safe_ratio("m_sale_with_coupon", "m_coupon_count").alias("m_coupon_use_rate"),
        safe_ratio("m_sale_with_coupon", "m_sale_count").alias("m_sale_with_coupon_rate"),
    )


def pair_features(history: DataFrame) -> DataFrame:
    """Seven history features per (user, merchant) pair, in one aggregate."""
    agg = history.groupBy("user_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("um_count"),
        F.count_if(_used()).alias("um_buy_count"),
        F.count_if(_received()).alias("um_coupon_count"),
        F.count_if(_received() & _used()).alias("um_buy_with_coupon"),
    )
    return agg.select(
        "user_id", "merchant_id", "um_count", "um_buy_count", "um_coupon_count",
        "um_buy_with_coupon",
        safe_ratio("um_buy_count", "um_count").alias("um_buy_rate"),
        safe_ratio("um_buy_with_coupon", "um_coupon_count").alias("um_coupon_use_rate"),
        safe_ratio("um_buy_with_coupon", "um_buy_count").alias("um_buy_with_coupon_rate"),
    )


def _zero_fill(df: DataFrame, columns: list[str], dtypes: dict[str, str]) -> DataFrame:
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(0).cast(dtypes[c])) for c in columns
    })


def attach_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join user, merchant and pair history to ``rows``; unseen keys get 0.

    The joins are equi-joins on the keys; adaptive execution broadcasts a
    feature table only after measuring it, and splits a skewed key's partition
    otherwise.
    """
    users = user_features(history)
    merchants = merchant_features(history)
    pairs = pair_features(history)
    out = (rows.join(users, "user_id", "left")
               .join(merchants, "merchant_id", "left")
               .join(pairs, ["user_id", "merchant_id"], "left"))
    dtypes = {}
    for t in (users, merchants, pairs):
        dtypes.update({f.name: f.dataType.simpleString() for f in t.schema.fields})
    return _zero_fill(out, USER_FEATURES + MERCHANT_FEATURES + PAIR_FEATURES, dtypes)


TRAINING_COLUMNS = (["user_id", "merchant_id", "coupon_id", "date_received", "date_used", "label"]
                    + ALL_PREDICTORS)


def training_rows(log: DataFrame, cutoff, end, inclusive: bool = True,
                  label_days: int = 15) -> DataFrame:
    """Labelled target rows with all 40 predictors from history before ``cutoff``."""
    target = with_row_features(with_labels(target_rows(log, cutoff, end, inclusive), label_days))
    history = history_rows(log, cutoff)
    return attach_history(target, history).select(*TRAINING_COLUMNS)


def scoring_rows(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Offers with a coupon, with the 40 predictors from the given history."""
    rows = with_row_features(offers.where(F.col("coupon_id").isNotNull()))
    return attach_history(rows, history)
