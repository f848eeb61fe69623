"""Ad impression logs: raw export to a typed table.

In the raw export -1 marks a missing value in every level, code and score
column; ids, ``instance_id`` and the ``is_trade`` label never use it.
Category and property lists are ``;``-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import minus_one_to_null

RAW_IMPRESSION_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item_category_list", T.StringType()),
    T.StructField("item_property_list", T.StringType()),
    T.StructField("item_brand_id", T.LongType()),
    T.StructField("item_city_id", T.LongType()),
    T.StructField("item_price_level", T.LongType()),
    T.StructField("item_sales_level", T.LongType()),
    T.StructField("item_collected_level", T.LongType()),
    T.StructField("item_pv_level", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_gender_id", T.LongType()),
    T.StructField("user_age_level", T.LongType()),
    T.StructField("user_occupation_id", T.LongType()),
    T.StructField("user_star_level", T.LongType()),
    T.StructField("context_id", T.LongType()),
    T.StructField("context_timestamp", T.LongType()),
    T.StructField("context_page_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_review_num_level", T.LongType()),
    T.StructField("shop_review_positive_rate", T.DoubleType()),
    T.StructField("shop_star_level", T.LongType()),
    T.StructField("shop_score_service", T.DoubleType()),
    T.StructField("shop_score_delivery", T.DoubleType()),
    T.StructField("shop_score_description", T.DoubleType()),
    T.StructField("is_trade", T.LongType()),
])

# Integer level and code columns in which -1 means missing.
LEVEL_COLUMNS = [
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
    "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level",
    "context_page_id", "shop_review_num_level", "shop_star_level",
]
# Shop score and rate columns in [0, 1] in which -1 means missing.
SCORE_COLUMNS = [
    "shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
    "shop_score_description",
]
# Level and score columns in the order used by the summaries.
SUMMARY_COLUMNS = [
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
    "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level",
    "context_page_id", "shop_review_num_level", "shop_star_level",
    "shop_review_positive_rate", "shop_score_service", "shop_score_delivery",
    "shop_score_description",
]
# Categorical attributes used for split statistics and hand-grown trees.
CATEGORICAL_FEATURES = [
    "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level",
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
    "shop_review_num_level", "shop_star_level",
]
# The fourteen model predictors (missing filled with 0 before fitting).
MODEL_FEATURES = [
    "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level",
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
    "shop_review_num_level", "shop_review_positive_rate", "shop_star_level",
    "shop_score_service", "shop_score_delivery", "shop_score_description",
]

TYPED_COLUMNS = [
    "instance_id", "item_id", "user_id", "shop_id", "context_time", "item_categories",
    "item_properties", "is_trade", *LEVEL_COLUMNS, *SCORE_COLUMNS,
]
PASS_THROUGH = ["item_brand_id", "item_city_id", "context_id", "context_timestamp",
                "item_category_list", "item_property_list"]


def read_raw_impressions(spark: SparkSession, path: str) -> DataFrame:
    """The raw impressions with their declared schema."""
    return spark.read.schema(RAW_IMPRESSION_SCHEMA).parquet(path)


def _split_list(c: str):
    parts = F.split(F.col(c), ";")
    return F.when(F.col(c).isNotNull(), F.filter(parts, lambda x: x != ""))


def typed_impressions(raw: DataFrame) -> DataFrame:
    """Typed impressions: -1 to null in level and score columns, lists split,
    Unix seconds read as a UTC timestamp.  Rows with a label other than 0/1
    are left out (see ``impression_quarantine``)."""
    valid = raw.where(F.col("is_trade").isin(0, 1))
    return valid.select(
        "instance_id", "item_id", "user_id", "shop_id",
        F.timestamp_seconds("context_timestamp").alias("context_time"),
        _split_list("item_category_list").alias("item_categories"),
        _split_list("item_property_list").alias("item_properties"),
        F.col("is_trade").cast("int").alias("is_trade"),
        *[minus_one_to_null(c, "int").alias(c) for c in LEVEL_COLUMNS],
        *[minus_one_to_null(c, "double").alias(c) for c in SCORE_COLUMNS],
        *PASS_THROUGH,
    )


def impression_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose label is not 0 or 1, with the reason."""
    return raw.where(~F.coalesce(F.col("is_trade").isin(0, 1), F.lit(False))) \
        .withColumn("reason", F.lit("is_trade not 0 or 1"))


def load_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Typed impressions read from a raw Parquet table."""
    return typed_impressions(read_raw_impressions(spark, path))


def model_frame(impressions: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Predictors with missing values filled with 0 as doubles, plus the label
    (double) and instance id, ready for MLlib."""
    features = features or MODEL_FEATURES
    return impressions.select(
        "instance_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
        F.col("is_trade").cast("double").alias("label"))
