"""Incrementally maintained per-user history features.

Daily batches of log rows are reduced to mergeable partial states per
(batch day, user): counts, distance min/max/sum/count and an 11-bin distance
histogram (distance bands are 0-10, so the histogram is exact and constant
size; the median comes from it).  Distinct merchants bought from are kept as
distinct (day, user, merchant) rows.  Partials are written with dynamic
partition overwrite keyed by the batch day, so re-merging a day replaces its
own partition and changes nothing; the current table is the merge of all
partials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import safe_ratio

DISTANCE_BANDS = 11  # distance bands 0 to 10


def _received() -> Column:
    return F.col("date_received").isNotNull()


def _used() -> Column:
    return F.col("date_used").isNotNull()


def user_partials(log: DataFrame, batch_col: str) -> DataFrame:
    """Mergeable partial state per (batch, user)."""
    d = F.when(_received() & _used(), F.col("distance"))
    return log.groupBy(batch_col, "user_id").agg(
        F.count_if(_received()).alias("coupon_count"),
        F.count_if(_used()).alias("buy_count"),
        F.count_if(_received() & _used()).alias("buy_with_coupon"),
        F.min(d).alias("d_min"), F.max(d).alias("d_max"),
        F.sum(d).cast("bigint").alias("d_sum"), F.count(d).alias("d_n"),
        *[F.count_if(d == b).alias(f"h{b}") for b in range(DISTANCE_BANDS)])


def merchant_partials(log: DataFrame, batch_col: str) -> DataFrame:
    """Distinct (batch, user, merchant) among rows with a purchase."""
    return log.where(_used()).select(batch_col, "user_id", "merchant_id").distinct()


def _median_from_histogram(n: Column) -> Column:
    hist = F.array(*[F.col(f"h{b}") for b in range(DISTANCE_BANDS)])
    cum = F.transform(hist, lambda _x, i: F.aggregate(F.slice(hist, 1, i + 1), F.lit(0).cast(
        "bigint"), lambda a, b: a + b))

    def value_at(k: Column) -> Column:
        hits = F.filter(F.sequence(F.lit(0), F.lit(DISTANCE_BANDS - 1)),
                        lambda v: F.element_at(cum, v + 1) >= k)
        return F.element_at(hits, 1)

    lower = value_at(F.floor((n + 1) / 2))
    upper = value_at(F.floor(n / 2) + 1)
    return F.when(n > 0, (lower + upper) / 2.0)


def features_from_partials(users: DataFrame, merchants: DataFrame) -> DataFrame:
    """The ten user features from merged partial states."""
    merged = users.groupBy("user_id").agg(
        F.sum("coupon_count").alias("u_coupon_count"), F.sum("buy_count").alias("u_buy_count"),
        F.sum("buy_with_coupon").alias("u_buy_with_coupon"),
        F.min("d_min").alias("d_min"), F.max("d_max").alias("d_max"),
        F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n"),
        *[F.sum(f"h{b}").alias(f"h{b}") for b in range(DISTANCE_BANDS)])
    distinct_m = merchants.select("user_id", "merchant_id").distinct() \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("u_merchant_count"))
    out = merged.join(distinct_m, "user_id", "left")
    return out.select(
        "user_id", "u_coupon_count", "u_buy_count", "u_buy_with_coupon",
        F.coalesce("u_merchant_count", F.lit(0)).cast("bigint").alias("u_merchant_count"),
        F.coalesce("d_min", F.lit(0)).cast("int").alias("u_min_distance"),
        F.coalesce("d_max", F.lit(0)).cast("int").alias("u_max_distance"),
        F.coalesce(F.try_divide(F.col("d_sum").cast("double"), F.col("d_n")), F.lit(0.0))
         .alias("u_mean_distance"),
        F.coalesce(_median_from_histogram(F.col("d_n")), F.lit(0.0)).alias("u_median_distance"),
        safe_ratio("u_buy_with_coupon", "u_coupon_count").alias("u_use_coupon_rate"),
        safe_ratio("u_buy_with_coupon", "u_buy_count").alias("u_buy_with_coupon_rate"))


class UserFeatureTable:
    """A user feature table kept current by merging daily batches.

    ``state_dir`` holds ``partials/users``, ``partials/merchants``, both
    partitioned by ``batch_day``; these partial states are the table, updated
    in place one batch partition at a time, and reading merges them.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def merge(self, batch: DataFrame, batch_col: str = "batch_day") -> DataFrame:
        """Merge the rows of one or more batches (each batch is one value of
        ``batch_col``); rerunning a batch replaces its earlier contribution."""
        writer_conf = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(writer_conf, "static")
        self.spark.conf.set(writer_conf, "dynamic")
        try:
            user_partials(batch, batch_col).write.mode("overwrite").partitionBy(batch_col) \
                .parquet(f"{self.state_dir}/partials/users")
            merchant_partials(batch, batch_col).write.mode("overwrite").partitionBy(batch_col) \
                .parquet(f"{self.state_dir}/partials/merchants")
        finally:
            self.spark.conf.set(writer_conf, previous)
        return self._publish()

    def _publish(self) -> DataFrame:
        return self.current()

    def current(self) -> DataFrame:
        """The user features as of every batch merged so far."""
        users = self.spark.read.parquet(f"{self.state_dir}/partials/users")
        merchants = self.spark.read.parquet(f"{self.state_dir}/partials/merchants")
        return features_from_partials(users, merchants)
