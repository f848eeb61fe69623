"""Structured Streaming versions of the ingest and running-count jobs.

Sources are folders where raw Parquet files land over time.  Every sink is
written through ``foreachBatch`` into a folder per micro-batch id, replaced on
replay, so a restart from the checkpoint after a failure neither loses nor
repeats rows: Spark re-runs an unfinished batch with the same id and the same
input files, and the overwrite makes the second write the only one.

Aggregating streams run in update mode without a watermark: their state is
one row per day (or hour), so it stays small while late rows keep updating
the period they belong to.  The final table is the last version of each key
across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.ads import RAW_IMPRESSION_SCHEMA
from tessera.sources.coupons import (CANONICAL_LOG_COLUMNS, RAW_LOG_SCHEMA, coupon_quarantine,
                                     valid_coupon_log)


STATE_PARTITIONS = 8


def _run_counts(counts: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Write the rows that each batch changed, until all that has landed is counted.

    Every batch stores the state of every partition, and the state is a row per
    period, so few partitions do.  A restart keeps the number it began with.
    """
    conf, name = counts.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(min(int(before), STATE_PARTITIONS)))
    try:  # a query keeps the settings it was started with
        query = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(out_dir))
                       .option("checkpointLocation", checkpoint_dir)
                       .trigger(availableNow=True).start())
    finally:
        conf.set(name, before)
    query.awaitTermination()


def _batch_writer(path: str, partition_by_batch: str = "batch_id"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{partition_by_batch}={batch_id}")
    return write


def run_coupon_ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Validate newly landed raw log files into ``out_dir/canonical`` and
    ``out_dir/quarantine``; process what is available, then stop.  Rerun to
    pick up files that landed since; progress lives in ``checkpoint_dir``."""
    raw = (spark.readStream.schema(RAW_LOG_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid_coupon_log(batch).select(*CANONICAL_LOG_COLUMNS).write.mode("overwrite") \
            .parquet(f"{out_dir}/canonical/batch_id={batch_id}")
        coupon_quarantine(batch).write.mode("overwrite") \
            .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    query = (raw.writeStream.foreachBatch(write)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())
    query.awaitTermination()


def read_canonical_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The canonical table written by the ingest stream (all batches)."""
    return spark.read.parquet(f"{out_dir}/canonical").select(*CANONICAL_LOG_COLUMNS)


def run_daily_redemption_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                                checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Running per-receipt-day counts of valid coupons received and used.
    Each batch writes the days it changed, with their running totals."""
    raw = (spark.readStream.schema(RAW_LOG_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    counts = (valid_coupon_log(raw).where(F.col("date_received").isNotNull())
              .groupBy("date_received")
              .agg(F.count(F.lit(1)).alias("received"), F.count("date_used").alias("used")))
    _run_counts(counts, out_dir, checkpoint_dir)


def latest_versions(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of each key from the highest batch id (its final running values)."""
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def read_daily_redemption(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final per-day counts and ratio from the stream's update batches."""
    final = latest_versions(spark.read.parquet(out_dir), ["date_received"], ["received", "used"])
    return final.withColumn("ratio", F.col("used") / F.col("received"))


def run_hourly_conversion_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                                 checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Running hourly impressions and purchases; late rows update their hour."""
    raw = (spark.readStream.schema(RAW_IMPRESSION_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))
    hourly = (raw.where(F.col("is_trade").isin(0, 1))
                 .groupBy(F.window(F.timestamp_seconds("context_timestamp"), "1 hour")
                          .start.alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("impressions"),
                      F.sum("is_trade").cast("bigint").alias("purchases")))
    _run_counts(hourly, out_dir, checkpoint_dir)


def read_hourly_conversion(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly counts and conversion rate from the stream's update batches."""
    final = latest_versions(spark.read.parquet(out_dir), ["hour_start"],
                            ["impressions", "purchases"])
    return final.withColumn("cvr", F.col("purchases") / F.col("impressions"))

