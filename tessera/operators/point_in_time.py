"""What was known of a customer or shop before each day, from one stream of events.

Events are first added up per key and day, so a running sum passes over one row per
day of a key, however many events that day had.  Counts before a day leave out the
day itself: on the morning of a receipt, none of that day's events has happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.coupon_features import with_labels

COUNTS = ["received", "redeemed", "purchases"]


def coupon_events(log: DataFrame) -> DataFrame:
    """Each receipt on its day and each purchase on its own: user, merchant, day and what it counts as."""
    receipt = F.when(F.col("coupon_id").isNotNull(), F.struct(
        F.col("date_received").alias("day"), F.lit(1).alias("received"), F.lit(0).alias("redeemed"), F.lit(0).alias("purchases")))
    purchase = F.when(F.col("date_used").isNotNull(), F.struct(
        F.col("date_used").alias("day"), F.lit(0).alias("received"), F.col("coupon_id").isNotNull().cast("int").alias("redeemed"),
        F.lit(1).alias("purchases")))
    return (log.select("user_id", "merchant_id", F.explode(F.array(receipt, purchase)).alias("event"))
            .where("event is not null").select("user_id", "merchant_id", "event.*"))


def known_before(events: DataFrame, keys: list[str], prefix: str, counts: list[str] = COUNTS) -> DataFrame:
    """``keys``, ``day`` and the sums of ``counts`` over all earlier days, for each day with an event.

    ``<prefix>_last_receipt`` is the latest earlier day on which something was received.
    """
    daily = events.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in {*counts, "received"}])
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(*keys, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{prefix}_{c}_before") for c in counts],
                        F.max(F.when(F.col("received") > 0, F.col("day"))).over(before).alias(f"{prefix}_last_receipt"))


def receipt_history(log: DataFrame) -> DataFrame:
    """One row per coupon receipt of a valid log: its label and the counts known before its day."""
    events = coupon_events(log)
    receipts = with_labels(log.where("coupon_id is not null")).select(
        "user_id", "merchant_id", "coupon_id", F.col("date_received").alias("day"), "label")
    same = receipts.groupBy("user_id", "coupon_id", "day").agg(F.count("*").alias("same_day_same_coupon"))
    rows = (receipts.join(same, ["user_id", "coupon_id", "day"])
            .join(known_before(events, ["user_id"], "u"), ["user_id", "day"])
            .join(known_before(events, ["merchant_id"], "m"), ["merchant_id", "day"])
            .join(known_before(events, ["user_id", "merchant_id"], "um", ["purchases"]), ["user_id", "merchant_id", "day"]))
    return rows.select(
        "user_id", "merchant_id", "coupon_id", F.col("day").alias("date_received"), "label", "same_day_same_coupon",
        *[f"{who}_{count}_before" for who in "um" for count in COUNTS], "um_purchases_before",
        F.datediff("day", "u_last_receipt").alias("days_since_previous"))
