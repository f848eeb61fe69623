"""Totals in equal bins of time, for wall-clock times of a stated zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def instant_seconds(clock: Column, zone: str) -> Column:
    """Unix seconds of a wall-clock time in ``zone``; the session's own zone plays no part.

    A column that was read with a zone is first turned back into the wall-clock time it was read from.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), clock.cast("timestamp_ntz"))
    return F.unix_date(utc.cast("date")).cast("bigint") * 86400 + F.hour(utc) * 3600 + F.minute(utc) * 60 + F.second(utc)


def binned_totals(rows: DataFrame, clock: str, value: str, minutes: int = 5, zone: str = "UTC") -> DataFrame:
    """``bin_start`` (a point in time), ``n`` rows and ``total`` of ``value`` for each bin from the first to the last.

    Rows without a time are left out; null and NaN values add nothing.  Bins include
    their start, exclude their end, and are there even when empty.
    """
    width = minutes * 60
    amount = F.col(value).cast("double")
    found = (rows.where(F.col(clock).isNotNull()).groupBy(F.floor(instant_seconds(F.col(clock), zone) / width).alias("bin"))
             .agg(F.count("*").alias("n"), F.sum(F.when(~F.isnan(amount), amount)).alias("total")))
    first, last = found.agg(F.min("bin"), F.max("bin")).first()
    every = rows.sparkSession.range(*((first, last + 1) if first is not None else (0, 0))).withColumnRenamed("id", "bin")
    return every.join(found, "bin", "left").select(
        F.timestamp_seconds(F.col("bin") * width).alias("bin_start"), F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("total", F.lit(0.0)).alias("total"))
