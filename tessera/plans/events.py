"""Jobs over the stream of user events (``events.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.time_bins import binned_totals
from tessera.session import table_path


def event_five_minute_totals(spark: SparkSession, base_dir: str, zone: str = "UTC") -> DataFrame:
    """Events and their total value in every five minutes; event times are wall-clock times in ``zone``."""
    return binned_totals(spark.read.parquet(table_path(base_dir, "events")), "ts", "value", 5, zone)


FIVE_MINUTE_TOTALS_SQL = """WITH b AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bin, count(*) AS n, sum(value) FILTER (WHERE NOT isnan(value)) AS total
  FROM events WHERE ts IS NOT NULL GROUP BY 1)
SELECT timezone('UTC', s.bin) AS bin_start, coalesce(n, 0) AS n, coalesce(total, 0) AS total
FROM (SELECT unnest(generate_series(min(bin), max(bin), INTERVAL 5 MINUTE)) AS bin FROM b) s LEFT JOIN b USING (bin)"""
