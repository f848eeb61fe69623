"""Running counts of landed files."""

from __future__ import annotations

import os

from tessera.session import table_path
from tessera.streaming.jobs import read_daily_redemption, run_daily_redemption_stream


def test_running_counts_keep_few_state_partitions(spark, tiny_dir, tmp_path):
    """The state is a row per day, whatever number of partitions suits the session's other jobs."""
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    spark.read.parquet(table_path(tiny_dir, "coupon_log")).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        run_daily_redemption_stream(spark, landing, out, progress)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([name for name in os.listdir(f"{progress}/state/0") if name.isdigit()]) == 8
    assert read_daily_redemption(spark, out).count() > 0
