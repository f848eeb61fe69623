"""Stored tables: how their rows are divided among tasks."""

from __future__ import annotations

from tessera.sources.files import ROWS_PER_PARTITION, balanced, materialize


def test_large_tables_are_read_by_several_tasks(spark, tmp_path):
    large = materialize(spark.range(0, 3 * ROWS_PER_PARTITION, 1, 1), str(tmp_path / "large"), ROWS_PER_PARTITION)
    assert large.rdd.getNumPartitions() == 3
    assert large.selectExpr("count(distinct id)").first()[0] == 3 * ROWS_PER_PARTITION
    small = materialize(spark.range(0, 100, 1, 4), str(tmp_path / "small"), ROWS_PER_PARTITION)
    assert small.rdd.getNumPartitions() == 1


def test_slow_passes_use_all_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rows = balanced(spark.range(0, 10_000 * cores, 1, 1), str(tmp_path / "rows"))
    assert rows.rdd.getNumPartitions() == cores and rows.count() == 10_000 * cores
    assert balanced(spark.range(100), str(tmp_path / "few")).rdd.getNumPartitions() == 1
