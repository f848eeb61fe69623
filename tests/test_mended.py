"""Row ids over many files, positions, splits, exports, page tables, correlation and long clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_whole
from tessera.operators.clustering import dbscan
from tessera.operators.ordering import global_position
from tessera.operators.profile import correlation_matrix
from tessera.session import work_path
from tessera.sources.coupons import with_stable_row_id
from tessera.sources.files import read_delimited, write_delimited
from tessera.sources.html_tables import cells_of


def test_row_ids_are_unique_over_files_and_repeat(spark):
    path = work_path(spark, "a folder with spaces")
    spark.range(3000).repartition(3).write.parquet(path)
    ids = [sorted((r.id, r.row_id) for r in with_stable_row_id(spark, spark.read.parquet(path)).collect()) for _ in range(2)]
    assert ids[0] == ids[1] and len({i for _, i in ids[0]}) == 3000


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_exact_with_and_without_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rows = spark.range(0, 20000, 1, 7).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    got = global_position(rows, ["v"], ["g"]).groupBy("g").agg(
        F.count_distinct("position").alias("n"), F.min("position").alias("a"), F.max("position").alias("b")).collect()
    spark.conf.unset("spark.sql.exchange.reuse")
    assert all(r.a == 0 and r.b == r.n - 1 for r in got) and sum(r.n for r in got) == 20000


def test_delimited_text_reads_back_to_the_same_rows(spark):
    rows = [(" a ", 'say "x"', "l1\nl2"), (None, "", ","), ("", None, "\\"), ("é", "\t", '"')]
    schema = "a string, b string, c string"
    path = work_path(spark, "delimited")
    write_delimited(spark.createDataFrame(rows, schema), path)
    assert sorted(map(str, (tuple(r) for r in read_delimited(spark, path, schema).collect()))) == sorted(map(str, rows))


def test_cells_without_end_tags():
    assert cells_of("<table><tr><td>a<td>b<tr><td>c</table>") == [
        (0, 0, 0, False, "a"), (0, 0, 1, False, "b"), (0, 1, 0, False, "c")]


def test_constant_columns_have_no_correlation(spark):
    rows = [(0.1, 1e9 + i, float(i * i), None if i % 2 else 0.7) for i in range(50)]
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(spark.createDataFrame(rows, "c double, x double, y double, d double"), ["c", "x", "y", "d"]).collect()}
    assert got["c", "x"] is None and got["c", "c"] is None and got["x", "d"] is None
    assert got["x", "x"] == pytest.approx(1) and got["x", "y"] == pytest.approx(0.9676, abs=1e-3)


def test_long_chain_is_one_cluster(spark):
    points = spark.range(300).select("id", F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    assert {r.cluster for r in dbscan(spark, points, "id", "x", "y", 1.1, 2).collect()} == {0}


def test_long_whole_numbers_are_kept(spark):
    row = spark.sql("SELECT '9223372036854775807' a, '9223372036854775808' b").select(
        parse_whole(F.col("a")).alias("a"), parse_whole(F.col("b")).alias("b")).first()
    assert row.a == 2 ** 63 - 1 and row.b is None
