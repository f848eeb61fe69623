"""Receipt history against SQL that looks back from every receipt."""

from __future__ import annotations

from tessera.plans import coupons
from tests.oracle import assert_same


def test_history_before_each_receipt(spark, tiny_dir, odd_dir):
    for tables in (tiny_dir, odd_dir):
        assert_same(coupons.coupon_receipt_history(spark, tables), tables, coupons.RECEIPT_HISTORY_SQL)


def test_later_rows_change_nothing(spark, tmp_path):
    schema = "user_id bigint, merchant_id bigint, coupon_id string, discount_rate string, distance string, date_received string, date string, ingest_ts timestamp"
    early = [(1, 5, "7", "0.9", None, "20160103", "20160104", None), (1, 5, None, None, None, None, "20160103", None),
             (1, 5, "7", "0.9", None, "20160105", None, None)]
    late = [(1, 5, None, None, None, None, "20160105", None), (1, 5, "7", "0.9", None, "20160106", "20160107", None)] * 3

    def history(rows, name):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "coupon_log.parquet"))
        found = coupons.coupon_receipt_history(spark, str(tmp_path / name)).where("date_received < '2016-01-06'")
        return sorted(tuple(r) for r in found.collect())

    assert history(early, "a") == history(early + late, "b")
    assert history(early, "c")[-1][5:] == (1, 1, 1, 2, 1, 1, 2, 2, 2)
