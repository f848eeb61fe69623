"""Raw log profile, five-minute totals and the feature matrix against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime, timezone
from statistics import fmean, median, pstdev
from zoneinfo import ZoneInfo

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.operators.feature_matrix import encode
from tessera.operators.time_bins import binned_totals
from tessera.plans import ads, coupons, events
from tests.oracle import assert_same


def table(folder: str, name: str) -> list[dict]:
    found = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def profiled(rows: list[dict]) -> set[tuple]:
    def whole(v, top=2 ** 63 - 1):
        return re.fullmatch("[0-9]+", v) and int(v) <= top

    def day(v):
        try:
            return re.fullmatch("[0-9]{8}", v) and datetime.strptime(v, "%Y%m%d")
        except ValueError:
            return False

    def discount(v):
        parts = re.fullmatch("([0-9]+):([0-9]+)", v)
        if parts:
            return 0 < int(parts[1]) and int(parts[2]) <= int(parts[1])
        return re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", v) and 0 < float(v) <= 1
    rules = {"user_id": bool, "merchant_id": bool, "coupon_id": whole, "discount_rate": discount,
             "distance": lambda v: whole(v, 10), "date_received": day, "date": day}
    out = set()
    for name, rule in rules.items():
        values = [None if r[name] is None else str(r[name]).strip(" \t\n\r\f\v") for r in rows]
        values = [None if v is None or v.lower() in ("", "null") else v for v in values]
        if name != "discount_rate":
            values = [v and v.removesuffix(".0") for v in values]
        counts = Counter(v for v in values if v is not None)
        top = min(counts.items(), key=lambda item: (-item[1], item[0].encode()), default=(None, 0))
        out.add((name, values.count(None), sum(n for v, n in counts.items() if not rule(v)), len(counts), *top))
    return out


def test_raw_log_profile(spark, odd_dir, tmp_path):
    assert {tuple(r) for r in coupons.coupon_log_profile(spark, odd_dir).collect()} == profiled(table(odd_dir, "coupon_log"))
    raw = spark.read.parquet(f"{odd_dir}/coupon_log.parquet")
    odd = raw.limit(3).withColumns({"discount_rate": F.lit(" 1.0"), "coupon_id": F.lit("NULL"), "distance": F.lit("11.0")})
    for name, rows in (("odd", odd), ("empty", raw.limit(0))):
        rows.write.parquet(str(tmp_path / name / "coupon_log.parquet"))
        found = {tuple(r) for r in coupons.coupon_log_profile(spark, str(tmp_path / name)).collect()}
        assert found == profiled([r.asDict() for r in rows.collect()])


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_five_minute_totals_ignore_the_session_zone(spark, odd_dir, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            found = events.event_five_minute_totals(spark, odd_dir, zone).select(F.unix_seconds("bin_start"), "n", "total").collect()
            want = Counter()
            for row in table(odd_dir, "events"):
                if row["ts"]:
                    want[row["ts"].replace(tzinfo=ZoneInfo(zone)).timestamp() // 300 * 300] += 1
            assert {start: n for start, n, _ in found if n} == want
            assert [start for start, *_ in sorted(found)] == list(range(int(min(want)), int(max(want)) + 1, 300))
        clock = spark.sql("SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-03-10 02:30:00', double('NaN')), (TIMESTAMP_NTZ'2024-03-10 02:34:59', 2D), (NULL, 1D) t(ts, value)")
        row, = binned_totals(clock, "ts", "value").withColumn("s", F.unix_seconds("bin_start")).collect()
        assert (row.s, row.n, row.total) == (datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc).timestamp(), 2, 2.0)
        assert binned_totals(clock.limit(0), "ts", "value").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_five_minute_totals_equal_sql(spark, tiny_dir):
    assert_same(events.event_five_minute_totals(spark, tiny_dir).withColumn("total", F.round("total", 6)), tiny_dir,
                f"SELECT bin_start, n, round(total, 6) AS total FROM ({events.FIVE_MINUTE_TOTALS_SQL})")


def test_matrix_equals_plain_version(spark, odd_dir, tmp_path):
    layout, rows = ads.matrix_layout(), table(odd_dir, "ad_impressions")

    def words(row):
        return re.findall(r"\w{2,}", (row["item_category_list"] or "").lower())
    columns = {c: [None if r[c] in (-1, None) else r[c] for r in rows] for c in layout.numbers + layout.levels}
    places = {}
    for c in layout.levels:
        for level in sorted(set(columns[c]), key=lambda v: (v is None, v or 0)):
            places[c, level] = 4 + len(places)
    for word in sorted({w for r in rows for w in words(r)}, key=str.encode):
        places[word] = 4 + len(places)
    scaled = {}
    for c in layout.numbers:
        filled = [median(v for v in columns[c] if v is not None) if x is None else x for x in columns[c]]
        scaled[c] = [(x - fmean(filled)) / pstdev(filled) for x in filled]
    want = Counter()
    for i, row in enumerate(rows):
        entries = sorted([(places[c, columns[c][i]], 1.0) for c in layout.levels] + [(places[w], float(n)) for w, n in Counter(words(row)).items()])
        want[row["instance_id"], row["is_trade"], 4 + len(places), (0, 1, 2, 3, *(p for p, _ in entries)),
             (*(round(scaled[c][i], 6) + 0.0 for c in layout.numbers), *(v for _, v in entries))] += 1
    found = ads.ad_feature_matrix(spark, odd_dir, str(tmp_path / "encoder")).collect()
    got = Counter((r.instance_id, r.is_trade, r.size, tuple(r.indices), tuple(round(v, 6) + 0.0 for v in r["values"])) for r in found)
    assert got == want

    # A later row keeps the positions; what is new has none.
    later = spark.createDataFrame([(1, None, 0.5, 0.5, 0.5, 0, 99999, None, None, None, f"{words(rows[0])[0]};unseen")],
                                  f"id int, {layout.numbers[0]} double, " + ", ".join(f"{c} double" for c in layout.numbers[1:]) + ", "
                                  + ", ".join(f"{c} bigint" for c in layout.levels) + ", item_category_list string")
    row, = encode(spark, later, layout, str(tmp_path / "encoder"), ["id"]).collect()
    known = {places.get(("user_gender_id", 0)), *(places.get((c, None)) for c in layout.levels[2:]), places[words(rows[0])[0]]} - {None}
    assert set(row.indices[4:]) == known and row.size == 4 + len(places) and all(map(math.isfinite, row["values"]))
