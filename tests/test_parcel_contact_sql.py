"""Parcel and contact jobs against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from tessera.plans import contacts as K
from tessera.plans import parcels as P
from tests.oracle import assert_same

CASES = [
    (P.parcel_ingest, P.INGEST_SQL),
    (P.parcel_zone_counts, P.ZONE_COUNTS_SQL),
    (P.parcel_daily_series, P.DAILY_SERIES_SQL),
    (P.parcel_weekly_resample, P.WEEKLY_RESAMPLE_SQL),
    (P.parcel_running_totals, P.RUNNING_TOTALS_SQL),
    (P.parcel_zone_stats, P.ZONE_STATS_SQL),
    (K.contact_signature_clean, K.SIGNATURE_CLEAN_SQL),
    (K.contact_top_keywords, K.TOP_KEYWORDS_SQL),
    (K.contact_keyword_frequencies, K.KEYWORD_FREQUENCIES_SQL),
    (K.contact_sex_share, K.SEX_SHARE_SQL),
    (K.contact_region_counts, K.REGION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
