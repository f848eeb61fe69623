"""Coupon jobs against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from tessera.plans import coupons as C
from tests.oracle import assert_same

CASES = [
    (C.coupon_labels, C.LABELS_SQL),
    (C.coupon_discount_features, C.DISCOUNT_FEATURES_SQL),
    (C.coupon_row_features, C.ROW_FEATURES_SQL),
    (C.coupon_purchase_matrix, C.PURCHASE_MATRIX_SQL),
    (C.coupon_date_coverage, C.DATE_COVERAGE_SQL),
    (C.coupon_daily_redemption, C.DAILY_REDEMPTION_SQL),
    (C.coupon_purchase_counts, C.PURCHASE_COUNTS_SQL),
    (C.coupon_history_target_split, C.HISTORY_TARGET_SPLIT_SQL),
    (C.coupon_user_features, C.USER_FEATURES_SQL),
    (C.coupon_merchant_features, C.MERCHANT_FEATURES_SQL),
    (C.coupon_pair_features, C.PAIR_FEATURES_SQL),
    (C.coupon_training_rows, C.TRAINING_ROWS_SQL),
    (C.coupon_unseen_keys, C.UNSEEN_KEYS_SQL),
    (C.coupon_grouped_auc_baseline, C.GROUPED_AUC_BASELINE_SQL),
    (C.coupon_scores_json_export, C.DAILY_REDEMPTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_upsert_equals_features_over_all_rows(spark, odd_dir):
    assert_same(C.coupon_user_feature_upsert(spark, odd_dir), odd_dir,
                C.USER_FEATURES_ALL_ROWS_SQL)
