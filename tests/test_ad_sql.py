"""Ad impression jobs against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from tessera.plans import ads as A
from tests.oracle import assert_same

CASES = [
    (A.ad_user_conversion, A.USER_CONVERSION_SQL),
    (A.ad_shop_item_rank, A.SHOP_ITEM_RANK_SQL),
    (A.ad_age_level_counts, A.AGE_LEVEL_COUNTS_SQL),
    (A.ad_row_missing_counts, A.ROW_MISSING_COUNTS_SQL),
    (A.ad_describe, A.DESCRIBE_SQL),
    (A.ad_score_histogram, A.SCORE_HISTOGRAM_SQL),
    (A.ad_impute, A.IMPUTE_SQL),
    (A.ad_scaled_features, A.SCALED_FEATURES_SQL),
    (A.ad_level_bins, A.LEVEL_BINS_SQL),
    (A.ad_level_encoding, A.LEVEL_ENCODING_SQL),
    (A.ad_roc_auc, A.ROC_AUC_SQL),
    (A.ad_roc_curve, A.ROC_CURVE_SQL),
    (A.ad_rank_average, A.RANK_AVERAGE_SQL),
    (A.ad_split_entropy, A.SPLIT_ENTROPY_SQL),
    (A.ad_best_gini_split, A.BEST_GINI_SPLIT_SQL),
    (A.ad_shop_majority_label, A.SHOP_MAJORITY_LABEL_SQL),
    (A.ad_time_holdout, A.TIME_HOLDOUT_SQL),
    (A.ad_property_counts, A.PROPERTY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
