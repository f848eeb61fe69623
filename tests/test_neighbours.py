"""Exact nearest-neighbour shares against a brute-force search."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from tessera.plans.ad_neighbours import KNN_FEATURES, KNN_SCORES_SQL, ad_knn_scores
from tests.oracle import assert_same


def brute_force(train: pd.DataFrame, query: pd.DataFrame, features, k, ties,
                scales=None) -> list[float]:
    out = []
    tx = train[features].to_numpy(float)
    sc = np.array([1.0] * len(features) if scales is None else scales)
    for q in query[features].to_numpy(float):
        d2 = (((tx - q) / sc) ** 2).sum(axis=1)
        order = train.assign(__d2=d2).sort_values(["__d2", *ties], kind="stable")
        out.append(float(order["y"].head(k).mean()))
    return out


def _frames(spark, train_rows, query_rows):
    train = spark.createDataFrame(train_rows, "id long, ord long, y long, a double, b double")
    query = spark.createDataFrame(query_rows, "qid long, a double, b double")
    return train, query


def _knn_brute_force(base_dir: str) -> pd.DataFrame:
    imp = pd.read_parquet(os.path.join(base_dir, "ad_impressions.parquet"))
    imp = imp.reset_index(drop=True).assign(log_order=lambda d: np.arange(len(d)))
    order = imp.sort_values(["context_timestamp", "instance_id", "log_order"], kind="stable")
    n_test = math.ceil(0.1 * len(imp))
    test = order.tail(n_test)
    train = order.iloc[:len(order) - n_test]
    feats, scales = {}, []
    for c in KNN_FEATURES:
        vals = imp[c].astype(float).where(imp[c] != -1)
        tr = vals.loc[train.index]
        mean, sd = tr.mean(), tr.std(ddof=0)
        # Missing is the mean; differences are divided by the deviation.
        feats[c] = vals.fillna(mean) if sd > 0 else vals * 0 + 0.0
        scales.append(sd if sd > 0 else 1.0)
    z = pd.DataFrame(feats).assign(instance_id=imp["instance_id"], y=imp["is_trade"],
                                   log_order=imp["log_order"])
    shares = brute_force(z.loc[train.index], z.loc[test.index], KNN_FEATURES, 15,
                         ["instance_id", "log_order"], scales)
    return pd.DataFrame({"instance_id": test["instance_id"].to_numpy(), "share": shares})


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_ad_knn_scores_match_brute_force(spark, request, which):
    base_dir = request.getfixturevalue(which)
    got = ad_knn_scores(spark, base_dir).toPandas()
    want = _knn_brute_force(base_dir)
    assert list(got.columns) == ["instance_id", "share"]
    key = ["instance_id", "share"]
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    assert len(g) == len(w)
    assert (g["instance_id"].to_numpy() == w["instance_id"].to_numpy()).all()
    assert np.allclose(g["share"].to_numpy(), w["share"].to_numpy(), atol=1e-12)


def test_ad_knn_scores_match_sql(spark, small_dir):
    assert_same(ad_knn_scores(spark, small_dir), small_dir, KNN_SCORES_SQL)
