"""Density clustering against a brute-force DBSCAN over all pairs."""

from __future__ import annotations

import numpy as np

from tessera.operators.clustering import dbscan
from tessera.plans.ad_clusters import EPS, MIN_POINTS, ad_shop_density_clusters, shop_points


def brute_dbscan(keys, xy, eps, min_points) -> dict:
    order = np.argsort(keys, kind="stable")
    keys = [keys[i] for i in order]
    pts = np.asarray(xy, dtype=float)[order]
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    adj = d2 <= eps * eps
    core = adj.sum(1) >= min_points
    comp = [-1] * len(keys)
    next_id = 0
    for i in range(len(keys)):
        if not core[i] or comp[i] >= 0:
            continue
        comp[i] = next_id
        stack = [i]
        while stack:
            j = stack.pop()
            for n in np.nonzero(adj[j] & core)[0]:
                if comp[n] < 0:
                    comp[n] = next_id
                    stack.append(n)
        next_id += 1
    out = {}
    for i, k in enumerate(keys):
        if core[i]:
            out[k] = (comp[i], True)
        else:
            near = [comp[j] for j in np.nonzero(adj[i] & core)[0]]
            out[k] = (min(near) if near else -1, False)
    return out


def _spark_result(df, key) -> dict:
    return {r[key]: (r["cluster"], r["is_core"]) for r in df.collect()}


def test_built_points_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    key = 1000
    for cx, cy in [(0.0, 0.0), (3.0, 0.0), (0.0, 4.0)]:
        for _ in range(40):
            rows.append((key, cx + float(rng.normal(0, 0.15)), cy + float(rng.normal(0, 0.15))))
            key -= 7
    # Repeated coordinates under different keys.
    rows += [(2000 + i, 3.0, 0.0) for i in range(5)]
    # A chain of points 0.25 apart linking nothing dense enough on its own.
    rows += [(3000 + i, 6.0 + 0.25 * i, 6.0) for i in range(12)]
    # Exactly eps from the chain's end, and scattered noise.
    rows += [(4000, 6.0 + 0.25 * 11 + 0.5, 6.0)]
    rows += [(5000 + i, float(rng.uniform(-5, 10)), float(rng.uniform(-5, 10))) for i in range(30)]
    # A point between two dense blobs that are just out of each other's reach.
    rows += [(6000 + i, 10.0 + float(rng.normal(0, 0.05)), 0.0) for i in range(6)]
    rows += [(7000 + i, 10.9 + float(rng.normal(0, 0.05)), 0.0) for i in range(6)]
    rows += [(8000, 10.45, 0.0)]
    points = spark.createDataFrame(rows, "k long, x double, y double")
    got = _spark_result(dbscan(spark, points, "k", "x", "y", 0.5, 5), "k")
    want = brute_dbscan([r[0] for r in rows], [(r[1], r[2]) for r in rows], 0.5, 5)
    assert got == want


def test_shop_clusters_match_brute_force(spark, small_dir):
    pts = shop_points(spark, small_dir).collect()
    want = brute_dbscan([r["shop_id"] for r in pts], [(r["x"], r["y"]) for r in pts],
                        EPS, MIN_POINTS)
    got = _spark_result(ad_shop_density_clusters(spark, small_dir), "shop_id")
    assert got == want
