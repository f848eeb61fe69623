"""Level-wise CART against a recursive brute-force CART over the same rows."""

from __future__ import annotations

import numpy as np

from tessera.operators.trees import grow_cart, predict_cart

FEATURES = ["a", "b", "c", "d"]


def brute_cart(x: np.ndarray, y: np.ndarray, max_depth: int, min_size: int) -> dict:
    """Node id -> (depth, feature, threshold, prediction, n, n_pos, is_leaf)."""
    nodes = {}

    def best_split(idx):
        best = None
        for fi, f in enumerate(FEATURES):
            col = x[idx, fi]
            ok = ~np.isnan(col)
            col, lab = col[ok], y[idx][ok]
            total = len(col)
            for v in np.unique(col):
                left, right = lab[col < v], lab[col >= v]
                nl, nr = len(left), len(right)
                sl2 = sum(int((left == c).sum()) ** 2 for c in (0, 1))
                sr2 = sum(int((right == c).sum()) ** 2 for c in (0, 1))
                gl = 1 - sl2 / (nl * nl) if nl > 0 else 0.0
                gr = 1 - sr2 / (nr * nr) if nr > 0 else 0.0
                loss = nl / total * gl + nr / total * gr
                key = (loss, fi, float(v))
                if best is None or key < best[0]:
                    best = (key, f, float(v), nl, nr)
        return best

    def grow(idx, node_id, depth):
        n, n_pos = len(idx), int(y[idx].sum())
        split = best_split(idx)
        feature, threshold = (split[1], split[2]) if split else (None, None)
        leaf = (n_pos in (0, n) or n < min_size or depth >= max_depth or split is None
                or split[3] == 0 or split[4] == 0)
        nodes[node_id] = (depth, feature, threshold, int(n_pos * 2 > n), n, n_pos, leaf)
        if leaf:
            return
        fi = FEATURES.index(feature)
        right = x[idx, fi] >= threshold
        grow(idx[~right], node_id * 2, depth + 1)
        grow(idx[right], node_id * 2 + 1, depth + 1)

    grow(np.arange(len(y)), 1, 0)
    return nodes


def _rows():
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        a, b, c, d = (int(rng.integers(-1, 6)), int(rng.integers(0, 3)),
                      int(rng.integers(0, 10)), int(rng.integers(0, 2)))
        p = 0.85 if (a >= 3 and c < 5) or (b == 2 and d == 1) else 0.1
        rows.append((i, a, b, c, d, int(rng.random() < p)))
    # Repeated rows.
    rows += rows[:20]
    # A few missing attribute values.
    rows += [(500 + j, None, 1, j, 0, j % 2) for j in range(6)]
    return rows


def test_cart_nodes_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, a int, b int, c int, d int, y int")
    got = {r["node_id"]: (r["depth"], r["feature"], r["threshold"], r["prediction"], r["n"],
                          r["n_pos"], r["is_leaf"])
           for r in grow_cart(spark, df, FEATURES, "y", 4, 10).collect()}
    x = np.array([[np.nan if v is None else v for v in r[1:5]] for r in rows], dtype=float)
    y = np.array([r[5] for r in rows])
    assert got == brute_cart(x, y, 4, 10)


def test_predictions_follow_the_node_table(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, a int, b int, c int, d int, y int")
    nodes = grow_cart(spark, df, FEATURES, "y", 4, 10)
    table = {r["node_id"]: r for r in nodes.collect()}
    pred = {r["id"]: r["prediction"] for r in predict_cart(df, nodes, FEATURES, 4).collect()}
    assert len(pred) == len({r[0] for r in rows})
    for r in rows:
        node = 1
        while not table[node]["is_leaf"]:
            v = r[1 + FEATURES.index(table[node]["feature"])]
            node = node * 2 + (1 if v is not None and v >= table[node]["threshold"] else 0)
        assert pred[r[0]] == table[node]["prediction"]
