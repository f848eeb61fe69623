"""The neural network: slopes against differences, and functions that no straight line fits."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import networks


def test_slopes_equal_differences():
    draw, sizes = np.random.default_rng(1), (3, 4, 2, 1)
    inputs, weights = draw.normal(size=(5, 3)), draw.normal(size=16 + 10 + 3)
    layers = networks.unpacked(weights, sizes)
    slopes = networks.output_slopes(networks.forward(inputs, layers), layers)
    for i in range(len(weights)):
        moved = [networks.forward(inputs, networks.unpacked(weights + s * 1e-6 * np.eye(len(weights))[i], sizes))[-1][:, 0] for s in (1, -1)]
        assert slopes[:, i] == pytest.approx((moved[0] - moved[1]) / 2e-6, abs=1e-6)


@pytest.mark.parametrize("hidden", [(12,), (6, 6)])
def test_curved_function_is_learnt(spark, hidden):
    values = np.random.default_rng(2).normal(size=(1500, 2))
    label = 100 * values[:, 0] * values[:, 1] + 1000
    rows = spark.createDataFrame([(*map(float, v), float(y), "x") for v, y in zip(values, label)], "a double, b double, label double, other string")
    found = networks.NetworkRegressor(["a", "b"], hidden, seed=3).fit(rows.where("pmod(hash(a), 4) > 0")).transform(rows).toPandas()
    assert list(found) == ["a", "b", "label", "other", "prediction"]
    assert ((found["prediction"] - found["label"]) ** 2).mean() < 0.1 * label.var()


def test_constant_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1.0, 5.0)] * 9, "a double, label double")
    model = networks.NetworkRegressor(["a"], (2,)).fit(rows)
    assert {round(r.prediction, 6) for r in model.transform(rows).collect()} == {5.0}
    with pytest.raises(ValueError):
        networks.NetworkRegressor(["a"], (2,)).fit(rows.limit(0))
