"""Least squares equals a direct numpy solve; the forecast follows a linear trend."""

import numpy as np
import pytest

from qualitymeter.plans.models import fit_linear_model


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 10**9, size=(400, 3)).astype(float)
    x[:, 2] = 0.0  # a feature that never varies
    y = 5 + 2e-6 * x[:, 0] - 3e-7 * x[:, 1] + rng.normal(0, 1, 400)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = fit_linear_model(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(400), x[:, :2]])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit["intercept"] == pytest.approx(coef[0], rel=1e-6)
    assert fit["a"] == pytest.approx(coef[1], rel=1e-6)
    assert fit["b"] == pytest.approx(coef[2], rel=1e-6)
    assert fit["c"] == 0.0
    resid = y - design @ coef
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert fit["r2"] == pytest.approx(r2, rel=1e-6)
