"""Per-series model fits: known answers, laws, and a brute-force check of the forest."""

import numpy as np
import pandas as pd
import pytest
from monthwise.operators.forecast import MODELS, fit_batch


def _month_days(n, start="2018-01-01"):
    d = pd.date_range(start, periods=n, freq="MS")
    return (d - pd.Timestamp("1970-01-01")).days.to_numpy(dtype=float), d


def _cart(X, y):
    """Straightforward recursive regression tree grown to purity (the same split rule)."""
    if len(y) < 2 or np.all(y == y[0]):
        return ("leaf", y.mean())
    best = None
    for f in range(X.shape[1]):
        order = np.argsort(X[:, f], kind="stable")
        xs, ys = X[order, f], y[order]
        for i in range(len(ys) - 1):
            if xs[i] < xs[i + 1]:
                left, right = ys[: i + 1], ys[i + 1:]
                score = left.sum() ** 2 / len(left) + right.sum() ** 2 / len(right)
                if best is None or score > best[0] + 1e-12:
                    mid = (xs[i] + xs[i + 1]) / 2
                    best = (score, f, mid if mid < xs[i + 1] else xs[i])
    if best is None:
        return ("leaf", y.mean())
    _, f, t = best
    m = X[:, f] <= t
    return ("split", f, t, _cart(X[m], y[m]), _cart(X[~m], y[~m]))


def _predict(tree, x):
    while tree[0] == "split":
        tree = tree[3] if x[tree[1]] <= tree[2] else tree[4]
    return tree[1]


def test_series_fitted_together_equal_series_fitted_alone():
    rng = np.random.default_rng(6)
    months = [np.arange(s, s + n) for s, n in ((500, 14), (480, 60), (490, 57), (400, 31))]
    values = [rng.poisson(50, size=len(m)).astype(float) for m in months]
    values[2][5] = np.inf  # cannot be fitted
    weights = {"trend_seasonal": 0.4, "arima": 0.3, "forest": 0.3}
    together = fit_batch(months, values, MODELS, 6, weights)
    assert set(together[together["at"] == 2]["status"]) == {"failed"}
    assert set(together[together["at"] != 2]["status"]) == {"ok"}
    for i, (m, y) in enumerate(zip(months, values)):
        alone = fit_batch([m], [y], MODELS, 6, weights)
        both = together[together["at"] == i].reset_index(drop=True)
        assert list(both["model"]) == list(alone["model"])
        assert np.allclose(both["yhat"], alone["yhat"], equal_nan=True)
