"""Logistic coefficients minimise 0.5*|b|^2 + C * sum w_i * logloss_i (gradient ~ 0)."""

from __future__ import annotations

import numpy as np

from churnwise.operators.selection import class_weights, standardize
from churnwise.plans.features import feature_table
from churnwise.plans.modeling import selected_features
from churnwise.plans.training import train_logistic_regression


def test_coefficients_are_the_minimiser(spark, sf001):
    coef = {r["term"]: r["coefficient"] for r in train_logistic_regression(spark, sf001).collect()}
    table = feature_table(spark, sf001)
    names = selected_features(table)
    assert set(coef) == set(names) | {"intercept"}
    rows = standardize(table, names).toPandas()
    w_by = {r["churn_flag"]: r["balanced_weight"] for r in class_weights(table).collect()}
    x = rows[names].to_numpy(dtype=float)
    y = rows["churn_flag"].to_numpy(dtype=float)
    w = np.array([w_by[int(v)] for v in y])
    b = np.array([coef[n] for n in names])
    p = 1.0 / (1.0 + np.exp(-(x @ b + coef["intercept"])))
    grad_b = b + 0.5 * (x.T @ (w * (p - y)))
    grad_c = 0.5 * np.sum(w * (p - y))
    scale = 1.0 + np.abs(b).max()
    assert np.abs(grad_b).max() < 1e-3 * scale * len(y) ** 0.5
    assert abs(grad_c) < 1e-3 * len(y) ** 0.5
