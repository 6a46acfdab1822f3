"""Contributions of features against a walk through the trees one customer at a time."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from riskframe.config import ModelSpec
from riskframe.plans import model_queries, modeling
from riskframe.plans.feature_queries import customer_features
from riskframe.plans.features import CUSTOMER_FEATURE_COLUMNS

FEATURES = [c for c in CUSTOMER_FEATURE_COLUMNS if c not in ("cohort", "id", "flag")]


@pytest.fixture(scope="module", params=[1.0, 0.6])
def fitted(request, spark, sf_tiny):
    design = modeling.build_design(customer_features(spark, sf_tiny))
    train = modeling.training_matrix(design)
    model = modeling.fit(train, replace(ModelSpec(), rounds=6, max_depth=4, subsample=request.param))
    return design, train, model


def _array(df) -> dict[str, np.ndarray]:
    return {r.id: np.array(r.x) for r in df.select("id", vector_to_array("features").alias("x")).collect()}


def test_early_stopping_decides_as_on_the_exact_curve(spark, fitted, monkeypatch):
    design, train, model = fitted
    trees = modeling.tree_table(spark, model)
    exact = modeling.auc_curve(train, trees)
    for bins in (2, 16, modeling.SCORE_BINS):
        bounds = modeling.auc_bounds(train, trees, bins)
        assert all(low - 1e-12 <= exact[r] <= high + 1e-12 for r, (low, high) in bounds.items()) and len(bounds) == len(exact)
        monkeypatch.setattr(modeling, "auc_bounds", lambda df, trees, bounds=bounds: bounds)
        curve = modeling.stopping_curve(train, trees)
        monkeypatch.undo()
        for patience in (1, 2, 30):
            assert modeling.best_round(curve, patience) == modeling.best_round(exact, patience)
            assert curve[modeling.best_round(exact, patience)[0]] == exact[modeling.best_round(exact, patience)[0]]


def test_calibration_covers_every_customer_in_order(spark, sf_small):
    # Two folds and few rounds, as the law doesn't depend on how good the model is.
    spec = replace(ModelSpec(), rounds=20, patience=5, max_depth=3, folds=2)
    rows = sorted(model_queries.score_calibration(spark, sf_small, spec).collect())
    train = customer_features(spark, sf_small).where("cohort = 'train'")
    assert [r.decile for r in rows] == list(range(1, 11))
    assert sum(r.customers for r in rows) == train.count() and max(r.customers for r in rows) - min(r.customers for r in rows) <= 1
    assert sum(r.defaults for r in rows) == train.where("flag = 1").count()
    assert all(a.max_probability <= b.min_probability for a, b in zip(rows, rows[1:]))
    assert all(0 <= r.min_probability <= r.mean_probability <= r.max_probability <= 1 for r in rows)
    assert sum(r.defaults for r in rows[5:]) > sum(r.defaults for r in rows[:5])
