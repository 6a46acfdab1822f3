"""Metric goldens, staged scoring, early stopping, cross-validation laws and scoring
invariants of the boosted-tree default model."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskframe.config import ModelSpec
from riskframe.plans import modeling
from riskframe.plans import model_queries as mq
from riskframe.plans import profile_queries as pq
from riskframe.plans.feature_queries import customer_features

SMALL = replace(ModelSpec(), rounds=8, max_depth=3)


@pytest.fixture(scope="module")
def design(spark, sf_small):
    return modeling.build_design(customer_features(spark, sf_small))


@pytest.fixture(scope="module")
def matrix(design):
    return modeling.training_matrix(design)


def test_best_round_patience():
    curve = {1: 0.6, 2: 0.7, 3: 0.7, 4: 0.65, 5: 0.69, 6: 0.71, 7: 0.5}
    assert modeling.best_round(curve, 3) == (2, True)
    assert modeling.best_round(curve, 10) == (6, False)


def test_staged_margins_equal_model(spark, matrix):
    model = modeling.fit(matrix, SMALL)
    trees = modeling.tree_table(spark, model)
    pdf = model.transform(matrix).select(
        vector_to_array("features").alias("x"), vector_to_array("rawPrediction")[1].alias("m")
    ).toPandas()
    x = np.vstack(pdf["x"].to_numpy())
    staged = modeling.staged_margins(x, trees)
    assert staged.shape[1] == SMALL.rounds
    assert np.allclose(staged[:, -1], pdf["m"].to_numpy())


def test_saved_model_scores_the_same(spark, matrix):
    model = modeling.fit(matrix, SMALL)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    model.write().save(path)
    again = GBTClassificationModel.load(path)
    a = modeling.probability(model, matrix).orderBy("id").collect()
    b = modeling.probability(again, matrix).orderBy("id").collect()
    assert a == b


def test_importance_shares(spark, design, matrix):
    model = modeling.fit(matrix, SMALL)
    imp = modeling.feature_importance(spark, model, design.feature_names).collect()
    values = [r["importance"] for r in imp]
    assert len(values) == len(design.feature_names)
    assert min(values) >= 0
    assert sum(values) == pytest.approx(1.0)
    assert all(r["feature"] not in ("id", "cohort", "flag") for r in imp)


def test_cross_validation_law(spark, sf_small):
    folds = mq.cross_validate_model(spark, sf_small).collect()
    assert len(folds) == 5
    for f in folds:
        assert 0 <= f["train_auc"] <= 1 and 0 <= f["valid_auc"] <= 1
    assert np.mean([f["valid_auc"] for f in folds]) > 0.65
    total = sum(f["valid_rows"] for f in folds)
    assert all(f["train_rows"] + f["valid_rows"] == total for f in folds)


def test_cross_validation_permuted_labels(spark):
    # Fold AUCs on ~80 validation rows are too noisy for a 0.55 bound, so the
    # permutation law is checked on the larger tables.
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    matrix = modeling.training_matrix(modeling.build_design(customer_features(spark, big)))
    shuffled = matrix.select("label").withColumn("__r", F.row_number().over(Window.orderBy(F.rand(11))))
    rows = matrix.drop("label").withColumn("__r", F.row_number().over(Window.orderBy("id")))
    permuted = rows.join(shuffled, "__r").drop("__r").persist()
    folds = modeling.cross_validate(permuted, ModelSpec())
    assert np.mean([f["valid_auc"] for f in folds]) < 0.55


def test_score_default_risk_invariants(spark, sf_small):
    scores = mq.score_default_risk(spark, sf_small).collect()
    ids = [r["id"] for r in scores]
    expected = {
        r["id"] for r in spark.read.parquet(os.path.join(sf_small, "score_profiles.parquet")).select("id").distinct().collect()
    }
    assert len(ids) == len(set(ids)) == len(expected)
    assert set(ids) == expected
    assert all(r["probability"] is not None and 0.0 <= r["probability"] <= 1.0 for r in scores)


def test_matrix_holds_the_indicators_and_reads_no_log(spark, sf_small, design):
    slots = {name: i for i, name in enumerate(design.feature_names)}
    expected = {}
    for r in pq.one_hot_encode(spark, sf_small).where("indicator = 1").collect():
        expected.setdefault((r.cohort, r.id), set()).add(slots[r.feature])
    first = len(slots) - sum(map(len, design.levels.values()))
    rows = design.matrix.select("cohort", "id", vector_to_array("features").alias("f")).collect()
    got = {(r.cohort, r.id): {i for i, x in enumerate(r.f) if i >= first and x} for r in rows}
    assert {k: v for k, v in got.items() if v} == expected
    encoded = mq.encode_feature_matrix(spark, sf_small)
    assert {(r.cohort, r.id): {first + i for i in r.indicators} for r in encoded.collect()} == got
    assert not any("trades" in f or "views" in f for df in (design.matrix, encoded) for f in df.inputFiles())


@pytest.fixture
def instant_folds(monkeypatch):
    """Cross-validation that fits nothing: made-up AUCs that depend on the parameters alone."""
    tried = []

    def folds(matrix, spec):
        tried.append(spec)
        auc = 0.7 - abs(spec.eta - 0.05)
        return [{"train_auc": 0.9, "valid_auc": auc, "best_round": 10}] * spec.folds

    monkeypatch.setattr(modeling, "cross_validate", folds)
    return tried


def test_grid_search_fits_all_rows_by_default(spark, sf_tiny, instant_folds):
    row = mq.grid_search(spark, sf_tiny).collect()
    assert [(r.eta, r.max_depth, r.subsample, r.colsample_bytree) for r in row] == [(0.03, 6, 1.0, 0.5)]
    assert [s.subsample for s in instant_folds] == [1.0]


def test_bayesian_search_runs_all_trials(spark, sf_tiny, instant_folds):
    trials = mq.bayesian_search(spark, sf_tiny).collect()
    assert [t.trial for t in trials] == list(range(1, 31)) and len(instant_folds) == 30
    assert len({t.eta for t in trials}) == 30
    near = lambda a, b: abs(a.eta - b.eta) < 0.001 and abs(a.subsample - b.subsample) < 0.005 and abs(a.colsample - b.colsample) < 0.005
    steps = [trials[k : k + 5] for k in range(5, 30, 5)]
    assert not any(near(a, b) for step in steps for i, a in enumerate(step) for b in step[:i])
    assert all(0.01 <= t.eta <= 0.1 and 2 <= t.max_depth <= 8 and 0.5 <= t.subsample <= 1 for t in trials)


def test_early_stopping_fits_few_rounds_more_than_it_needs(spark, sf_small):
    spec = replace(ModelSpec(), patience=3, max_depth=2)
    row = mq.early_stopping_round(spark, sf_small, spec).first()
    assert 0 <= row.rounds_fitted - row.best_round <= 3 + 12
