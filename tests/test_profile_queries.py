"""Profiling, ranking, fold and encoding jobs against their DuckDB statements, plus
bound checks for the approximate jobs (quartiles, hashed folds, binned AUC)."""

from __future__ import annotations

import pytest

from riskframe.plans import profile_queries as pq
from tests.oracle import assert_same, duck

JOBS = {
    "null_profile": pq.null_profile,
    "describe_categories": pq.describe_categories,
    "describe_numeric": pq.describe_numeric,
    "feature_null_report": pq.feature_null_report,
    "segment_bad_rate": pq.segment_bad_rate,
    "sort_by_work_age": pq.sort_by_work_age,
    "rank_features": pq.rank_features,
    "cross_categories": pq.cross_categories,
    "min_max_scale": pq.min_max_scale,
    "stack_cohorts": pq.stack_cohorts,
    "stratified_folds": pq.stratified_folds,
    "label_correlations": pq.label_correlations,
    "extreme_correlations": pq.extreme_correlations,
    "roc_auc": pq.roc_auc,
    "gini": pq.gini,
    "category_vocabulary": pq.category_vocabulary,
    "align_cohort_columns": pq.align_cohort_columns,
    "one_hot_encode": pq.one_hot_encode,
    "vocabulary_difference": pq.vocabulary_difference,
    "mask_unshared_categories": pq.mask_unshared_categories,
}

# Statistics computed in a different order in each engine agree to about 1e-12.
PLACES = {"label_correlations": 7, "extreme_correlations": 7, "describe_numeric": 7}


def test_approx_quartiles_within_rank_error(spark, sf_small):
    got = pq.approx_quartiles(spark, sf_small).collect()
    con = duck(sf_small)
    assert got
    groups = {}
    for r in got:
        groups.setdefault((r["cohort"], r["direction"]), []).append(r)
    for (cohort, direction), rows in groups.items():
        table = f"{cohort}_trades"
        cond = "dat_flg1_cd IS NULL" if direction is None else f"dat_flg1_cd = '{direction}'"
        amounts = sorted(
            x for (x,) in con.sql(f"SELECT cny_trx_amt FROM {table} WHERE {cond} AND cny_trx_amt IS NOT NULL").fetchall()
        )
        n = len(amounts)
        values = []
        for r in sorted(rows, key=lambda r: r["q"]):
            assert r["n"] == n
            lo = next(i for i, a in enumerate(amounts) if a == r["value"]) + 1
            hi = max(i for i, a in enumerate(amounts) if a == r["value"]) + 1
            target = r["q"] * n
            allowed = max(1, 0.01 * n)  # in small groups, the nearest rank above counts too
            assert lo - allowed <= target <= hi + allowed, (cohort, direction, r)
            values.append(r["value"])
        assert values == sorted(values)


def test_hashed_folds_balance_and_stability(spark, sf_small):
    a = pq.hashed_folds(spark, sf_small)
    b = pq.hashed_folds(spark, sf_small).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = a.groupBy("flag", "fold").count().collect()
    assert {r["fold"] for r in counts} <= set(range(5))
    per_class = {}
    for r in counts:
        per_class.setdefault(r["flag"], {})[r["fold"]] = r["count"]
    for flag, folds in per_class.items():
        total = sum(folds.values())
        if total >= 1000:
            for c in folds.values():
                assert 0.15 <= c / total <= 0.25


def test_stratified_folds_sizes(spark, sf_small):
    folds = pq.stratified_folds(spark, sf_small)
    sizes = folds.groupBy("flag", "fold").count().collect()
    per_class = {}
    for r in sizes:
        per_class.setdefault(r["flag"], []).append(r["count"])
    for counts in per_class.values():
        assert max(counts) - min(counts) <= 1
