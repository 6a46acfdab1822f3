"""Physical plans of the feature jobs: no Python in the plan, no full outer join, no
single-partition step over customer rows, and scans that read only the used columns."""

from __future__ import annotations

import pytest

from riskframe.plans import feature_queries as fq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fq.view_features, fq.trade_features, fq.customer_features, fq.profile_view_activity])
def test_feature_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FullOuter", "SinglePartition", "CartesianProduct"):
        assert bad not in plan, bad


def test_trade_scan_is_pruned(spark, sf_small):
    plan = _plan(fq.trade_features(spark, sf_small))
    assert "trx_cod2_cd" not in plan
    assert "flag" not in plan


def test_one_shuffle_per_log_aggregate(spark, sf_small):
    plan = _plan(fq.customer_features(spark, sf_small))
    # profiles, views and trades each shuffle once on the key; anchors shuffle one row per cohort
    assert plan.count("hashpartitioning(cohort") <= 6
