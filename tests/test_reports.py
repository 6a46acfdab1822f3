"""Source checks, pair correlations and the fairness report against plain versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.config import ModelSpec
from riskframe.operators.correlations import pair_correlations
from riskframe.plans import model_queries
from riskframe.plans.feature_queries import customer_features
from riskframe.plans.model_queries import group_fairness
from riskframe.plans.source_checks import bad_rows, check_source_tables
from tests.oracle import assert_same, duck, sql_text


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_source_checks_match_sql(spark, request, tmp_path, folder):
    base, out = request.getfixturevalue(folder), str(tmp_path / "bad")
    report = check_source_tables(spark, base, out)
    assert_same(report, duck(base), sql_text("check_source_tables"))
    for table in os.listdir(out):
        rows = spark.read.parquet(f"{out}/{table}")
        assert rows.where((F.size("problems") == 0) | (F.col("table_name") != table)).count() == 0


def test_every_copy_of_a_bad_row_is_listed_once(spark):
    table = spark.createDataFrame([("a", 1)] * 25_001 + [("b", -1)] * 2 + [("c", 5), (None, None)], "id string, v int")
    known = spark.createDataFrame([("a", True)], "id string, __known boolean")
    found = bad_rows(table, {"negative": F.col("v") < 0, "unknown": F.col("__known").isNull()}, known)
    counts = Counter((r.id, tuple(r.problems)) for r in found.collect())
    assert counts == {("a", ("repeated",)): 25_000, ("b", ("negative", "unknown")): 1, ("b", ("negative", "unknown", "repeated")): 1,
                      ("c", ("unknown",)): 1, (None, ("unknown",)): 1}


def test_no_task_counts_the_rows_of_a_whole_split(spark):
    table = spark.range(100).selectExpr("string(id) as id", "int(id) as v")
    known = spark.createDataFrame([("a", True)], "id string, __known boolean")
    plan = bad_rows(table, {"negative": F.col("v") < 0}, known)._jdf.queryExecution().executedPlan().toString().splitlines()
    (counted,) = (i for i, line in enumerate(plan) if "partial_count" in line)
    assert "Exchange hashpartitioning" in plan[counted + 1]


def test_pair_correlations_equal_a_plain_version(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        x = rng.gauss(1e6, 3)
        rows.append((x, -2 * x if rng.random() < 0.7 else None, rng.choice((float("nan"), None, rng.random())), 0.1 + 0.2, rng.choice((True, False, None)), None))
    rows.append((1.0, None, None, 0.3, True, 4.0))
    df = spark.createDataFrame(rows, "b double, a double, c double, same double, yes boolean, once double").repartition(7)
    found = {(r.feature_a, r.feature_b): r for r in pair_correlations(df, df.columns).collect()}
    assert len(found) == 15
    values = {c: np.array([np.nan if r[i] is None else float(r[i]) for r in rows]) for i, c in enumerate(df.columns)}
    for (a, b), r in found.items():
        both = ~np.isnan(values[a]) & ~np.isnan(values[b])
        x, y = values[a][both], values[b][both]
        assert a < b and r.n_rows == both.sum()
        if len(x) < 2 or np.ptp(x) < 1e-9 or np.ptp(y) < 1e-9:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert [r.n_rows for r in pair_correlations(df.limit(0), ["a", "b", "c"]).collect()] == [0, 0, 0]


def test_fairness_report_equals_a_plain_version(spark):
    rng = random.Random(6)
    rows = [(f"U{i}", float(rng.random() < 0.3), rng.choice((0.1, 0.2, rng.random())), rng.choice(("M", "F", None)), "A", rng.choice((None, 9, 29, 30, 31))) for i in range(200)]
    rows.append(("last", 1.0, 0.5, "m", "B", 100))
    scored = spark.createDataFrame(rows, "id string, label double, probability double, gdr_cd string, mrg_situ_cd string, age int")
    found = {(r.attribute, r.level): r for r in group_fairness(scored).collect()}
    groups: dict[tuple, list] = {}
    for _, label, p, sex, married, age in rows:
        for key in (("gdr_cd", sex), ("mrg_situ_cd", married), ("age", None if age is None else str(age // 10 * 10))):
            groups.setdefault(key, []).append((label, p))
    assert found.keys() == groups.keys()
    for key, members in groups.items():
        bad, good = ([p for label, p in members if label == k] for k in (1, 0))
        wins = [1.0 if x > y else 0.5 if x == y else 0.0 for x in bad for y in good]
        r = found[key]
        assert (r.customers, r.defaults) == (len(members), len(bad)) and r.default_rate == len(bad) / len(members)
        assert r.mean_probability == pytest.approx(sum(p for _, p in members) / len(members))
        assert r.auc == (pytest.approx(sum(wins) / len(wins)) if wins else None)


def test_risk_changes_compare_models_of_both_dates(spark, sf_tiny):
    spec = ModelSpec(rounds=6, patience=2, folds=2, max_depth=3)
    found = {r.id: r for r in model_queries.risk_changes(spark, sf_tiny, spec=spec).collect()}
    now = {r.id: r.probability for r in model_queries.score_default_risk(spark, sf_tiny, spec).collect()}
    ids = {r.id for r in spark.read.parquet(f"{sf_tiny}/score_profiles.parquet").select("id").distinct().collect()}
    assert found.keys() == now.keys() == ids
    assert all(r.probability_now == pytest.approx(now[i], abs=1e-9) and r.change == r.probability_now - r.probability_before for i, r in found.items())
    ordered = sorted(found.values(), key=lambda r: (-r.change, r.id))
    assert [r.position for r in ordered] == list(range(1, len(ids) + 1)) and any(r.change for r in ordered)


def test_fairness_covers_all_training_customers(spark, sf_tiny):
    spec = ModelSpec(rounds=6, patience=2, folds=2, max_depth=3)
    rows = model_queries.score_fairness(spark, sf_tiny, spec).collect()
    totals = {a: (sum(r.customers for r in rows if r.attribute == a), sum(r.customers * r.mean_probability for r in rows if r.attribute == a)) for a in ("gdr_cd", "mrg_situ_cd", "age")}
    train = customer_features(spark, sf_tiny).where("cohort = 'train'").count()
    assert all(n == train and mean == pytest.approx(totals["age"][1]) for n, mean in totals.values())
