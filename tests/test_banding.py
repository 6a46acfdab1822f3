"""Value bands against a plain version, and the laws of the reports that use them."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.operators import banding
from riskframe.plans import profile_queries as pq
from riskframe.plans.feature_queries import customer_features

SCHEMA = "cohort string, flag int, a double, b int, code string, yes boolean"


def _made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    number = lambda: rng.choice((None, math.nan, 0.5, 0.5 + 1e-13, 1 / 3, rng.random(), -5.0))
    return [
        (rng.choice(("train", "train", "score")), rng.randint(0, 1), number(), rng.choice((None, 1, 2, rng.randint(0, 50))),
         rng.choice((None, "x", "X", " x")), rng.choice((None, True, False)))
        for _ in range(n)
    ]


def _bands(rows: list[tuple]) -> dict[str, list]:
    """The band of each row by column: a value's text, or the highest bound that it exceeds."""
    out = {"code": [r[4] for r in rows], "yes": [None if r[5] is None else str(r[5]).lower() for r in rows]}
    for name, i in (("a", 2), ("b", 3)):
        present = lambda v: v is not None and not math.isnan(v)
        known = sorted(r[i] for r in rows if r[0] == "train" and present(r[i]))
        bounds = [known[-(-k * len(known) // 10) - 1] for k in range(1, 10)] if known else []
        out[name] = [len({round(b, 9) for b in bounds if r[i] - b >= 1e-9}) if present(r[i]) else None for r in rows]
    return out


@pytest.mark.parametrize("n", [9, 400])
def test_bands_and_stability_equal_a_plain_version(spark, n):
    rows = _made_up(n)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    bounds = banding.decile_bounds(df.where("cohort = 'train'"), ["a", "b"])
    bands = banding.banded(df, ["cohort"], ["code", "yes"], bounds)
    found = {(r.feature, r.cohort, r.level if r.level is not None else r.band): r["count"] for r in bands.groupBy("feature", "cohort", "level", "band").count().collect()}
    expected = {name: Counter(zip((r[0] for r in rows), held)) for name, held in _bands(rows).items()}
    assert found == {(name, *key): c for name, counts in expected.items() for key, c in counts.items()}

    sizes = Counter(r[0] for r in rows)
    for r in banding.stability_index(bands, sizes, "train", "score").collect():
        counts = expected[r.feature]
        share = lambda g, band: max(counts[g, band] / sizes[g], 0.0001)
        pairs = [(share("train", b), share("score", b)) for b in {b for _, b in counts}]
        assert r.psi == pytest.approx(sum((s - t) * math.log(s / t) for t, s in pairs))


def test_equal_groups_are_stable_and_missing_ones_have_no_index(spark):
    df = spark.createDataFrame(_made_up(50), SCHEMA).withColumn("cohort", F.explode(F.array(F.lit("train"), F.lit("score"))))
    bands = banding.banded(df, ["cohort"], ["code"], banding.decile_bounds(df, ["a"]))
    assert {r.psi for r in banding.stability_index(bands, {"train": 50, "score": 50}, "train", "score").collect()} == {0.0}
    assert {r.psi for r in banding.stability_index(bands, {"train": 50, "score": 0}, "train", "score").collect()} == {None}
    assert banding.decile_bounds(df.limit(0), ["a"]) == {"a": []}


def test_reports_cover_all_customers_and_features(spark, odd_dir):
    train = customer_features(spark, odd_dir).where("cohort = 'train'")
    n, defaults = train.agg(F.count("*"), F.count_if(F.col("flag") == 1)).first()
    per = pq.feature_bad_rates(spark, odd_dir).groupBy("feature").agg(F.sum("customers").alias("n"), F.sum("defaults").alias("d")).collect()
    assert len(per) == 43 and {(r.n, r.d) for r in per} == {(n, defaults)}
    stability = pq.feature_stability(spark, odd_dir).collect()
    assert len(stability) == 43 and all(r.psi >= 0 for r in stability)
