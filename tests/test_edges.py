"""Values at the edges of what the parsers, the encoder and the score file accept. All rows
are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.functions.columns import event_ts
from riskframe.operators import encoding
from riskframe.operators.profiling import approx_quantiles


def test_unreadable_times_are_null(spark):
    texts = ["2019-05-01 23:59:59", "2019-05-01 23:59:60", "2019-05-01 10:00:00\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(event_ts("t").alias("ts"))
    assert [r.ts is not None for r in df.collect()] == [True, False, False, False]


def test_levels_that_differ_only_in_case_or_hold_dots(spark):
    df = spark.createDataFrame([("train", i, v) for i, v in enumerate(["PAY", "pay", "PAY ", "a.b", None, "new"])], "cohort string, id int, page string")
    levels = {"page": ["PAY", "PAY ", "a.b", "pay"]}
    encoded, vectors = encoding.one_hot_vectors(df, levels)
    assert [r[0].toArray().nonzero()[0].tolist() for r in encoded.orderBy("id").select(*vectors).collect()] == [[0], [3], [1], [2], [], []]
    shared = spark.createDataFrame([("page", v, f"page_{v}") for v in levels["page"]], "source_column string, level string, feature string")
    assert encoding.collect_levels(shared, ["none", "page"]) == levels
    long = encoding.one_hot_long(df, shared, ["page"])
    assert long.count() == 24 and {(r.id, r.feature) for r in long.where("indicator = 1").collect()} == {(0, "page_PAY"), (1, "page_pay"), (2, "page_PAY "), (3, "page_a.b")}


def test_more_than_ten_thousand_levels(spark):
    df = spark.range(12_000).select(F.col("id"), F.concat(F.lit("v"), "id").alias("page"))
    levels = {"page": sorted(f"v{i}" for i in range(12_000))}
    encoded, (vector,) = encoding.one_hot_vectors(df, levels)
    sizes = {(r[0].size, r[0].numNonzeros()) for r in encoded.select(vector).collect()}
    assert sizes == {(12_000, 1)}


def test_quantiles_of_small_groups(spark):
    df = spark.createDataFrame([(n, v) for n in (1, 3, 50) for v in range(1, n + 1)], "g int, v int")
    got = {(r.g, r.q): r.value for r in approx_quantiles(df, ["g"], "v").collect()}
    assert got == {(n, q): -int(-q * n // 1) for n in (1, 3, 50) for q in (0.25, 0.5, 0.75)}
