"""Weekly snapshots against the feature table of logs cut at the same date."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskframe.functions.columns import event_ts
from riskframe.plans import features as feat
from riskframe.plans.snapshots import feature_snapshots
from riskframe.sources.tables import cohort_profiles, cohort_trades, cohort_views


def _until(log, time, day):
    return log.where(F.to_date(event_ts(time)) <= F.lit(day))


def test_snapshots_equal_features_of_logs_cut_at_their_date(spark, sf_tiny, odd_dir):
    for base in (sf_tiny, odd_dir):
        profiles, views, trades = (read(spark, base) for read in (cohort_profiles, cohort_views, cohort_trades))
        found = feature_snapshots(profiles, views, trades).checkpoint()
        days = [r.as_of for r in found.select("as_of").distinct().orderBy("as_of").collect()]
        assert len(days) > 8 and all(d.weekday() == 6 for d in days) and {(b - a).days for a, b in zip(days, days[1:])} == {7}
        for day in (days[0], days[len(days) // 2], days[-1]):
            expected = feat.customer_features(profiles, _until(views, "view_tm", day), _until(trades, "trx_tm", day)).checkpoint()
            snapshot = found.where(F.col("as_of") == F.lit(day)).drop("as_of")
            assert snapshot.schema.simpleString() == expected.schema.simpleString()
            assert snapshot.exceptAll(expected).count() == 0 and expected.exceptAll(snapshot).count() == 0


def test_logs_without_times_have_no_snapshots(spark, sf_tiny):
    profiles, views, trades = (read(spark, sf_tiny) for read in (cohort_profiles, cohort_views, cohort_trades))
    untimed = views.withColumn("view_tm", F.lit("soon")), trades.withColumn("trx_tm", F.lit(None).cast("string"))
    assert feature_snapshots(profiles, *untimed).count() == 0
