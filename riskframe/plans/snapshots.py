"""Customer features as they stood at each week's end, for backtests and trends.

Each log is read once and reduced to one row per customer, week and code. Running totals over
these rows then hold from their week until the customer's next active one, so a log row is
never repeated for all the weeks after it, however long the history is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.config import FeatureSpec
from riskframe.operators import aggregates as agg
from riskframe.plans import features as feat
from riskframe.session import written

KEY = agg.KEY
WEEK_KEY = ("as_of", *KEY)


def _per_week(log: DataFrame, ts: str, codes: Mapping[str, str], aggs: list[Column], name: str) -> DataFrame:
    """One written row per customer, code combination and week, named by the Sunday it ends on.
    Rows without a time belong to no week."""
    sunday = F.next_day(F.date_sub(F.to_date(ts), 1), "Sunday")
    weekly = log.where(F.col(ts).isNotNull()).groupBy(*KEY, sunday.alias("as_of"), *codes.values())
    return written(weekly.agg(*aggs, *agg.first_last_date_aggs(ts)), name)


def _held(changes: DataFrame, by: tuple[str, ...], last: Column) -> DataFrame:
    """Each row repeated for every week until the next row of the same ``by``."""
    following = F.lead("as_of").over(Window.partitionBy(*by).orderBy("as_of"))
    until = changes.withColumn("__until", F.coalesce(F.date_sub(following, 7), last))
    weeks = F.sequence("as_of", "__until", F.expr("interval 7 days"))
    kept = [c for c in changes.columns if c != "as_of"]
    return until.select(*kept, F.explode(weeks).alias("as_of"))


def _so_far(weekly: DataFrame, by: tuple[str, ...], last: Column) -> DataFrame:
    """Totals and first and last dates of each ``by`` over all weeks up to each week's end."""
    merge = {"first_date": F.min, "last_date": F.max}
    values = {c: t for c, t in weekly.dtypes if c not in WEEK_KEY and c not in by}
    past = Window.partitionBy(*by).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    summed = weekly.groupBy(*by, "as_of").agg(*(merge.get(c, F.sum)(c).alias(c) for c in values))
    running = (merge.get(c, F.sum)(c).over(past).cast(t).alias(c) for c, t in values.items())
    return _held(summed.select(*by, "as_of", *running), by, last)


def _standing(weekly: DataFrame, codes: Mapping[str, str], rows: str, last: Column) -> tuple[DataFrame, DataFrame]:
    """Per week's end: every customer's aggregates so far, with the most frequent value of each
    code (the lowest wins ties), and the first and last date of each cohort's log."""
    per = _so_far(weekly.drop(*codes.values()), KEY, last)
    for name, code in codes.items():
        counts = weekly.where(F.col(code).isNotNull()).select(*WEEK_KEY, code, rows)
        counts = _so_far(counts, (*KEY, code), last)
        top = F.min(F.struct(-F.col(rows), F.col(code).alias("code")))["code"]
        per = per.join(counts.groupBy(*WEEK_KEY).agg(top.alias(name)), list(WEEK_KEY), "left")
    dates = _so_far(weekly.select("cohort", "as_of", "first_date", "last_date"), ("cohort",), last)
    return per, dates.withColumnsRenamed({"first_date": "anchor_first", "last_date": "anchor_last"})


def feature_snapshots(profiles: DataFrame, views: DataFrame, trades: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The customer feature table for every Sunday ``as_of`` that the logs span, as it would be if
    they held only rows dated on or before it. Profiles have no history and are the same in all."""
    pages, kinds = {"top_page": "page_no"}, {"top_channel": "dat_flg3_cd", "top_category": "trx_cod1_cd"}
    viewed = _per_week(feat.timed_views(views), "view_ts", pages, feat.view_totals(spec), "weekly-views")
    traded = _per_week(feat.timed_trades(trades), "trx_ts", kinds, feat.trade_totals(spec), "weekly-trades")
    first, last = viewed.select("as_of").unionByName(traded.select("as_of")).agg(F.min("as_of"), F.max("as_of")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")

    by = ("cohort", "as_of")
    view_part = feat.finish_view_features(*_standing(viewed, pages, "view_count", last), by, WEEK_KEY)
    trade_part = feat.finish_trade_features(*_standing(traded, kinds, "txn_count", last), by, WEEK_KEY)
    weeks = F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("as_of")
    return feat.join_features(feat.kept_profiles(profiles, spec).select("*", weeks), view_part, trade_part, WEEK_KEY)
