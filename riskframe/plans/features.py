"""Composite feature plans: page-view features, transaction features and the cleaned
customer feature table of both cohorts.

Plan shape (both cohorts at once, keyed by ``(cohort, id)``):

* each log is scanned once, pruned to the columns used, and aggregated by one
  ``groupBy(cohort, id)`` holding every feature of that log (partial aggregation
  before the shuffle absorbs customers that dominate a log);
* the log's date anchors are a per-cohort min/max of the time column alone
  (partial aggregation leaves one row per cohort per task), attached by a
  broadcast join of one row per cohort;
* profiles are collapsed to one row per key and left-joined to both feature
  blocks; all three inputs are hash-partitioned on the same key, so the joins
  add no further shuffle of the feature blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.config import FeatureSpec
from riskframe.functions.columns import event_ts
from riskframe.operators.aggregates import (
    KEY,
    attach_anchors,
    log_anchors,
    band_count_aggs,
    direction_count_aggs,
    direction_sum_aggs,
    first_last_date_aggs,
    mode_agg,
    off_hours_agg,
    rows_agg,
)
from riskframe.operators.cleaning import clean_profiles, plausible

VIEW_FEATURES = [
    "view_count",
    "top_page",
    "view_recency_days",
    "view_onset_days",
    "view_offhours_count",
    "view_offhours_rate",
]

TRADE_FEATURES = [
    "txn_count",
    "debit_count",
    "credit_count",
    "large_debit_count",
    "large_credit_count",
    "small_debit_count",
    "small_credit_count",
    "debit_sum",
    "credit_sum",
    "net_flow",
    "net_nonnegative",
    "top_channel",
    "top_category",
    "txn_offhours_count",
    "txn_recency_days",
    "txn_onset_days",
    "txn_offhours_rate",
    "large_debit_rate",
    "large_credit_rate",
    "large_rate_gap",
    "large_rate_gap_abs",
    "large_rate",
    "debit_share",
]

TRADE_RATIOS = TRADE_FEATURES[-7:]

PROFILE_FEATURES = [
    "flag",
    "gdr_cd",
    "age",
    "mrg_situ_cd",
    "edu_deg_cd",
    "acdm_deg_cd",
    "job_year",
    "card_cnt",
    "card_grade_cd",
    "credit_limit",
    "loan_cnt",
    "asset_score",
    "login_days",
]

CUSTOMER_FEATURE_COLUMNS = (
    ["cohort", "id"]
    + PROFILE_FEATURES
    + VIEW_FEATURES
    + ["views_missing"]
    + TRADE_FEATURES
    + ["txns_missing"]
)


def timed_views(views: DataFrame) -> DataFrame:
    """Raw cohort views reduced to ``cohort, id, page_no, view_ts`` (parsed time)."""
    return views.select("cohort", "id", "page_no", event_ts("view_tm").alias("view_ts"))


def timed_trades(trades: DataFrame) -> DataFrame:
    """Raw cohort trades with the parsed time ``trx_ts`` added."""
    return trades.withColumn("trx_ts", event_ts("trx_tm"))


def view_totals(spec: FeatureSpec) -> list[Column]:
    """Page-view aggregates that add up over parts of a log."""
    return [rows_agg("view_count"), off_hours_agg("view_ts", "view_offhours_count", spec.late, spec.early)]


def trade_totals(spec: FeatureSpec) -> list[Column]:
    """Transaction aggregates that add up over parts of a log."""
    codes = (spec.debit, spec.credit)
    return [
        rows_agg("txn_count"),
        *direction_count_aggs("dat_flg1_cd", *codes),
        *band_count_aggs("dat_flg1_cd", "cny_trx_amt", *codes, spec.large, spec.small),
        *direction_sum_aggs("dat_flg1_cd", "cny_trx_amt", *codes),
        off_hours_agg("trx_ts", "txn_offhours_count", spec.late, spec.early),
    ]


def view_aggregates(views: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Per (cohort, id): raw page-view aggregates before the date anchors."""
    v = timed_views(views)
    return v.groupBy(*KEY).agg(
        *view_totals(spec),
        mode_agg("page_no", "top_page"),
        *first_last_date_aggs("view_ts"),
    )


def view_features(views: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The six page-view features per (cohort, id) of the log, ids without profile included."""
    anchors = log_anchors(timed_views(views), "view_ts")
    return finish_view_features(view_aggregates(views, spec), anchors)


def finish_view_features(per: DataFrame, anchors: DataFrame, by=("cohort",), key=KEY) -> DataFrame:
    """Days against the cohort anchors and the off-hours share, from per-customer aggregates."""
    a = attach_anchors(per, anchors, by)
    return a.select(
        *key,
        "view_count",
        "top_page",
        F.datediff("anchor_last", "last_date").alias("view_recency_days"),
        F.datediff("first_date", "anchor_first").alias("view_onset_days"),
        "view_offhours_count",
        F.try_divide(F.col("view_offhours_count"), F.col("view_count")).alias(
            "view_offhours_rate"
        ),
    )


def trade_aggregates(trades: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """Per (cohort, id): raw transaction aggregates before anchors and ratios."""
    t = timed_trades(trades)
    return t.groupBy(*KEY).agg(
        *trade_totals(spec),
        mode_agg("dat_flg3_cd", "top_channel"),
        mode_agg("trx_cod1_cd", "top_category"),
        *first_last_date_aggs("trx_ts"),
    )


def ratio_columns() -> list:
    """The seven transaction ratios, over ``txn_count`` (not over a direction's count)."""
    n = F.col("txn_count")
    ld, lc = F.col("large_debit_count"), F.col("large_credit_count")
    d, c = F.col("debit_count"), F.col("credit_count")
    gap = F.try_divide(lc, n) - F.try_divide(ld, n)
    return [
        F.try_divide(F.col("txn_offhours_count"), n).alias("txn_offhours_rate"),
        F.try_divide(ld, n).alias("large_debit_rate"),
        F.try_divide(lc, n).alias("large_credit_rate"),
        gap.alias("large_rate_gap"),
        F.abs(gap).alias("large_rate_gap_abs"),
        F.try_divide(ld + lc, n).alias("large_rate"),
        F.try_divide(d, d + c).alias("debit_share"),
    ]


def finish_trade_features(per: DataFrame, anchors: DataFrame, by=("cohort",), key=KEY) -> DataFrame:
    """Net flow, days against the cohort anchors and the ratios, from per-customer aggregates."""
    a = attach_anchors(per, anchors, by)
    net = F.col("debit_sum") + F.col("credit_sum")
    return a.select(
        *key,
        "txn_count",
        "debit_count",
        "credit_count",
        "large_debit_count",
        "large_credit_count",
        "small_debit_count",
        "small_credit_count",
        "debit_sum",
        "credit_sum",
        net.alias("net_flow"),
        (net >= 0).alias("net_nonnegative"),
        "top_channel",
        "top_category",
        "txn_offhours_count",
        F.datediff("anchor_last", "last_date").alias("txn_recency_days"),
        F.datediff("first_date", "anchor_first").alias("txn_onset_days"),
        *ratio_columns(),
    )


def trade_features(trades: DataFrame, spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    """The 23 transaction features per (cohort, id) of the log, ids without profile included."""
    anchors = log_anchors(timed_trades(trades), "trx_ts")
    return finish_trade_features(trade_aggregates(trades, spec), anchors)


def kept_profiles(profiles: DataFrame, spec: FeatureSpec = FeatureSpec(), drop_implausible_training: bool = True) -> DataFrame:
    """Typed profiles, one per customer, without ``deg_cd`` and implausible training rows."""
    prof = clean_profiles(profiles, spec).drop("deg_cd")
    if drop_implausible_training:
        prof = prof.where(
            (F.col("cohort") != F.lit("train")) | plausible("age", "job_year", spec.max_bad_gap)
        )
    return prof


def customer_features(
    profiles: DataFrame,
    views: DataFrame,
    trades: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    drop_implausible_training: bool = True,
) -> DataFrame:
    """One cleaned row per profiled (cohort, id): typed profile attributes (without
    ``deg_cd``), the view and trade features, and missing-source flags.

    Log ids without a profile are dropped by the left joins but still set the
    date anchors, which are taken over the whole log. Implausible training rows
    (age - job_year <= 14) are removed; scoring rows never are."""
    prof = kept_profiles(profiles, spec, drop_implausible_training)
    return join_features(prof, view_features(views, spec), trade_features(trades, spec))


def join_features(profiles: DataFrame, views: DataFrame, trades: DataFrame, key=KEY) -> DataFrame:
    """Clean profiles with the features of both logs, and a flag for each log without any row."""
    joined = profiles.join(views, list(key), "left").join(trades, list(key), "left")
    joined = joined.withColumn("views_missing", F.col("view_count").isNull()).withColumn(
        "txns_missing", F.col("txn_count").isNull()
    )
    return joined.select(*(k for k in key if k not in KEY), *CUSTOMER_FEATURE_COLUMNS)


def profile_view_activity(
    profiles: DataFrame, views: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Per profiled customer: how active in the app, how recently, what share at night;
    customers without views get null features and ``views_missing`` true."""
    prof = profiles.select(*KEY).distinct()
    out = prof.join(view_features(views, spec), list(KEY), "left")
    return out.select(*KEY, *VIEW_FEATURES, F.col("view_count").isNull().alias("views_missing"))
