"""Jobs over the raw cohort logs and profiles of a table folder.

Each function takes ``(spark, base_dir)``, reads the cohort tables under
``base_dir`` and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import FeatureSpec
from riskframe.functions.columns import event_ts, strict_number, text_date, text_hour
from riskframe.operators import aggregates as agg
from riskframe.operators import cleaning, joins
from riskframe.operators.aggregates import KEY
from riskframe.plans.features import timed_trades, timed_views
from riskframe.sources.tables import (
    PROFILE_NUMERIC_TEXT,
    cohort_profiles,
    cohort_trades,
    cohort_views,
    profile_schema,
    read_table,
    trade_schema,
)

SPEC = FeatureSpec()


def _train_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "train_trades", trade_schema(True))


def _train_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "train_profiles", profile_schema(True))


# ------------------------------------------------------------ per-customer log aggregates


def events_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per customer, per cohort and log (views, trades), ids without profile included."""
    views = agg.event_counts(cohort_views(spark, base_dir).select(*KEY)).withColumn(
        "log", F.lit("views")
    )
    trades = agg.event_counts(cohort_trades(spark, base_dir).select(*KEY)).withColumn(
        "log", F.lit("trades")
    )
    return views.unionByName(trades).select("cohort", "log", "id", "rows")


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per customer and exact page code, per cohort."""
    return agg.category_counts(cohort_views(spark, base_dir), KEY, "page_no", "views")


def modal_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent payment method and level-1 category per customer and cohort."""
    return agg.modal_category(
        cohort_trades(spark, base_dir),
        KEY,
        {"top_channel": "dat_flg3_cd", "top_category": "trx_cod1_cd"},
    )


def first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest transaction time per customer and cohort."""
    return agg.first_last_seen(timed_trades(cohort_trades(spark, base_dir)), KEY, "trx_ts")


def recency_days(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Days from each customer's last transaction date to the cohort log's last date."""
    return agg.recency_days(timed_trades(cohort_trades(spark, base_dir)), KEY, "trx_ts", as_of)


def onset_days(spark: SparkSession, base_dir: str, origin=None) -> DataFrame:
    """Days from the cohort log's first date to each customer's first transaction date."""
    return agg.onset_days(timed_trades(cohort_trades(spark, base_dir)), KEY, "trx_ts", origin)


def off_hours_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Off-hours page views per customer and their share of all the customer's views."""
    return agg.off_hours_activity(
        timed_views(cohort_views(spark, base_dir)), KEY, "view_ts", SPEC.late, SPEC.early
    )


def direction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debit and credit transaction counts per customer and cohort."""
    return agg.direction_counts(cohort_trades(spark, base_dir), KEY, "dat_flg1_cd")


def amount_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large and small transaction counts per direction, per customer and cohort."""
    return agg.amount_band_counts(cohort_trades(spark, base_dir), KEY)


def direction_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed debit and credit totals per customer and cohort."""
    return agg.direction_sums(cohort_trades(spark, base_dir), KEY)


def net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net cash flow per customer and cohort."""
    return agg.net_flow(cohort_trades(spark, base_dir), KEY)


def net_flow_sign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net cash flow and its sign class: A when zero or positive, B when negative."""
    return cleaning.classify_sign(agg.net_flow(cohort_trades(spark, base_dir), KEY), "net_flow")


# ------------------------------------------------------------ row-level operators


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cohorts' profiles without the unused degree code, values unchanged."""
    return cleaning.project_columns(cohort_profiles(spark, base_dir), drop=["deg_cd"])


def filter_direction(spark: SparkSession, base_dir: str, value: str = "B") -> DataFrame:
    """Training transactions of one direction (debits by default)."""
    return cleaning.filter_direction(_train_trades(spark, base_dir), "dat_flg1_cd", value)


def filter_amount_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training transactions labelled small, middle or large by absolute amount."""
    return cleaning.label_amount_band(_train_trades(spark, base_dir), "cny_trx_amt", SPEC.small, SPEC.large)


def off_hours_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training transactions made from 23:00:00 through 06:59:59, with their hour."""
    return cleaning.filter_off_hours(_train_trades(spark, base_dir), "trx_tm", SPEC.late, SPEC.early)


def sentinels_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training profiles with the missing marker turned into null in every text column."""
    return cleaning.sentinels_to_null(_train_profiles(spark, base_dir), [SPEC.missing_marker])


def drop_category_rows(spark: SparkSession, base_dir: str, values=("Z",)) -> DataFrame:
    """Training profiles without the given academic-level codes; missing codes stay."""
    return cleaning.drop_category_rows(_train_profiles(spark, base_dir), "acdm_deg_cd", values)


def drop_implausible_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct training customers whose age minus years employed exceeds 14, or unknown."""
    prof = _train_profiles(spark, base_dir).dropDuplicates(["id"])
    typed = prof.select("id", "flag", "age", strict_number("job_year").alias("job_year"))
    return cleaning.drop_implausible(typed, "age", "job_year", SPEC.max_bad_gap)


def cast_numeric_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and numeric text column: values failing a strict numeric cast."""
    return cleaning.bad_number_counts(
        cohort_profiles(spark, base_dir), PROFILE_NUMERIC_TEXT, by=["cohort"]
    )


def event_date_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training transaction, the date and hour read from the time text."""
    t = _train_trades(spark, base_dir)
    return t.select(
        "id",
        "trx_tm",
        text_date("trx_tm").alias("event_date"),
        text_hour("trx_tm").alias("event_hour"),
    )


# ------------------------------------------------------------ joins of log blocks


def _log_counts(spark: SparkSession, base_dir: str):
    views = agg.event_counts(cohort_views(spark, base_dir).select(*KEY), KEY, "view_count")
    trades = agg.event_counts(cohort_trades(spark, base_dir).select(*KEY), KEY, "txn_count")
    return views, trades


def merge_feature_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, one row per id found in the view log, the trade log or both, with
    both row counts (null for the log the id is absent from)."""
    views, trades = _log_counts(spark, base_dir)
    return joins.merge_feature_blocks([views, trades], KEY)


def enrich_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct profile with its view and transaction counts (null when absent)."""
    prof = cleaning.distinct_profiles(cohort_profiles(spark, base_dir).select(*KEY, "age", "gdr_cd"))
    views, trades = _log_counts(spark, base_dir)
    return joins.enrich_entities(joins.enrich_entities(prof, views, KEY), trades, KEY)


def attach_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id of the training trade log: its row count and the profile's label."""
    counts = agg.event_counts(_train_trades(spark, base_dir).select("id"), "id", "txn_count")
    labels = _train_profiles(spark, base_dir).select("id", "flag").distinct()
    return joins.attach_columns(counts, labels, "id", ["flag"])


def attach_date_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed view row with its date and the cohort log's first and last dates."""
    v = timed_views(cohort_views(spark, base_dir)).where(F.col("view_ts").isNotNull())
    rows = v.select(*KEY, "page_no", F.to_date("view_ts").alias("event_date"))
    anchors = rows.groupBy("cohort").agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")
    )
    # One anchor row per cohort: a broadcast bounded by the number of cohorts.
    return rows.join(F.broadcast(anchors), "cohort", "inner").select(
        *KEY, "page_no", "event_date", "first_date", "last_date"
    )


def missing_source_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct profile: whether the customer has no page views, no transactions."""
    prof = cohort_profiles(spark, base_dir).select(*KEY).distinct()
    views, trades = _log_counts(spark, base_dir)
    out = prof.join(views, list(KEY), "left").join(trades, list(KEY), "left")
    return out.select(
        *KEY,
        F.col("view_count").isNull().alias("views_missing"),
        F.col("txn_count").isNull().alias("txns_missing"),
    )


def fill_missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per training customer: view and trade counts and debit and credit totals, 0 when absent."""
    ids = _train_profiles(spark, base_dir).select("id").distinct()
    views = agg.event_counts(
        read_table(spark, base_dir, "train_views", _view_id_schema()), "id", "view_count"
    )
    trades = _train_trades(spark, base_dir).groupBy("id").agg(
        agg.rows_agg("txn_count"), *agg.direction_sum_aggs("dat_flg1_cd", "cny_trx_amt")
    )
    joined = ids.join(views, "id", "left").join(trades, "id", "left")
    return cleaning.fill_missing(
        joined, {"view_count": 0, "txn_count": 0, "debit_sum": 0, "credit_sum": 0}
    )


def _view_id_schema():
    from pyspark.sql import types as T

    return T.StructType([T.StructField("id", T.StringType())])


def orphan_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and log: ids with rows in the log but no profile, with their row counts."""
    prof = cohort_profiles(spark, base_dir).select(*KEY).distinct()
    counts = events_per_customer(spark, base_dir)
    return counts.join(prof, list(KEY), "left_anti").select(
        "cohort", "log", "id", F.col("rows").alias("row_count")
    )


def typed_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cohorts' transactions with typed time, as the ingest job writes them."""
    t = cohort_trades(spark, base_dir)
    return t.select(
        *KEY,
        F.col("dat_flg1_cd").alias("direction"),
        F.col("dat_flg3_cd").alias("channel"),
        F.col("trx_cod1_cd").alias("category1"),
        F.col("trx_cod2_cd").alias("category2"),
        event_ts("trx_tm").alias("trx_ts"),
        F.col("cny_trx_amt").alias("amount"),
    )


def typed_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cohorts' page views with typed time, as the ingest job writes them."""
    v = cohort_views(spark, base_dir)
    return v.select(*KEY, "page_no", event_ts("view_tm").alias("view_ts"))
