"""Feature-table jobs over a folder of cohort tables, and the ingest jobs that write
typed copies of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.config import FeatureSpec
from riskframe.operators import windows
from riskframe.operators.aggregates import KEY
from riskframe.operators.cleaning import clean_profiles
from riskframe.plans import features as feat
from riskframe.plans import snapshots
from riskframe.plans.log_queries import typed_trades, typed_views
from riskframe.session import run_path, written
from riskframe.sources.exports import read_exported_table
from riskframe.sources.files import write_parts, write_table
from riskframe.sources.tables import COHORTS, cohort_profiles, cohort_trades, cohort_views

SPEC = FeatureSpec()


def view_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six page-view features per cohort and customer of the view logs."""
    return feat.view_features(cohort_views(spark, base_dir), SPEC)


def trade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23 transaction features per cohort and customer of the transaction logs."""
    return feat.trade_features(cohort_trades(spark, base_dir), SPEC)


def trade_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven transaction ratio features per cohort and customer."""
    return trade_features(spark, base_dir).select(*KEY, *feat.TRADE_RATIOS)


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned customer feature table of both cohorts, lazily (not written)."""
    return feat.customer_features(
        cohort_profiles(spark, base_dir),
        cohort_views(spark, base_dir),
        cohort_trades(spark, base_dir),
        SPEC,
    )


def customer_feature_table(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build and write the customer feature table of both cohorts (partitioned by cohort)
    and return the written table."""
    path = out_path or run_path(spark, "customer_feature_table")
    return write_table(customer_features(spark, base_dir), path, partition_by=["cohort"])


def feature_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's features as they stood at each week's end."""
    return snapshots.feature_snapshots(*(read(spark, base_dir) for read in (cohort_profiles, cohort_views, cohort_trades)), SPEC)


def features_from_exports(spark: SparkSession, export_dir: str, out_path: str | None = None) -> DataFrame:
    """The customer feature table of both cohorts, built from the six delimited exports in
    ``export_dir`` (``train_profiles.csv`` and so on, each a file or a folder) and written.

    The parsed tables are written first, as features read each log twice and parsing is slow."""
    kinds = {"profiles": cohort_profiles, "views": cohort_views, "trades": cohort_trades}
    tables = [written(read(spark, export_dir, read=read_exported_table), f"parsed-{kind}") for kind, read in kinds.items()]
    path = out_path or run_path(spark, "features_from_exports")
    return write_table(feat.customer_features(*tables, SPEC), path, partition_by=["cohort"])


def profile_view_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per profiled customer: app activity, recency and night share; no-view customers flagged."""
    return feat.profile_view_activity(
        cohort_profiles(spark, base_dir), cohort_views(spark, base_dir), SPEC
    )


def top_per_group(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Each customer's three most viewed page codes per cohort."""
    return windows.top_per_group(cohort_views(spark, base_dir), KEY, "page_no", n, "views")


# ------------------------------------------------------------ ingest jobs


def ingest_profiles(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read both cohorts' raw profiles, clear missing markers, type numeric text,
    collapse repeated rows, write one clean profile table and return it."""
    clean = clean_profiles(cohort_profiles(spark, base_dir), SPEC)
    path = out_path or run_path(spark, "profiles")
    return write_table(clean, path, partition_by=["cohort"])


def ingest_page_views(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read both cohorts' raw page-view logs, move the time out of the blank-header
    column, parse it, write one typed view log and return it."""
    path = out_path or run_path(spark, "page_views")
    return write_parts(typed_views(spark, base_dir), path, "cohort", COHORTS)


def ingest_transactions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read both cohorts' raw transaction logs, parse times, write one typed log and return it."""
    path = out_path or run_path(spark, "transactions")
    return write_parts(typed_trades(spark, base_dir), path, "cohort", COHORTS)


def clean_profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, distinct profiles of both cohorts, lazily (not written)."""
    return clean_profiles(cohort_profiles(spark, base_dir), SPEC)

