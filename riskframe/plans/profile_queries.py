"""Profiling, ranking, scaling, fold and encoding jobs over a folder of cohort tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import CATEGORY_COLUMNS, FeatureSpec
from riskframe.functions.columns import marker_to_null, strict_number
from riskframe.operators import banding, correlations, encoding, metrics, profiling, setops, windows
from riskframe.operators.aggregates import KEY
from riskframe.operators.cleaning import clean_profiles, plausible
from riskframe.plans.feature_queries import customer_features
from riskframe.plans.features import CUSTOMER_FEATURE_COLUMNS
from riskframe.session import written
from riskframe.sources.tables import (
    PROFILE_COLUMNS,
    PROFILE_TEXT_COLUMNS,
    cohort_profiles,
    profile_schema,
    read_table,
    trade_schema,
    view_schema,
)

SPEC = FeatureSpec()

CATEGORY_CODES = ["gdr_cd", "mrg_situ_cd", "edu_deg_cd", "acdm_deg_cd", "deg_cd"]
NUMERIC_ATTRIBUTES = [
    "age", "card_cnt", "asset_score", "login_days", "job_year", "card_grade_cd", "credit_limit", "loan_cnt",
]
SCALED_ATTRIBUTES = ["age", "login_days", "asset_score", "credit_limit"]
TEXT_FEATURES = {"gdr_cd", "mrg_situ_cd", "edu_deg_cd", "acdm_deg_cd", "top_page", "top_channel"}


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_profiles(cohort_profiles(spark, base_dir), SPEC)


def _plausible_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct training profiles kept by the plausibility rule."""
    prof = read_table(spark, base_dir, "train_profiles", profile_schema(True)).dropDuplicates(["id"])
    typed = prof.select("id", "flag", "age", strict_number("job_year").alias("job_year"))
    return typed.where(plausible("age", "job_year", SPEC.max_bad_gap)).select("id", "flag")


# ------------------------------------------------------------ profiles


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per profile column and cohort; the text marker counts as missing."""
    raw = cohort_profiles(spark, base_dir)
    missing = {
        c: (F.col(c).isNull() | (F.col(c) == F.lit(SPEC.missing_marker))) if c in PROFILE_TEXT_COLUMNS else F.col(c).isNull()
        for c in PROFILE_COLUMNS
    }
    out = profiling.missing_counts(raw, ["cohort"], PROFILE_COLUMNS, missing)
    return out.where(~((F.col("cohort") == "score") & (F.col("column_name") == "flag")))


def describe_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and categorical code: non-missing and distinct counts, top value and count."""
    return profiling.describe_categories(_profiles(spark, base_dir), ["cohort"], CATEGORY_CODES)


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and numeric attribute: count, mean, sample deviation, min, quartiles, max."""
    return profiling.describe_numeric(_profiles(spark, base_dir), ["cohort"], NUMERIC_ATTRIBUTES)


def approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of amounts per cohort and direction (rank error well under 1 %)."""
    from riskframe.sources.tables import cohort_trades

    t = cohort_trades(spark, base_dir).select("cohort", F.col("dat_flg1_cd").alias("direction"), "cny_trx_amt")
    q = profiling.approx_quantiles(t, ["cohort", "direction"], "cny_trx_amt")
    return q.select("cohort", "direction", "q", "n", F.col("value").cast("decimal(18,2)").alias("value"))


def feature_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every column of the customer feature table, per cohort."""
    cols = [c for c in CUSTOMER_FEATURE_COLUMNS if c not in KEY]
    return profiling.missing_counts(customer_features(spark, base_dir), ["cohort"], cols)


def segment_bad_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of training segments: off-hours versus all log rows, customers with
    and without page views, customers with zero debit spending."""
    from riskframe.functions.columns import event_ts, is_off_hours

    views = read_table(spark, base_dir, "train_views", view_schema("train"))
    trades = read_table(spark, base_dir, "train_trades", trade_schema(True))
    v_off = is_off_hours(F.hour(event_ts("unnamed_3")), SPEC.late, SPEC.early)
    t_off = is_off_hours(F.hour(event_ts("trx_tm")), SPEC.late, SPEC.early)
    view_rows = profiling.label_rate_segments(
        views, "flag", {"views_all": F.lit(True), "views_offhours": F.coalesce(v_off, F.lit(False))}
    )
    trade_rows = profiling.label_rate_segments(
        trades, "flag", {"trades_all": F.lit(True), "trades_offhours": F.coalesce(t_off, F.lit(False))}
    )
    profiles = read_table(spark, base_dir, "train_profiles", profile_schema(True)).dropDuplicates(["id"])
    viewers = views.select("id").distinct().withColumn("__viewer", F.lit(True))
    with_views = profiles.join(viewers, "id", "left")
    has = F.coalesce(F.col("__viewer"), F.lit(False))
    customer_rows = profiling.label_rate_segments(with_views, "flag", {"has_views": has, "no_views": ~has})
    debit = trades.groupBy("id").agg(
        F.coalesce(F.sum(F.when(F.col("dat_flg1_cd") == SPEC.debit, F.col("cny_trx_amt"))), F.lit(0)).alias("__debit")
    )
    kept = profiles.select("id", "flag", "age", strict_number("job_year").alias("job_year")).where(
        plausible("age", "job_year", SPEC.max_bad_gap)
    )
    spenders = kept.join(debit, "id", "inner")
    zero_rows = profiling.label_rate_segments(spenders, "flag", {"zero_debit_sum": F.col("__debit") == 0})
    return view_rows.unionByName(trade_rows).unionByName(customer_rows).unionByName(zero_rows)


def sort_by_work_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training customers in ascending age minus years employed, with positions."""
    prof = read_table(spark, base_dir, "train_profiles", profile_schema(True)).dropDuplicates(["id"])
    typed = prof.select("id", "age", strict_number("job_year").alias("job_year")).where(F.col("job_year").isNotNull())
    typed = typed.withColumn("work_age", F.col("age") - F.col("job_year"))
    return windows.global_positions(typed, [], ["work_age", "id"], "position")


def rank_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank and percent rank of credit limit and asset score within each cohort."""
    prof = _profiles(spark, base_dir).select(*KEY, "credit_limit", "asset_score")
    ranked = windows.value_ranks(prof, ["cohort"], "credit_limit", "credit_limit_rank", "credit_limit_pct")
    ranked = windows.value_ranks(ranked, ["cohort"], "asset_score", "asset_score_rank", "asset_score_pct")
    return ranked.select(*KEY, "credit_limit_rank", "credit_limit_pct", "asset_score_rank", "asset_score_pct")


def cross_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined gender-marital and education-academic categories per customer."""
    prof = _profiles(spark, base_dir)
    crossed = encoding.cross_categories(
        prof, {"gender_marital": ("gdr_cd", "mrg_situ_cd"), "education_academic": ("edu_deg_cd", "acdm_deg_cd")}
    )
    return crossed.select(*KEY, "gender_marital", "education_academic")


def min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric attributes scaled to [-1, 1] with training statistics, both cohorts."""
    prof = _profiles(spark, base_dir).select(*KEY, *SCALED_ATTRIBUTES)
    stats = encoding.fit_min_max(prof.where(F.col("cohort") == "train"), SCALED_ATTRIBUTES)
    return encoding.apply_min_max(prof, stats).select(*KEY, *[f"{c}_scaled" for c in SCALED_ATTRIBUTES])


def stack_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and scoring profiles appended, with a cohort column."""
    train = read_table(spark, base_dir, "train_profiles", profile_schema(True))
    score = read_table(spark, base_dir, "score_profiles", profile_schema(False))
    return setops.stack_cohorts({"train": train, "score": score}).select("cohort", *PROFILE_COLUMNS)


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five ordered folds per class of the plausible training customers, in id order."""
    return windows.ordered_folds(_plausible_training(spark, base_dir), "flag", "id", k).select("id", "flag", "fold")


def hashed_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Five folds of the plausible training customers from a hash of the id alone."""
    return windows.hashed_folds(_plausible_training(spark, base_dir), "id", k).select("id", "flag", "fold")


# ------------------------------------------------------------ label relations


def _numeric_features(df: DataFrame) -> list[str]:
    skip = {"cohort", "id", "flag", "top_category"} | TEXT_FEATURES
    return [c for c in df.columns if c not in skip]


def label_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each numeric training feature with the default label."""
    train = customer_features(spark, base_dir).where(F.col("cohort") == "train")
    return profiling.label_correlations(train, "flag", _numeric_features(train))


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of numeric training features, to find those that repeat others."""
    train = written(customer_features(spark, base_dir).where(F.col("cohort") == "train"), "features")
    return correlations.pair_correlations(train, _numeric_features(train))


def extreme_correlations(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The k features most positively and most negatively correlated with the label."""
    corr = label_correlations(spark, base_dir).where(F.col("correlation").isNotNull())
    pos = windows.top_k_rows(corr, [F.col("correlation").desc(), F.col("feature").asc()], k)
    neg = windows.top_k_rows(corr, [F.col("correlation").asc(), F.col("feature").asc()], k)
    return pos.select(F.lit("positive").alias("side"), F.col("position").cast("int"), "feature", "correlation").unionByName(
        neg.select(F.lit("negative").alias("side"), F.col("position").cast("int"), "feature", "correlation")
    )


def _auc_input(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = read_table(spark, base_dir, "train_profiles", profile_schema(True)).dropDuplicates(["id"])
    return prof.select(
        marker_to_null("gdr_cd", SPEC.missing_marker).alias("gdr_cd"),
        "flag",
        strict_number("credit_limit").alias("score"),
    )


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of credit limit as a default score, per gender group."""
    return metrics.roc_auc(_auc_input(spark, base_dir), "score", "flag", ["gdr_cd"])


def gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini coefficient of credit limit as a default score, per gender group."""
    return metrics.gini(_auc_input(spark, base_dir), "score", "flag", ["gdr_cd"])


def binned_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ROC AUC of the amount against the label copy over the training trade log."""
    trades = read_table(spark, base_dir, "train_trades", trade_schema(True))
    return metrics.binned_roc_auc(trades, "cny_trx_amt", "flag")


# ------------------------------------------------------------ cohort vocabularies


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct levels (null included) of each encoded category column per cohort."""
    return setops.category_vocabulary(customer_features(spark, base_dir), CATEGORY_COLUMNS)


def align_cohort_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator columns both cohorts' encoded matrices share."""
    return setops.shared_levels(category_vocabulary(spark, base_dir))


def vocabulary_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-page and education values found in only one cohort, in each direction."""
    vocab = setops.category_vocabulary(customer_features(spark, base_dir), ["top_page", "edu_deg_cd"])
    return setops.vocabulary_difference(vocab)


def mask_unshared_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top page nulled where the other cohort lacks it (both sides); education on the
    training side only."""
    feats = customer_features(spark, base_dir).select(*KEY, "top_page", "edu_deg_cd")
    masked = setops.mask_unshared(feats, "top_page", sides=("train", "score"))
    masked = setops.mask_unshared(masked, "edu_deg_cd", sides=("train",))
    return masked.select(*KEY, "top_page", "edu_deg_cd")


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 indicators of the ten categorical features over the levels both cohorts share."""
    feats = written(customer_features(spark, base_dir), "features")
    shared = setops.shared_levels(setops.category_vocabulary(feats, CATEGORY_COLUMNS))
    return encoding.one_hot_long(feats, shared, CATEGORY_COLUMNS)


# ------------------------------------------------------------ value bands


def _banded_features(feats: DataFrame, by: list[str]) -> DataFrame:
    """The value bands of every feature; those of numbers are bounded by training deciles."""
    names = [c for c in CUSTOMER_FEATURE_COLUMNS if c not in ("cohort", "id", "flag")]
    types = dict(feats.dtypes)
    categories = [c for c in names if types[c] in ("string", "boolean") or c == "top_category"]
    numbers = [c for c in names if c not in categories]
    bounds = banding.decile_bounds(feats.where(F.col("cohort") == "train"), numbers)
    return banding.banded(feats, by, categories, bounds)


def feature_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the population stability index of the scoring customers against the training
    customers: 0 for equal band shares, higher the more they differ."""
    feats = written(customer_features(spark, base_dir), "features")
    sizes = {"train": 0, "score": 0} | {r["cohort"]: r["count"] for r in feats.groupBy("cohort").count().collect()}
    index = banding.stability_index(_banded_features(feats, ["cohort"]), sizes, "train", "score")
    names = spark.createDataFrame([(c,) for c in CUSTOMER_FEATURE_COLUMNS if c not in ("cohort", "id", "flag")], "feature string")
    return names.join(index, "feature", "left")


def feature_bad_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate of the training customers in each value band of every feature."""
    feats = written(customer_features(spark, base_dir).where(F.col("cohort") == "train"), "features")
    per = _banded_features(feats, ["flag"]).groupBy("feature", "level", "band").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count("*").alias("customers"), F.count_if(F.col("flag") == 1).alias("defaults"),
    )
    rate = (F.col("defaults") / F.col("customers")).alias("bad_rate")
    return per.select("feature", "level", "min_value", "max_value", "customers", "defaults", rate)
