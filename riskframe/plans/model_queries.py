"""Model jobs over a folder of cohort tables: encoded matrix, cross-validation, fits,
early stopping, tuning, feature selection and the scored cohort.

Results of a search (one row per fold or trial) are a handful of numbers; they are
returned as small DataFrames with a declared schema."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.config import CATEGORY_COLUMNS, ModelSpec
from riskframe.functions.columns import event_ts
from riskframe.operators import encoding, metrics, windows
from riskframe.plans import explanations, modeling
from riskframe.plans import features as feat
from riskframe.plans.feature_queries import customer_features
from riskframe.plans.features import CUSTOMER_FEATURE_COLUMNS
from riskframe.session import run_path, written
from riskframe.sources.files import read_scores, write_scores
from riskframe.sources.tables import cohort_profiles, cohort_trades, cohort_views

SPEC = ModelSpec()


def _design(spark: SparkSession, base_dir: str) -> modeling.Design:
    return modeling.build_design(customer_features(spark, base_dir))


def encode_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both cohorts' feature tables encoded: numeric columns as double, where missing numbers
    stay null, and ``indicators``, the numbers of the 0/1 indicators that are 1. Indicators are
    numbered from 0 over the category levels that both cohorts share, by column and level."""
    feats = written(customer_features(spark, base_dir), "features")
    levels = modeling.shared_level_lists(feats)
    ones, before = [], 0
    for c, found in levels.items():
        ones.append(F.when(F.col(f"{c}_level") < len(found), F.col(f"{c}_level").cast("int") + before))
        before += len(found)
    numbers = [F.col(c).cast("double").alias(c) for c in modeling.numeric_columns(feats)]
    indicators = F.array_compact(F.array(*ones)).cast("array<int>").alias("indicators")
    return encoding.number_levels(feats, levels).select("cohort", "id", "flag", *numbers, indicators)


def assemble_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric matrix per cohort: key, label (training only) and the feature values in
    the model's column order, missing values imputed from training statistics."""
    design = _design(spark, base_dir)
    return design.matrix.select("cohort", "id", "label", vector_to_array("features").alias("features"))


_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType()),
        T.StructField("best_round", T.IntegerType()),
        T.StructField("train_auc", T.DoubleType()),
        T.StructField("valid_auc", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
    ]
)


def cross_validate_model(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Five-fold stratified cross-validation with early stopping: per fold the best
    round and the training and validation AUC there."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    folds = modeling.cross_validate(matrix, spec)
    rows = [(f["fold"], f["best_round"], f["train_auc"], f["valid_auc"], f["train_rows"], f["valid_rows"]) for f in folds]
    return spark.createDataFrame(rows, _FOLD_SCHEMA)


def train_boosted_trees(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Fit on folds 1-4 with the full round count and score every training customer."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    model = modeling.fit(matrix.where(F.col("fold") != 0), spec, spec.rounds)
    scored = modeling.probability(model, matrix, keep=("id", "fold", "label"))
    return scored.select("id", "fold", F.col("label").cast("int").alias("flag"), "probability")


def early_stopping_round(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Best round by validation AUC on fold 0 (trained on folds 1-4), stopping after
    ``patience`` rounds without gain; training and validation AUC at that round."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    (res,) = modeling.fit_with_early_stopping(matrix, spec, [0])
    schema = "best_round int, rounds_fitted int, train_auc double, valid_auc double, patience int"
    return spark.createDataFrame([(res.best_round, res.rounds_fitted, res.train_auc, res.valid_auc, spec.patience)], schema)


_GRID_SCHEMA = (
    "eta double, max_depth int, subsample double, colsample_bytree double, "
    "mean_train_auc double, mean_valid_auc double, auc_gap double, mean_best_round double"
)


def grid_search(spark: SparkSession, base_dir: str, eta=(0.03,), max_depth=(6,), subsample=(1.0,),
                colsample_bytree=(0.5,), spec: ModelSpec = SPEC) -> DataFrame:
    """Cross-validated AUC for every combination of the four parameter lists."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    trials = modeling.grid_search(matrix, spec, eta, max_depth, subsample, colsample_bytree)
    cols = ["eta", "max_depth", "subsample", "colsample_bytree", "mean_train_auc", "mean_valid_auc",
            "auc_gap", "mean_best_round"]
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], _GRID_SCHEMA)


def best_trial(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """The best of the grid eta [0.03, 0.1] x depth [3, 6] (row and column fractions 1.0 and
    0.5) by mean validation AUC, the earliest trial winning ties."""
    grid = grid_search(spark, base_dir, (0.03, 0.1), (3, 6), (1.0,), (0.5,), spec)
    numbered = grid.withColumn(
        "trial", F.row_number().over(Window.orderBy(F.col("eta"), F.col("max_depth"))).cast("int")
    )
    best = numbered.orderBy(F.col("mean_valid_auc").desc(), F.col("trial").asc()).limit(1)
    return best.select(
        "trial", "eta", "max_depth", "subsample", "colsample_bytree", "mean_valid_auc",
        F.round("mean_best_round").cast("int").alias("best_rounds"),
    )


def bayesian_search(spark: SparkSession, base_dir: str, n_init: int = 5, n_iter: int = 25,
                    spec: ModelSpec = SPEC) -> DataFrame:
    """Sequential tuning of learning rate, depth, gamma and row and column fractions,
    maximising cross-validated Gini; one row per trial in evaluation order."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    trials = modeling.bayesian_search(matrix, spec, n_init=n_init, n_iter=n_iter)
    cols = ["trial", "eta", "max_depth", "gamma", "subsample", "colsample", "mean_train_auc",
            "mean_valid_auc", "gini", "mean_best_round"]
    schema = ("trial int, eta double, max_depth int, gamma double, subsample double, colsample double, "
              "mean_train_auc double, mean_valid_auc double, gini double, mean_best_round double")
    return spark.createDataFrame([tuple(t[c] for c in cols) for t in trials], schema)


def final_model(design: modeling.Design, spec: ModelSpec):
    """The training matrix and the model fitted on all of it, with rounds from cross-validation."""
    matrix = modeling.training_matrix(design, spec.folds)
    return matrix, modeling.fit_validated(matrix, spec, [None])[0]


def select_features(spark: SparkSession, base_dir: str, top_k: int = 20, spec: ModelSpec = SPEC) -> DataFrame:
    """The top features by share of total split gain in the default model."""
    design = _design(spark, base_dir)
    _, model = final_model(design, spec)
    imp = modeling.feature_importance(spark, model, design.feature_names)
    ranked = imp.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top_k).select("rank", "feature", "importance")


def score_default_risk(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC, out_path: str | None = None) -> DataFrame:
    """From the raw tables to one default probability per scoring customer: feature
    tables, shared-level encoding, rounds from cross-validation, a fit on all training
    rows, scoring, and the tab-separated score file in id order (returned as written)."""
    design = _design(spark, base_dir)
    _, model = final_model(design, spec)
    scoring = design.matrix.where(F.col("cohort") == "score")
    scores = modeling.probability(model, scoring, keep=("id",))
    path = out_path or run_path(spark, "scores")
    write_scores(scores, path)
    return read_scores(spark, path)


def explain_scores(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """How much every feature raised or lowered each scoring customer's default probability."""
    design = _design(spark, base_dir)
    train, model = final_model(design, spec)
    features = [c for c in CUSTOMER_FEATURE_COLUMNS if c not in ("cohort", "id", "flag")]
    return explanations.explain(design, model, train, design.matrix.where(F.col("cohort") == "score"), features)


def score_fairness(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC) -> DataFrame:
    """Whether the model treats customer groups alike: default rate, mean held-out probability and
    AUC of training customers by gender, marital status and age in steps of ten years. A missing
    value is a level of its own."""
    design = _design(spark, base_dir)
    matrix = modeling.training_matrix(design, spec.folds)
    scores = modeling.held_out_scores(matrix, spec)
    customers = design.features.where(F.col("cohort") == "train").select("id", "gdr_cd", "mrg_situ_cd", "age")
    return group_fairness(scores.join(customers, "id"))


def group_fairness(scored: DataFrame) -> DataFrame:
    """The fairness report of customers with ``label``, ``probability`` and their attributes."""
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    levels = {"gdr_cd": F.col("gdr_cd"), "mrg_situ_cd": F.col("mrg_situ_cd"), "age": decade}
    members = F.inline(F.array(*(F.struct(F.lit(a).alias("attribute"), v.alias("level")) for a, v in levels.items())))
    by = ["attribute", "level"]
    rows = scored.select("label", "probability", members)
    per = rows.groupBy(*by).agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("defaults"), F.avg("probability").alias("mean_probability")
    )
    auc = metrics.roc_auc(rows, "probability", "label", by).select(F.col("attribute").alias("a"), F.col("level").alias("l"), "auc")
    joined = per.join(auc, (F.col("attribute") == F.col("a")) & F.col("level").eqNullSafe(F.col("l")), "left")
    return joined.select(*by, "customers", "defaults", (F.col("defaults") / F.col("customers")).alias("default_rate"), "mean_probability", "auc")


def risk_changes(spark: SparkSession, base_dir: str, days: int = 30, spec: ModelSpec = SPEC) -> DataFrame:
    """Scoring customers by how much their default probability rose over the last ``days`` days
    of the logs. The earlier probability comes from a model fitted and applied on features that
    know only the log rows up to then, with as many rounds as the current one."""
    profiles, views, trades = (read(spark, base_dir) for read in (cohort_profiles, cohort_views, cohort_trades))
    viewed, traded = F.to_date(event_ts("view_tm")), F.to_date(event_ts("trx_tm"))
    latest = views.select(viewed.alias("day")).unionByName(trades.select(traded.alias("day"))).agg(F.max("day")).first()[0]
    before = F.date_sub(F.lit(latest).cast("date"), days)
    now = _design(spark, base_dir)
    then = modeling.build_design(feat.customer_features(profiles, views.where(viewed <= before), trades.where(traded <= before)))

    _, current_model = final_model(now, spec)
    earlier_model = modeling.fit(modeling.training_matrix(then, spec.folds), spec, current_model.getNumTrees)
    scores = [modeling.probability(model, design.matrix.where(F.col("cohort") == "score")) for design, model in ((then, earlier_model), (now, current_model))]
    earlier, current = (s.withColumnRenamed("probability", f"probability_{n}") for s, n in zip(scores, ("before", "now")))
    change = F.col("probability_now") - F.col("probability_before")
    changes = written(earlier.join(current, "id").withColumn("change", change).withColumn("fall", F.lit(0.0) - change), "risk-changes")
    return windows.global_positions(changes, [], ["fall", "id"]).drop("fall")


def score_calibration(spark: SparkSession, base_dir: str, spec: ModelSpec = SPEC, groups: int = 10) -> DataFrame:
    """Default rate of training customers by decile of their held-out probability: a calibrated
    model has default rates close to the mean probabilities."""
    matrix = modeling.training_matrix(_design(spark, base_dir), spec.folds)
    scores = modeling.held_out_scores(matrix, spec)
    n = scores.count()
    placed = windows.global_positions(scores, [], ["probability", "id"])
    decile = F.expr(f"cast((position - 1) * {groups} div {max(1, n)} + 1 as int)")
    per = placed.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("defaults"),
        F.min("probability").alias("min_probability"), F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
    )
    rate = (F.col("defaults") / F.col("customers")).alias("default_rate")
    return per.select("decile", "customers", "defaults", rate, "min_probability", "mean_probability", "max_probability")
