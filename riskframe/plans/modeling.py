"""The default model: design matrix, boosted-tree fits, staged evaluation, early
stopping, cross-validation, tuning, feature importance and scoring.

Execution model:

* The design matrix is built by DataFrame jobs from the customer feature table;
  its fitted state (shared one-hot levels, imputation values) is a few values
  per column.
* Fits are Spark jobs over binned rows that stay in the cluster (``boosting``). The folds of a
  cross-validation grow side by side, and independent trials are submitted concurrently from a
  thread pool. A fitted model is an MLlib ``GBTClassificationModel``.
* Early stopping needs the validation AUC after every round. Growth goes on until a binned estimate
  of it has stopped rising. A vectorised ``mapInPandas`` then scores every row for every round at
  once and counts labels in a fixed number of score bins per round. The bins bound each round's AUC
  from both sides, and only rounds that may still be the best get an exact AUC. The curve (one value
  per round) is all that reaches the driver.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.config import CATEGORY_COLUMNS, ModelSpec
from riskframe.operators import encoding, setops, windows
from riskframe.operators.metrics import auc_from_counts
from riskframe.plans import tree_kernel
from riskframe.plans.boosting import Boosting
from riskframe.plans.boosting_kernel import Ensemble, best_round
from riskframe.session import ensure_checkpoint_dir, run_path, written

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")
ROWS_PER_PARTITION = 25_000
MOST_ROWS_PER_PARTITION = 1_000_000


@dataclass
class Design:
    """Encoded matrix (``cohort, id, label, features``), its fitted state, and the feature table
    that it was fitted on."""

    matrix: DataFrame
    columns: list[str]
    levels: dict[str, list[str]]
    fill: dict
    features: DataFrame | None = None

    @property
    def feature_names(self) -> list[str]:
        return self.columns + [f"{c}_{level}" for c, found in self.levels.items() for level in found]

    @property
    def sources(self) -> list[str]:
        """The column of the feature table that each matrix column comes from."""
        return self.columns + [c for c, found in self.levels.items() for _ in found]


def _is_numeric(dtype: str) -> bool:
    return dtype in NUMERIC_TYPES or dtype.startswith("decimal")


def numeric_columns(features: DataFrame) -> list[str]:
    """Model inputs that are numbers, not categories: all but the key, cohort and label."""
    return [n for n, t in features.dtypes if n not in ("cohort", "id", "flag", *CATEGORY_COLUMNS) and _is_numeric(t)]


def shared_level_lists(features: DataFrame) -> dict[str, list[str]]:
    """The levels of each category column that both cohorts have."""
    vocab = setops.category_vocabulary(features, CATEGORY_COLUMNS)
    return encoding.collect_levels(setops.shared_levels(vocab), CATEGORY_COLUMNS)


def encode(features: DataFrame, columns: list[str], levels: dict[str, list[str]], fill: dict,
           keep=("cohort", "id", "label")) -> DataFrame:
    """The kept columns and the numeric vector ``features``: numeric columns first, then a sparse
    0/1 block for each category column, whatever its size. Other levels set no indicator."""
    labelled, vectors = encoding.one_hot_vectors(features.withColumn("label", F.col("flag").cast("double")), levels)
    return encoding.assemble_matrix(labelled, columns, fill, keep, vectors=vectors)


def build_design(features: DataFrame) -> Design:
    """Encode both cohorts on the levels they share.

    The feature table is written once; every later step reads that copy. Imputation values
    are fitted on the training cohort only."""
    features = written(features, "features")
    levels = shared_level_lists(features)
    columns = numeric_columns(features)
    fill = encoding.fit_imputation(features.where(F.col("cohort") == "train"), columns)
    return Design(encode(features, columns, levels, fill), columns, levels, fill, features)


def training_matrix(design: Design, k: int = 5) -> DataFrame:
    """Training rows with ordered stratified folds, repartitioned to a size-based count and
    persisted in the checkpoint folder: every fit of a search reads this one copy, and its
    tasks don't carry the plan that made it."""
    train = design.matrix.where(F.col("cohort") == "train").select("id", "label", "features")
    folded = windows.ordered_folds(train, "label", "id", k)
    n = folded.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = max(2, min(cores, math.ceil(n / ROWS_PER_PARTITION)), math.ceil(n / MOST_ROWS_PER_PARTITION))
    ensure_checkpoint_dir(train.sparkSession)
    # Sorted, because row sampling depends on the order of rows within a partition.
    return folded.repartition(parts, "id").sortWithinPartitions("id").checkpoint()


# ------------------------------------------------------------------ fitting


def fit(train: DataFrame, spec: ModelSpec, rounds: int | None = None) -> GBTClassificationModel:
    """Boosted trees with the spec's settings (logistic loss) on all rows of ``train``."""
    return fit_folds(train, spec, [None], int(rounds or spec.rounds))[0]


def fit_folds(matrix: DataFrame, spec: ModelSpec, left_out: list[int | None], rounds: int) -> list[GBTClassificationModel]:
    """One model for each fold of ``left_out``, fitted on the other folds, or for None on all rows."""
    return _models(matrix.sparkSession, Boosting(matrix, spec, left_out), left_out, rounds)


def fit_validated(matrix: DataFrame, spec: ModelSpec, left_out: list[int | None]) -> list[GBTClassificationModel]:
    """As ``fit_folds``, with as many rounds as are best on average in a cross-validation.

    The models are the ensembles of the cross-validation itself. One for all rows grows beside them,
    so no round is fitted twice."""
    folds = list(range(spec.folds))
    boosting = Boosting(matrix, spec, folds + [None] * (None in left_out))
    fits = _grow_until_stopped(boosting, matrix, folds)
    return _models(matrix.sparkSession, boosting, left_out, max(1, round(float(np.mean([f.best_round for f in fits])))))


def _models(spark: SparkSession, boosting: Boosting, left_out: list[int | None], rounds: int) -> list[GBTClassificationModel]:
    """The ensembles without ``left_out``, each as it is after ``rounds`` rounds."""
    members = [boosting.left_out.index(k) for k in left_out]
    boosting.up_to(members, rounds)
    boosting.close()
    size = len(boosting.edges)
    with _pool(len(members)) as pool:
        return list(pool.map(lambda m: as_model(spark, boosting.ensemble(m).first(rounds), boosting.spec, size), members))


def as_model(spark: SparkSession, ensemble: Ensemble, spec: ModelSpec, n_features: int) -> GBTClassificationModel:
    """The ensemble as an MLlib model, written to the shared folder in MLlib's format and loaded."""
    trees, path = ensemble_table(ensemble), run_path(spark, "gbt-model")
    common = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
    params = {"featuresCol": "features", "labelCol": "label", "impurity": "variance", "maxDepth": spec.max_depth, "seed": spec.seed}
    boosted = {"maxIter": len(trees.weights), "stepSize": spec.eta, "subsamplingRate": spec.subsample, "lossType": "logistic"}
    one = {"class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "paramMap": params, **common}
    whole = {"class": "org.apache.spark.ml.classification.GBTClassificationModel", "uid": f"GBTClassifier_{uuid.uuid4().hex[:12]}",
             "paramMap": params | boosted, "numFeatures": n_features, "numTrees": len(trees.weights), **common}
    spark.createDataFrame([(json.dumps(whole),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    each = [(t, json.dumps(one | {"uid": f"dtr_{t}"}), float(w)) for t, w in enumerate(trees.weights)]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")

    nodes = []
    for t, (feature, left) in enumerate(zip(trees.feature, trees.left)):
        inner = left >= 0
        used = np.concatenate([[0], np.sort(np.concatenate([left[inner], trees.right[t][inner]]))])
        number = np.full(len(left) + 1, -1)  # the last item stands for "no child"
        number[used] = np.arange(len(used))
        splits, count = inner[used], np.maximum(ensemble.count[t][used], -1)
        nodes.append(pd.DataFrame({
            "tree": t, "id": number[used], "prediction": trees.value[t][used], "n": count.astype(int),
            "gain": np.where(splits, ensemble.gain[t][used] / np.maximum(count, 1), -1.0),
            "left": number[left[used]], "right": number[trees.right[t][used]],
            "feature": np.where(splits, feature[used], -1), "threshold": trees.threshold[t][used],
        }))
    split = """struct(int(feature) as featureIndex, if(feature < 0, array(), array(threshold)) as leftCategoriesOrThreshold,
        -1 as numCategories) as split"""
    data = spark.createDataFrame(pd.concat(nodes)).selectExpr("int(tree) as treeID", f"""struct(int(id) as id, prediction, 0D as impurity,
        array(double(n), 0D, 0D) as impurityStats, n as rawCount, gain, int(left) as leftChild, int(right) as rightChild, {split}) as nodeData""")
    data.write.parquet(f"{path}/data")
    return GBTClassificationModel.load(path)


@dataclass
class TreeTable:
    """Node arrays of a fitted ensemble, indexed [tree, node id]."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def arrays(self) -> dict:
        return {
            "feature": self.feature,
            "threshold": self.threshold,
            "left": self.left,
            "right": self.right,
            "value": self.value,
            "weights": self.weights,
            "depth": self.depth,
        }


def ensemble_table(ensemble: Ensemble) -> TreeTable:
    """The ensemble's node arrays. Outputs are halved, as MLlib doubles margins to get log-odds."""
    feature, threshold, value = (np.stack(part) for part in (ensemble.feature, ensemble.threshold, ensemble.value))
    value = value / 2
    value[0] += ensemble.base / 2
    first = 2 * np.arange(feature.shape[1], dtype=np.int32) + 1
    left, right = (np.where(feature >= 0, child, -1).astype(np.int32) for child in (first, first + 1))
    depth = (feature.shape[1] + 1).bit_length() - 2
    return TreeTable(np.maximum(feature, 0), threshold, left, right, value, np.ones(len(value)), depth)


def node_table(spark: SparkSession, model: GBTClassificationModel) -> DataFrame:
    """The model's nodes as a DataFrame (tree, node, split, gain, count), read from the
    saved model in the shared folder."""
    path = run_path(spark, "gbt-model")
    model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    return nodes.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("threshold"),
        F.col("nodeData.split.numCategories").alias("categories"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("count"),
    )


def tree_table(spark: SparkSession, model: GBTClassificationModel) -> TreeTable:
    """Collect the node table into arrays. Its size is bounded by the model: at most
    ``rounds * (2^(depth+1) - 1)`` nodes, which the driver already holds as the model."""
    rows = node_table(spark, model).collect()
    n_trees = model.getNumTrees
    width = max(r["node"] for r in rows) + 1
    feature = np.zeros((n_trees, width), dtype=np.int32)
    threshold = np.zeros((n_trees, width), dtype=np.float64)
    left = np.full((n_trees, width), -1, dtype=np.int32)
    right = np.full((n_trees, width), -1, dtype=np.int32)
    value = np.zeros((n_trees, width), dtype=np.float64)
    for r in rows:
        t, i = r["tree"], r["node"]
        value[t, i] = r["prediction"]
        left[t, i] = r["left"]
        right[t, i] = r["right"]
        if r["left"] >= 0:
            if r["categories"] not in (None, -1):
                raise ValueError("categorical splits are not expected in the design matrix")
            feature[t, i] = r["feature"]
            threshold[t, i] = r["threshold"][0]
    weights = np.asarray(model.treeWeights, dtype=np.float64)
    return TreeTable(feature, threshold, left, right, value, weights, int(model.getMaxDepth()))


def staged_margins(x: np.ndarray, trees: TreeTable) -> np.ndarray:
    """Cumulative margin after each round for every row: shape (rows, rounds)."""
    return tree_kernel.staged_margins(x, trees.arrays())


_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType()),
        T.StructField("__score", T.DoubleType()),
        T.StructField("__pos", T.LongType()),
        T.StructField("__neg", T.LongType()),
    ]
)


def staged_label_counts(df: DataFrame, trees: TreeTable, rounds: list[int] | None = None) -> DataFrame:
    """Per (round, margin): positive and negative rows, pre-aggregated per partition in
    pandas and merged by one aggregate. ``rounds`` (1-based) limits the rounds kept.
    The node arrays travel to the tasks as one broadcast of the model's size."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(trees.arrays())
    keep = None if rounds is None else sorted(int(r) for r in rounds)
    kernel = tree_kernel.label_counts_batches

    def score(batches):
        return kernel(batches, shared.value, keep)

    rows = df.select(vector_to_array("features").alias("x"), "label")
    counts = rows.mapInPandas(score, _COUNTS_SCHEMA)
    return counts.groupBy("round", "__score").agg(
        F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg")
    )


def auc_curves(scored: list[tuple[DataFrame, TreeTable, list[int] | None]]) -> list[dict[int, float]]:
    """For each item (rows, trees and rounds, None for all), the exact AUC after each round. All
    items are sorted together, in the same Spark jobs."""
    counts = [staged_label_counts(*item).withColumn("item", F.lit(i)) for i, item in enumerate(scored)]
    each = [df.select(F.lit(len(trees.weights) if rounds is None else len(rounds)).alias("n")) for df, trees, rounds in scored]
    n = functools.reduce(DataFrame.unionByName, each).agg(F.sum("n")).first()[0] or 0
    ranges = 1 + n // SCORES_PER_RANGE
    per_round = auc_from_counts(functools.reduce(DataFrame.unionByName, counts), ["item", "round"], ranges=ranges)
    curves: list[dict[int, float]] = [{} for _ in scored]
    for r in per_round.select("item", "round", "auc").collect():
        curves[r["item"]][r["round"]] = r["auc"]
    return curves


def auc_curve(df: DataFrame, trees: TreeTable, rounds: list[int] | None = None) -> dict[int, float]:
    """Exact AUC after each round (or the given rounds): one value per round."""
    return auc_curves([(df, trees, rounds)])[0]


_BINS_SCHEMA = "round int, pos binary, neg binary"
SCORE_BINS = 8192
#: So many scores are sorted in one task.
SCORES_PER_RANGE = 200_000


def auc_bounds(df: DataFrame, trees: TreeTable, bins: int = SCORE_BINS) -> dict[int, tuple[float, float]]:
    """The lowest and highest AUC that each round can have, from label counts in equal bins of
    the probability. Every task sends ``bins`` counts for a round, however many rows it scores."""
    shared = df.sparkSession.sparkContext.broadcast(trees.arrays())
    kernel = tree_kernel.binned_label_counts

    def count(batches):
        return kernel(batches, shared.value, bins)

    counts = df.select(vector_to_array("features").alias("x"), "label").mapInPandas(count, _BINS_SCHEMA)
    found = counts.groupBy("round").applyInPandas(tree_kernel.auc_range, "round int, lowest double, highest double")
    return {r["round"]: (r["lowest"], r["highest"]) for r in found.collect()}  # one row per round


def stopping_curve(df: DataFrame, trees: TreeTable) -> dict[int, float]:
    """A curve on which ``best_round`` decides as on the exact one. The AUC is exact for rounds that
    may exceed all earlier ones; the others have their lower bound, which can't."""
    return stopping_curves([(df, trees)])[0]


def stopping_curves(scored: list[tuple[DataFrame, TreeTable]]) -> list[dict[int, float]]:
    """The ``stopping_curve`` of each item (rows and trees)."""
    with _pool(len(scored)) as pool:
        bounds = list(pool.map(lambda item: auc_bounds(*item), scored))
    curves, open_rounds = [], []
    for found in bounds:
        curve, reached, still_open = {}, -math.inf, []
        for r in sorted(found):
            curve[r], highest = found[r]
            if highest > reached - 1e-12:
                still_open.append(r)
            reached = max(reached, curve[r])
        curves.append(curve)
        open_rounds.append(still_open or None)
    exact = auc_curves([(*item, rounds) for item, rounds in zip(scored, open_rounds)])
    return [curve | found for curve, found in zip(curves, exact)]


@dataclass
class StoppedFit:
    best_round: int
    rounds_fitted: int
    valid_auc: float
    train_auc: float | None
    curve: dict


def fit_with_early_stopping(matrix: DataFrame, spec: ModelSpec, folds: list[int]) -> list[StoppedFit]:
    """For each of ``folds``, boosted trees on the others until the AUC on it has not risen for
    ``patience`` rounds, or ``spec.rounds`` are reached. The training AUC is taken at the best round.

    All folds grow side by side. Growth pauses where the estimated curve stops; if the exact one
    has not stopped there, the fold goes on."""
    boosting = Boosting(matrix, spec, folds)
    fits = _grow_until_stopped(boosting, matrix, folds)
    boosting.close()

    trees = [ensemble_table(boosting.ensemble(m).first(fit.best_round)) for m, fit in enumerate(fits)]
    curves = auc_curves([(matrix.where(F.col("fold") != k), t, [fit.best_round]) for k, t, fit in zip(folds, trees, fits)])
    return [replace(fit, train_auc=curve.get(fit.best_round)) for fit, curve in zip(fits, curves)]


def _grow_until_stopped(boosting: Boosting, matrix: DataFrame, folds: list[int]) -> list[StoppedFit]:
    """Grows the ensembles without ``folds``, which are the first ones, until they stop. Any others
    grow beside them as long as the estimated curves rise."""
    spec = boosting.spec

    def decide(members: list[int]) -> dict[int, StoppedFit]:
        """The fits of those ``members`` whose exact curves have stopped."""
        trees = [ensemble_table(boosting.ensemble(m)) for m in members]
        curves = stopping_curves([(matrix.where(F.col("fold") == folds[m]), t) for m, t in zip(members, trees)])
        fits = {}
        for m, curve in zip(members, curves):
            best, stopped = best_round(curve, spec.patience)
            if stopped or boosting.rounds(m) >= spec.rounds:
                fits[m] = StoppedFit(best, boosting.rounds(m), curve.get(best), None, curve)
        return fits

    members = list(range(len(folds)))
    boosting.until_stopped(members, list(range(len(folds), len(boosting.left_out))))
    found = decide(members)
    while missing := [m for m in members if m not in found]:
        for m in missing:
            boosting.up_to([m], min(boosting.rounds(m) + 10, spec.rounds))
        found |= decide(missing)
    return [found[m] for m in members]


# ------------------------------------------------------------------ searches


def _pool(n: int) -> ThreadPoolExecutor:
    return ThreadPoolExecutor(max_workers=max(1, min(n, 8)))


def cross_validate(matrix: DataFrame, spec: ModelSpec) -> list[dict]:
    """Each fold validated on its rows and trained on the others, with early stopping. One dict
    per fold."""
    rows = {r["fold"]: r["count"] for r in matrix.groupBy("fold").count().collect()}
    fits = fit_with_early_stopping(matrix, spec, list(range(spec.folds)))
    return [
        {"fold": k, "best_round": res.best_round, "train_auc": res.train_auc, "valid_auc": res.valid_auc,
         "train_rows": sum(rows.values()) - rows.get(k, 0), "valid_rows": rows.get(k, 0)}
        for k, res in enumerate(fits)
    ]


def summarise(folds: list[dict]) -> dict:
    tr = [f["train_auc"] for f in folds]
    va = [f["valid_auc"] for f in folds]
    mean_tr, mean_va = float(np.mean(tr)), float(np.mean(va))
    return {
        "mean_train_auc": mean_tr,
        "mean_valid_auc": mean_va,
        "auc_gap": mean_tr - mean_va,
        "mean_best_round": float(np.mean([f["best_round"] for f in folds])),
    }


def grid_search(matrix: DataFrame, base: ModelSpec, eta, max_depth, subsample, colsample) -> list[dict]:
    """Cross-validate every combination of the four lists (eta varies slowest). All
    combinations' folds share one pool, so the search keeps the cluster busy."""
    combos = list(itertools.product(eta, max_depth, subsample, colsample))

    def one(combo) -> dict:
        e, d, s, c = combo
        spec = replace(base, eta=float(e), max_depth=int(d), subsample=float(s), colsample=float(c))
        return {"eta": float(e), "max_depth": int(d), "subsample": float(s), "colsample_bytree": float(c),
                **summarise(cross_validate(matrix, spec))}

    with _pool(len(combos)) as pool:
        return list(pool.map(one, combos))


BAYES_BOUNDS = {
    "eta": (0.01, 0.1),
    "max_depth": (2, 8),
    "gamma": (0.001, 3.0),
    "subsample": (0.5, 1.0),
    "colsample": (0.5, 1.0),
}


def _spec_from(point: dict, base: ModelSpec) -> ModelSpec:
    return replace(
        base,
        eta=float(point["eta"]),
        max_depth=int(round(point["max_depth"])),
        gamma=float(point["gamma"]),
        subsample=float(point["subsample"]),
        colsample=float(point["colsample"]),
    )


def rank_candidates(spark: SparkSession, trials: list[dict], n_candidates: int, seed: int,
                    bounds: dict = BAYES_BOUNDS, good_share: float = 0.25) -> dict:
    """Pick the next point by the Parzen density ratio l(x) / g(x) (Bergstra et al., 2011).

    Candidates are a DataFrame of uniform draws; the trials so far (a handful of
    rows) are split into good and bad by Gini and enter as Gaussian kernels in
    column expressions, so candidates are scored in parallel and the best one is
    taken with a single top-1."""
    names = list(bounds)
    ordered = sorted(trials, key=lambda t: -t["gini"])
    n_good = max(1, int(math.ceil(good_share * len(ordered))))
    good, bad = ordered[:n_good], ordered[n_good:] or ordered[-1:]
    cand = spark.range(n_candidates).select(
        *[(F.lit(lo) + (F.lit(hi) - F.lit(lo)) * F.rand(seed + i)).alias(n)
          for i, (n, (lo, hi)) in enumerate(bounds.items())]
    )

    def density(points):
        terms = []
        for p in points:
            z = F.lit(0.0)
            for n in names:
                lo, hi = bounds[n]
                width = (hi - lo) / max(2.0, math.sqrt(len(points)) * 2)
                z = z + ((F.col(n) - F.lit(float(p[n]))) / F.lit(width)) ** 2
            terms.append(F.exp(-0.5 * z))
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total / F.lit(float(len(points))) + F.lit(1e-12)

    scored = cand.withColumn("__ratio", density(good) / density(bad))
    best = scored.orderBy(F.col("__ratio").desc()).limit(1).collect()[0]
    return {n: best[n] for n in names}


def bayesian_search(matrix: DataFrame, base: ModelSpec, n_init: int = 5, n_iter: int = 25,
                    seed: int = 7, n_candidates: int = 2048, bounds: dict = BAYES_BOUNDS,
                    together: int = 5) -> list[dict]:
    """Tuning that maximises cross-validated Gini: ``n_init`` seeded random points, then ``n_iter``
    points chosen by the density ratio, ``together`` at a time.

    The points of a step are evaluated side by side. So that they differ, each one chosen counts
    as a trial with the lowest Gini so far while the next is chosen."""
    spark = matrix.sparkSession
    rng = random.Random(seed)
    trials: list[dict] = []

    def evaluate(i: int, point: dict) -> dict:
        res = summarise(cross_validate(matrix, _spec_from(point, base)))
        return {"trial": i, **point, "max_depth": int(round(point["max_depth"])), **res,
                "gini": 2 * res["mean_valid_auc"] - 1}

    def evaluate_all(points: list[dict]) -> None:
        numbers = range(len(trials) + 1, len(trials) + 1 + len(points))
        with _pool(len(points)) as pool:
            trials.extend(pool.map(evaluate, numbers, points))

    evaluate_all([{n: rng.uniform(lo, hi) for n, (lo, hi) in bounds.items()} for _ in range(n_init)])
    for first in range(0, n_iter, together):
        chosen: list[dict] = []
        for j in range(first, min(first + together, n_iter)):
            lowest = min(t["gini"] for t in trials)
            known = trials + [{**point, "gini": lowest} for point in chosen]
            chosen.append(rank_candidates(spark, known, n_candidates, seed + 101 * (j + 1), bounds))
        evaluate_all(chosen)
    return trials


def held_out_scores(matrix: DataFrame, spec: ModelSpec) -> DataFrame:
    """``id, label, probability`` for every training customer, each scored by a model that was
    fitted on the other folds, with rounds from cross-validation."""
    folds = list(range(spec.folds))
    models = fit_validated(matrix, spec, folds)
    scores = [probability(model, matrix.where(F.col("fold") == k), ("id", "label")) for k, model in zip(folds, models)]
    return written(functools.reduce(DataFrame.unionByName, scores), "held-out-scores")


def feature_importance(spark: SparkSession, model: GBTClassificationModel, names: list[str]) -> DataFrame:
    """Each feature's share of the model's total split gain (gain x rows reaching the
    split, summed over trees). Computed as an aggregate over the node table."""
    nodes = node_table(spark, model).where(F.col("left") >= 0)
    per = nodes.groupBy("feature").agg(F.sum(F.col("gain") * F.col("count")).alias("__g"))
    total = per.agg(F.sum("__g")).first()[0] or 0.0
    lookup = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "feature int, name string")
    share = F.col("__g") / F.lit(float(total)) if total > 0 else F.lit(0.0)
    return lookup.join(per, "feature", "left").select(
        F.col("name").alias("feature"), F.coalesce(share, F.lit(0.0)).alias("importance")
    )


def probability(model: GBTClassificationModel, df: DataFrame, keep=("id",)) -> DataFrame:
    """Modelled probability of label 1 next to the kept columns (a narrow transform)."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))
