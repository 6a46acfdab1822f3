"""Encoding of the customer feature table for the model: one-hot indicators over
shared levels, category crosses, min-max scaling and the numeric matrix.

Fitted state (the shared levels, scaling statistics, imputation values) is computed by
distributed aggregates and then held on the driver, like the fit step of an MLlib estimator;
applying it is a narrow projection, so encoding a cohort of any size adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import escape_part, level_text
from riskframe.operators.setops import level_columns


def one_hot_long(df: DataFrame, shared: DataFrame, cols: Sequence[str], key: Sequence[str] = ("cohort", "id")) -> DataFrame:
    """One row per key and level of ``shared(source_column, level, feature)``: ``feature`` and
    its 0/1 ``indicator``. A null or unlisted value gives 0 for every level of its column."""
    values = df.select(*key, F.inline(F.array(*level_columns(df, cols))).alias("source_column", "value"))
    return values.join(shared, "source_column").select(*key, "feature", F.coalesce(F.col("value") == F.col("level"), F.lit(False)).cast("int").alias("indicator"))


def collect_levels(shared: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """The sorted shared levels of each column that has any, as a ``StringIndexer`` keeps them."""
    found = shared.groupBy("source_column").agg(F.sort_array(F.collect_set("level")).alias("levels")).collect()
    levels = {r.source_column: r.levels for r in found}
    return {c: levels[c] for c in cols if c in levels}


def number_levels(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Adds ``<column>_level`` for each column of ``levels``: the position of its value there,
    or the number of levels for a null or unlisted value."""
    types = dict(df.dtypes)
    for c, found in levels.items():
        indexer = StringIndexerModel.from_labels(found, "__text", f"{c}_level", handleInvalid="keep")
        df = indexer.transform(df.withColumn("__text", level_text(c, types[c]))).drop("__text")
    return df


def one_hot_vectors(df: DataFrame, levels: dict[str, list[str]]) -> tuple[DataFrame, list[str]]:
    """Adds one sparse 0/1 vector for each column of ``levels``, and names the new columns.
    A null or unlisted value gives the zero vector. No level is dropped."""
    if not levels:
        return df, []
    numbers, vectors = [f"{c}_level" for c in levels], [f"{c}_vector" for c in levels]
    numbered = number_levels(df, levels)
    encoder = OneHotEncoder(inputCols=numbers, outputCols=vectors, dropLast=True).fit(numbered)
    return encoder.transform(numbered).drop(*numbers), vectors


def cross_categories(df: DataFrame, pairs: dict[str, tuple[str, str]], sep: str = "|") -> DataFrame:
    """One joined category per pair of columns: parts escaped (``\\`` -> ``\\\\``,
    ``|`` -> ``\\|``) so distinct pairs give distinct texts; null if either part is."""
    out = df
    for name, (a, b) in pairs.items():
        joined = F.concat(escape_part(a), F.lit(sep), escape_part(b))
        out = out.withColumn(name, F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), joined))
    return out


def fit_min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column's non-null values (one aggregate row)."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"), F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def apply_min_max(df: DataFrame, stats: dict, lo: float = -1.0, hi: float = 1.0, suffix: str = "_scaled") -> DataFrame:
    """``lo + (hi - lo) * (x - min) / (max - min)``; a constant column gives ``lo``;
    null stays null; values outside the fitted range scale outside [lo, hi]."""
    cols = []
    for c, (mn, mx) in stats.items():
        x = F.col(c).cast("double")
        if mn is None or mx is None:
            scaled = F.lit(None).cast("double")
        elif mx == mn:
            scaled = F.when(x.isNotNull(), F.lit(float(lo)))
        else:
            scaled = F.lit(float(lo)) + F.lit(float(hi - lo)) * (x - F.lit(float(mn))) / F.lit(float(mx - mn))
        cols.append(scaled.alias(f"{c}{suffix}"))
    return df.select("*", *cols)


def fit_imputation(df: DataFrame, cols: Sequence[str], gap: float = 1.0) -> dict[str, float]:
    """A fill value per column: one below the column's minimum, so trees can separate
    missing values from every observed one; 0 for an all-null column."""
    stats = fit_min_max(df, cols)
    return {c: (mn - gap if mn is not None else 0.0) for c, (mn, _) in stats.items()}


def assemble_matrix(
    df: DataFrame,
    features: Sequence[str],
    fill: dict[str, float],
    keep: Sequence[str] = ("cohort", "id", "label"),
    output: str = "features",
    vectors: Sequence[str] = (),
) -> DataFrame:
    """Numeric feature vector from named columns, nulls replaced by the fitted fills,
    followed by any ready-made vector columns (``vectors``, e.g. sparse one-hot blocks).
    Vector slot ``i`` holds ``features[i]``; the inputs are renamed to positional
    names first, so level texts with spaces or dots never reach column resolution."""
    slots = [f"__f{i}" for i in range(len(features))]
    filled = df.select(
        *keep,
        *[
            F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float(fill.get(c, 0.0)))).alias(s)
            for c, s in zip(features, slots)
        ],
        *vectors,
    )
    assembler = VectorAssembler(inputCols=slots + list(vectors), outputCol=output, handleInvalid="error")
    return assembler.transform(filled).select(*keep, output)
