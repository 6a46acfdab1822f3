"""Set operations across cohorts: stacking, category vocabularies, their differences
and masking of values the other cohort lacks.

Vocabularies are small (distinct levels of a category column); they are computed
with a distributed ``groupBy`` and joined back with a broadcast only after their
size is checked against a limit, falling back to a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import level_text

# Largest vocabulary joined by broadcast; beyond it the join shuffles.
BROADCAST_LEVELS = 200_000


def stack_cohorts(parts: dict[str, DataFrame], name: str = "cohort") -> DataFrame:
    """Append tables into one with a ``cohort`` column; columns are matched by name and
    a column missing from a table is null there."""
    out = None
    for cohort, df in parts.items():
        tagged = df.select(F.lit(cohort).alias(name), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def level_columns(df: DataFrame, cols: Sequence[str]) -> list:
    """``(column_name, level)`` structs for each column, level as text."""
    types = dict(df.dtypes)
    return [
        F.struct(F.lit(c).alias("column_name"), level_text(c, types[c]).alias("level"))
        for c in cols
    ]


def category_vocabulary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ("cohort",)) -> DataFrame:
    """Distinct levels per group and column, null included, with the rows holding each."""
    by = list(by)
    long = df.select(*by, F.inline(F.array(*level_columns(df, cols))))
    return long.groupBy(*by, "column_name", "level").agg(F.count(F.lit(1)).alias("customers"))


def shared_levels(vocab: DataFrame, cohorts=("train", "score"), cohort: str = "cohort") -> DataFrame:
    """Non-null levels present in every listed cohort, as ``source_column, level, feature``."""
    present = vocab.where(F.col("level").isNotNull() & F.col(cohort).isin(*cohorts))
    both = present.groupBy("column_name", "level").agg(
        F.countDistinct(cohort).alias("__cohorts")
    ).where(F.col("__cohorts") == len(cohorts))
    return both.select(
        F.col("column_name").alias("source_column"),
        "level",
        F.concat_ws("_", F.col("column_name"), F.col("level")).alias("feature"),
    )


def vocabulary_difference(vocab: DataFrame, cols: Sequence[str] | None = None,
                          cohorts=("train", "score"), cohort: str = "cohort") -> DataFrame:
    """Levels found in exactly one cohort, with that cohort and its row count."""
    v = vocab.where(F.col("level").isNotNull() & F.col(cohort).isin(*cohorts))
    if cols is not None:
        v = v.where(F.col("column_name").isin(*cols))
    per = v.groupBy("column_name", "level").agg(
        F.countDistinct(cohort).alias("__cohorts"),
        F.first(cohort).alias("only_in"),
        F.sum("customers").alias("customers"),
    )
    return per.where(F.col("__cohorts") == 1).select("column_name", "level", "only_in", "customers")


def _small_enough(df: DataFrame, limit: int) -> bool:
    return df.limit(limit + 1).count() <= limit


def mask_unshared(
    df: DataFrame,
    col: str,
    cohort: str = "cohort",
    sides: Sequence[str] = ("train", "score"),
    pairs=(("train", "score"), ("score", "train")),
    broadcast_limit: int = BROADCAST_LEVELS,
) -> DataFrame:
    """Null ``col`` in rows of a cohort in ``sides`` whose value does not occur in the
    other cohort of its pair; every row is kept."""
    levels = df.where(F.col(col).isNotNull()).select(cohort, F.col(col).alias("__v")).distinct()
    other = {a: b for a, b in pairs}
    mapping = F.create_map(*[x for a, b in other.items() for x in (F.lit(a), F.lit(b))])
    present = levels.select(F.col(cohort).alias("__other"), "__v", F.lit(True).alias("__seen"))
    if _small_enough(present, broadcast_limit):
        present = F.broadcast(present)
    probe = df.withColumn("__other", mapping[F.col(cohort)]).withColumn("__v", F.col(col))
    joined = probe.join(present, ["__other", "__v"], "left")
    masked = F.when(
        F.col(cohort).isin(*sides) & F.col("__seen").isNull() & F.col(col).isNotNull(), F.lit(None)
    ).otherwise(F.col(col))
    return joined.select(*[masked.alias(c) if c == col else F.col(c) for c in df.columns])
