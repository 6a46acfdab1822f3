"""Key joins between per-entity blocks, entity tables and cohorts.

Every join here is an equi-join on the entity key. Blocks produced by
``groupBy(key)`` are already hash-partitioned on the key, so joining them adds no
shuffle of the blocks themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def merge_feature_blocks(blocks: Sequence[DataFrame], key=("cohort", "id")) -> DataFrame:
    """Merge per-entity blocks (one row per key each) into one row per key found in any
    block; a block's columns are null for keys it lacks.

    Written as a union and one aggregation on the key rather than chained full outer
    joins: one shuffle however many blocks there are, and no key coalescing."""
    k = _key(key)
    columns: list[tuple[str, str]] = []
    for b in blocks:
        for name, dtype in b.dtypes:
            if name not in k and name not in [c for c, _ in columns]:
                columns.append((name, dtype))
    parts = []
    for b in blocks:
        have = set(b.columns)
        parts.append(b.select(*k, *[
            (F.col(c) if c in have else F.lit(None).cast(t)).alias(c) for c, t in columns
        ]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(*k).agg(*[F.first(c, ignorenulls=True).alias(c) for c, _ in columns])


def enrich_entities(entities: DataFrame, features: DataFrame, key=("cohort", "id")) -> DataFrame:
    """Keep every entity and attach its features; feature rows without an entity are dropped."""
    return entities.join(features, _key(key), "left")


def attach_columns(df: DataFrame, other: DataFrame, key=("id",), cols: Sequence[str] = ()) -> DataFrame:
    """Attach named columns of ``other`` to ``df`` by key (null where ``other`` lacks the key)."""
    k = _key(key)
    return df.join(other.select(*k, *cols), k, "left")


def align_columns(train: DataFrame, score: DataFrame, keep: Sequence[str] = ("id",),
                  label: str | None = "flag") -> tuple[DataFrame, DataFrame]:
    """Restrict both cohorts to the columns they share, in the training order, and restore
    the training label. Raises if the two column lists then differ."""
    shared = [c for c in train.columns if c in set(score.columns) and c not in keep and c != label]
    left = train.select(*keep, *shared, *([label] if label and label in train.columns else []))
    right = score.select(*keep, *shared)
    if [c for c in left.columns if c != label] != right.columns:
        raise ValueError("cohort columns do not align")
    return left, right
