"""Window operators: top-k per entity, global positions and ranks, folds, top-k lists.

Global orderings (positions, ranks, ordered folds, exact ROC AUC) are not computed
with an unpartitioned window, which would move a whole group into one task.
:func:`prefix_sums` range-partitions the rows instead, totals each range, adds
the totals of earlier ranges as broadcast offsets (one row per range and group,
a bounded size), and runs the ordered window inside each range only. The range
assignment is checkpointed to the shared checkpoint folder so that every later
use of it sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ensure_checkpoint_dir

DEFAULT_RANGES = 64
# Largest offsets table (groups x ranges rows) joined by broadcast.
BROADCAST_OFFSETS = 1_000_000


def default_ranges(spark) -> int:
    """Range count for a global ordering: the session's shuffle parallelism, at least 64,
    so each range holds a share of the data that shrinks as the cluster grows."""
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = DEFAULT_RANGES
    return max(DEFAULT_RANGES, parts)


def _list(x) -> list:
    if x is None:
        return []
    return [x] if isinstance(x, (str, Column)) else list(x)


def prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence,
    weights: dict[str, str | Column],
    ranges: int | None = None,
) -> DataFrame:
    """For each row, the sum of each weight over the rows of its ``by`` group that come
    strictly before it in ``order`` (which must be unique within the group).

    ``weights`` maps an output column to a weight column or expression. Rows are
    range-partitioned on ``(by, order)`` into ``ranges`` slices (an explicit count
    keeps adaptive execution from merging them). The slice of each row is then
    written once with a reliable checkpoint: range bounds come from sampling, and
    two evaluations of a shuffled input could otherwise sample different bounds
    and disagree about slices."""
    by, order = _list(by), _list(order)
    if ranges is None:
        ranges = default_ranges(df.sparkSession)
    w_cols = {name: (F.col(w) if isinstance(w, str) else w) for name, w in weights.items()}
    base = df.select("*", *[w.alias(f"__w_{n}") for n, w in w_cols.items()])
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        base.repartitionByRange(ranges, *by, *order)
        .withColumn("__slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*by, "__slice").agg(
        *[F.sum(f"__w_{n}").alias(f"__t_{n}") for n in w_cols]
    )
    group = Window.partitionBy(*by) if by else Window
    before = group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "__slice",
        *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in w_cols],
    )
    inside = Window.partitionBy(*by, "__slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.select(
        "*",
        *[F.coalesce(F.sum(f"__w_{n}").over(inside), F.lit(0)).alias(f"__i_{n}") for n in w_cols],
    )
    # Offsets hold one row per (group, slice): bounded by groups x ranges. Group keys
    # may be null, so they are matched null-safely.
    offsets = offsets.select(*[F.col(b).alias(f"__g_{b}") for b in by], "__slice", *[f"__o_{n}" for n in w_cols])
    cond = [within[b].eqNullSafe(offsets[f"__g_{b}"]) for b in by] + [within["__slice"] == offsets["__slice"]]
    # Broadcast the offsets only after checking their size; many groups fall back to a
    # shuffle join on the slice.
    if totals.limit(BROADCAST_OFFSETS + 1).count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    joined = within.join(offsets, cond, "left")
    out = joined.select(
        *[within[c] for c in df.columns],
        *[(within[f"__i_{n}"] + F.coalesce(offsets[f"__o_{n}"], F.lit(0))).alias(n) for n in w_cols],
    )
    return out


def global_positions(
    df: DataFrame, by: Sequence[str], order: Sequence, name: str = "position", ranges: int | None = None
) -> DataFrame:
    """1-based position of each row within its group in ``order`` (unique within group)."""
    out = prefix_sums(df, by, order, {name: F.lit(1)}, ranges)
    return out.withColumn(name, (F.col(name) + 1).cast("bigint"))


def value_ranks(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    rank: str = "rank",
    pct: str = "pct",
    ranges: int | None = None,
) -> DataFrame:
    """SQL ``rank`` (ties share the lowest rank, gaps after ties) and ``percent_rank``
    of ``value`` within ``by``; null values get null rank and pct.

    Counts are pre-aggregated per distinct value, prefix-summed across ranges and
    joined back on (group, value), so no task sees a whole group."""
    by = _list(by)
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    below = prefix_sums(counts, by, [value], {"__below": "__n"}, ranges)
    sizes = counts.groupBy(*by).agg(F.sum("__n").alias("__size"))
    sizes = sizes.select(*[F.col(b).alias(f"__g_{b}") for b in by], "__size")
    cond = [below[b].eqNullSafe(sizes[f"__g_{b}"]) for b in by]
    ranked = below.join(sizes, cond, "inner").select(
        *[below[b] for b in by],
        below[value],
        (F.col("__below") + 1).cast("bigint").alias(rank),
        F.when(F.col("__size") <= 1, F.lit(0.0))
        .otherwise(F.col("__below") / (F.col("__size") - 1))
        .alias(pct),
    )
    ranked = ranked.select(*[F.col(b).alias(f"__g_{b}") for b in by], F.col(value).alias("__v"), rank, pct)
    cond = [df[b].eqNullSafe(ranked[f"__g_{b}"]) for b in by] + [df[value] == ranked["__v"]]
    # Rows without a value have no rank; joining them would gather all of them under one key.
    missing = df.where(F.col(value).isNull()).select(
        "*", F.lit(None).cast("bigint").alias(rank), F.lit(None).cast("double").alias(pct)
    )
    found = df.where(F.col(value).isNotNull()).join(ranked, cond)
    return found.select(*[df[c] for c in df.columns], ranked[rank], ranked[pct]).unionByName(missing)


def top_per_group(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    n: int = 3,
    count_name: str = "views",
    rank_name: str = "rank",
) -> DataFrame:
    """Each entity's ``n`` most frequent values, count descending, value ascending on ties.

    Counts are pre-aggregated per (entity, value); the window is partitioned by the
    entity, and Spark plans the ``rank <= n`` filter as a per-group limit."""
    key = _list(key)
    counts = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    w = Window.partitionBy(*key).orderBy(F.col(count_name).desc(), F.col(value).asc())
    ranked = counts.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= n).select(
        *key, rank_name, value, count_name
    )


def ordered_folds(
    df: DataFrame,
    label: str = "flag",
    key: str = "id",
    k: int = 5,
    name: str = "fold",
    ranges: int | None = None,
) -> DataFrame:
    """Stratified, unshuffled folds: within each label value, rows in ascending key order
    are cut into ``k`` contiguous runs whose sizes differ by at most one, the larger
    runs first; runs get folds 0..k-1 in order."""
    pos = global_positions(df, [label], [key], "__pos", ranges)
    # One row per label value: a broadcast bounded by the number of classes.
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    p = F.col("__pos") - 1  # 0-based position within the class
    q = F.floor(F.col("__n") / k)
    r = F.col("__n") % k
    # The first r runs have q + 1 rows, the rest q rows.
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return (
        pos.join(F.broadcast(sizes), label, "inner")
        .withColumn(name, fold.cast("int"))
        .drop("__pos", "__n")
    )


def hashed_folds(df: DataFrame, key: str = "id", k: int = 5, name: str = "fold", seed: int = 42) -> DataFrame:
    """Folds from a hash of the key alone: the same key gets the same fold in every run,
    partitioning and cohort. Needs no ordering and no shuffle; each class is split
    into nearly equal parts by the law of large numbers."""
    return df.withColumn(name, F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(k)).cast("int"))


def top_k_rows(
    df: DataFrame, order: Sequence[Column], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions (a top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(position, F.row_number().over(w))
