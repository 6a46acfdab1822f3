"""Column profiles of a table: missing counts, category summaries, numeric summaries,
exact and approximate quantiles, label rates and label correlations.

Wide summaries are one ``agg`` per group producing one row of many columns, which
``inline`` then stacks into one row per column (an unpivot without a shuffle).
Per-value work (category counts, exact quantiles) is pre-aggregated per distinct
value and never gathers a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.windows import prefix_sums


def _list(x) -> list:
    return [x] if isinstance(x, str) else list(x or [])


def stack_columns(df: DataFrame, by: Sequence[str], cols: Sequence[str], value: str = "value",
                  name: str = "column_name", cast: str | None = None) -> DataFrame:
    """Unpivot ``cols`` into ``(by..., column_name, value)`` rows (narrow: no shuffle)."""
    by = _list(by)
    structs = []
    for c in cols:
        v = F.col(c) if cast is None else F.col(c).cast(cast)
        structs.append(F.struct(F.lit(c).alias(name), v.alias(value)))
    return df.select(*by, F.inline(F.array(*structs)))


def missing_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                   is_missing: dict[str, Column] | None = None) -> DataFrame:
    """Per group and column: values missing (null, or the given predicate) and rows."""
    by = _list(by)
    is_missing = is_missing or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        pred = is_missing.get(c, F.col(c).isNull())
        aggs.append(F.count_if(pred).alias(f"__m_{c}"))
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m_{c}").alias("null_count"))
        for c in cols
    ]))
    return wide.select(*by, stacked, F.col("__rows").alias("row_count"))


def describe_categories(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and category column: non-missing count, distinct values, the most
    frequent value (lowest on ties) and its count. An all-missing column gives
    0, 0, null, null."""
    by = _list(by)
    long = stack_columns(df, by, cols, cast="string")
    counts = long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    present = F.col("value").isNotNull()
    order = F.struct(F.when(present, F.lit(0)).otherwise(F.lit(1)), -F.col("__n"), F.col("value"))
    return counts.groupBy(*by, "column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("__n"))), F.lit(0)).cast("bigint").alias("non_null_count"),
        F.count_if(present).alias("distinct_count"),
        F.min_by(F.when(present, F.col("value")), order).alias("top_value"),
        F.max(F.when(present, F.col("__n"))).alias("top_count"),
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float], ranges: int | None = None
) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)`` of the sorted
    non-null values, one row per group and probability (``q``, ``quantile``).

    Values are counted per distinct value, and each value's position range comes
    from range-partitioned prefix sums; the target positions (a few per group) are
    broadcast and matched against those ranges."""
    by = _list(by)
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    placed = prefix_sums(counts, by, [value], {"__below": "__n"}, ranges)
    sizes = counts.groupBy(*by).agg(F.sum("__n").alias("__size"))
    placed = placed.select(*[F.col(b).alias(f"__g_{b}") for b in by], value, "__n", "__below")
    targets = sizes.select(
        *by,
        F.inline(F.array(*[F.struct(F.lit(float(p)).alias("q")) for p in probs])),
        "__size",
    )
    pos = (F.col("q") * (F.col("__size") - 1))
    targets = targets.select(
        *by, "q", pos.alias("__pos"),
        F.floor(pos).cast("bigint").alias("__lo"), F.ceil(pos).cast("bigint").alias("__hi"),
    )
    ends = targets.select(*[F.col(b).alias(f"__e_{b}") for b in by], "q", "__pos", F.inline(F.array(
        F.struct(F.lit("lo").alias("__end"), F.col("__lo").alias("__t")),
        F.struct(F.lit("hi").alias("__end"), F.col("__hi").alias("__t")),
    )))
    # A few target rows per group: a broadcast bounded by groups x probabilities x 2.
    cond = [placed[f"__g_{b}"].eqNullSafe(ends[f"__e_{b}"]) for b in by] + [
        placed["__below"] <= ends["__t"], ends["__t"] < placed["__below"] + placed["__n"],
    ]
    matched = placed.join(F.broadcast(ends), cond, "inner").select(
        *[ends[f"__e_{b}"].alias(b) for b in by], ends["q"], ends["__pos"], ends["__end"],
        placed[value].cast("double").alias("__v"),
    )
    out = matched.groupBy(*by, "q", "__pos").agg(
        F.max(F.when(F.col("__end") == "lo", F.col("__v"))).alias("__lv"),
        F.max(F.when(F.col("__end") == "hi", F.col("__v"))).alias("__hv"),
    )
    frac = F.col("__pos") - F.floor("__pos")
    return out.select(
        *by, "q", (F.col("__lv") + (F.col("__hv") - F.col("__lv")) * frac).alias("quantile")
    )


def describe_numeric(df: DataFrame, by: Sequence[str], cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Per group and numeric column, over non-missing values: count, mean, sample
    standard deviation, min, exact quartiles and max. All-missing gives count 0."""
    by = _list(by)
    long = stack_columns(df, by, cols, cast="double")
    keys = [*by, "column_name"]
    moments = long.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75], ranges)
    qw = q.groupBy(*keys).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("q75"),
    )
    return moments.join(qw, keys, "left").select(
        *keys, "count", "mean", "stddev", "min", "q25", "median", "q75", "max"
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group, each an input value whose 1-based rank is within
    ``n / accuracy`` of ``ceil(q * n)``. One row per group and probability.

    Spark's mergeable quantile sketch (``percentile_approx``) answers with the value at rank
    ceil(q * n), up to ``n / accuracy`` ranks off, and exactly that value in small groups."""
    sketch = F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("__qs")
    agg = df.where(F.col(value).isNotNull()).groupBy(*_list(by)).agg(F.count(value).alias("n"), sketch)
    picks = [F.struct(F.lit(float(p)).alias("q"), F.col("__qs")[i].alias("value")) for i, p in enumerate(probs)]
    return agg.select(*_list(by), F.inline(F.array(*picks)), "n")


def label_rate_segments(df: DataFrame, label: str, segments: dict[str, Column]) -> DataFrame:
    """For each named row predicate: matching rows and the share of them with label 1
    (null for an empty segment). One pass over ``df``."""
    aggs = []
    for name, pred in segments.items():
        aggs.append(F.count_if(pred).alias(f"__n_{name}"))
        aggs.append(F.count_if(pred & (F.col(label) == 1)).alias(f"__b_{name}"))
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("segment"),
            F.col(f"__n_{name}").alias("rows"),
            F.try_divide(F.col(f"__b_{name}"), F.col(f"__n_{name}")).alias("bad_rate"),
        )
        for name in segments
    ]))
    return wide.select(rows)


def label_correlations(df: DataFrame, label: str, cols: Iterable[str]) -> DataFrame:
    """Pearson correlation of each column with the label over rows where both are present,
    with the row count; null for fewer than two rows or zero variance. One aggregate."""
    cols = list(cols)
    y = F.col(label).cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"__n_{c}"),
            F.regr_sxx(y, x).alias(f"__xx_{c}"),
            F.regr_syy(y, x).alias(f"__yy_{c}"),
            F.regr_sxy(y, x).alias(f"__xy_{c}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in cols:
        denom = F.sqrt(F.col(f"__xx_{c}") * F.col(f"__yy_{c}"))
        corr = F.when(
            (F.col(f"__n_{c}") >= 2) & (F.col(f"__xx_{c}") > 0) & (F.col(f"__yy_{c}") > 0),
            F.col(f"__xy_{c}") / denom,
        )
        rows.append(F.struct(
            F.lit(c).alias("feature"), corr.alias("correlation"), F.col(f"__n_{c}").alias("n_rows")
        ))
    return wide.select(F.inline(F.array(*rows)))
