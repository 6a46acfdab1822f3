"""Per-entity aggregates of event logs.

Every operator here is one ``groupBy(key).agg(...)``: Spark computes partial
aggregates before the shuffle (map-side combine), so a customer holding a large
share of a log costs one partial row per input partition, not a hot reducer.
The aggregate expressions are plain functions returning ``Column`` lists, so the
single operators and the fused feature jobs share one definition and a log is
scanned and shuffled once for all its features.

Date anchors (a log's first and last date) are a per-cohort aggregate of the
log's time column alone, attached with a broadcast join whose size is bounded by
the number of cohorts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import is_off_hours

KEY = ("cohort", "id")


def _key(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- expressions


def rows_agg(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def mode_agg(col, name: str) -> Column:
    """Most frequent non-null value; the lowest value wins ties; null when none."""
    return F.mode(_c(col), deterministic=True).alias(name)


def off_hours_agg(ts, name: str, late: int = 23, early: int = 6) -> Column:
    return F.count_if(is_off_hours(F.hour(_c(ts)), late, early)).alias(name)


def first_last_date_aggs(ts, first: str = "first_date", last: str = "last_date") -> list[Column]:
    d = F.to_date(_c(ts))
    return [F.min(d).alias(first), F.max(d).alias(last)]


def direction_count_aggs(
    direction, debit: str = "B", credit: str = "C", names=("debit_count", "credit_count")
) -> list[Column]:
    d = _c(direction)
    return [
        F.count_if(d == F.lit(debit)).alias(names[0]),
        F.count_if(d == F.lit(credit)).alias(names[1]),
    ]


def band_count_aggs(
    direction,
    amount,
    debit: str = "B",
    credit: str = "C",
    large: float = 1000,
    small: float = 10,
) -> list[Column]:
    d, a = _c(direction), F.abs(_c(amount))
    is_large, is_small = a >= F.lit(large), a < F.lit(small)
    return [
        F.count_if(is_large & (d == F.lit(debit))).alias("large_debit_count"),
        F.count_if(is_large & (d == F.lit(credit))).alias("large_credit_count"),
        F.count_if(is_small & (d == F.lit(debit))).alias("small_debit_count"),
        F.count_if(is_small & (d == F.lit(credit))).alias("small_credit_count"),
    ]


def direction_sum_aggs(direction, amount, debit: str = "B", credit: str = "C") -> list[Column]:
    """Exact signed sums per direction; a side without amounts gives 0 (decimals stay decimal)."""
    d, a = _c(direction), _c(amount)
    zero = F.lit(0)
    return [
        F.coalesce(F.sum(F.when(d == F.lit(debit), a)), zero).alias("debit_sum"),
        F.coalesce(F.sum(F.when(d == F.lit(credit), a)), zero).alias("credit_sum"),
    ]


# ---------------------------------------------------------------- operators


def event_counts(df: DataFrame, key=KEY, name: str = "rows") -> DataFrame:
    """Rows per entity, exact repeats included."""
    return df.groupBy(*_key(key)).agg(rows_agg(name))


def category_counts(df: DataFrame, key=KEY, col: str = "page_no", name: str = "views") -> DataFrame:
    """Rows per entity and category value; null categories are skipped."""
    k = _key(key)
    return df.where(F.col(col).isNotNull()).groupBy(*k, col).agg(rows_agg(name))


def modal_category(df: DataFrame, key=KEY, cols: Mapping[str, str] | None = None) -> DataFrame:
    """Most frequent value per entity for each ``out_name -> column``; lowest wins ties."""
    return df.groupBy(*_key(key)).agg(*[mode_agg(c, out) for out, c in (cols or {}).items()])


def first_last_seen(df: DataFrame, key=KEY, ts: str = "ts") -> DataFrame:
    """Earliest and latest event time per entity; null times are ignored."""
    return df.groupBy(*_key(key)).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )


def log_anchors(df: DataFrame, ts, by: Sequence[str] = ("cohort",)) -> DataFrame:
    """The first and last event date of each group's whole log (``anchor_first``,
    ``anchor_last``). Partial aggregation leaves one row per group per task, so this
    branch reads only the time column and shuffles almost nothing."""
    d = F.to_date(_c(ts))
    return df.groupBy(*list(by)).agg(F.min(d).alias("anchor_first"), F.max(d).alias("anchor_last"))


def attach_anchors(
    per_entity: DataFrame,
    anchors: DataFrame,
    by: Sequence[str] = ("cohort",),
    as_of=None,
    origin=None,
) -> DataFrame:
    """Attach the group's anchors to each entity row; fixed dates replace them when given.

    The anchors hold one row per group (cohort), so the broadcast is bounded by the
    number of groups, whatever the data size."""
    if origin is not None:
        anchors = anchors.withColumn("anchor_first", F.lit(origin).cast("date"))
    if as_of is not None:
        anchors = anchors.withColumn("anchor_last", F.lit(as_of).cast("date"))
    return per_entity.join(F.broadcast(anchors), list(by), "left")


def recency_days(
    df: DataFrame, key=KEY, ts: str = "ts", as_of=None, by: Sequence[str] = ("cohort",)
) -> DataFrame:
    """Days from each entity's last event date to the group's last date (or ``as_of``)."""
    k = _key(key)
    per = df.groupBy(*k).agg(*first_last_date_aggs(ts))
    out = attach_anchors(per, log_anchors(df, ts, by), by, as_of=as_of)
    return out.select(
        *k,
        "last_date",
        F.datediff("anchor_last", "last_date").alias("recency_days"),
    )


def onset_days(
    df: DataFrame, key=KEY, ts: str = "ts", origin=None, by: Sequence[str] = ("cohort",)
) -> DataFrame:
    """Days from the group's first date (or ``origin``) to each entity's first event date."""
    k = _key(key)
    per = df.groupBy(*k).agg(*first_last_date_aggs(ts))
    out = attach_anchors(per, log_anchors(df, ts, by), by, origin=origin)
    return out.select(
        *k,
        "first_date",
        F.datediff("first_date", "anchor_first").alias("onset_days"),
    )


def off_hours_activity(
    df: DataFrame,
    key=KEY,
    ts: str = "ts",
    late: int = 23,
    early: int = 6,
    names=("views", "offhours_count", "offhours_rate"),
) -> DataFrame:
    """Off-hours event count and its share of all the entity's events (timed or not)."""
    k = _key(key)
    agg = df.groupBy(*k).agg(rows_agg(names[0]), off_hours_agg(ts, names[1], late, early))
    return agg.withColumn(names[2], F.try_divide(F.col(names[1]), F.col(names[0])))


def direction_counts(
    df: DataFrame, key=KEY, direction: str = "dat_flg1_cd", debit: str = "B", credit: str = "C"
) -> DataFrame:
    """Debit and credit row counts as two columns (a pivot over the two known codes)."""
    return df.groupBy(*_key(key)).agg(*direction_count_aggs(direction, debit, credit))


def amount_band_counts(
    df: DataFrame,
    key=KEY,
    direction: str = "dat_flg1_cd",
    amount: str = "cny_trx_amt",
    debit: str = "B",
    credit: str = "C",
    large: float = 1000,
    small: float = 10,
) -> DataFrame:
    """Large and small row counts per direction."""
    return df.groupBy(*_key(key)).agg(
        *band_count_aggs(direction, amount, debit, credit, large, small)
    )


def direction_sums(
    df: DataFrame,
    key=KEY,
    direction: str = "dat_flg1_cd",
    amount: str = "cny_trx_amt",
    debit: str = "B",
    credit: str = "C",
) -> DataFrame:
    """Signed debit and credit totals, 0 for an absent side."""
    return df.groupBy(*_key(key)).agg(*direction_sum_aggs(direction, amount, debit, credit))


def net_flow(
    df: DataFrame,
    key=KEY,
    direction: str = "dat_flg1_cd",
    amount: str = "cny_trx_amt",
    debit: str = "B",
    credit: str = "C",
) -> DataFrame:
    """Debit total plus credit total; an absent side counts as zero."""
    sums = direction_sums(df, key, direction, amount, debit, credit)
    return sums.select(
        *_key(key), (F.col("debit_sum") + F.col("credit_sum")).alias("net_flow")
    )


def count_rows_by(df: DataFrame, by: Iterable[str], name: str = "rows") -> DataFrame:
    return df.groupBy(*list(by)).agg(rows_agg(name))
