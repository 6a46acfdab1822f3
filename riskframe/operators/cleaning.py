"""Row-level cleaning: projections, filters, missing markers, numeric text, fills.

All operators are narrow transformations (no shuffle) built from native column
expressions, except :func:`distinct_profiles`, which collapses repeated rows with
one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.config import FeatureSpec
from riskframe.functions.columns import (
    event_ts,
    is_bad_number,
    marker_to_null,
    strict_number,
)


def project_columns(
    df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns, keeping the order of the rest."""
    out = df.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def filter_direction(df: DataFrame, col: str = "dat_flg1_cd", value: str = "B") -> DataFrame:
    """Keep rows whose direction equals ``value`` exactly; null never matches."""
    return df.where(F.col(col) == F.lit(value))


def amount_band(amount, small: float = 10, large: float = 1000):
    """'small' (|a| < small), 'middle' (small <= |a| < large) or 'large' (|a| >= large);
    null for a null amount."""
    a = F.abs(F.col(amount) if isinstance(amount, str) else amount)
    return (
        F.when(a < F.lit(small), F.lit("small"))
        .when(a < F.lit(large), F.lit("middle"))
        .when(a >= F.lit(large), F.lit("large"))
    )


def filter_amount_band(
    df: DataFrame, col: str = "cny_trx_amt", lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Keep rows with ``lo <= |amount| < hi``; either bound may be omitted."""
    a = F.abs(F.col(col))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (a >= F.lit(lo))
    if hi is not None:
        cond = cond & (a < F.lit(hi))
    return df.where(cond)


def label_amount_band(
    df: DataFrame, col: str = "cny_trx_amt", small: float = 10, large: float = 1000
) -> DataFrame:
    """Add ``band`` in front of the columns; rows with a null amount are left out."""
    return df.where(F.col(col).isNotNull()).select(
        amount_band(col, small, large).alias("band"), *df.columns
    )


def filter_off_hours(
    df: DataFrame, time_text: str, late: int = 23, early: int = 6, hour_col: str | None = "hour"
) -> DataFrame:
    """Keep rows whose time falls in the off-hours range late..early, wrapping midnight,
    both end hours included. Rows with null or unreadable time are dropped."""
    hour = F.hour(event_ts(time_text))
    out = df.where((hour >= F.lit(late)) | (hour <= F.lit(early)))
    if hour_col:
        out = out.withColumn(hour_col, hour)
    return out


def sentinels_to_null(
    df: DataFrame, tokens: Iterable[str] = ("\\N",), columns: Iterable[str] | None = None
) -> DataFrame:
    """Whole-value match of the missing tokens becomes null in every text column."""
    tokens = list(tokens)
    text_cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    out = []
    for name in df.columns:
        if name in text_cols:
            c = F.col(name)
            out.append(F.when(~c.isin(*tokens), c).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls per column, keeping each column's type (decimal sums stay decimal)."""
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        if name in values:
            out.append(F.coalesce(F.col(name), F.lit(values[name]).cast(types[name])).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def flag_missing_source(df: DataFrame, probe: str, name: str) -> DataFrame:
    """After a left join, flag entities that found no row on the right (probe is null)."""
    return df.withColumn(name, F.col(probe).isNull())


def classify_sign(df: DataFrame, col: str, name: str = "sign_class", labels=("A", "B")) -> DataFrame:
    """Zero or positive gets ``labels[0]``, negative ``labels[1]``; null stays null."""
    c = F.col(col)
    return df.withColumn(name, F.when(c >= 0, F.lit(labels[0])).when(c < 0, F.lit(labels[1])))


def plausible(age: str = "age", tenure: str = "job_year", max_bad_gap: int = 14):
    """Row predicate: tenure unknown, or ``age - tenure > max_bad_gap``."""
    gap = F.col(age) - F.col(tenure)
    return F.coalesce(gap > F.lit(max_bad_gap), F.lit(True))


def drop_implausible(
    df: DataFrame, age: str = "age", tenure: str = "job_year", max_bad_gap: int = 14
) -> DataFrame:
    """Drop rows whose ``age - tenure <= max_bad_gap``; rows with unknown tenure stay."""
    return df.where(plausible(age, tenure, max_bad_gap))


def cast_numeric(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Cast columns to double. Strict: the cast fails the job on bad text (ANSI);
    not strict: bad text becomes null."""
    cols = set(cols)
    out = []
    for name in df.columns:
        if name in cols:
            c = F.col(name)
            out.append((c.cast("double") if strict else F.try_cast(c, "double")).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def parse_numeric_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Numeric text columns to double: a decimal number gives its value, anything else null."""
    cols = set(cols)
    return df.select(
        *[strict_number(n).alias(n) if n in cols else F.col(n) for n in df.columns]
    )


def bad_number_counts(df: DataFrame, cols: Iterable[str], by: Iterable[str] = ()) -> DataFrame:
    """Per group and column: values that would fail a strict numeric cast, and values
    checked (neither null nor the missing marker). Reports instead of failing."""
    by = list(by)
    cols = list(cols)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(is_bad_number(c)).alias(f"bad__{c}"))
        aggs.append(F.count_if(marker_to_null(c).isNotNull()).alias(f"checked__{c}"))
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"bad__{c}").alias("bad_count"),
                    F.col(f"checked__{c}").alias("checked_count"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(*by, stacked)


def drop_category_rows(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Remove rows whose ``col`` equals one of ``values`` exactly; null rows stay."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(*list(values)))


def distinct_profiles(df: DataFrame, key=("cohort", "id")) -> DataFrame:
    """Collapse repeated profile rows. Rows that share a key are exact copies, so the
    distinct rows are one per key. Hash-partitioning on the key first makes this one
    shuffle, lets the distinct run as a hash aggregate (string columns would force a
    sort-based ``dropDuplicates``), and leaves the rows partitioned for the key joins."""
    return df.repartition(*list(key)).distinct()


def clean_profiles(raw: DataFrame, spec: FeatureSpec = FeatureSpec(), key=("cohort", "id")) -> DataFrame:
    """Raw cohort profiles to typed profiles: one row per (cohort, id), the missing
    marker as null in every text column but the key, numeric text as double."""
    from riskframe.sources.tables import PROFILE_NUMERIC_TEXT, PROFILE_TEXT_COLUMNS

    cols = []
    for name in raw.columns:
        if name in key:
            # Keys pass through untouched, so the rows stay hash-partitioned on them
            # for the joins that follow.
            cols.append(F.col(name))
        elif name in PROFILE_NUMERIC_TEXT:
            cols.append(strict_number(name).alias(name))
        elif name in PROFILE_TEXT_COLUMNS:
            cols.append(marker_to_null(name, spec.missing_marker).alias(name))
        else:
            cols.append(F.col(name))
    return distinct_profiles(raw, key).select(*cols)
