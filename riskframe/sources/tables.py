"""Declared schemas and readers for the raw cohort tables.

Each cohort (``train``: labelled, ``score``: to be scored) has three tables: a
profile table, a page-view log and a transaction log. The readers load both
cohorts with declared schemas (no inference) and stack them with a ``cohort``
column, so every later step runs once over both cohorts and groups or joins on
``(cohort, id)``. Scans stay lazy: Catalyst prunes the columns a job does not use
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COHORTS = ("train", "score")

_PROFILE_FIELDS = [
    ("id", T.StringType()),
    ("flag", T.IntegerType()),
    ("gdr_cd", T.StringType()),
    ("age", T.IntegerType()),
    ("mrg_situ_cd", T.StringType()),
    ("edu_deg_cd", T.StringType()),
    ("acdm_deg_cd", T.StringType()),
    ("deg_cd", T.StringType()),
    ("job_year", T.StringType()),
    ("card_cnt", T.IntegerType()),
    ("card_grade_cd", T.StringType()),
    ("credit_limit", T.StringType()),
    ("loan_cnt", T.StringType()),
    ("asset_score", T.DoubleType()),
    ("login_days", T.IntegerType()),
]

_TRADE_FIELDS = [
    ("id", T.StringType()),
    ("flag", T.IntegerType()),
    ("dat_flg1_cd", T.StringType()),
    ("dat_flg3_cd", T.StringType()),
    ("trx_cod1_cd", T.IntegerType()),
    ("trx_cod2_cd", T.IntegerType()),
    ("trx_tm", T.StringType()),
    ("cny_trx_amt", T.DecimalType(18, 2)),
]

# Text columns of the profile table (the missing marker may occur in any of them).
PROFILE_TEXT_COLUMNS = [n for n, t in _PROFILE_FIELDS if isinstance(t, T.StringType)]
# Numeric attributes stored as text in the raw export.
PROFILE_NUMERIC_TEXT = ["job_year", "card_grade_cd", "credit_limit", "loan_cnt"]
PROFILE_COLUMNS = [n for n, _ in _PROFILE_FIELDS]
TRADE_COLUMNS = [n for n, _ in _TRADE_FIELDS]

# The page-view export has a blank header over the real time column; its position
# differs between the two cohorts' files.
VIEW_TIME_COLUMN = {"train": "unnamed_3", "score": "unnamed_2"}


def _schema(fields, labelled: bool) -> T.StructType:
    return T.StructType(
        [T.StructField(n, t, True) for n, t in fields if labelled or n != "flag"]
    )


def profile_schema(labelled: bool = True) -> T.StructType:
    return _schema(_PROFILE_FIELDS, labelled)


def trade_schema(labelled: bool = True) -> T.StructType:
    return _schema(_TRADE_FIELDS, labelled)


def view_schema(cohort: str) -> T.StructType:
    fields = [("id", T.StringType())]
    if cohort == "train":
        fields.append(("flag", T.IntegerType()))
    fields += [
        ("page_no", T.StringType()),
        (VIEW_TIME_COLUMN[cohort], T.StringType()),
        ("page_tm", T.StringType()),
    ]
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def _with_cohort(df: DataFrame, cohort: str, columns: list[str]) -> DataFrame:
    cols: list[Column] = [F.lit(cohort).alias("cohort")]
    for c in columns:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("int").alias(c))
    return df.select(*cols)


def cohort_profiles(spark: SparkSession, base_dir: str, read=read_table) -> DataFrame:
    """Raw profiles of both cohorts: ``cohort`` plus the raw columns; ``flag`` null for scoring.
    Rows are as stored: repeats and missing markers are kept. ``read`` reads one table."""
    train = read(spark, base_dir, "train_profiles", profile_schema(True))
    score = read(spark, base_dir, "score_profiles", profile_schema(False))
    return _with_cohort(train, "train", PROFILE_COLUMNS).unionByName(
        _with_cohort(score, "score", PROFILE_COLUMNS)
    )


def cohort_views(spark: SparkSession, base_dir: str, cohorts=COHORTS, read=read_table) -> DataFrame:
    """Raw page views of both cohorts as ``cohort, id, flag, page_no, view_tm, page_tm``.

    ``view_tm`` is the real time text, moved out of the blank-header column; the
    misplaced ``page_tm`` column is junk and carried only for completeness."""
    parts = []
    for cohort in cohorts:
        raw = read(spark, base_dir, f"{cohort}_views", view_schema(cohort))
        parts.append(
            raw.select(
                F.lit(cohort).alias("cohort"),
                "id",
                (F.col("flag") if "flag" in raw.columns else F.lit(None).cast("int")).alias("flag"),
                "page_no",
                F.col(VIEW_TIME_COLUMN[cohort]).alias("view_tm"),
                "page_tm",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_trades(spark: SparkSession, base_dir: str, cohorts=COHORTS, read=read_table) -> DataFrame:
    """Raw transactions of both cohorts: ``cohort`` plus the raw columns; ``flag`` null for scoring."""
    parts = []
    for cohort in cohorts:
        raw = read(spark, base_dir, f"{cohort}_trades", trade_schema(cohort == "train"))
        parts.append(_with_cohort(raw, cohort, TRADE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
