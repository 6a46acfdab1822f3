"""Checks of the six raw tables before features are built: rows with problems are written
aside for review, each once, and counted by table and problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.config import FeatureSpec
from riskframe.functions.columns import event_ts, is_bad_number, strict_number
from riskframe.session import run_path
from riskframe.sources.tables import (
    COHORTS,
    PROFILE_NUMERIC_TEXT,
    VIEW_TIME_COLUMN,
    profile_schema,
    read_table,
    trade_schema,
    view_schema,
)

SPEC = FeatureSpec()
#: Copies of one row that are listed at a time, so that no task holds a list of all of them.
COPIES = 10_000


def bad_rows(table: DataFrame, problems: dict[str, Column], known: DataFrame) -> DataFrame:
    """The rows of ``table`` with a problem, each with the names of all its ``problems``.

    A problem is a condition on the row and on ``known``, which has one row per ``id``; a null
    condition is no problem. Copies of a row beyond the first are also 'repeated'. Equal rows are
    counted before the join, so a row with very many copies is joined as one."""
    # Rows move before they are counted. Hardly any are equal, so counting them where they are read
    # would hold nearly all rows of a file's split in memory, and save nothing.
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = table.repartition(parts, *table.columns).groupBy(*table.columns).agg(F.count("*").alias("__copies")).join(known, "id", "left")
    names = F.array_compact(F.array(*(F.when(holds, name) for name, holds in problems.items())))
    found = distinct.select(*table.columns, "__copies", names.alias("problems"))
    found = found.where((F.size("problems") > 0) | (F.col("__copies") > 1))
    last = F.col("__copies") - 1
    found = found.withColumn("__block", F.explode(F.sequence(F.lit(0), F.floor(last / COPIES))))
    first = F.col("__block") * COPIES
    found = found.withColumn("__copy", F.explode(F.sequence(first, F.least(last, first + COPIES - 1))))
    all_names = F.when(F.col("__copy") > 0, F.array_append("problems", F.lit("repeated"))).otherwise(F.col("problems"))
    return found.select(*table.columns, all_names.alias("problems")).where(F.size("problems") > 0)


def _profile_problems() -> dict[str, Column]:
    bad_number = F.lit(False)
    for c in PROFILE_NUMERIC_TEXT:
        bad_number = bad_number | is_bad_number(c)
    return {
        "other_cohort": F.col("__known"),
        "bad_number": bad_number,
        "work_years": F.col("age") - strict_number("job_year") <= SPEC.max_bad_gap,
    }


def _log_problems(time: str, columns: list[str]) -> dict[str, Column]:
    problems = {"no_profile": F.col("id").isNotNull() & F.col("__known").isNull(), "no_time": event_ts(time).isNull()}
    if "flag" in columns:
        problems["wrong_label"] = F.col("flag") != F.col("__flag")
    if "cny_trx_amt" in columns:
        direction, amount = F.col("dat_flg1_cd"), F.col("cny_trx_amt")
        problems["wrong_sign"] = ((direction == SPEC.debit) & (amount > 0)) | ((direction == SPEC.credit) & (amount < 0))
        problems["wrong_category"] = F.expr("trx_cod2_cd div 100 <> trx_cod1_cd")
    return problems


def check_source_tables(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows with each problem, by raw table. The bad rows are written to a folder per table under
    ``out_path``, with the columns of the table, its name and the ``problems`` of the row."""
    out_path = out_path or run_path(spark, "bad_rows")
    profiles = {c: read_table(spark, base_dir, f"{c}_profiles", profile_schema(c == "train")) for c in COHORTS}
    checks = []
    for cohort, other in zip(COHORTS, reversed(COHORTS)):
        known = {c: profiles[c].groupBy("id").agg(F.lit(True).alias("__known")) for c in COHORTS}
        checks.append((f"{cohort}_profiles", profiles[cohort], _profile_problems(), known[other]))
        if cohort == "train":
            known[cohort] = profiles[cohort].groupBy("id").agg(F.lit(True).alias("__known"), F.max("flag").alias("__flag"))
        for kind, schema, time in (("views", view_schema(cohort), VIEW_TIME_COLUMN[cohort]), ("trades", trade_schema(cohort == "train"), "trx_tm")):
            log = read_table(spark, base_dir, f"{cohort}_{kind}", schema)
            checks.append((f"{cohort}_{kind}", log, _log_problems(time, log.columns), known[cohort]))

    report = None
    for name, table, problems, known in checks:
        path = f"{out_path}/{name}"
        bad_rows(table, problems, known).select(F.lit(name).alias("table_name"), "*").write.parquet(path)
        kinds = ["repeated", *problems]
        counts = spark.read.parquet(path).agg(*(F.count_if(F.array_contains("problems", k)).alias(k) for k in kinds))
        rows = F.lit(table.count())
        lines = (F.struct(F.lit(name).alias("table_name"), F.lit(k).alias("problem"), rows.alias("table_rows"), F.col(k).alias("bad_rows")) for k in kinds)
        counts = counts.select(F.inline(F.array(*lines)))
        report = report.unionByName(counts) if report else counts
    return report.select("table_name", "problem", F.col("table_rows").cast("bigint").alias("table_rows"), "bad_rows")
