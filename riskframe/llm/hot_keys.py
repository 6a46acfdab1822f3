"""Joins that hold up when one key has a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Into how many parts the rows of a key are dealt.
SALTS = 16


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` joined to ``lookup``, which has one row for each ``key``. Null keys match.

    The rows of a key are dealt at random into ``SALTS`` parts, and the lookup row goes to each of
    them, so no task gets all rows of a key. Spark broadcasts the lookup if it is small."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    lookup = lookup.withColumnRenamed(key, "_key").withColumn("_part", spread)
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    found = rows.join(lookup, (F.col("_salt") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key")))
    return found.drop("_key", "_part", "_salt")
