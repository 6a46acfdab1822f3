"""Value bands of features of mixed types, so that all of them can be compared in one table.

A category has one band for each of its values. A number has up to ten bands, bounded by exact
deciles. Missing values are a band of their own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import level_text
from riskframe.operators.profiling import stack_columns
from riskframe.operators.windows import prefix_sums

# Numbers closer than this are equal: the same ratio can differ in its last digits.
SAME = 1e-9


def _number(name: str):
    x = F.col(name).cast("double")
    return F.when(~F.isnan(x), x)


def decile_bounds(df: DataFrame, numbers: Sequence[str]) -> dict[str, list[float]]:
    """The distinct deciles 1 to 9 of each column: decile k is the value at rank ``ceil(k * n / 10)``
    of the n that are present. At most nine values for each column reach the driver."""
    long = stack_columns(df.select(*(_number(c).alias(c) for c in numbers)), [], numbers).where("value is not null")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    placed = prefix_sums(counts, ["column_name"], ["value"], {"below": "n"})
    sizes = counts.groupBy("column_name").agg(F.sum("n").alias("size")).withColumnRenamed("column_name", "of")
    rank = F.transform(F.sequence(F.lit(1), F.lit(9)), lambda k: F.ceil(k * F.col("size") / 10))
    placed = placed.join(F.broadcast(sizes), F.col("column_name") == F.col("of"))  # one row per column
    hit = F.exists(rank, lambda r: (r > F.col("below")) & (r <= F.col("below") + F.col("n")))
    bounds: dict[str, list[float]] = {c: [] for c in numbers}
    for r in placed.where(hit).select("column_name", "value").orderBy("column_name", "value").collect():
        found = bounds[r.column_name]
        if not found or r.value - found[-1] >= SAME:
            found.append(r.value)
    return bounds


def banded(df: DataFrame, by: Sequence[str], categories: Sequence[str], bounds: dict[str, list[float]]) -> DataFrame:
    """One row per row of ``df`` and feature: ``by``, ``feature``, and its band. ``level`` is a
    category's value as text; ``band`` numbers a number's bands from 0, and ``value`` is the number."""
    types = dict(df.dtypes)
    rows = []
    for c in categories:
        rows.append((c, level_text(c, types[c]), F.lit(None), F.lit(None)))
    for c, found in bounds.items():
        above = sum(((_number(c) - bound >= SAME).cast("int") for bound in found), F.lit(0))
        rows.append((c, F.lit(None), F.when(_number(c).isNotNull(), above), _number(c)))
    names = {"feature": "string", "level": "string", "band": "int", "value": "double"}
    structs = [F.struct(*(F.lit(x).cast(t).alias(n) for x, (n, t) in zip(row, names.items()))) for row in rows]
    return df.select(*by, F.inline(F.array(*structs)))


def stability_index(bands: DataFrame, sizes: dict[str, int], old: str, new: str, by: str = "cohort") -> DataFrame:
    """``feature, psi``: how far the band shares of group ``new`` are from those of ``old``. Shares
    below 0.0001 count as 0.0001."""
    counts = bands.groupBy("feature", "level", "band").agg(*(F.count_if(F.col(by) == g).alias(g) for g in (old, new)))
    share = {g: F.greatest(F.col(g) / F.lit(float(sizes[g] or math.nan)), F.lit(1e-4)) for g in (old, new)}
    psi = F.sum((share[new] - share[old]) * F.ln(share[new] / share[old]))
    return counts.groupBy("feature").agg((psi if sizes[old] and sizes[new] else F.lit(None).cast("double")).alias("psi"))
