"""Correlations between all pairs of numeric columns.

Every partition is reduced to one row of sums per pair by a few matrix products, so what is
shuffled depends on the number of columns only."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values closer than this count as equal.
SAME = 1e-9
_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_MERGE = {**dict.fromkeys(_SUMS, F.sum), "low_x": F.min, "low_y": F.min, "high_x": F.max, "high_y": F.max}


def pair_correlations(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``feature_a, feature_b, correlation, n_rows`` for every unordered pair of ``cols``.

    The Pearson coefficient over the rows where both columns are present (NaN counts as
    missing); null for fewer than two such rows, or if one column has a single value in them.
    ``df`` is read twice."""
    cols = sorted(cols)
    numbers = df.select(*(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in cols))
    # Sums of distances from the mean keep their digits where sums of the values would not.
    means = numbers.agg(*(F.avg(c) for c in cols)).first()
    centre = np.array([m or 0.0 for m in means])
    a, b = np.triu_indices(len(cols), 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = (len(centre), len(centre))
        n, x, xx, xy = (np.zeros(size) for _ in range(4))
        low, high = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            values = batch.to_numpy(dtype=float, na_value=np.nan) - centre
            known = ~np.isnan(values)
            present, filled = known.astype(float), np.where(known, values, 0.0)
            n += present.T @ present
            x += filled.T @ present
            xx += (filled**2).T @ present
            xy += filled.T @ filled
            for j in range(len(centre)):
                rows, there = values[known[:, j]], known[known[:, j]]
                low[:, j] = np.minimum(low[:, j], np.min(rows, axis=0, where=there, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.max(rows, axis=0, where=there, initial=-np.inf))
        parts = {"n": n, "x": x, "y": x.T, "xx": xx, "yy": xx.T, "xy": xy, "low_x": low, "low_y": low.T, "high_x": high, "high_y": high.T}
        yield pd.DataFrame({"a": a, "b": b} | {k: v[a, b] for k, v in parts.items()})

    sums = numbers.mapInPandas(reduce, ", ".join(["a long", "b long", *(f"{k} double" for k in _MERGE)]))
    merged = sums.groupBy("a", "b").agg(*(how(k).alias(k) for k, how in _MERGE.items()))
    pairs = df.sparkSession.createDataFrame(
        [(int(i), int(j), cols[i], cols[j]) for i, j in zip(a, b)], "a long, b long, feature_a string, feature_b string"
    )
    covariance = F.col("xy") - F.col("x") * F.col("y") / F.col("n")
    spread = F.sqrt(F.col("xx") - F.col("x") ** 2 / F.col("n")) * F.sqrt(F.col("yy") - F.col("y") ** 2 / F.col("n"))
    varied = (F.col("n") >= 2) & (F.col("high_x") - F.col("low_x") >= SAME) & (F.col("high_y") - F.col("low_y") >= SAME)
    correlation = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), covariance / spread)))
    rows = F.coalesce("n", F.lit(0)).cast("bigint")
    return pairs.join(merged, ["a", "b"], "left").select("feature_a", "feature_b", correlation.alias("correlation"), rows.alias("n_rows"))
