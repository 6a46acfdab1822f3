"""Short codes for vectors: product quantisation with equal-average search.

A vector is cut into equal parts. Each part position has a codebook, and a part is stored as the
number of the entry nearest to it. Vectors are handled as integers, ``floor(256 * x)``, so codes
and errors are exact and don't depend on how rows are spread over tasks.

The nearest entry is found by equal-average search. For two parts of ``d`` components, the squared
difference of their component sums over ``d`` is at most their squared distance. So entries are
sorted by their sums, and the search starts at a part's own sum and goes outward on both sides
until that bound exceeds the best distance found.

Only the codebooks and the sums that replace their entries reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components are multiplied by this before they are rounded down.
SCALE = 256


def usable(column: str) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(column) > 0) & finite, F.lit(False))


def as_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Integer components, indexed [vector, part, place in the part]."""
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != parts * width).any():
        raise ValueError(f"a vector has {lengths[lengths != parts * width][0]} components, not {parts * width}")
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * SCALE)
    if len(values) and np.abs(values).max() > 2**30 // width:
        raise ValueError("a component is too large for exact 64-bit distances")
    return values.astype(np.int64).reshape(-1, parts, width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the number of the nearest entry and the squared distance to it.
    Of equally near entries, the one with the lowest number counts."""
    width = entries.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    middle = np.searchsorted(sums, own)
    best = np.full(len(parts), np.iinfo(np.int64).max // width)
    number = np.full(len(parts), len(entries))
    open_sides = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
    for step in range(len(entries)):
        for side, rows in open_sides.items():
            at = middle[rows] + (step if side == 1 else -1 - step)
            rows, at = (x[(at >= 0) & (at < len(sums))] for x in (rows, at))
            within = (sums[at] - own[rows]) ** 2 <= width * best[rows]
            rows, entry = rows[within], order[at[within]]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], entry[better]
            open_sides[side] = rows
        if not any(map(len, open_sides.values())):
            break
    return number, best


def _members(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """``part, entry, place, total, n``: for each codebook entry, the sums over its parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        totals, members = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = as_parts(batch.column(0), parts, width)
            for p in range(parts):
                number, _ = nearest(values[:, p], books[p])
                np.add.at(totals[p], number, values[:, p])
                members[p] += np.bincount(number, minlength=entries)
        part, entry, place = np.nonzero(np.repeat(members[:, :, None], width, axis=2))
        columns = [part, entry, place, totals[part, entry, place], members[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    sums = vectors.select(column).mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def train_codebooks(
    vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks indexed [part, entry, place in the part], fitted on all ``vectors``.

    They start as the parts of the vectors with the smallest keys; rows without a key don't count
    for that. In each round, every entry becomes the mean of the parts nearest to it, rounded down;
    an entry without any stays. Fewer vectors than ``entries`` give fewer entries, and an empty
    table gives none. All vectors must be ``usable`` and have the same length."""
    first = vectors.where(F.col(key).isNotNull()).orderBy(key, column).limit(entries).select(column).collect()
    length = len(first[0][0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = as_parts(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        for r in _members(vectors, column, books.copy()).collect():  # as many rows as the codebooks have numbers
            books[r.part, r.entry, r.place] = r.total // r.n
    return books


def vector_code(column: str, books: np.ndarray) -> Column:
    """``code``, two hexadecimal digits for each part, and ``error``, the squared distance between
    the vector and what its code stands for."""

    @F.arrow_udf(StructType().add("code", "string").add("error", "long"))
    def encode(vectors: pa.Array) -> pa.Array:
        values = as_parts(vectors, books.shape[0], books.shape[2])
        found = [nearest(values[:, p], book) for p, book in enumerate(books)]
        numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
        codes = [row.tobytes().hex() for row in numbers]
        error = sum(distance for _, distance in found)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(error, pa.int64())], ["code", "error"])

    return encode(column)
