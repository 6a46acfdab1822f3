"""Ranked lexical search: the documents that score highest for each of a set of queries.

The score of a document is the inner product of two sparse vectors, one with the weights of the
query's terms, one with how strongly the document uses each term. All scores are integers.

1. The terms of every document are counted once. Only terms that a query uses are stored, as no
   others can add to a score.
2. Tasks arrange their documents in ball trees: each node knows the mean of its documents and the
   distance to the farthest of them. By the Cauchy-Schwarz inequality no document below a node
   scores above ``query * mean + |query| * radius``, here rounded up beyond all floating-point
   error.
3. A query goes through a tree best bound first, scores the documents of the leaves it reaches
   exactly, and ends at the first bound below its tenth-best score. Later trees of a task start
   with that score.
4. The best of all tasks are merged, first in groups of tasks and then as a whole.

Queries are taken in blocks of ``BLOCK``. Only their terms reach the Spark driver.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from riskframe.llm.words import texts
from riskframe.session import written

TOP = 10
#: Queries that are searched for in one go.
BLOCK = 1_000
#: Documents of a tree, and of one of its leaves.
TREE = 4_096
LEAF = 32

# Terms are runs of ASCII letters, digits and all characters beyond ASCII. In UTF-8, the latter
# consist of bytes from 128 up, so terms can be split off as bytes.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _counted(numbers: dict[bytes, int]):
    """A task that turns texts into their length in terms and the counts of numbered terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in texts(batch.column("text")):
                words = terms(text)
                held = Counter(words)
                known = sorted(numbers[t] for t in held.keys() & numbers.keys())
                by_number = {numbers[t]: n for t, n in held.items() if t in numbers}
                lengths.append(len(words))
                found.append(known)
                times.append([by_number[k] for k in known])
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return count


@dataclass
class Rows:
    """Sparse non-negative vectors: row ``i`` has ``values[start[i]:start[i + 1]]`` at ``dims``."""

    start: np.ndarray
    dims: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.start)[rows]
        start = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.start[rows] - start[:-1], sizes) + np.arange(start[-1])
        return Rows(start, self.dims[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each row with ``dense``. Integers are exact even if the running sum
        passes 64 bits, as only differences count."""
        sums = np.concatenate([[0], np.cumsum(self.values * dense[self.dims])])
        return sums[self.start[1:]] - sums[self.start[:-1]]


@dataclass
class Ball:
    """A node: the mean of its rows (sparse), their greatest distance from it, and either two
    children or the rows themselves."""

    dims: np.ndarray
    mean: np.ndarray
    radius: float
    children: tuple[Ball, ...] = ()
    rows: Rows | None = None
    ids: np.ndarray | None = None

    def bound(self, query: np.ndarray, norm: float) -> float:
        """At least the highest score below this node. All terms are non-negative, so their
        rounding errors are at most a share of the sum."""
        return (float(self.mean @ query[self.dims]) + norm * self.radius) * (1 + (len(self.dims) + 16) * 2.0**-50)


def ball_tree(rows: Rows, ids: np.ndarray, size: int) -> Ball:
    """A balanced tree over ``rows`` with dimensions below ``size``. A node is halved by which of
    two far-apart rows is nearer."""
    squares = np.concatenate([[0.0], np.cumsum(rows.values.astype(np.float64) ** 2)])
    squares = squares[rows.start[1:]] - squares[rows.start[:-1]]
    n = len(ids)

    def distances(point: np.ndarray) -> np.ndarray:
        return squares - 2 * rows.times(point) + point @ point

    mean = np.bincount(rows.dims, weights=rows.values, minlength=size) / n
    far = distances(mean)
    # Differences of running sums lose digits, at most as many as this covers.
    slack = (squares.sum() + mean @ mean) * (len(rows.dims) + size) * 2.0**-49
    dims = np.flatnonzero(mean)
    ball = Ball(dims, mean[dims], math.sqrt(max(0.0, far.max()) + slack))
    if n <= LEAF:
        ball.rows, ball.ids = rows, ids
        return ball

    def dense(row: int) -> np.ndarray:
        held = slice(rows.start[row], rows.start[row + 1])
        return np.bincount(rows.dims[held], weights=rows.values[held], minlength=size)

    one = dense(int(far.argmax()))
    from_one = distances(one)
    side = from_one - distances(dense(int(from_one.argmax())))
    order = np.argsort(side, kind="stable")
    ball.children = tuple(ball_tree(rows.take(half), ids[half], size) for half in (order[: n // 2], order[n // 2 :]))
    return ball


def search_tree(ball: Ball, query: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
    """Brings ``best``, a heap of ``(score, -id)`` with at most ``top`` items, up to date with the
    documents of a tree."""
    norm = math.sqrt(float(query.astype(np.float64) @ query))
    ahead = [(-ball.bound(query, norm), 0, ball)]
    number = 0
    while ahead:
        bound, _, ball = heapq.heappop(ahead)
        if len(best) == top and -bound < best[0][0]:
            return
        for child in ball.children:
            number += 1
            heapq.heappush(ahead, (-child.bound(query, norm), number, child))
        if ball.rows is not None:
            scores = ball.rows.times(query)
            for i in np.flatnonzero(scores >= max(1, best[0][0] if len(best) == top else 1)):
                found = (int(scores[i]), -int(ball.ids[i]))
                if len(best) < top:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _searched(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """A task that finds the best of its documents for each query, given as term numbers."""

    def vectors(batch: pa.RecordBatch) -> tuple[Rows, np.ndarray]:
        lengths = np.asarray(batch.column("n"))
        held, times = batch.column("terms"), np.asarray(batch.column("times").flatten()).astype(np.int64)
        sizes = np.diff(held.offsets.to_numpy())
        m = np.repeat(10 + 90 * lengths * n_docs // n_terms, sizes)
        strength = 1_000_000_000 * times // (1000 * times + 8 * m)
        start = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(start, np.asarray(held.flatten()), strength), np.asarray(batch.column("doc_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {number: [] for number, _ in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                rows, ids = vectors(batch.slice(at, TREE))
                tree = ball_tree(rows, ids, len(weights))
                for number, used in queries:
                    query = np.zeros(len(weights), np.int64)
                    query[used] = weights[used]
                    search_tree(tree, query, best[number], top)
        found = [(number, -i, score) for number, heap in best.items() for score, i in heap]
        columns = list(zip(*found)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


@F.arrow_udf(ArrayType(BinaryType()))
def _distinct_terms(text: pa.Array) -> pa.Array:
    return pa.array([sorted(set(terms(t))) for t in texts(text)], pa.list_(pa.binary()))


def _best(found: DataFrame, by: list[str | Column], top: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    asked = [(r.query, r.terms) for r in queries.select("query", _distinct_terms("text").alias("terms")).collect()]
    numbers = {t: i for i, t in enumerate(sorted({t for _, held in asked for t in held}))}
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = written(docs.mapInArrow(_counted(numbers), "doc_id long, n long, terms array<int>, times array<int>"), "term-counts")

    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = np.zeros(len(numbers), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the queries
        held_by[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)

    asked = [(query, np.array([numbers[t] for t in held], np.int64)) for query, held in asked]
    search = _searched(asked, weights, n_docs, max(1, n_terms), top)
    known = counted.where("doc_id is not null and size(terms) > 0")
    found = known.mapInArrow(search, "query long, doc_id long, score long").withColumn("task", F.spark_partition_id())
    return _best(_best(found, ["query", F.col("task") % 64], top).drop("rank"), ["query"], top).drop("task")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``queries(item_id, text)``, the ``top`` rows
    of ``docs(doc_id, text)`` with the highest scores above 0, equal scores by ``doc_id``.

    With N documents that have a term, L terms in all, n in the document, and df documents that
    hold a term, the term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. It counts
    ``10^9 * tf div (1000 * tf + 8 * m)`` in a document that has it tf times, where m is
    ``10 + 90 * n * N div L``.

    Null and empty texts have no terms: such queries find nothing, such documents are not found.
    Rows that repeat an ``item_id`` are searched for each on their own, and rows that repeat a
    ``doc_id`` are found each on their own. Documents without an id count for the weights only."""
    queries = queries.select("item_id", "text").withColumn("query", F.row_number().over(Window.orderBy("item_id", "text")).cast("long"))
    queries = written(queries, "search-queries")
    found = None
    for first in range(1, max(1, queries.count()) + 1, BLOCK):
        block = _search_block(docs, queries.where(F.col("query").between(first, first + BLOCK - 1)), top)
        found = block if found is None else found.unionByName(block)
    return found.join(queries, "query").select("item_id", "rank", "doc_id", "score")
