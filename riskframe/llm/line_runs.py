"""Removal of lines that many documents share, with an index of sorted runs.

A line is compared by its key: the line without outer white space, in lower case (A-Z only).
Keys are 128-bit hashes from here on.

``LineRuns`` remembers which lines have been seen. Each batch that is added leaves one sorted run,
bucketed by hash, so the next batch is shuffled once and then merged with run after run. After
``FANOUT`` runs of a level they become one run of the next level, which keeps their number small
however many batches there are.

``drop_repeated_lines`` counts in how many documents each line stands, and passes those that
reach the limit through the index, batches with the largest document ids first. A line that the
index doesn't know yet stays in the largest document of its batch; everywhere else it goes.

Everything runs as built-in column functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.hot_keys import join_lookup
from riskframe.session import run_path, written

#: Keys with fewer characters are never removed.
LEAST_CHARS = 40
#: Number of documents from which a line counts as repeated.
LEAST_DOCUMENTS = 5
#: Into how many ranges of document ids the documents are cut.
BATCHES = 8
#: Runs of a level that are merged into one of the next level.
FANOUT = 4

_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Lines seen so far, as levels of sorted runs with the columns ``hash, doc_id``.

    Runs are bucketed tables in the session's catalog, their files in the shared folder."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = lines.write.bucketBy(self.buckets, "hash").sortBy("hash").option("path", run_path(self.spark, "line-runs"))
        writer.saveAsTable(name)
        self.levels += [[]] * (level + 1 - len(self.levels))
        self.levels[level] = [*self.levels[level], name]
        if len(self.levels[level]) == FANOUT:
            merged = self.levels[level]
            whole = self.spark.table(merged[0])
            for other in merged[1:]:
                whole = whole.unionByName(self.spark.table(other))
            self._write(whole.repartition(self.buckets, "hash"), level + 1)
            self.levels[level] = []
            self._forget(merged)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, batch: DataFrame) -> None:
        """Adds the lines of ``batch(hash, doc_id)`` that no run has, each with the largest
        ``doc_id`` that holds it."""
        new = batch.groupBy("hash").agg(F.max("doc_id").alias("doc_id"))
        for run in self.tables():
            new = new.join(run, "hash", "left_anti")
        self._write(new, 0)

    def lines(self) -> DataFrame:
        """All lines, written as one table; the runs are given up."""
        runs = self.tables()
        whole = runs[0]
        for run in runs[1:]:
            whole = whole.unionByName(run)
        whole = written(whole, "lines")
        self._forget([name for level in self.levels for name in level])
        self.levels = []
        return whole


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column) -> Column:
    """The hash of each line's key, null for short ones."""
    trimmed = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(_SPACE)))
    return F.transform(trimmed, lambda key: F.when(F.char_length(key) >= LEAST_CHARS, F.md5(F.translate(key, _UPPER, _UPPER.lower()))))


def _without(text: Column, gone: Column) -> Column:
    """The lines of ``text`` that are not at the places ``gone`` (from 0, ascending), joined."""
    both = F.array(F.struct(_lines(text).alias("lines"), gone.alias("gone")))

    def kept(x: Column) -> Column:
        ends = F.concat(x["gone"], F.array(F.size(x["lines"])))
        start = lambda i: F.when(i == 0, 0).otherwise(F.get(ends, i - 1) + 1)
        return F.array_join(F.flatten(F.transform(ends, lambda end, i: F.slice(x["lines"], start(i) + 1, end - start(i)))), "\n")

    return F.get(F.transform(both, kept), F.lit(0))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that stand in many documents, and two more columns: ``n_lines`` of the
    input text and ``n_dropped``. Columns that already have these names are replaced.

    Lines of at least ``LEAST_CHARS`` characters that stand in ``LEAST_DOCUMENTS`` or more documents
    stay in the one with the largest ``doc_id`` only, there with all their repeats. A null or
    empty text has one empty line; null becomes empty. Rows that repeat a ``doc_id`` count as
    documents of their own, and a line stays in all rows of the largest id. Rows without a
    ``doc_id`` aren't counted and stay as they are."""
    spark = docs.sparkSession
    named = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), _hashes(F.col("text")).alias("hashes"))
    once = named.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null").select(F.unhex("hash").alias("hash"))
    often = once.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).select("hash")
    places = named.select("doc_id", "version", F.posexplode("hashes").alias("place", "hash")).where("hash is not null")
    places = join_lookup(places.withColumn("hash", F.unhex("hash")), often, "hash")

    cuts = docs.approxQuantile("doc_id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    batch = sum((F.when(F.col("doc_id") < int(cut), 1).otherwise(0) for cut in cuts), F.lit(0))
    path = run_path(spark, "repeated-lines")
    places.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    places = spark.read.schema(places.schema.add("batch", "integer")).parquet(path)
    seen = LineRuns(spark)
    for i in range(BATCHES):
        seen.add(places.where(F.col("batch") == i))

    dropped = places.join(seen.lines(), ["hash", "doc_id"], "left_anti").groupBy("doc_id", "version")
    dropped = dropped.agg(F.sort_array(F.collect_set("place")).alias("gone"))
    # Merged at every size: a broadcast would save a small input the shuffle, but not a large one.
    found = docs.join(dropped.hint("merge"), (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["version"]), "left")
    text, gone = docs["text"], dropped["gone"]
    results = {
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dropped": F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long"),
        "text": F.when(gone.isNull(), F.coalesce(text, F.lit(""))).otherwise(_without(text, gone)),
    }
    others = [docs[c] for c in docs.columns if c.lower() not in results]
    return found.select(*others, *(value.alias(name) for name, value in results.items()))
