"""Removal of passages that occur more than once, by seed and extend.

A window is 35 consecutive words of one document. Every word covered by a window whose
word sequence also starts at another place, in any document, is removed.

1. Seeds: among the 28 eight-word anchors of a window, the one with the smallest hash
   stands for it (winnowing). Equal windows choose equal anchors, and neighbouring windows
   mostly share theirs, so only about one anchor in 14 is stored, with the run of windows it
   stands for.
2. Anchors that occur once end here. The others are joined, and each occurrence is extended
   both ways to the whole run. Occurrences whose extended runs are equal repeat in full.
3. Where occurrences of an anchor agree only in part, as at the ends of a passage or around
   an edit, their runs are extended window by window, which finds the exact ends.

Occurrences meet through counts per anchor, run or window, never in pairs, so a passage that
a third of all documents share costs no more than any other text of that length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm.words import Windows, mix, packed, signed, texts, unpacked, word_hashes
from riskframe.session import ensure_checkpoint_dir

WINDOW = 35
ANCHOR = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _batch(names: str, ids: pa.Array, counts: list[int], columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Flat rows from arrays per document, each row with its document's key."""
    owner = pa.array(np.repeat(np.arange(len(counts)), counts))
    flat = [np.concatenate([np.empty(0, np.uint64), *c]) for c in columns]
    return pa.RecordBatch.from_arrays([ids.cast(pa.int64()).take(owner), *map(signed, flat)], names.split())


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, columns = [], [[], [], [], []]
        for text in texts(batch.column("text")):
            words = text.split()
            if len(words) < WINDOW:
                counts.append(0)
                continue
            windows = Windows(word_hashes(words))
            anchors = windows.every(ANCHOR)
            choices = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW - ANCHOR + 1)
            chosen = choices.argmin(axis=1) + np.arange(len(choices))
            first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
            end = np.append(first[1:], len(chosen))
            run = mix(windows.ranges(first, end + WINDOW - 1) + (chosen[first] - first).astype(np.uint64))
            counts.append(len(first))
            for column, values in zip(columns, (first, end - first, anchors[chosen[first]], run)):
                column.append(values.astype(np.uint64))
        yield _batch("key start windows anchor run", batch.column("key"), counts, columns)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, columns = [], [[], [], []]
        for text, runs in zip(unpacked(batch.column("text")), batch.column("runs")):
            every = Windows(word_hashes(text.split())).every(WINDOW)
            start, windows, anchor = (runs.values.field(i).to_numpy() for i in range(3))
            anchor = np.repeat(anchor.view(np.uint64), windows)
            start = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            inside = start < len(every)
            counts.append(int(inside.sum()))
            for column, values in zip(columns, (start, anchor, every[np.minimum(start, len(every) - 1)] if len(every) else anchor)):
                column.append(values[inside].astype(np.uint64))
        yield _batch("key start anchor window", batch.column("key"), counts, columns)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``key, ranges``: word ranges ``[start, end)`` of ``docs(key, text)`` that are covered by
    repeated windows, for the documents that have any. Ranges may overlap. Only rows with equal
    texts may share a key."""
    ensure_checkpoint_dir(docs.sparkSession)
    seeds = docs.mapInArrow(_seeds, "key long, start long, windows long, anchor long, run long").select(
        "key", F.col("start").cast("int"), F.col("windows").cast("byte"), "anchor", "run"
    )
    found = seeds.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
    found = found.where("n > 1").select("anchor", F.expr("low = high").alias("agree"))
    seeds = seeds.join(found, "anchor").checkpoint()

    # Occurrences that agree only in part: full repeats among them, and one of each to compare.
    partly = seeds.where("not agree")
    place = F.xxhash64("key", "start")
    runs = partly.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.min(place).alias("speaker"))
    partly = partly.join(runs, ["anchor", "run"]).withColumn("speaks", place == F.col("speaker")).drop("run", "speaker").checkpoint()
    speaking = partly.where("speaks").groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    windows = docs.withColumn("text", packed("text")).join(speaking, "key").mapInArrow(_single_windows, "key long, start long, anchor long, window long").checkpoint()
    again = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    windows = windows.join(again, ["anchor", "window"])

    full = seeds.where("agree").select("key", "start", "windows").unionByName(partly.where("n > 1").select("key", "start", "windows"))
    ranges = full.unionByName(windows.select("key", F.col("start").cast("int"), F.lit(1).cast("byte").alias("windows")))
    span = F.struct("start", (F.col("start") + F.col("windows") + F.lit(WINDOW - 1)).alias("end"))
    return ranges.groupBy("key").agg(F.collect_list(span).alias("ranges"))


@F.arrow_udf(StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def _cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
    kept, sizes, removed = [], [], []
    for value, spans in zip(unpacked(text), ranges):
        n = len(value.split())
        gone = np.zeros(n + 1, np.int64)
        if spans.is_valid:
            start, end = (np.minimum(spans.values.field(i).to_numpy(), n) for i in range(2))
            np.add.at(gone, start, 1)
            np.add.at(gone, end, -1)
        gone = np.cumsum(gone)[:n] > 0
        if gone.any():
            # A removed word goes with the white space after it; the rest keeps its layout.
            starts = [m.start() for m in _WORD.finditer(value)] + [len(value)]
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]))).tolist()
            value = b"".join(value[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2]))
        kept.append(value)
        sizes.append(n)
        removed.append(int(gone.sum()))
    columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and two more columns: ``n_words``
    of the input text and ``n_removed``. Columns that already have these names are replaced.

    All occurrences are removed, the first included. A null text becomes empty. Rows that
    repeat a ``doc_id`` count as separate occurrences, and each is cut by its own text. A row
    without a ``doc_id`` is neither compared nor changed."""
    results = ("text", "n_words", "n_removed")
    others = [F.col(c) for c in docs.columns if c.lower() not in results]
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")).alias("key")
    ranges = repeated_ranges(docs.select(key, "text").where("key is not null")).withColumnRenamed("key", "of")
    rows = docs.select(F.struct(*others).alias("others"), key, packed("text").alias("text"))
    cut = rows.join(ranges, F.col("key") == F.col("of"), "left").withColumn("cut", _cut("text", "ranges"))
    return cut.select("others.*", *(F.col(f"cut.{c}") for c in results)).select(*docs.columns, *(c for c in results if c not in docs.columns))
