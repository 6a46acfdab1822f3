"""Repeated passages by a sparse suffix array.

Only suffixes that start at content-selected positions are kept: the minimisers of every 16
neighbouring positions, which equal passages select alike. They are sorted by their next 35
words, neighbours in that order are compared, and equal starts are extended to the left and
right, word by word, up to where the next kept suffix takes over. Every repeat of 50 or more
words is found, and none of under 35 words is reported. Where neighbours part earlier than a
more distant copy would, the end of a passage can come out up to 15 words short.

Words are sorted as one byte each, and a 64-bit hash confirms the 35 words. Extensions compare
bytes alone, so one in 256 goes a word too far. Ties are broken by
document, so the suffixes of a passage that very many documents share spread over many ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.words import Windows, mix, signed, texts, word_hashes
from riskframe.session import ensure_checkpoint_dir

LEAST = 35
CHOICES = 16
_GRAM = 8


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept suffixes: a sort key of the next words, their hash, and the words around them, the
    nearest first on either side. Beyond a text's ends stand bytes that differ by text."""
    view = np.lib.stride_tricks.sliding_window_view
    for batch in batches:
        counts, starts, keys, hashes = [], [], [], []
        for text in texts(batch.column("text")):
            words = word_hashes(text.split())
            n = len(words) - LEAST + 1
            if n < 1:
                counts.append(0)
                continue
            windows = Windows(words)
            order = mix(windows.every(_GRAM))[:n]
            span = min(CHOICES, n)
            kept = np.unique(view(order, span).argmin(axis=1) + np.arange(n - span + 1))
            counts.append(len(kept))
            starts.append(kept)
            beyond = mix(np.arange(CHOICES, dtype=np.uint64) + words[0] + np.uint64(batch.num_rows + len(counts)))
            around = (np.concatenate([beyond, words, beyond[::-1]]) >> np.uint64(56)).astype(np.uint8)
            key = view(around, LEAST + 2 * CHOICES)[kept]
            keys.append(np.hstack([key[:, CHOICES:-CHOICES], key[:, :CHOICES][:, ::-1], key[:, -CHOICES:]]))
            hashes.append(windows.ranges(kept, kept + LEAST))
        owner = pa.array(np.repeat(np.arange(len(counts)), counts))
        flat = np.concatenate([np.empty((0, LEAST + 2 * CHOICES), np.uint8), *keys])
        key = pa.Array.from_buffers(pa.binary(LEAST + 2 * CHOICES), len(flat), [None, pa.py_buffer(flat.tobytes())]).cast(pa.binary())
        columns = [batch.column("doc_id").cast(pa.int64()).take(owner), pa.array(np.concatenate([np.empty(0, np.int64), *starts]), pa.int64()), key]
        yield pa.RecordBatch.from_arrays([*columns, signed(np.concatenate([np.empty(0, np.uint64), *hashes]))], ["doc_id", "start", "key", "hash"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges of suffixes that equal a neighbour in sorted order, each extended as far as
    the better neighbour allows; and the first and last suffix of the partition, not ``found``,
    whose other neighbours lie elsewhere."""
    last = None
    names = ["doc_id", "start", "end", "hash", "found"]

    def rows(table: pa.Table, start, end, found, keep) -> pa.RecordBatch:
        columns = [table.column("doc_id").combine_chunks(), pa.array(start), pa.array(end), table.column("hash").combine_chunks(), pa.array(found)]
        return pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep))

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch])
        h, start = table.column("hash").to_numpy(), table.column("start").to_numpy()
        around = np.frombuffer(b"".join(table.column("key").to_pylist()), np.uint8).reshape(len(h), -1)[:, LEAST:]
        same = h[1:] == h[:-1]
        equal = (around[1:] == around[:-1]) & same[:, None]
        reach = [np.logical_and.accumulate(equal[:, side], axis=1).sum(axis=1) for side in (slice(CHOICES), slice(CHOICES, None))]
        left, right = (np.maximum(np.append(r, 0), np.append(0, r)) for r in reach)
        found = np.append(same, False) | np.append(False, same)
        first = np.zeros(len(h), bool)
        first[0] = last is None
        yield rows(table, start - left, start + LEAST + right, found, found)
        yield rows(table, start, start + LEAST, ~first, first)
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        table = pa.Table.from_batches([last])
        start = table.column("start").to_numpy()
        yield rows(table, start, start + LEAST, [False], [True])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_repeated, passages`` for every document of ``docs(doc_id, text)`` that shares
    a passage with another place: the number of words in such passages, and their word ranges
    ``[start, end)`` in order, without overlap.

    Null and short texts have none. Repeated rows count as separate places. Rows without a
    ``doc_id`` are left out."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    suffixes = docs.mapInArrow(_suffixes, "doc_id long, start long, key binary, hash long")
    order = [F.substring("key", 1, LEAST), "hash", "doc_id", "start"]
    suffixes = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = suffixes.mapInArrow(_neighbours, "doc_id long, start long, end long, hash long, found boolean").checkpoint()
    # The ends of partitions, two rows of each, are compared by hash instead.
    ends = rows.where("not found").distinct()
    twice = ends.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    ranges = rows.where("found").unionByName(ends.join(twice, "hash").select(*rows.columns))

    def merge(done, x):
        last = F.element_at(done, -1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= x["start"]), longer).otherwise(F.concat(done, F.array(x)))

    ranges = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("r"))
    merged = ranges.select("doc_id", F.aggregate("r", F.array().cast("array<struct<start: bigint, end: bigint>>"), merge).alias("passages"))
    total = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return merged.select("doc_id", total.alias("n_repeated"), "passages")
