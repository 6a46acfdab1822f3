"""Reader for delimited exports with quoted texts that may hold line breaks.

Spark's own reader splits large files at line breaks, or else reads each file in one task. This one
splits files and still keeps such records whole. It counts quotes: after an odd number of them a
line break belongs to a text.

1. Each split of a file reports whether its number of quotes is odd, and whether a text that is
   open at its start would end in it. From that follows in which splits a record is open at the
   start, and where that record began.
2. Each split joins its lines to records. Only the few records that cross a split are put together
   afterwards.

The bytes for quotes, commas and line breaks never occur inside a character of GBK, GB18030 or
UTF-8, so records are found before the text is decoded.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty text while records are parsed, to tell it from an empty field.
_EMPTY = "\x00"
_PARTS = ["record", "file", "begun", "block"]


def _join_lines(begun: dict[tuple[int, int], int]):
    """A task that turns lines into records. ``begun`` has, for splits that start within a record,
    the split in which it begins. Parts of such records carry that split's place.

    A line that is a record by itself is passed on as it is. Only lines of longer records are
    looked at one by one."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, lines, quoted, owner, header = None, [], False, None, False

        def part() -> tuple:
            return b"\n".join(lines), split[0], split[1] if owner is None else owner, split[1]

        for batch in batches:
            if not batch.num_rows:
                continue
            line = batch.column(0)
            file, block, odd = (column.to_numpy(zero_copy_only=False) for column in batch.columns[1:])
            alone = np.zeros(len(odd), dtype=bool)
            found: list[tuple] = []
            first = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
            for start, end in itertools.pairwise([0, *first.tolist(), len(odd)]):
                now = int(file[start]), int(block[start])
                if now != split:
                    if lines:
                        found.append(part())
                    split, lines, owner, header = now, [], begun.get(now), now[1] == 0
                    quoted = owner is not None
                goes_on = (np.cumsum(odd[start:end]) + quoted) % 2 == 1
                last = np.flatnonzero(~goes_on) + start  # last lines of records
                after = np.concatenate([[start], last + 1])
                alone[last] = after[:-1] == last
                if len(last) and (quoted or owner is not None or header):
                    alone[last[0]] = False
                for k in np.flatnonzero(~alone[last]).tolist():
                    lines += line[after[k] : after[k + 1]].to_pylist()
                    if owner is not None:
                        found.append(part())
                    elif not header:
                        found.append((b"\n".join(lines), None, None, None))
                    lines, owner, header = [], None, False
                lines += line[after[-1] : end].to_pylist()
                quoted = bool(goes_on[-1])
            records = line.filter(pa.array(alone))
            records = records.filter(pc.greater(pc.binary_length(records), 0)).cast(pa.binary())
            nothing = pa.nulls(len(records), pa.int64())
            yield pa.RecordBatch.from_arrays([records, nothing, nothing, nothing], _PARTS)
            yield _batch(found)
        if lines:
            yield _batch([part()])

    return join


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _PARTS)


def _decoded(records: DataFrame, encoding: str) -> DataFrame:
    """Binary records as text. Spark takes GBK only under a setting, which the expression
    reads when it is made."""
    spark = records.sparkSession
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "true")
    try:
        return records.select(F.decode("record", encoding).alias("record"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_export(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "GBK") -> DataFrame:
    """The records of the comma-separated files at ``path``, with columns as declared by position.

    Every file starts with a header line, which is skipped. An empty field is null, a quoted empty
    one is an empty text. Outer spaces stay. A value that its column's type can't hold is null, as
    are missing fields; characters that the charset doesn't have become the replacement sign."""
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    lines = lines.select(F.col("value").cast("binary").alias("line"), *place, (quotes % 2 == 1).alias("odd"))
    splits = lines.groupBy("file", "block").agg((F.count_if("odd") % 2 == 1).alias("odd"), F.bool_or("odd").alias("ends"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1
    splits = splits.withColumn("inside", inside)
    opens = (F.col("inside") != F.col("odd")) & (~F.col("inside") | F.col("ends"))
    splits = splits.withColumn("begun", F.last(F.when(opens, F.col("block")), ignorenulls=True).over(before))
    begun = {(r.file, r.block): r.begun for r in splits.where("inside").collect()}  # one row at most for each split

    part_schema = "record binary, file long, begun long, block long"
    records = lines.mapInArrow(_join_lines(begun), part_schema).where("file is null").select("record")
    if begun:  # only the splits that share a record are read again for it
        shared = spark.createDataFrame(sorted({*begun, *((file, first) for (file, _), first in begun.items())}), "file long, block long")
        ends = lines.join(F.broadcast(shared), ["file", "block"], "left_semi").select("line", "file", "block", "odd")
        parts = ends.mapInArrow(_join_lines(begun), part_schema).where("file is not null")
        parts = parts.groupBy("file", "begun").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
        joined = F.reduce(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0))["record"], lambda text, p: F.concat(text, F.lit(b"\n"), p["record"]))
        records = records.unionByName(parts.select(joined.alias("record")))
    texts = _decoded(records, encoding)

    options = {"multiLine": "true", "escape": '"', "emptyValue": _EMPTY, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = texts.select(F.from_csv(F.regexp_replace("record", "\r$", ""), declared, options).alias("r")).select("r.*")
    emptied = [F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema]
    return parsed.select(*emptied)


def read_exported_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of a folder of exports: the file or folder ``<name>.csv``."""
    return read_export(spark, os.path.join(base_dir, f"{name}.csv"), schema)
