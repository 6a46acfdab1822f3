"""Byte-level BPE encoding and decoding of whole tables of texts.

A text is split into words by the tokenizer's pattern, and a word's ids depend on the word
alone. So words are encoded, not texts:

1. The commonest words of a bounded sample are encoded once and sent to every task. They
   cover most of any text; which words they are changes the work, never the result.
2. Every other word is moved, once for each document, to the task that owns the word. There
   each distinct word is encoded once, and its ids go back to the document.
3. Meanwhile the document itself has become numbers of common words, with gaps for the others
   to fill. Commoner words have smaller numbers, which makes these compress better than the
   text or its ids. Decoding looks up each id in the table of token bytes, whose size is the
   vocabulary's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import texts, unpacked

#: Texts that are sampled for common words, and how many words are sent to every task (their
#: numbers take three bytes).
SAMPLE_TEXTS = 20_000
COMMON_WORDS = 300_000

# White space as Unicode defines it; both modules' own classes hold a few characters more.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"


def _pattern(letters: str, numbers: str) -> str:
    return f"{_ENDINGS}| ?[{letters}]+| ?[{numbers}]+| ?[^{_SPACE}{letters}{numbers}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


PATTERN = _pattern(r"\p{L}", r"\p{N}")
_any_text = regex.compile(PATTERN).findall
# The same for texts within Latin-1, where the classes can be written out; twice as fast.
_latin_text = re.compile(_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾")).findall


def split(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _any_text(text)
    return _latin_text(text)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file, read through Spark or locally."""
    try:
        with open(path, encoding="ascii") as lines:
            rows = [line.split() for line in lines if line.strip()]
    except FileNotFoundError:
        rows = [r.value.split() for r in spark.read.text(path).where("value <> ''").collect()]
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def _kind(ranks: dict[bytes, int]) -> np.dtype:
    """The smaller of two types that holds all ids."""
    return np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")


def _encoder(ranks: dict[bytes, int]) -> Callable[[str], bytes]:
    """Encodes one word to the bytes of its ids."""
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    kind = _kind(ranks)
    return lambda word: np.array(encode(word), kind).tobytes()


def _common_words(docs: DataFrame, ranks: dict[bytes, int]) -> dict[str, bytes]:
    """Common words, the commonest first, with their ids."""
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([w for t in texts(batch.column(0)) for w in split(t.decode())], pa.string()).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    counts = sample.mapInArrow(words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1 and length(word) < 100")
    encode = _encoder(ranks)
    return {r.word: encode(r.word) for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word").collect()}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``ids``, an array of token ids of ``text``; no special tokens are used.

    A null or empty text has no ids. Repeated rows and rows without an id are encoded like any
    other. An existing ``ids`` is replaced."""
    context = docs.sparkSession.sparkContext
    words = _common_words(docs, ranks)
    common = context.broadcast({word: i for i, word in enumerate(words, 1)})
    common_ids = context.broadcast([b"", *words.values()])
    table = context.broadcast(ranks)
    kind = _kind(ranks)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each text that are not common, numbered by first appearance."""
        known = common.value
        for batch in batches:
            found = [list(dict.fromkeys(w for w in split(t.decode()) if w not in known)) for t in texts(batch.column("text"))]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            number = pa.array([i for f in found for i in range(len(f))], pa.int32())
            columns = [batch.column("_a").take(owner), batch.column("_b").take(owner), number, pa.array([w for f in found for w in f], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["_a", "_b", "number", "word"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word's number, in four bytes, followed by its ids."""
        encode_word = _encoder(table.value)
        seen: dict[str, bytes] = {}
        for batch in batches:
            if len(seen) > COMMON_WORDS:
                seen.clear()
            distinct = batch.column("word").dictionary_encode()
            ids = [seen.get(w) or seen.setdefault(w, encode_word(w)) for w in distinct.dictionary.to_pylist()]
            number = batch.column("number").to_numpy().astype("<u4").tobytes()
            number = pa.Array.from_buffers(pa.binary(4), batch.num_rows, [None, pa.py_buffer(number)]).cast(pa.binary())
            filling = pc.binary_join_element_wise(number, pa.array(ids, pa.binary()).take(distinct.indices), b"")
            yield pa.RecordBatch.from_arrays([batch.column("_a"), batch.column("_b"), filling], ["_a", "_b", "filling"])

    @F.arrow_udf("binary")
    def with_gaps(text: pa.Array) -> pa.Array:
        """The number of gaps, which of the other words fills each, and the numbers of all common
        words, 0 for a gap: first their lowest bytes, then the next, then the highest."""
        known, compress = common.value, zstandard.ZstdCompressor().compress

        def numbered(words: list[str]) -> bytes:
            others: dict[str, int] = {}
            order = [others.setdefault(w, len(others)) for w in words if w not in known]
            numbers = np.array([known.get(w, 0) for w in words], "<u4").view(np.uint8).reshape(-1, 4)
            return np.array([len(order), *order], "<u4").tobytes() + numbers[:, :3].T.tobytes()

        return pa.array([compress(numbered(split(t.decode()))) for t in texts(text)], pa.binary())

    @F.arrow_udf("array<int>")
    def filled(column: pa.Array, fillings: pa.Array) -> pa.Array:
        known, ends, parts = common_ids.value, [0], []
        for value, found in zip(unpacked(column), fillings):
            start = 4 * int.from_bytes(value[:4], "little") + 4
            others = {x[:4]: x[4:] for x in found.values.to_pylist()} if start > 4 else {}
            gaps = (others[value[i : i + 4]] for i in range(4, start, 4))
            low, middle, high = np.frombuffer(value[start:], np.uint8).reshape(3, -1).astype(np.int32)
            numbers = low + (middle << 8) + (high << 16)
            parts.append(b"".join([known[i] or next(gaps) for i in numbers.tolist()]))
            ends.append(ends[-1] + len(parts[-1]) // kind.itemsize)
        flat = np.frombuffer(b"".join(parts), kind).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))

    # A row is known by its id, which shuffles compress well, and a hash of its text.
    whole = docs.schema["doc_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    own = F.col("doc_id").cast("long") if whole else F.xxhash64("doc_id")
    keys = {"_a": F.coalesce(own, F.xxhash64(F.lit(1), "text")), "_b": F.xxhash64("text")}
    moved = docs.select("text", *(k.alias(n) for n, k in keys.items())).mapInArrow(others, "_a long, _b long, number int, word string")
    moved = moved.repartition("word").mapInArrow(encoded, "_a long, _b long, filling binary")
    fillings = moved.groupBy("_a", "_b").agg(F.collect_set("filling").alias("_fillings"))
    joined = docs.withColumns({**keys, "_gaps": with_gaps("text")}).drop("text").join(fillings, ["_a", "_b"], "left")
    # Spark computes a deterministic column anew for each Python function that reads it.
    ids = filled.asNondeterministic()("_gaps", "_fillings")
    return joined.withColumn("ids", ids).drop("_a", "_b", "_gaps", "_fillings")


def decode(ids: str, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of token ids stands for; null for null. An id must lie within the
    range of ``ranks``."""
    names = {rank: token for token, rank in ranks.items()}
    tokens = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.large_binary())

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        flat = tokens.take(column.flatten())
        _, starts, content = flat.buffers()
        starts = np.frombuffer(starts, np.int64, len(flat) + 1) if len(flat) else np.zeros(1, np.int64)
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy()))
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(starts[ends].tobytes()), content])
        return pc.if_else(column.is_valid(), whole, None).cast(pa.binary())

    return joined(ids)
