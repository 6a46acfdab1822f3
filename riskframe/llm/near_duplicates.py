"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

A document's set is its distinct five-word shingles (ASCII letters in lower case). Two
documents are linked when their sets have a Jaccard similarity of at least 0.75, and a
document's class is the connected component of links it lies in.

1. Documents with equal sets are folded into one representative, so that any number of
   copies costs one row from there on.
2. Each set gets a sketch of 128 coordinates. Fast similarity sketching throws every
   shingle into one coordinate per round, and the last 128 rounds give every coordinate
   a turn of its own: all fill, even for a set of one shingle, and the share of equal
   coordinates is concentrated around the similarity.
3. Sketches are cut into 32 bands of four coordinates. Two sets of similarity 0.75 share
   no band with a probability of 5 in a million.
4. Within a band's bucket, documents are compared with its most central member, the one that
   shares most buckets with most others, and the links are contracted to components.
5. Documents whose buckets then still hold several components are compared across components
   by prefix filtering: with the shingles of every set in one order, rare ones first, two sets
   that are similar enough share one among the first quarter of the larger set and the first
   seventh of the smaller. This finds every remaining link and few other pairs, also in large
   groups of copies that are too far from each other to be linked.
6. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from riskframe.llm.components import connected_components
from riskframe.llm.words import Windows, mix, packed, signed, texts, unpacked, word_hashes
from riskframe.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY_PERCENT = 75
COORDINATES = 128
BAND_ROWS = 4
#: One bit of each coordinate is kept beside the bands. At similarity 0.75, 16 of 128 bits
#: differ on average; more than 38 (six standard deviations) rules a pair out.
MOST_BITS_APART = 38
#: Counters of shingles by hash, from which follows which shingles are rare.
COUNTERS = 1 << 20

_SKETCH = "doc_id long, n_shingles long, set_key string, bands array<long>, bits0 long, bits1 long"


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; fewer words than ``size`` make one."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(Windows(word_hashes(words)).every(min(size, len(words))))


def sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit items.

    Coordinate values hold the round in the top byte, so that an earlier round wins."""
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    shift = np.uint64(64 - (size.bit_length() - 1))
    step = max(1, 6 * size // len(items))  # rounds thrown at once: few for large sets
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        thrown = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))
        places = np.where(rounds < size, thrown >> shift, rounds % np.uint64(size)).astype(np.intp)
        np.minimum.at(out, places.ravel(), ((rounds << np.uint64(55)) | (mix(thrown) >> np.uint64(9))).ravel())
        if out.max() < np.iinfo(np.uint64).max:  # all filled; later rounds can't win
            break
    return out


def _bands(coordinates: np.ndarray) -> np.ndarray:
    rows = mix(coordinates).reshape(-1, BAND_ROWS)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB)
    for i in range(BAND_ROWS):
        key = mix(key ^ rows[:, i])
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, bits = [], [], [], []
        for text in texts(batch.column("text")):
            items = shingles(text)
            sizes.append(len(items))
            if len(items):
                values = sketch(items)
                keys.append(blake2b(items.tobytes(), digest_size=16).hexdigest())
                bands.append(_bands(values).view(np.int64))
                bits.append(np.packbits((mix(values) & np.uint64(1)).astype(np.uint8)).view(np.int64))
            else:
                keys.append(None)
                bands.append(None)
                bits.append((0, 0))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.string()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array([b[0] for b in bits], pa.int64()),
                pa.array([b[1] for b in bits], pa.int64()),
            ],
            ["doc_id", "n_shingles", "set_key", "bands", "bits0", "bits1"],
        )


@F.arrow_udf(BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two ``packed`` texts reach the similarity on their full shingle sets."""
    out, last, items_b = [], None, None
    for text_a, packed_b, text_b in zip(unpacked(a), texts(b), unpacked(b)):
        if packed_b != last:  # rows that share a pivot follow each other
            last, items_b = packed_b, shingles(text_b)
        items_a = shingles(text_a)
        common = len(np.intersect1d(items_a, items_b, assume_unique=True))
        out.append(100 * common >= SIMILARITY_PERCENT * (len(items_a) + len(items_b) - common))
    return pa.array(out, pa.bool_())


def _plausible() -> Column:
    """Whether the rows ``x`` and ``y`` may reach the similarity, by set sizes and kept bits."""
    apart = F.bit_count(F.expr("x.bits0 ^ y.bits0")) + F.bit_count(F.expr("x.bits1 ^ y.bits1"))
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= SIMILARITY_PERCENT * F.greatest("x.n_shingles", "y.n_shingles")
    return sizes & (apart <= MOST_BITS_APART)


def _confirmed(pairs: DataFrame, moved: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose full shingle sets reach the similarity. ``moved`` has the texts
    compressed, which takes a fraction of the room of their shingles."""
    moved = moved.select("doc_id", "text")
    both = pairs.join(moved.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(moved.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return both.where(_similar("text_a", "text_b")).select("a", "b")


def _plausible_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    facts = sets.select("doc_id", "n_shingles", "bits0", "bits1")
    pairs = pairs.join(facts.alias("x"), F.col("a") == F.col("x.doc_id")).join(facts.alias("y"), F.col("b") == F.col("y.doc_id"))
    return pairs.where(_plausible()).select("a", "b")


def _counter(items: np.ndarray) -> np.ndarray:
    return (mix(items) % np.uint64(COUNTERS)).astype(np.intp)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in unpacked(batch.column("text")):
            np.add.at(counts, _counter(shingles(text)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["counter", "n"])


def _prefixes(counts: np.ndarray):
    """A task that lists the first shingles of every set, rare ones first. Those that no other set
    can have are left out."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, places, sizes, rows = [], [], [], []
            for text in unpacked(batch.column("text")):
                items = shingles(text)
                often = counts[_counter(items)]
                order = np.lexsort((items, often))[: len(items) + SIMILARITY_PERCENT * -len(items) // 100 + 1]
                place = np.flatnonzero(often[order] > 1)
                held.append(items[order[place]])
                places.append(place)
                sizes.append(np.full(len(place), len(items)))
                rows.append(len(place))
            owner = pa.array(np.repeat(np.arange(len(rows)), rows))
            flat = [pa.array(np.concatenate([np.empty(0, np.int32), *c]).astype(np.int32)) for c in (places, sizes)]
            columns = [batch.column(c).take(owner) for c in ("doc_id", "component")]
            yield pa.RecordBatch.from_arrays([*columns, signed(np.concatenate([np.empty(0, np.uint64), *held])), *flat], ["doc_id", "component", "shingle", "place", "n"])

    return first


def _pairs_across(rest: DataFrame) -> DataFrame:
    """``a, b``: the pairs of ``rest(doc_id, component, text)`` from different components that may
    reach the similarity, judged by their first common shingle."""
    counts = np.zeros(COUNTERS, np.int64)
    for r in rest.select("text").mapInArrow(_count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.counter] = r.n
    first = rest.mapInArrow(_prefixes(counts), "doc_id long, component long, shingle long, place int, n int")
    s = SIMILARITY_PERCENT
    larger = (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.doc_id") > F.col("y.doc_id")))
    in_prefix = F.expr(f"{100 + s} * (y.n - y.place) >= {2 * s} * y.n")
    # All that two sets have in common comes at or after the first common shingle.
    reach = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) * (100 + s) >= s * (F.col("x.n") + F.col("y.n"))
    across = F.col("x.component") != F.col("y.component")
    pairs = first.alias("x").join(first.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & across & larger & in_prefix & reach)
    return pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def _classes(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``(vertex, component)`` for the components of the similarity graph, as
    ``connected_components`` gives them.

    ``sets`` has one row for each distinct shingle set, ``docs`` the texts."""
    moved = docs.select("doc_id", packed("text").alias("text"))
    banded = sets.select("doc_id", F.explode("bands").alias("bucket"))
    members = banded.join(banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket").checkpoint()
    central = members.groupBy("doc_id").agg(F.sum("size").alias("weight")).withColumn("pivot", F.struct("weight", (-F.col("doc_id")).alias("less")))
    pivots = members.join(central, "doc_id").groupBy("bucket").agg(F.max("pivot").alias("pivot"))
    # Of a document's pivots, it is compared with the most central one that it may be similar to.
    first = members.join(pivots, "bucket").select(F.col("doc_id").alias("a"), (-F.col("pivot.less")).alias("b")).where("a <> b").distinct()
    first = _plausible_pairs(first, sets).join(central.select(F.col("doc_id").alias("b"), "pivot"), "b")
    first = first.groupBy("a").agg(F.max("pivot").alias("pivot")).select("a", (-F.col("pivot.less")).alias("b"))
    parts = connected_components(_confirmed(first, moved))

    placed = members.join(parts.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = placed.join(mixed, "bucket", "left_semi").select("doc_id", "component").distinct()
    rest = moved.join(rest, "doc_id").checkpoint()
    links = _confirmed(_plausible_pairs(_pairs_across(rest), sets), rest)
    return connected_components(parts.select(F.col("component").alias("a"), F.col("vertex").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself
    included; ``kept`` marks the document that stands for its class. Other columns of
    ``docs`` are ignored. A null, empty or blank text has no shingles and is linked with
    nothing. A row without a ``doc_id`` can't be named as a member of a class: it has a null
    ``component_id`` and is kept. Repeated rows get equal results."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = docs.mapInArrow(_sketches, _SKETCH).checkpoint()
    named = table.where("doc_id is not null and set_key is not null")
    sets = (
        named.groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bits0", "bits1", "bands")).alias("s"))
        .select("set_key", "s.*")
        .checkpoint()
    )
    parts = _classes(sets, docs).withColumnRenamed("vertex", "doc_id")
    classes = sets.select("set_key", "doc_id").join(parts, "doc_id", "left").select("set_key", F.coalesce("component", "doc_id").alias("component"))
    # Rows without shingles or id join under a key of their own, so that they spread.
    key = F.when(F.col("doc_id").isNotNull(), F.col("set_key"))
    return (
        table.withColumn("set_key", F.coalesce(key, F.concat(F.lit("alone "), F.xxhash64("doc_id", "n_shingles", "bits0"))))
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
