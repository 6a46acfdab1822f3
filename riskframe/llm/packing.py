"""Documents packed into training sequences of several permitted lengths.

Best-fit decreasing: pieces are placed from the longest to the shortest, each into the open
sequence that it fills best. If none has room, a new one is opened in the length that costs
least per token it can still hold. At the end every sequence shrinks to the shortest permitted
length that holds its contents.

Pieces are dealt by hash to shards of bounded size, which are packed independently. Only ids
and lengths are moved, and a shard leaves at most a few sequences half empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2_048, 8_192, 32_768)
#: Cost of a sequence besides its length, in tokens.
SEQUENCE_COST = 64
#: Length at which attention costs as much as all that grows in proportion to the length.
ATTENTION_LENGTH = 65_536
#: Pieces in a shard, on average.
SHARD_ROWS = 20_000


def _cost_per_token(capacity: int, piece: int, left: int) -> float:
    """Cost of a new sequence per token it will hold: as many pieces of this size as fit, if so
    many tokens are left."""
    held = min(capacity // piece * piece, piece + left)
    return (capacity * (1 + capacity / ATTENTION_LENGTH) + SEQUENCE_COST) / held


def best_fit(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, place in it and sequence length for pieces that are sorted longest first."""
    left = int(lengths.sum())
    rooms: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
    used: list[int] = []
    chosen, place = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    limits: list[int] = []
    for i, n in enumerate(lengths.tolist()):
        left -= n
        k = bisect_left(rooms, (n, -1))
        if k < len(rooms):
            _, sequence = rooms.pop(k)
        else:
            sequence = len(used)
            used.append(0)
            limits.append(min((c for c in capacities if c >= n), key=lambda c: (_cost_per_token(c, n, left), c)))
        chosen[i], place[i] = sequence, used[sequence]
        used[sequence] += n
        if limits[sequence] > used[sequence]:
            insort(rooms, (limits[sequence] - used[sequence], sequence))
    final = np.array(sorted(capacities))[np.searchsorted(sorted(capacities), used)] if used else np.empty(0, np.int64)
    return chosen, place, final[chosen]


def pack(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Where each part of each document goes: ``doc_id, piece_start, piece_length, sequence_id,
    sequence_start, sequence_length``.

    ``length`` is a document's number of tokens; by default the bytes of ``text``, as for a
    byte-level model. Documents longer than the largest capacity are cut into pieces of that
    size. Empty or null texts take no room and have no row. Repeated rows are packed each."""
    longest = max(capacities)
    size = F.coalesce(F.octet_length("text") if length is None else length, F.lit(0)).cast("long")
    pieces = docs.select("doc_id", size.alias("_size")).where("_size > 0")
    pieces = pieces.select("doc_id", "_size", F.explode(F.sequence(F.lit(0), F.col("_size") - 1, F.lit(longest))).alias("piece_start"))
    pieces = pieces.select("doc_id", "piece_start", F.least(F.lit(longest), F.col("_size") - F.col("piece_start")).alias("piece_length"))
    shards = max(1, pieces.count() // SHARD_ROWS)
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece_start", "piece_length"), F.lit(shards)))

    def packed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["piece_length", "doc_id", "piece_start"], ascending=[False, True, True], ignore_index=True)
        sequence, start, total = best_fit(shard.piece_length.to_numpy(), capacities)
        return shard.assign(sequence_id=shard["shard"] * 2**32 + sequence, sequence_start=start, sequence_length=total).drop(columns="shard")

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece_start long, piece_length long, sequence_id long, sequence_start long, sequence_length long"
    return pieces.groupBy("shard").applyInPandas(packed, fields)
