"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on the bytes close by, phrases are
named by a hash of their content, and the names are parsed again. Cuts come from
deterministic coin tossing: each symbol is relabelled by the lowest bit in which it differs
from its left neighbour, until few labels remain, and a phrase starts at every local maximum.
So a passage that two texts share gets the same phrases in both, whatever its offset, except
near its ends. The fingerprint is the set of phrase names, cut down to its smallest hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from riskframe.llm.words import Windows, mix, texts

#: Levels of parsing, and the first whose phrases count (some 40 bytes long on average).
LEVELS = 7
FIRST_LEVEL = 3
#: Hashes in a fingerprint, of eight hexadecimal digits each.
SIZE = 64


def _toss(symbols: np.ndarray) -> np.ndarray:
    """New labels below 128, different from their left neighbour's as the symbols are."""
    one = symbols.dtype.type(1)
    apart = np.empty_like(symbols)
    apart[0] = one
    np.bitwise_xor(symbols[1:], symbols[:-1], out=apart[1:])
    lowest = apart & (~apart + one)
    bit = np.bitwise_count(lowest - one)
    return 2 * bit + ((symbols & lowest) != 0)


def _phrases(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases of one level. Runs of one symbol are joined first, so that
    neighbours differ, as coin tossing needs."""
    first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
    if len(first) < len(symbols):
        lengths = np.diff(np.append(first, len(symbols))).astype(np.uint64)
        symbols = np.where(lengths > 1, mix(symbols[first] + lengths), symbols[first])
    labels = symbols
    for _ in range(3):
        labels = _toss(labels)
    labels = labels.astype(np.int8)
    peaks = np.flatnonzero((labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])) + 1
    starts = np.concatenate([[0], peaks])
    return Windows(symbols).ranges(starts, np.append(peaks, len(symbols)))


def sketch(text: bytes) -> np.ndarray:
    """The text's smallest phrase hashes, sorted; an empty text has one of its own."""
    names, found = mix(np.frombuffer(text or b"\0", np.uint8).astype(np.uint64) + np.uint64(1)), []
    for level in range(1, LEVELS + 1):
        names = _phrases(names)
        if level >= FIRST_LEVEL:
            found.append(names)
    return np.unique((mix(np.concatenate(found)) >> np.uint64(32)).astype(">u4"))[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, from their sketches."""
    union = np.union1d(a, b)[:SIZE]
    return float(np.isin(union, np.intersect1d(a, b, True)).sum() / len(union))


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text column; equal texts have equal ones. A null text counts as empty."""
    return pa.array([sketch(t).tobytes().hex() for t in texts(text)], pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns, 0 to 1; null if either is null."""
    read = lambda x: np.frombuffer(bytes.fromhex(x), ">u4")
    return pa.array([None if x is None or y is None else likeness(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())
