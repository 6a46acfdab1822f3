"""Words of a text and 64-bit hashes of words and word windows, for use inside tasks.

A word is a run of characters other than ASCII white space, which is what
``bytes.split`` separates on. Hashes are deterministic, so equal word sequences get
equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def texts(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time; a null text is empty."""
    for value in column:
        yield value.as_buffer().to_pybytes() if value.is_valid else b""


@F.arrow_udf(BinaryType())
def packed(text: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle, which halves what Spark's own codec leaves of them."""
    compress = zstandard.ZstdCompressor().compress
    return pa.array(map(compress, texts(text)), pa.binary())


def unpacked(column: pa.Array) -> Iterator[bytes]:
    """The texts of a ``packed`` column."""
    return map(zstandard.ZstdDecompressor().decompress, texts(column))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a 64-bit finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


class Windows:
    """Hashes of any word range of one text, from one prefix sum."""

    def __init__(self, hashes: np.ndarray) -> None:
        up, self._down = _powers(len(hashes) + 1)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * up[:-1], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words in [start, end), for each pair."""
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """Hash of each window of ``size`` words, by its start."""
        count = max(0, len(self._sums) - size)
        raw = (self._sums[size:] - self._sums[:count]) * self._down[:count]
        return mix(raw + np.uint64(size))


def signed(x: np.ndarray) -> pa.Array:
    """Hashes as a Spark ``long`` column."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))
