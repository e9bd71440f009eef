"""Words of many texts at once, as numpy arrays over an Arrow column.

Texts are read from the column's UTF-8 buffer in slices of bounded size, so
the memory of a task does not depend on how many rows Spark sends together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BREAK = np.zeros(256, bool)
_BREAK[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass
class Words:
    """The words of the texts ``first`` to ``last - 1`` of a column.

    Word *i* is ``data[start[i]:stop[i]]``; text *t* has the words
    ``begin[t]`` to ``begin[t + 1] - 1``.
    """

    first: int
    last: int
    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    begin: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(max(len(padded) - 7, 0), np.dtype("<u8"), padded, strides=(1,))
        length = self.stop - self.start
        out = mix(length.astype(np.uint64))
        rest = np.arange(len(length))
        at = 0
        while len(rest):
            part = eights[self.start[rest] + at] & _LOW_BYTES[np.minimum(length[rest] - at, 8)]
            out[rest] = combine(out[rest], part)
            at += 8
            rest = rest[length[rest] > at]
        return out

    def owner(self) -> np.ndarray:
        """The text (from 0 in this slice) of each word."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.begin))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one map)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct numbers in order; for 64-bit hashes far faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` codes from each position on; the last ``length - 1`` are cut off."""
    out, have, power, size = None, 0, codes, 1
    while True:
        if length & size:
            if out is None:
                out, have = power, size
            else:
                n = len(codes) - have - size + 1
                out, have = combine(out[: max(n, 0)], power[have : have + max(n, 0)]), have + size
        if have == length:
            return out
        n = max(len(power) - size, 0)
        power = combine(power[:n], power[size : size + n])
        size *= 2


def slices(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """Cut a string column (nulls count as empty) into :class:`Words`.

    Words are runs of bytes other than ASCII white space; ``lower`` maps A-Z
    to a-z first.  A text longer than the slice size gets a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    whole = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        data = whole[offsets[first] : offsets[last]]
        if lower:
            data = _LOWER[data]
        ends = offsets[first : last + 1] - offsets[first]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~_BREAK[data]
        opens = inside[1:] & ~inside[:-1]
        closes = inside[:-1] & ~inside[1:]
        # A word also ends where its text ends.
        inner = ends[(ends > 0) & (ends < len(data))]
        opens[inner] = inside[inner + 1]
        closes[inner] = inside[inner]
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes)
        yield Words(first, last, data, start, stop, np.searchsorted(start, ends))
        first = last
