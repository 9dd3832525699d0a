"""Words of whole texts as flat arrays: one entry per word of an Arrow batch.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. The
text column's own byte buffer is scanned with numpy, so no Python object is
made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_CHUNK_BYTES = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _CHUNK_BYTES + 1)
_DOWN = _powers(_INVERSE, _CHUNK_BYTES + 1)


@dataclass
class Words:
    """Words of several texts: `first[i]:first[i + 1]` are those of text i.

    `start` and `end` are places in `data`, where text i is `bounds[i]:bounds[i + 1]`.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes.

        Words are hashed in stretches of bounded length; a word longer than a
        stretch is hashed in parts that are then combined.
        """
        salt = mix(np.array([seed + 1], np.uint64))[0]
        value = mix(np.arange(256, dtype=np.uint64) + salt)
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(self.start):
            base = self.start[i]
            j = int(np.searchsorted(self.end, base + _CHUNK_BYTES, "right"))
            if j <= i:
                out[i] = self._long_hash(i, value)
                i += 1
                continue
            part = value[self.data[base : self.end[j - 1]]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _UP[: len(part)], out=sums[1:])
            a, b = self.start[i:j] - base, self.end[i:j] - base
            out[i:j] = mix((sums[b] - sums[a]) * _DOWN[a] + (b - a).astype(np.uint64))
            i = j
        return out

    def _long_hash(self, i: int, value: np.ndarray) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for at in range(self.start[i], self.end[i], _CHUNK_BYTES):
            part = value[self.data[at : min(at + _CHUNK_BYTES, self.end[i])]]
            total = mix(total + (part * _UP[: len(part)]).sum(dtype=np.uint64))
        return total[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its n + 1 offsets; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def find_words(column: pa.Array) -> Words:
    """The words of every text of a string column, in order."""
    data, bounds = text_bytes(column)
    low, high = int(bounds[0]), int(bounds[-1])
    inside = np.zeros(high - low + 1, bool)
    inside[:-1] = _IS_WORD_BYTE[data[low:high]]
    before = np.concatenate(([False], inside[:-1]))
    cuts = bounds - low
    is_start = inside & ~before
    is_end = before & ~inside
    # Two texts lie side by side in the buffer, so a word also ends with its text.
    touching = cuts[inside[cuts] & before[cuts]]
    is_start[touching] = True
    is_end[touching] = True
    start = np.flatnonzero(is_start)
    end = np.flatnonzero(is_end)
    return Words(data, start + low, end + low, np.searchsorted(start, cuts), bounds)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive word hashes, by doubling."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, size, out, done = words, 1, None, 0
    while True:
        if length & size:
            tail = power[done : done + n]
            out = tail if out is None else mix(out * _BASE + tail)
            done += size
        if done == length:
            return out
        power = mix(power[:-size] * _BASE + power[size:])
        size *= 2
