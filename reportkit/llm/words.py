"""Words of text batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts come from Arrow string columns and are read
as UTF-8 bytes in slices of bounded size, so a batch of long texts never
needs more than a few times its own memory.  A missing text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
LONG_WORD = 4096          # longer words are hashed one by one

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """Words of consecutive texts: ``data`` holds their bytes, word ``i`` is
    ``data[starts[i]:ends[i]]``.  Text ``t`` has words ``first[t]`` to
    ``first[t + 1]`` and bytes ``offsets[t]`` to ``offsets[t + 1]``."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` ignores the case of A to Z."""
        data = np.zeros(len(self.data) + 8, np.uint8)
        data[:-8] = LOWER[self.data] if lower else self.data
        eight = np.ndarray(len(self.data), "<u8", data, strides=(1,))  # from each byte on
        lengths = self.ends - self.starts
        out = mix(lengths.astype(np.uint64))
        live, at, left = np.arange(len(out)), self.starts, lengths
        for i in np.flatnonzero(lengths > LONG_WORD):
            digest = blake2b(data[self.starts[i]:self.ends[i]].tobytes(), digest_size=8)
            out[i] = int.from_bytes(digest.digest(), "little")
        if lengths.max(initial=0) > LONG_WORD:
            live = np.flatnonzero(lengths <= LONG_WORD)
            at, left = at[live], left[live]
        while len(live):
            part = eight[at] & LOW_BYTES[np.minimum(left, 8)]
            out[live] = mix((out[live] ^ part) * MULTIPLIER)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return out


def read_words(texts: pa.Array, in_word: np.ndarray = IS_WORD) -> Iterator[Words]:
    """The words of a string column, a slice of rows at a time.

    ``in_word`` tells for each byte whether it belongs to words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content and content.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield _find_words(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], in_word)
        row = end


def _find_words(row: int, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    inside = in_word[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(row, data, starts, ends, np.searchsorted(starts, offsets), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, one for each start; windows may
    run across texts, which callers leave out by position."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, covered = np.zeros(len(hashes) - size + 1, np.uint64), 0
    power, length, factor = hashes, 1, MULTIPLIER
    while True:
        if size & length:
            shift = np.uint64(pow(int(MULTIPLIER), length, 1 << 64))
            out = out * shift + power[covered:covered + len(out)]
            covered += length
        if covered == size:
            return mix(out)
        power = power[:-length] * factor + power[length:]
        length *= 2
        factor = np.uint64(pow(int(factor), 2, 1 << 64))
