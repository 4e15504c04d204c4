"""Words of many texts at once, as NumPy arrays over one Arrow buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word sequences are compared by 64-bit
fingerprints, so corpora of billions of words need no string keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any changed bit changes all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each pair of adjacent names; order matters."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names, sorted, and each name's place among them."""
    # Sorting values is much faster than sorting places, so the low bits give way to the
    # place. The few names that differ in those bits only are put in order afterwards.
    low = np.uint64((1 << len(names).bit_length()) - 1)
    order = (np.sort(names & ~low | np.arange(len(names), dtype=np.uint64)) & low).astype(np.int64)
    ordered = names[order]
    if (ordered[1:] < ordered[:-1]).any():
        again = np.argsort(ordered, kind="stable")
        order, ordered = order[again], ordered[again]
    new = np.ones(len(names), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


@dataclass
class Words:
    """Every word of a batch of texts: its bytes lie at ``data[start:end]``;
    the words of text i are those from ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def names(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        length = self.end - self.start
        name = mix(length.astype(np.uint64))
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        rest, at = np.arange(len(length)), 0
        while len(rest) and at < _LONG_WORD:
            left = length[rest] - at
            part = eight_bytes[self.start[rest] + at] & _FIRST_BYTES[np.minimum(left, 8)]
            name[rest] = join_names(name[rest], part)
            rest, at = rest[left > 8], at + 8
        for i in rest:
            digest = blake2b(self.data[self.start[i]:self.end[i]].tobytes(), digest_size=8).digest()
            name[i] = int.from_bytes(digest, "little")
        return name


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each one starts."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks] or [pa.array([], pa.large_string())])
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """All words of all texts; a null text has none. ``lower`` maps A-Z to a-z."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first and last byte open and close words whatever its neighbours hold.
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens[filled] = inside[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(np.concatenate([data, np.zeros(8, np.uint8)]), start, end, np.searchsorted(start, offsets))


def window_names(names: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every ``length`` consecutive names, by doubling:
    entry i covers names i to i + length - 1."""
    if len(names) < length:
        return np.zeros(0, np.uint64)
    power, width, whole, covered = names, 1, None, 0
    while True:
        if length & width:
            part = power[covered:]
            whole = part if whole is None else join_names(whole[:len(part)], part[:len(whole)])
            covered += width
        if covered == length:
            return whole[:len(names) - length + 1]
        power = join_names(power[:-width], power[width:])
        width *= 2
