"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators that hash, count or label every word of every document would spend
most of their time creating Python strings. These helpers work on the Arrow
buffers that Spark hands to ``mapInArrow`` instead: a text is cut into words by
a table of 256 byte classes, and each word gets a 64-bit hash from prefix sums.

Every byte of a non-ASCII character is 0x80 or above, so a byte table states any
word pattern whose exceptions are all ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; longer texts are handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# [^\x20\x09-\x0D]+ : anything but ASCII white space.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ : digits, lower-case letters and all of non-ASCII.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = self._powers(_BASE, size)
            self.down = self._powers(pow(_BASE, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_powers = _Powers()


class RangeHashes:
    """Hashes of any byte ranges of one array, equal for equal contents wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray  # lower-cased (A-Z) bytes of the slice
    text_starts: np.ndarray  # n_texts + 1 byte offsets into data
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # one past its last byte
    first: np.ndarray  # n_texts + 1 indexes into starts: the words of text i are first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, equal for equal words wherever they stand."""
        return RangeHashes(self.data).of(self.starts, self.ends)

    def word(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and n + 1 offsets of a string array; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (first text, end text, bytes, offsets from 0)."""
    data, offsets = text_buffers(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def split_words(data: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> Words:
    """Cut texts into their maximal runs of bytes in ``classes``, after lower-casing A-Z."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = classes[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    # A word never crosses from one text into the next.
    cuts = text_starts[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of single words, as ``Words.hashes`` gives them; the words are taken as they are."""
    encoded = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded], dtype=np.int64)
    starts = ends - np.array([len(w) for w in encoded], dtype=np.int64)
    return RangeHashes(np.frombuffer(b"".join(encoded), np.uint8)).of(starts, ends)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += hashes[k:k + n]
    return mix(out)
