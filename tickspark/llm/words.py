"""Words and word shingles of many texts at once, as 64-bit hashes.

The functions work on the byte buffer of a whole Arrow column, so Python runs
per batch, not per word. They cut only at ASCII bytes, which never occur
inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; bounds a task's memory to about 30 times this, or a single longer text.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but spaces, tabs and line ends.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Words are runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 0x20 >= 0x61) & (_BYTES | 0x20 <= 0x7A)) | (_BYTES >= 0x80)

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class Words(NamedTuple):
    """Words of consecutive texts: ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    """A code per byte; capital ASCII letters share those of the small ones."""
    folded = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES | 0x20, _BYTES)
    return mix(mix(folded.astype(np.uint64) + np.uint64(1)))


@lru_cache(maxsize=2)
def _powers(factor: int, length: int) -> np.ndarray:
    steps = np.full(length, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(factor: int, length: int) -> np.ndarray:
    size = max(SLICE_BYTES, 1 << int(length).bit_length())
    return _powers(factor, size)[:length] if size == SLICE_BYTES else _powers.__wrapped__(factor, length)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``most`` bytes: (first row, texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_string`` column without nulls, and where each text begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Words of each text, hashed without regard to ASCII case."""
    data, offsets = buffers(texts)
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    # A word's hash is a polynomial in its bytes, taken from running sums over the buffer.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * powers(FACTOR, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their bounds per text.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    whole = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size))
    out_counts = whole.copy()
    out_counts[short] = 1
    out_bounds = np.concatenate([[0], np.cumsum(out_counts)])
    long_rows = np.repeat(np.arange(len(counts)), whole)
    at = np.arange(len(long_rows)) - np.repeat(np.cumsum(whole) - whole, whole) + bounds[:-1][long_rows]
    out = np.empty(out_bounds[-1], np.uint64)
    runs = np.zeros(len(at), np.uint64)
    for step in range(size):
        runs = runs * np.uint64(FACTOR) + hashes[at + step]
    keep = np.ones(len(out), bool)
    keep[out_bounds[short]] = False
    out[keep] = mix(runs)
    for row in short:
        value = np.uint64(counts[row])
        for word in hashes[bounds[row]:bounds[row + 1]]:
            value = np.uint64((int(value) * FACTOR + int(word)) & 0xFFFFFFFFFFFFFFFF)
        out[out_bounds[row]] = mix(np.array([value]))[0]
    return out, out_bounds
