"""MinHash signatures from two permutations, one of them shifted round by round.

A first permutation scatters an item's shingles over the places of a second,
random one. The k-th value of the signature is the least entry that the second
permutation, shifted by k places, has at those places. So one table serves all
values of a signature, and they are read from neighbouring cells.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tickspark.llm.words import mix

PLACES = 1 << 22


@lru_cache(maxsize=1)
def _shifted(length: int) -> np.ndarray:
    """Row i: the second permutation's entries at i, i + 1, ..., i + length - 1, around its end."""
    table = np.random.default_rng(20).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([table, table[:length - 1]]), length)


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` minima over a set of at least one 64-bit shingle hash."""
    places = (mix(shingles) >> np.uint64(42)).astype(np.int64)
    table, lowest = _shifted(length), None
    for start in range(0, len(places), 4096):
        part = table[places[start:start + 4096]].min(axis=0)
        lowest = part if lowest is None else np.minimum(lowest, part)
    return lowest


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values, different between bands."""
    bands = values.astype(np.uint64).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, row])
    return keys.view(np.int64)
