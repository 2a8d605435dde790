"""Rabin-Karp hashes of all windows of a sequence, in numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: One random odd factor per byte value.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of a base modulo 2**64; kept for the next call."""
    known = _powers.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of hashes over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes, from which ``range_hashes`` takes those of any range."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` values, by its start."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    sums = prefix_hashes(values)
    return mixed((sums[width:] - sums[:-width]) * powers(_INVERSE, len(sums) - width))
