"""Meeting places for equal windows of long texts.

Two windows that are equal have the same smallest k-gram hash at the same
place. Runs of neighbouring windows that share this k-gram travel together
under its hash, so that equal windows meet without every window being sent.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(28)
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 1 << 16)
        _POWERS[:] = [np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))
                      for base in (np.uint64(_ODD), np.uint64(pow(_ODD, -1, 1 << 64)))]
    return _POWERS[0][:n], _POWERS[1][:n]


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def window_runs(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest k-gram, over texts that lie back to back.

    ``symbols`` are well-mixed 64-bit numbers. Returns, per run: its text, the
    position of its first window in it, the number of windows, the k-gram's
    hash, and a hash of all symbols the run covers."""
    n = len(symbols)
    none = np.zeros(0, np.int64)
    if n < window:
        return (none,) * 5
    power, inverse = _powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * power[:n], out=sums[1:])
    grams = _spread((sums[gram:] - sums[:-gram]) * inverse[:n - gram + 1])
    place = np.arange(len(grams), dtype=np.uint64)
    best = least(grams >> _PLACE_BITS << _PLACE_BITS | place, window - gram + 1) & np.uint64((1 << 28) - 1)
    doc = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(best)]
    whole = np.arange(len(best)) + window <= ends[1:][doc]
    new = whole.copy()
    new[1:] &= (best[1:] != best[:-1]) | ~whole[:-1]
    start = np.flatnonzero(new)
    if not len(start):
        return (none,) * 5
    count = np.add.reduceat(whole, start, dtype=np.int64)
    stop = start + count + window - 1
    content = _spread((sums[stop] - sums[start]) * inverse[start])
    key = grams[best[start].astype(np.int64)]
    return doc[start], start - ends[doc[start]], count, key.view(np.int64), content.view(np.int64)
