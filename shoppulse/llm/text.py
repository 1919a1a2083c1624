"""Word positions and 64-bit hashes of whole texts, computed with numpy inside tasks.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  Hashes depend only on the bytes, so they agree
between executors and runs.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE[_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xCA9B0C7EBA1DA115)
    return values ^ (values >> np.uint64(31))


def powers(count: int, step: np.uint64 = _STEP) -> np.ndarray:
    """``step**0 .. step**(count-1)`` modulo 2**64."""
    factors = np.full(count, step, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_POWERS = powers(4096)
_WORD_STEP_INVERSE = np.uint64(pow(int(_WORD_STEP), -1, 2**64))
_WORD_POWERS = powers(4096, _WORD_STEP), powers(4096, _WORD_STEP_INVERSE)


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One hash per word of ``text``, in order; none for null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(data) else []
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    data = data[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(np.append(starts, len(data)))
    offsets = np.arange(len(data)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    table = _POWERS if longest <= len(_POWERS) else powers(longest)
    values = _BYTE[_LOWER[data] if lower else data] * table[offsets]
    return mix(np.add.reduceat(values, starts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS
    if len(words) > len(up):
        up, down = powers(len(words), _WORD_STEP), powers(len(words), _WORD_STEP_INVERSE)
    # Differences of running sums give the polynomial of every window in a few passes.
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * down[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:count]) * up[size - 1:len(words)])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text, lower=True)
    return np.unique(window_hashes(words, min(size, max(1, len(words)))))
