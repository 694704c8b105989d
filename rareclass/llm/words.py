"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  All texts of a chunk are
hashed together over their UTF-8 bytes: a polynomial prefix sum gives the
hash of every word without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    gaps = np.zeros(256, dtype=bool)
    gaps[[9, 10, 11, 12, 13, 32]] = True
    return values, gaps


_VALUES, _GAPS = _byte_tables()
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def chunks(texts: Sequence[str | None], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``size`` bytes, each with its first index."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if held and total + len(data) > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(data)
        total += len(data) + 1
    if held:
        yield first, held


def word_starts(texts: list[bytes], fold_latin: bool = False, gaps: np.ndarray = _GAPS):
    """With ``fold_latin``, letters such as É count as é too.  ``gaps`` tells for
    each byte value whether it separates words (a space must).

    Returns the joined bytes of ``texts``, where words start and end in them, where
    each text's words start (one more entry than there are texts), and a
    function that hashes the bytes between two arrays of positions."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    n = len(data)
    if fold_latin:
        capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        data = data.copy()
        data[capital] += 0x20
    inside = np.zeros(n + 1, dtype=np.int8)
    inside[1:] = ~gaps[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * _power("up", _BASE, n), dtype=np.uint64, out=sums[1:])
    down = _power("down", _INVERSE, n)
    text_starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_starts[1:])
    return data, starts, ends, np.searchsorted(starts, text_starts), lambda a, b: mixed((sums[b] - sums[a]) * down[a])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more entry
    than there are texts)."""
    _, starts, ends, at, hashed = word_starts(texts)
    return hashed(starts, ends), at


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words (or null) has none."""
    steps = _STEPS if width == 5 else mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, held in chunks(texts):
        words, at = word_hashes(held)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += words[k:k + len(rolled)] * steps[k]
        rolled = mixed(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                yield np.unique(rolled[a:b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mixed(np.array([whole ^ w]))[0] + np.uint64(1)
                yield np.array([whole], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)
