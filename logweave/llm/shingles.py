"""Hashing of words and word shingles, vectorised over the UTF-8 bytes of a text.

Words are maximal runs of bytes other than ASCII white space, with A-Z
folded to lower case on request.  A word's hash is a polynomial over random
64-bit values of its bytes, finished with a bit mixer; equal words have
equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Text is hashed in pieces of about this many bytes, so memory stays flat for long texts.
PIECE = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS, INVERSES = powers(BASE, PIECE + 1), powers(INVERSE, PIECE + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word of a byte array."""
    inside = np.empty(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(IS_SPACE[data], out=inside[1:-1].view(bool))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut at white space into pieces of at most PIECE bytes; a longer word stays whole."""
    start = 0
    while len(data) - start > PIECE:
        spaces = np.flatnonzero(IS_SPACE[data[start:start + PIECE]])
        if len(spaces):
            end = start + int(spaces[-1]) + 1
        else:
            later = start + PIECE
            while later < len(data) and not IS_SPACE[data[later]]:
                later += 1
            end = later
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of every word of a text, in order."""
    found = []
    for piece in _pieces(data):
        starts, ends = word_bounds(piece)
        if not len(starts):
            continue
        n = len(piece)
        up, down = (POWERS, INVERSES) if n < PIECE + 1 else (powers(BASE, n + 1), powers(INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(VALUES[fold_case][piece] * up[:n], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = mix(total * BASE + words[i:i + n])
    return total


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, case folded.

    A text with fewer words than ``size`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = word_hashes(data, fold_case=True)
    if 0 < len(words) < size:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return np.unique(windows(words, size))
