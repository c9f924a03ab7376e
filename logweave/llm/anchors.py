"""Positions in byte texts that equal passages choose alike, and hashes of any of their substrings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from logweave.llm.shingles import BASE, INVERSE, VALUES, mix, powers

#: Texts are handled in pieces of at most this many starting positions.
PIECE = 1 << 19
POSITION = np.uint64((1 << 20) - 1)

#: Bytes of the string at an anchor.
CORE = 40

UP, DOWN = powers(BASE, 2 * PIECE), powers(INVERSE, 2 * PIECE)


class Hashes:
    """Hashes of all substrings of a short byte text, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[False][data] * UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * DOWN[start] + (end - start).astype(np.uint64))


class Runs(NamedTuple):
    """Neighbouring strings of the wished length that share an anchor: first and last start, anchor, two hashes."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    table = padded.reshape(rows, width)
    left = np.minimum.accumulate(table, axis=1).ravel()
    right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that together hold each string of ``length`` bytes once, with their offsets."""
    for start in range(0, max(0, len(data) - length + 1), PIECE):
        yield start, data[start:start + PIECE + length - 1]


def anchor_runs(data: np.ndarray, length: int) -> tuple[Runs, Hashes]:
    """All strings of ``length`` bytes in a piece, as runs by anchor.

    The anchor of a string is the place of the least core hash in it, the first if several are
    equal, so equal strings have the same anchor wherever they stand.
    """
    hashes = Hashes(data)
    at = np.arange(len(data) - CORE + 1)
    cores = hashes.of(at, at + CORE)
    anchor = (sliding_least(cores & ~POSITION | at.astype(np.uint64), length - CORE + 1) & POSITION).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    whole = mix(hashes.of(first, last + length) + (anchor[first] - first).astype(np.uint64))
    return Runs(first, last, anchor[first], cores[anchor[first]], whole), hashes
