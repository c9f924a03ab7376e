"""Cut the texts of an Arrow batch into units of white space plus word, and find the distinct ones.

Tokenizers whose pieces never run from a word into the white space after it
encode each unit alone, so a batch needs to encode only its distinct units.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Batches are handled in slices of about this many bytes of text.
SLICE_BYTES = 4_000_000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Units(NamedTuple):
    distinct: list[str]
    #: For every unit of the batch, in order, its place in ``distinct``.
    index: np.ndarray
    #: Text i has the units bounds[i] to bounds[i + 1].
    bounds: np.ndarray


def text_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of a batch in order, in slices of at most ``size`` bytes of text and one row more."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (nulls are empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white-space character outside ASCII ends right before each position."""
    one, two, three = (data[np.maximum(at - k, 0)].astype(np.uint32) for k in (1, 2, 3))
    pair, triple = two << 8 | one, three << 16 | two << 8 | one
    return (np.isin(pair, [0xC285, 0xC2A0]) | (triple >= 0xE28080) & (triple <= 0xE2808A)
            | np.isin(triple, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]))


def cut_units(column: pa.Array) -> Units:
    """The units of every text: each begins where a run of white space begins."""
    data, texts = text_bytes(column)
    if not len(data):
        return Units([], np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64))
    space = IS_SPACE[data]
    cut = np.append(False, space[1:] & ~space[:-1])
    at = np.flatnonzero(cut)
    cut[at[_after_wide_space(data, at)]] = False
    cut[texts[:-1][texts[:-1] < texts[1:]]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data))
    units = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = units.dictionary_encode()
    distinct = [str(x, "utf-8", "replace") for x in coded.dictionary.to_pylist()]
    return Units(distinct, coded.indices.to_numpy(), np.searchsorted(starts, texts))


def gather(values: np.ndarray, starts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices ``values[starts[i]:starts[i + 1]]`` for every i of ``index``, joined; and where each begins."""
    lengths = np.diff(starts)[index]
    ends = np.zeros(len(index) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    return values[np.repeat(starts[index] - ends[:-1], lengths) + np.arange(ends[-1])], ends
