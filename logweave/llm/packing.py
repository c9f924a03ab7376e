"""Pack token sequences of documents into fixed windows with the sum-of-squares rule.

Each task packs the documents of its partition online.  A level array
counts the open windows at each fill; a document goes where the sum of the
squared counts grows least, so that no fill level piles up and later
documents find a gap that fits.  Documents longer than a window fill whole
windows first.  At the end of a partition the few windows still open are
poured into each other, cutting documents where needed.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.units import SLICE_BYTES, cut_units, gather, text_slices
from logweave.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2

#: A Python worker keeps the ids of at most about this many distinct words between batches.
KEPT_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space, encoding each distinct word once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids, self.starts = array("I"), array("q", [0])

    def encode(self, column: pa.Array, kept_words: int = KEPT_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        units = cut_units(column)
        if len(self.slots) > kept_words:
            self.forget()
        words = [unit.lstrip(" \t\n\r\f\v") for unit in units.distinct]
        new = list(dict.fromkeys(w for w in words if w not in self.slots))
        for at in range(0, len(new), 10_000):
            for word, found in zip(new[at:at + 10_000], self.tokenizer.encode_batch_fast(
                    new[at:at + 10_000], add_special_tokens=False), strict=True):
                self.slots[word] = len(self.slots)
                self.ids.extend(found.ids)
                self.starts.append(len(self.ids))
        if not words:
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        slots = np.array([self.slots[w] for w in words])
        ids, ends = gather(np.array(self.ids, np.uint32), np.array(self.starts), slots[units.index])
        return ids, ends[units.bounds]


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


class Piece(NamedTuple):
    """Part of a document: its row's id, the document's ids before it, its own ids, the document's count."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:n]),
                self._replace(start=self.start + n, ids=self.ids[n:]))


class Packer:
    """Open windows by fill level, and the sequences that are complete."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.window:
            full, piece = piece.cut(self.window)
            self.done.append([full])
        if size := len(piece.ids):
            self._place(piece, self._best_level(size))

    def _best_level(self, size: int) -> int:
        """The fill (0: a new window) at which adding ``size`` ids raises the sum of squares least."""
        highest = self.window - size
        change = 2 * self.levels[size:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * self.levels[1:highest + 1]
        change[1:][self.levels[1:highest + 1] == 0] = np.iinfo(np.int64).max
        return highest - int(np.argmin(change[::-1]))

    def _place(self, piece: Piece, level: int) -> None:
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.window:
            self.done.append(pieces)
        else:
            self.open[level].append(pieces)
            self.levels[level] += 1

    def take_done(self) -> list[list[Piece]]:
        done, self.done = self.done, []
        return done

    def close(self) -> None:
        """Pour the emptiest open windows into the fullest.

        The one window left at the end is cut at powers of two, lengths that need no padding.
        """
        left = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        self.open.clear()
        loose: list[Piece] = []
        while left:
            level, pieces = left.pop()
            while level < self.window and (loose or left):
                piece = loose.pop() if loose else None
                if piece is None:
                    loose = left.pop(0)[1]
                    continue
                if len(piece.ids) > self.window - level:
                    piece, rest = piece.cut(self.window - level)
                    loose.append(rest)
                pieces.append(piece)
                level += len(piece.ids)
            if level == self.window:
                self.done.append(pieces)
            else:
                loose = pieces
        while loose:
            room = 1 << (sum(len(p.ids) for p in loose).bit_length() - 1)
            pieces = []
            while room:
                piece = loose.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.insert(0, rest)
                pieces.append(piece)
                room -= len(piece.ids)
            self.done.append(pieces)


def pack(df: DataFrame, id_column: str, text_column: str, tokenizer_path: str,
         window: int = WINDOW, end_id: int = END_ID, kept_words: int = KEPT_WORDS,
         slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack all ids into sequences of at most ``window``.

    One row per piece of a document: ``id, start`` (the document's ids before it), ``length, ids``
    (little-endian 32-bit), ``doc_tokens, sequence_id, offset``.  Every id lies in exactly one piece.
    Sequences hold ``window`` ids, apart from the last ones of a partition, whose lengths are powers
    of two.  A null or empty text is its end id alone.  Repeated rows and null ids are packed like others.
    Texts are encoded in slices of about ``slice_bytes``.  Smaller slices and fewer ``kept_words`` save
    memory and cost time; the result is the same.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())
    kind = df.schema[id_column].dataType.simpleString()

    def rows(sequences: list[list[Piece]], first: int, id_type: pa.DataType) -> pa.RecordBatch:
        flat = [(first + i, p) for i, pieces in enumerate(sequences) for p in pieces]
        lengths = np.array([len(p.ids) for _, p in flat], np.int64)
        sequence = np.array([i for i, _ in flat], np.int64)
        before = np.cumsum(lengths) - lengths
        offset = before - before[np.searchsorted(sequence, sequence)] if len(flat) else before
        return pa.RecordBatch.from_arrays([
            pa.array([p.doc for _, p in flat], id_type), pa.array([p.start for _, p in flat], pa.int64()),
            pa.array(lengths), pa.array([p.ids.tobytes() for _, p in flat], pa.binary()),
            pa.array([p.doc_tokens for _, p in flat], pa.int64()), pa.array(sequence), pa.array(offset)],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(shared.value).encode, Packer(window)
        pa.default_memory_pool().release_unused()
        next_id, id_type = TaskContext.get().partitionId() << 32, None
        for batch in (part for whole in batches for part in text_slices(whole, 1, slice_bytes)):
            id_type = batch.column(0).type
            ids, bounds = encode(batch.column(1), kept_words)
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:], strict=True):
                packer.add(Piece(doc, 0, np.append(ids[a:b], np.uint32(end_id)), int(b - a) + 1))
            done = packer.take_done()
            yield rows(done, next_id, id_type)
            next_id += len(done)
        if id_type is not None:
            packer.close()
            yield rows(packer.take_done(), next_id, id_type)

    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")


def piece_digests(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all documents, each with the CRC-32 of its ids in place of the ids."""
    return pack(df, "doc_id", "text", tokenizer_path).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER_FILE))
