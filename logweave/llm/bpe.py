"""Byte-level BPE encoding by replaying the merges over all words of a batch at once, and decoding.

The distinct words of a batch stand in one array of tokens.  An inverted
index leads from each possible merge to the positions where its token pair
stands; merges are applied in rank order, each to all its positions
together, and only the pairs next to a merged position are looked up again.
Texts stay in their partitions: a batch is the corpus of one replay, so
memory is bounded by the batch and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.units import cut_units, gather
from logweave.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: How text is split into words before merging; white space is Unicode's White_Space.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")

NO_MERGE = np.int64(1 << 40)


class MergeTable:
    """The ranks of a vocabulary as arrays: ids of single bytes, mergeable pairs and the bytes of each id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([*(pairs[k] for k in self.pair_keys.tolist()), NO_MERGE], np.int64)
        self.pair_keys = np.append(self.pair_keys, np.iinfo(np.int64).max)
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, tokens)])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NO_MERGE where there is none."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's ids begin."""
        starts = np.cumsum([0, *map(len, words)])
        data = np.frombuffer(b"".join(words), np.uint8)
        n = len(data)
        # Position n stands for "none" on either side; its token takes part in no merge.
        token = np.append(self.byte_ids[data], np.int64(self.size))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts[1:] - 1], before[starts[:-1]] = n, n
        rank = np.append(self.rank(token[:n], token[after[:n]]), NO_MERGE)
        alive = np.ones(n, bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = rank[positions]
            order = np.argsort(ranks, kind="stable")
            order = order[:np.searchsorted(ranks[order], NO_MERGE)]
            if not len(order):
                return
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for r, found in zip(ranks[np.append(0, cuts)].tolist(), np.split(positions, cuts), strict=True):
                if r in index:
                    index[r].append(found)
                else:
                    index[r] = [found]
                    heapq.heappush(queue, r)

        add(np.arange(n))
        while queue:
            r = heapq.heappop(queue)
            at = np.sort(np.concatenate(index.pop(r)))
            at = _apart(at[(rank[at] == r) & np.append(True, at[1:] != at[:-1])], after)
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            token[at], after[at], before[following] = r, following, at
            alive[gone], rank[gone] = False, NO_MERGE
            touched = np.concatenate([at, before[at]])
            touched = touched[touched < n]
            rank[touched] = self.rank(token[touched], token[after[touched]])
            add(touched)
        kept = np.zeros(n + 1, np.int64)
        np.cumsum(alive, out=kept[1:])
        return token[:n][alive], kept[starts]


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap (as in ``aaa``), keep the leftmost.  Positions come in order."""
    following = after[at]
    if not (following[:-1] == at[1:]).any():
        return at
    kept, taken = [], set()
    for left, right in zip(at.tolist(), following.tolist(), strict=True):
        if left not in taken:
            kept.append(left)
            taken.add(right)
    return np.array(kept, np.int64)


@lru_cache(maxsize=2)
def _load(ranks_text: bytes) -> MergeTable:
    return MergeTable({base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_text.splitlines())})


def encode_column(column: pa.Array, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a batch in a row, and where each text's ids begin."""
    units = cut_units(column)
    words: dict[bytes, int] = {}
    unit_words, word_bounds = [], [0]
    for unit in units.distinct:
        unit_words += [words.setdefault(w.encode(), len(words)) for w in SPLIT.findall(unit)]
        word_bounds.append(len(unit_words))
    if not words:
        return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    ids, starts = table.encode_words(list(words))
    ids, ends = gather(ids, starts, np.array(unit_words))
    ids, ends = gather(ids, ends[np.array(word_bounds)], units.index)
    return ids, ends[units.bounds]


def decode(ids: np.ndarray, table: MergeTable) -> bytes:
    return gather(table.token_bytes, table.token_starts, ids)[0].tobytes()


def encode(df: DataFrame, id_column: str, text_column: str, ranks_path: str) -> DataFrame:
    """Each row's id, its token ids (little-endian 32-bit, in one binary) and the bytes they decode to.

    A null or empty text has no tokens; rows are kept one for one, repeats and null ids too.
    The rank file is read where the job is started and sent along with the tasks.
    """
    with open(ranks_path, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _load(shared.value)
        for batch in batches:
            ids, bounds = encode_column(batch.column(1), table)
            coded = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([x.astype("<u4").tobytes() for x in coded], pa.binary()),
                pa.array([decode(x, table) for x in coded], pa.binary())], ["id", "ids", "decoded"])

    kind = df.schema[id_column].dataType.simpleString()
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded binary")


def token_digests(df: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of the text decoded from them."""
    coded = encode(df, "doc_id", "text", ranks_path)
    return coded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE))
