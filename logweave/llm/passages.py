"""Remove passages that also stand elsewhere in the corpus, found by ranking ever longer strings.

As in building a suffix array by prefix doubling, Spark groups the strings
at text positions by rank, drops positions whose string is unique, and
ranks the rest again at a greater length, until the wished length is
reached.  Ranks are hashes, so the rank of any longer string comes straight
from the text.  Sorting every byte position would take many times the
corpus in shuffled data; instead neighbouring positions stand and fall
together.  Strings with the same anchor form a run.  A run goes when the
short string common to it is unique, and is settled when the long string
covering it repeats; only runs at the edges of a repeated passage are cut
into shorter runs and ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.anchors import Hashes, anchor_runs, pieces
from logweave.llm.tables import stored
from logweave.sources.tables import read_table

LENGTH = 200

#: Positions ranked together after the first ranking, at the edges of repeated passages.
EDGE_RUN = 8

#: Strings cut together; their joined bytes must fit one table of hashes.
TOGETHER = 1000

RUNS = "core long, whole long, key long, first long, last long, anchor long"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _runs(key: int | np.ndarray, parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    core, whole, first, last, anchor = parts
    return pa.RecordBatch.from_arrays(
        [_signed(core), _signed(whole), _signed(np.broadcast_to(key, len(core))), *map(_signed, (first, last, anchor))],
        [field.split()[0] for field in RUNS.split(", ")])


def first_runs(texts: DataFrame, length: int) -> DataFrame:
    """All strings of ``length`` bytes of the texts (``key, text``), as runs by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for offset, piece in pieces(_bytes(text), length):
                    r, _ = anchor_runs(piece, length)
                    yield _runs(key, (r.core, r.whole, r.first + offset, r.last + offset, r.anchor + offset))

    return texts.select("key", "text").mapInArrow(run, RUNS)


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank runs; returns those whose covering string repeats, and those to cut and rank again.

    A run whose common string is unique is in neither.  Where runs share their common string but not
    their covering strings, one run for each covering string goes on: it stands for all its copies.
    """
    def repeated(rows: DataFrame) -> DataFrame:
        # Stored first: Spark splits a very common string in a join only if both sides are plain tables.
        return stored(rows.groupBy("core").count().where("count > 1").select("core"))

    shared = stored(runs.join(repeated(runs), "core", "left_semi"))
    covers = stored(shared.groupBy("core", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "last", "anchor")).alias("run")))
    done = shared.join(covers.where("copies > 1"), ["core", "whole"], "left_semi").select("key", "first", "last")
    return done, covers.join(repeated(covers), "core", "left_semi").select("run.*")


def edge_strings(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes covering each run: ``key, first, last, anchor, data``."""
    spans = runs.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, r["first"], r["last"], r["anchor"], data[r["first"]:r["last"] + length])
                    for key, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for data in [(text or "").encode()] for r in found]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]),
                                              pa.array(columns[4], pa.binary())], ["key", "first", "last", "anchor", "data"])

    return texts.join(spans, "key").select("key", "text", "runs").mapInArrow(
        run, "key long, first long, last long, anchor long, data binary")


def shorter_runs(strings: DataFrame, length: int, size: int) -> DataFrame:
    """Cut runs into runs of at most ``size`` positions, at the same distances from the anchor everywhere."""
    def cut(key: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, data: list[bytes]) -> pa.RecordBatch:
        starts = np.cumsum([0, *map(len, data)])[:-1]
        hashes = Hashes(np.frombuffer(b"".join(data), np.uint8))
        positions = last - first + 1
        own = np.repeat(np.arange(len(data)), positions)
        at = np.arange(len(own)) - np.repeat(np.cumsum(positions) - positions, positions)
        group = (anchor[own] - first[own] - at) // size
        begin = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (own[1:] != own[:-1])))
        end = np.append(begin[1:], len(own)) - 1
        own, group, begin, end = own[begin], group[begin], at[begin], at[end]
        # The string common to all positions of the group, also those outside this run.
        common = starts[own] + anchor[own] - first[own] - group * size
        return _runs(key[own], (hashes.of(common, common - size + 1 + length),
                                hashes.of(starts[own] + begin, starts[own] + end + length),
                                begin + first[own], end + first[own], anchor[own]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                yield cut(*(c.to_numpy() for c in part.columns[:4]), part.column(4).to_pylist())

    return strings.select("key", "first", "last", "anchor", "data").mapInArrow(run, RUNS)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Per text key, the positions whose string of ``length`` bytes starts elsewhere too: ``key, first, last``."""
    done, edges = settle(first_runs(texts, length))
    strings = stored(edge_strings(texts, edges, length))
    more, left = settle(stored(shorter_runs(strings, length, EDGE_RUN)))
    left = left.select("key", "anchor", F.col("first").alias("from"), F.col("last").alias("to"))
    inside = (F.col("from") >= F.col("first")) & (F.col("to") <= F.col("last"))
    cut = strings.join(left, ["key", "anchor"]).where(inside).select(
        "key", F.col("from").alias("first"), F.col("to").alias("last"), "anchor",
        F.expr(f"substring(data, int(from - first) + 1, int(to - from) + {length})").alias("data"))
    singles = stored(shorter_runs(cut, length, 1).select("whole", "key", "first", "last"))
    counts = singles.groupBy("whole").count().where("count > 1").select("whole")
    single = singles.join(counts, "whole", "left_semi").select("key", "first", "last")
    return done.union(more).union(single)


def text_key(df: DataFrame, id_column: str, text_column: str) -> Column:
    """Rows with the same id and text may share a key: the same bytes go from both."""
    return F.xxhash64(F.coalesce(F.col(text_column), F.lit("")), F.col(id_column))


def cut_rows(df: DataFrame, id_column: str, text_column: str, length: int, whole: bool = False) -> DataFrame:
    """Each row whole as ``row``, and what cutting its text gives as ``cut``.

    With ``whole``, a character cut in half is left out of the bytes kept.
    """
    keyed = df.select(F.struct("*").alias("row"), text_key(df, id_column, text_column).alias("key"))
    text = F.col("row").getField(text_column)
    spans = repeated_spans(keyed.select("key", text.alias("text")).where(F.length("text") > 0), length).distinct().groupBy("key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([cut_text(_bytes(t), s, length) for t, s in zip(text, spans, strict=True)],
                             columns=["n_bytes", "n_removed", "n_spans", "kept"])
        return found.assign(kept=found["kept"].map(whole_characters)) if whole else found

    cut_all = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return keyed.join(spans, "key", "left").select("row", cut_all(text, F.col("spans")).alias("cut"))


def remove_repeats(df: DataFrame, id_column: str, text_column: str, length: int = LENGTH) -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept`` (UTF-8 bytes) to every row, in place of columns of these names.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else, in the same text
    or another, is removed; strings are judged on the texts as given.  Null texts are empty.
    Texts shorter than ``length`` stay whole.  Of a repeated row all copies lose their long passages.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    return cut_rows(df, id_column, text_column, length).select(
        *(F.col("row").getField(c).alias(c) for c in df.columns if c not in added), "cut.*")


def cut_text(data: np.ndarray, spans: list | None, length: int) -> tuple[int, int, int, bytes]:
    change = np.zeros(len(data) + 1, np.int64)
    for span in spans if spans is not None else []:
        change[span["first"]] += 1
        change[span["last"] + length] -= 1
    gone = np.cumsum(change[:-1]) > 0
    return (len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0,
            data[~gone].tobytes())


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """All documents without their repeated passages; a character cut in half goes whole.

    All columns stay, whatever their names; ``n_chars`` follows the text.
    """
    text = F.when(F.col("cut.n_removed") == 0, F.col("row.text")).otherwise(F.col("cut.kept").cast("string"))
    cleaned = cut_rows(docs, "doc_id", "text", LENGTH, whole=True).select("row", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def whole_characters(data: bytes) -> bytes:
    return data.decode("utf-8", "ignore").encode()


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id", "text")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
