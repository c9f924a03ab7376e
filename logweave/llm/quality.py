"""Keep or reject documents by how well they compress, with counts of words, symbols and repeats.

Prose compresses within a narrow band that depends on its length.  Text far
below the band repeats itself; text far above it is random characters.  The
whole document, each of its fixed chunks and its end must lie within their
bands, so a long document cannot hide a repetitive or random stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.shingles import IS_SPACE, windows, word_hashes
from logweave.sources.tables import read_table

LEVEL = 3
CHUNK = 4096

#: Least and greatest compressed share of a text, from each length in bytes on.
WHOLE_BANDS = ((0, 0.30, 2.00), (256, 0.38, 0.85), (1024, 0.35, 0.78), (4096, 0.30, 0.72), (32768, 0.27, 0.70))
CHUNK_BAND = (0.25, 0.78)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
ASCII_SPACES = " \t\n\v\f\r"


def within_bands(data: bytes, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the text and each chunk of it compress as prose does.

    The last chunk ends with the text and overlaps the one before.
    """
    low, high = next((low, high) for least, low, high in reversed(WHOLE_BANDS) if len(data) >= least)
    if data and not low <= len(compressor.compress(data)) / len(data) <= high:
        return False
    last = len(data) - CHUNK
    return last <= 0 or all(CHUNK_BAND[0] <= len(compressor.compress(data[at:at + CHUNK])) / CHUNK <= CHUNK_BAND[1]
                            for at in (*range(0, last, CHUNK), last))


def repeated_words(words: np.ndarray) -> int:
    """Words lying in a window of three that occurs twice or more."""
    _, place, counts = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[place] > 1) if len(counts) else place
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def judge(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    words = word_hashes(codes)
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACES)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    return (len(words), int((~IS_SPACE[codes] & (codes & 0xC0 != 0x80)).sum()), int(IS_SYMBOL[codes].sum()),
            len(lines) - len(set(lines)), repeats, failed, not failed and within_bands(data, compressor))


def judge_all(texts: pd.Series) -> pd.DataFrame:
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    names = [field.split()[0] for field in VERDICT.split(", ")]
    return pd.DataFrame([judge(text or "", compressor) for text in texts], columns=names)


def quality(text: Column) -> Column:
    """Counts and verdict of each text, as a struct; a null or empty text has no words and fails."""
    return F.pandas_udf(judge_all, VERDICT)(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(quality(F.col("text")).getField("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("verdict")).select("doc_id", "verdict.*")
