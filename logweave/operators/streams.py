"""Word counts and number-stream operators.

Each function takes a batch or a streaming DataFrame and returns the same
kind, so one definition serves the table and the live feed.  Tumbling
and sliding sums are plain ``groupBy(window)`` aggregates: partial sums run
in every task and only one row per window and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import split_fields, with_prefix
from logweave.operators.windows import duration_us, slide_counts, spreadable

# A word: a maximal run of ASCII letters, ASCII digits and underscore.
WORD_PATTERN = r"[A-Za-z0-9_]+"
# Sliding word counts split on any single white-space character.
WHITESPACE = r"\s"


def words(df: DataFrame, text_col: str = "value", ignore_case: bool = False) -> DataFrame:
    """One row per word occurrence, column ``word``."""
    text = F.lower(F.col(text_col)) if ignore_case else F.col(text_col)
    return df.select(F.explode(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias("word"))


def word_count(df: DataFrame, text_col: str = "value", ignore_case: bool = False) -> DataFrame:
    """Occurrences per word; case-sensitive unless ``ignore_case``."""
    return words(df, text_col, ignore_case).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def tokens(df: DataFrame, text_col: str = "value", ts_col: str | None = None) -> DataFrame:
    """Tokens split at every single white-space character, trailing empties dropped.

    Leading and interior empty tokens are kept as the word ''.
    """
    cols = [F.explode(split_fields(F.col(text_col), WHITESPACE)).alias("word")]
    if ts_col:
        cols.insert(0, F.col(ts_col))
    return df.select(*cols)


def windowed_word_count(df: DataFrame, text_col: str = "value", ts_col: str = "ts",
                        size: str = "2 seconds", slide: str = "1 second") -> DataFrame:
    """Token counts per sliding window of ``ts``.

    Tables count per slide interval first and spread the counts over the
    windows (see ``windows``); streams use ``window`` so closed windows
    leave the state store.
    """
    if not df.isStreaming and spreadable(size, slide):
        counts = slide_counts(tokens(df, text_col, ts_col), ["word"], ts_col, size, slide)
        end = F.timestamp_micros(F.col("_end_us"))
        start = F.timestamp_micros(F.col("_end_us") - F.lit(duration_us(size)))
        return counts.select(start.alias("window_start"), end.alias("window_end"), "word", "cnt")
    return (tokens(df, text_col, ts_col)
            .groupBy(F.window(ts_col, size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))


def plus_one(numbers: DataFrame, value_col: str = "value") -> DataFrame:
    """One-to-one projection: each value plus one, other columns unchanged."""
    return numbers.withColumn(value_col, F.col(value_col) + 1)


def keep_even(numbers: DataFrame, value_col: str = "value") -> DataFrame:
    return numbers.where(F.col(value_col) % 2 == 0)


def tumbling_sum(numbers: DataFrame, value_col: str = "value", ts_col: str = "ts",
                 size: str = "2 seconds") -> DataFrame:
    """Sum of all values per tumbling window; windows without rows give nothing."""
    return (numbers.groupBy(F.window(ts_col, size).alias("w"))
            .agg(F.sum(value_col).cast("long").alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total"))


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Union of same-typed streams or tables; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def parity_label(value: Column) -> Column:
    return F.when(value % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def split_by_parity(numbers: DataFrame, value_col: str = "value") -> DataFrame:
    """Label every row 'even' or 'odd'; select a label to get its sub-stream."""
    return numbers.withColumn("label", parity_label(F.col(value_col)))


def select_split(labelled: DataFrame, *labels: str) -> DataFrame:
    """The sub-stream of the given labels."""
    return labelled.where(F.col("label").isin(*labels))


def connect_streams(left: DataFrame, right: DataFrame, map_left: Column, map_right: Column) -> DataFrame:
    """Merge two differently typed streams, each side mapped on its own.

    Nothing is matched or shared: every input row gives one output row
    tagged with its side, the other side's column null.
    """
    lhs = left.select(F.lit("left").alias("side"), map_left.alias("num"),
                      F.lit(None).cast("string").alias("text"))
    rhs = right.select(F.lit("right").alias("side"), F.lit(None).cast("long").alias("num"),
                       map_right.alias("text"))
    return lhs.unionByName(rhs)


def connect_logins_and_items(logins: DataFrame, behavior: DataFrame) -> DataFrame:
    """Login event ids on the left, behaviour item ids as ``str_<id>`` on the right."""
    return connect_streams(logins, behavior, F.col("event_id").cast("long"), with_prefix(F.col("item_id")))


def write_splits(labelled: DataFrame, sinks: dict[str, str]) -> None:
    """Deliver each label's sub-stream to its own Parquet sink from one read.

    Batch input is read once and cached across the sinks.  For a stream,
    use ``foreachBatch(lambda b, _: write_splits(b, sinks))`` so one
    micro-batch feeds every sink.
    """
    labelled = labelled.persist()
    try:
        for label, path in sinks.items():
            select_split(labelled, label).write.mode("append").parquet(path)
    finally:
        labelled.unpersist()


def tap(df: DataFrame, name: str) -> DataFrame:
    """Pass rows through unchanged while counting them as a named metric.

    For a batch the count is available from an ``Observation``; for a
    stream it appears in each micro-batch's progress under ``name``.  No
    second pass over the data is needed.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))
