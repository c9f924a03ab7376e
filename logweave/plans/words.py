"""Word-count jobs over typed socket text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import streams
from logweave.session import new_work_dir
from logweave.sources.sinks import write_delimited
from logweave.sources.tables import read_table


def socket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "socket_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts, also written as 'word cnt' text lines."""
    out = new_work_dir(spark, "word_count")
    write_delimited(streams.word_count(socket_text(spark, data_dir)), out, sep=" ")
    return (spark.read.schema("word string, cnt long").option("sep", " ").csv(out))


def word_count_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.word_count(socket_text(spark, data_dir), ignore_case=True)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 2-second window sliding by 1 second of arrival time."""
    text = socket_text(spark, data_dir).select(F.col("arrival_ts").alias("ts"), "value")
    return streams.windowed_word_count(text, "value", "ts")


# Expected results in DuckDB SQL over the same tables.
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS word FROM socket_lines)
GROUP BY word
"""

WORD_COUNT_IGNORE_CASE_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(lower(value), '[A-Za-z0-9_]+')) AS word FROM socket_lines)
GROUP BY word
"""

WINDOWED_WORD_COUNT_SQL = r"""
WITH s AS (SELECT arrival_ts, value, regexp_replace(value, '[ \t\n\r\f\x0B]+$', '') AS stripped FROM socket_lines),
t AS (SELECT arrival_ts, CASE WHEN value = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
                              ELSE regexp_split_to_array(stripped, '[ \t\n\r\f\x0B]') END AS toks FROM s),
w AS (SELECT epoch_us(arrival_ts) // 1000000 - 1 + i AS start_s, unnest(toks) AS word FROM t, range(0, 2) AS r(i))
SELECT make_timestamp(start_s * 1000000) AS window_start, make_timestamp((start_s + 2) * 1000000) AS window_end,
       word, count(*) AS cnt FROM w GROUP BY ALL
"""
