"""Score report jobs over the student score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import scores
from logweave.sources.tables import read_table


def student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_scores")


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.class_totals(student_scores(spark, data_dir))


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.class_stats(student_scores(spark, data_dir))


def top_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.top_by_subject(student_scores(spark, data_dir), "math", 3)


def top_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.top_by_total(student_scores(spark, data_dir), 3)


def score_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_tiles(student_scores(spark, data_dir), "math", 5)


# Expected results in DuckDB SQL over the same tables.
CLASS_TOTALS_SQL = """
SELECT departmentid, classid, CAST(sum(language) AS BIGINT) AS language_sum, CAST(sum(math) AS BIGINT) AS math_sum,
       CAST(sum(english) AS BIGINT) AS english_sum
FROM student_scores GROUP BY ALL
"""

CLASS_STATS_SQL = """
SELECT departmentid, classid,
  CAST(sum(language) AS BIGINT) AS language_sum, CAST(round(CAST(sum(language) AS DECIMAL(38,12)) / count(language), 2) AS DOUBLE) AS language_avg,
  CAST(sum(math) AS BIGINT) AS math_sum, CAST(round(CAST(sum(math) AS DECIMAL(38,12)) / count(math), 2) AS DOUBLE) AS math_avg,
  CAST(sum(english) AS BIGINT) AS english_sum, CAST(round(CAST(sum(english) AS DECIMAL(38,12)) / count(english), 2) AS DOUBLE) AS english_avg
FROM student_scores GROUP BY ALL
"""

TOP_BY_SUBJECT_SQL = """
SELECT departmentid, classid, studentid, math, rnk FROM (
  SELECT *, dense_rank() OVER (PARTITION BY departmentid ORDER BY math DESC) AS rnk
  FROM student_scores WHERE math IS NOT NULL) WHERE rnk <= 3
"""

TOP_BY_TOTAL_SQL = """
SELECT departmentid, rnk, studentid, classid, total FROM (
  SELECT *, row_number() OVER (PARTITION BY departmentid ORDER BY total DESC NULLS LAST, studentid) AS rnk
  FROM (SELECT *, language + math + english AS total FROM student_scores)) WHERE rnk <= 3
"""

SCORE_TILES_SQL = """
SELECT departmentid, studentid, math,
       ntile(5) OVER (PARTITION BY departmentid ORDER BY math DESC NULLS LAST, studentid) AS tile
FROM student_scores
"""
