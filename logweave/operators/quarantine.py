"""Split a parsed DataFrame into accepted rows and quarantined rows.

Parsers in this package never fail on a bad line.  They return every input
row with an ``error`` column that is null for rows that parsed, so one pass
over the input feeds both the result and the quarantine sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_COL = "error"


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows without an error, projected to the result columns."""
    return parsed.where(F.col(ERROR_COL).isNull()).select(*columns)


def rejected(parsed: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Rows with an error: the raw input columns plus the reason."""
    return parsed.where(F.col(ERROR_COL).isNotNull()).select(*raw_columns, ERROR_COL)


def first_error(*checks: tuple) -> F.Column:
    """The reason of the first failed check, or null when all pass.

    Each check is ``(condition_that_holds_for_good_rows, reason)``.
    """
    expr = None
    for ok, reason in reversed(checks):
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else F.when(bad, F.lit(reason)).otherwise(expr)
    return expr


def write_split(parsed: DataFrame, out: str, columns: list[str], raw_columns: list[str]) -> str:
    """Write every parsed row once, partitioned by whether it was accepted.

    ``<out>/accepted=true`` holds the result columns of good rows and
    ``<out>/accepted=false`` the raw columns and reason of quarantined
    ones, so a single parse feeds both.  Returns ``out``.
    """
    raw = [F.when(F.col(ERROR_COL).isNotNull(), F.col(c)).alias(c) for c in raw_columns if c not in columns]
    (parsed.select(*raw, *columns, ERROR_COL, F.col(ERROR_COL).isNull().alias("accepted"))
     .write.partitionBy("accepted").parquet(out))
    return out


def read_accepted(spark, out: str, columns: list[str]) -> DataFrame:
    """The accepted rows written by ``write_split``."""
    return spark.read.parquet(out).where(F.col("accepted").cast("boolean")).select(*columns)
