"""Intermediate results as compressed tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once and read from there: later steps and lost executors recompute nothing.

    Takes less room than a checkpoint, whose rows are not compressed.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_name(column: str) -> Column:
    """The column as text that is never null and sorts as the column's text does, nulls first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
