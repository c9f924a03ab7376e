"""Sinks: Parquet tables, day-partitioned text files, delimited text, console."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a Parquet table; a new snapshot path per run, never the input's."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_partitioned_text(df: DataFrame, path: str, value_col: str, partition_by: list[str],
                           mode: str = "errorifexists") -> str:
    """Raw lines as text files, one folder per partition value (e.g. type and day)."""
    df.select(value_col, *partition_by).write.mode(mode).partitionBy(*partition_by).text(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = " ", mode: str = "errorifexists") -> str:
    """One line per row, fields joined by ``sep``, no header."""
    df.write.mode(mode).option("sep", sep).option("header", "false").csv(path)
    return path


def write_console(df: DataFrame, n: int = 20) -> None:
    """Print rows; for streams use ``writeStream.format("console")`` instead."""
    df.show(n, truncate=False)


def publish_snapshot(df: DataFrame, table: str, path: str) -> str:
    """Write ``df`` as a new snapshot folder and point catalog table ``table`` at it.

    The table is created if it does not exist.  Readers of the table see
    either the previous snapshot or the new one, never a half-written
    folder, and the folder being replaced is never overwritten.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return path
