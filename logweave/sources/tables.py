"""Table and line readers.

Every job reads its inputs through these functions so the path layout of
a data folder (``<folder>/<table>.parquet``) is named in one place, and so
batch and streaming jobs see the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import prepare_session


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder as a batch DataFrame.

    Pins the session to UTC first: the logs' wall-clock times, days and
    report texts are defined in UTC.
    """
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of its files, in file order.

    The table is one file or a folder of part files.  New files dropped into
    the folder or next to the first file are picked up by later
    micro-batches; the file source records what it has read in the
    query's checkpoint, so a restart resumes where it stopped.
    """
    prepare_session(spark)
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def read_tokens(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Each text line as one ``array<string>`` of its tokens, column ``value``.

    Tokens are split at every ``sep`` (a literal), trailing empty tokens dropped.
    """
    from pyspark.sql import functions as F

    from logweave.functions.text import split_fields

    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return spark.read.text(path).select(split_fields(F.col("value"), pattern).alias("value"))
