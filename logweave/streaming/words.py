"""Sliding word counts over the socket text stream.

Arrival time stands in for processing time.  It rises in arrival order,
so a watermark 1 ms behind the latest arrival closes each window as soon
as a later line arrives, and no line is ever late: even a line with the
same arrival time as the latest one is newer than the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import streams
from logweave.session import new_work_dir
from logweave.sources.tables import stream_table
from logweave.streaming.runner import END_OF_INPUT_TIME, EndOfInput, drain


def windowed_word_count_queries(text: DataFrame, work: str, trigger: dict | None = None) -> list:
    """Start sliding word counts over any text stream (``arrival_ts, value``),
    such as ``sources.live.read_socket_lines``; counts go to ``<work>/counts``."""
    timed = text.select(F.col("arrival_ts").alias("ts"), "value").withWatermark("ts", "1 millisecond")
    counts = streams.windowed_word_count(timed, "value", "ts").where(F.col("window_start") < F.lit(END_OF_INPUT_TIME))
    return [counts.writeStream.outputMode("append").format("parquet").option("path", f"{work}/counts")
            .option("checkpointLocation", f"{work}/checkpoint").trigger(**(trigger or {"availableNow": True}))
            .start()]


def windowed_word_count_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                               max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Token counts per 2-second window sliding by 1 second, appended once per closed window."""
    work = work or new_work_dir(spark, "windowed_word_count_stream")
    source = stream_table(spark, data_dir, "socket_lines", max_files_per_trigger)
    end = EndOfInput(spark, f"{work}/end_of_input", source.schema, (END_OF_INPUT_TIME, ""))
    stream = source.unionByName(end.stream())
    drain(lambda: windowed_word_count_queries(stream, work), end if end_of_input else None,
          input_complete=max_files_per_trigger is None)
    return spark.read.parquet(f"{work}/counts")
