"""Running a stream over finite input, and closing it at the end of input.

Windows and timers close when the event-time watermark passes them.  A
live stream never ends, but a replay of files does, and its last windows
would stay open.  ``EndOfInput`` is a control source unioned into the
stream: writing its single far-future row advances the watermark past
every real window, so the next micro-batch emits them all.  Sinks drop
whatever belongs to the marker itself.

Every query keeps its progress in a checkpoint folder, so stopping and
starting again resumes without losing or repeating output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Event time of the end-of-input marker: far beyond any real event.
END_OF_INPUT_TIME = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    Open windows and per-user buffers can be large; RocksDB holds them off
    the JVM heap and on local disk, with each version uploaded to the
    checkpoint folder, instead of in executor memory.  A query keeps the
    store it started with, so this applies to new queries only.
    """
    if not spark.conf.get(STATE_STORE_KEY, None) or spark.conf.get(STATE_STORE_KEY).endswith(
            "HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
        # Commit each batch as a change log rather than a full snapshot, and
        # skip the read before each write that only keeps a row-count metric.
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


class EndOfInput:
    """A control stream holding nothing until ``close()`` writes the marker rows.

    ``marker_rows`` is one row, or several (e.g. a marker and a later row
    that closes the marker's own slot).
    """

    def __init__(self, spark: SparkSession, folder: str, schema, marker_rows):
        prepare_streaming(spark)
        rows = marker_rows if isinstance(marker_rows, list) else [marker_rows]
        self.spark, self.folder, self.schema, self.marker_rows = spark, folder, schema, rows
        # An empty table creates the folder on any file system the session can write.
        spark.createDataFrame([], schema).write.mode("append").parquet(folder)
        if spark.read.schema(schema).parquet(folder).first():
            raise ValueError(f"{folder} was closed by an end-of-input marker; its stream would drop new rows as late. "
                             "Start it in a new work folder")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.folder)

    def close(self) -> None:
        self.spark.createDataFrame(self.marker_rows, self.schema).write.mode("append").parquet(self.folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(start, end_of_input: EndOfInput | None, input_complete: bool = False) -> None:
    """Process all available input, then close the input and flush open windows.

    ``start`` starts the query (and any side queries) with an
    ``availableNow`` trigger and returns them; it is called again after
    the marker is written, resuming from the checkpoints.

    ``input_complete`` says that no more input will arrive and that the
    source reads all of it in one micro-batch (no rate limit).  The marker
    then goes in with the data: rows of one micro-batch are never late, so
    the result is the same and one run suffices.
    """
    def run_all() -> None:
        for q in start():
            run_available(q)

    if end_of_input is not None and input_complete:
        end_of_input.close()
        run_all()
        return
    run_all()
    if end_of_input is not None:
        end_of_input.close()
        run_all()
