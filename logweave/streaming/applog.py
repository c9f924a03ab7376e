"""App-log ingest as a stream into day-partitioned text files.

Nothing is windowed, so every line is handled in the micro-batch that
reads it.  The file sinks commit each batch in their metadata log and the
checkpoint records what was read, so a restart writes no line twice and
loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import applog
from logweave.operators.streams import tap
from logweave.session import new_work_dir
from logweave.sources.tables import stream_table


def start_ingest(lines: DataFrame, out: str, trigger: dict | None = None) -> list:
    """Start the queries for the table of kept lines, their text files, and the quarantine.

    A line may hold line ends of its own, so readers take the table.  Each query reports its line count per micro-batch in its progress
    (``kept_lines`` and ``rejected_lines``).
    """
    trigger = trigger or {"availableNow": True}
    rows = (applog.ingest(lines).writeStream.format("parquet").option("path", f"{out}/rows")
            .option("checkpointLocation", f"{out}/checkpoint_rows").trigger(**trigger).start())
    kept = (tap(applog.ingest(lines), "kept_lines").select("value", "log_type", "dt").writeStream.format("text")
            .partitionBy("log_type", "dt").option("path", f"{out}/kept")
            .option("checkpointLocation", f"{out}/checkpoint_kept").trigger(**trigger).start())
    bad = (tap(applog.rejected_lines(lines), "rejected_lines").writeStream.format("text")
           .option("path", f"{out}/quarantine")
           .option("checkpointLocation", f"{out}/checkpoint_quarantine").trigger(**trigger).start())
    return [rows, kept, bad]


def app_log_ingest_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "app_log_ingest_stream")
    lines = stream_table(spark, data_dir, "app_log_lines", max_files_per_trigger)
    for q in start_ingest(lines, work):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(f"{work}/rows")
