"""Hot items and hot URLs over streams: counts per slide interval, windows ranked once.

A sliding window of one hour moving by five minutes is the sum of twelve
five-minute slots.  The stateful part is therefore Spark's tumbling
aggregation per (slot, key) in append mode: a slot's counts are emitted
once, when the watermark passes its end, and the state holds only the
slots still open — twelve times fewer entries than a count per (window,
key).

Each micro-batch of closed slots is appended to a slot table under its
batch id.  A window is complete once its last slot has closed; the batch
then sums, for every window ending after the previous batch's last
closed slot and up to this batch's, the slot counts of the hour before
it (read back from the slot table, pruned to that range), ranks them as
the batch job does (``follow_slots``, ``contenders``, ``top_n_per_window``),
and writes the ranking under its batch id.  A replayed batch rewrites
exactly its own files, so output is never lost or repeated.

A late row whose slot has closed is dropped, so it is lost to every
window, also to windows still open; rows of open slots count in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import parsing, trending
from logweave.operators.quarantine import accepted, rejected
from logweave.operators.windows import duration_us, follow_slots
from logweave.plans.trending import FEED_COLUMNS
from logweave.session import new_work_dir
from logweave.sources.tables import stream_table
from logweave.streaming.runner import END_OF_INPUT_TIME, EndOfInput, drain

AVAILABLE_NOW = {"availableNow": True}
# A second control row this long after the end-of-input marker closes the
# marker's own slot, so every window holding real rows is known complete.
CLOSING_TIME = END_OF_INPUT_TIME + dt.timedelta(hours=2)


def _closed_slots_sink(work: str, key: str, size: str, slide: str, n: int):
    size_us, slide_us = duration_us(size), duration_us(slide)
    end_us = int(END_OF_INPUT_TIME.timestamp() * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{work}/slots/batch_id={batch_id}")
        slots = spark.read.parquet(f"{work}/slots").where(F.col("batch_id") <= batch_id)
        # Read back: a second action on the batch would load and save the whole state again.
        new_upto = slots.where(F.col("batch_id") == batch_id).agg(F.max("slot_end_us")).first()[0]
        prev_upto = slots.where(F.col("batch_id") < batch_id).agg(F.max("slot_end_us")).first()[0]
        # Windows ending after the previous batch's last closed slot and up to
        # this batch's are complete now; none when no slot closed.
        lo = prev_upto if prev_upto is not None else -(2 ** 62)
        hi = new_upto if new_upto is not None and new_upto > lo else lo
        recent = slots.where((F.col("slot_end_us") > F.lit(lo - size_us)) & (F.col("slot_end_us") <= F.lit(hi))
                             & F.col(key).isNotNull())
        slot = F.floor(F.col("slot_end_us") / F.lit(slide_us)).cast("long") - 1
        counts = follow_slots(recent.select(key, slot.alias("_slot"), F.col("cnt").alias("_c")), [key], size_us, slide_us)
        windows = (counts.where((F.col("_end_us") > F.lit(lo)) & (F.col("_end_us") <= F.lit(hi)) & (F.col("_end_us") < end_us))
                   .select((F.col("_end_us") / 1000).cast("long").alias("window_end_ms"), key, "cnt"))
        trending.top_n_per_window(trending.contenders(windows, key, n), key, n).write.mode("overwrite").parquet(f"{work}/ranked/batch_id={batch_id}")
    return write


def windowed_top_n_query(events: DataFrame, key: str, size: str, slide: str, delay: str | None, n: int,
                         work: str, trigger: dict | None = None):
    """Start the ranking query over a stream of ``(key, ts)`` rows.

    ``delay`` is the watermark delay; None when ``events`` already carries
    one.  ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "10 seconds"}`` for a live feed; by default the
    query processes what is available and stops.  Rankings go to
    ``<work>/ranked``, slot counts to ``<work>/slots``.
    """
    if duration_us(size) % duration_us(slide):
        raise ValueError("window size must be a multiple of the slide")
    if delay is not None:
        events = events.withWatermark("ts", delay)
    slots = (events.groupBy(F.window("ts", slide).alias("w"), key).agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.unix_micros(F.col("w.end")).alias("slot_end_us"), key, "cnt"))
    return (slots.writeStream.outputMode("append").foreachBatch(_closed_slots_sink(work, key, size, slide, n))
            .option("checkpointLocation", f"{work}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def _quarantine_query(bad: DataFrame, work: str, trigger: dict | None):
    return (bad.writeStream.format("parquet").option("path", f"{work}/quarantine")
            .option("checkpointLocation", f"{work}/checkpoint_quarantine")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def hot_items_queries(behavior: DataFrame, work: str, trigger: dict | None = None) -> list:
    """Start hot items over any behaviour stream (``item_id, behavior, ts``).

    Rankings go to ``<work>/ranked``; the checkpoint to ``<work>/checkpoint``.
    """
    views = trending.page_views(behavior).select("item_id", "ts")
    return [windowed_top_n_query(views, "item_id", "1 hour", "5 minutes", "1 millisecond", 3, work, trigger)]


def hot_urls_queries(lines: DataFrame, work: str, trigger: dict | None = None) -> list:
    """Start hot URLs over any stream of raw traffic lines (``value``).

    Lines that do not parse go to ``<work>/quarantine``.
    """
    parsed = parsing.parse_traffic_log(lines)
    gets = trending.get_requests(accepted(parsed, parsing.TRAFFIC_COLUMNS)).select("url", "ts")
    ranked = windowed_top_n_query(gets, "url", "1 minute", "5 seconds", "10 seconds", 5, work, trigger)
    return [ranked, _quarantine_query(rejected(parsed, ["value"]), work, trigger)]


def feed_hot_items_queries(feed: DataFrame, work: str, trigger: dict | None = None) -> list:
    """Start hot items over any message feed (``feed_partition, feed_offset, value``),
    such as ``sources.live.read_kafka_lines``.

    Messages are parsed as ``behavior_feed_parse`` does; unparseable ones
    go to ``<work>/quarantine`` with their partition and offset.  A
    message is counted once: redelivered copies carry the same partition,
    offset and time, and the streaming deduplication drops them, its state
    bounded by the watermark.
    """
    parsed = parsing.parse_behavior_csv(feed).select(*FEED_COLUMNS)
    good = (parsed.where(F.col("error").isNull()).withWatermark("ts", "1 millisecond")
            .dropDuplicates(["feed_partition", "feed_offset", "ts"]))
    views = trending.page_views(good).select("item_id", "ts")
    ranked = windowed_top_n_query(views, "item_id", "1 hour", "5 minutes", None, 3, work, trigger)
    bad = parsed.where(F.col("error").isNotNull()).select("feed_partition", "feed_offset", "error")
    return [ranked, _quarantine_query(bad, work, trigger)]


def read_ranked(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Rankings written so far; none yet when no window has closed."""
    try:
        return spark.read.parquet(out).select("window_end_ms", key, "cnt", "rnk")
    except AnalysisException:
        key_type = "string" if key == "url" else "long"
        return spark.createDataFrame([], f"window_end_ms long, {key} {key_type}, cnt long, rnk int")


def hot_items_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                     max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Top 3 viewed items per sliding hour, from ``user_behavior`` read as a stream.

    The watermark trails the largest event time by 1 ms; rows later than
    that count only in windows still open.  Re-running with the same
    ``work`` folder resumes from the checkpoint.
    """
    work = work or new_work_dir(spark, "hot_items_stream")
    source = stream_table(spark, data_dir, "user_behavior", max_files_per_trigger)
    end = EndOfInput(spark, f"{work}/end_of_input", source.schema,
                     [(None, None, None, "pv", t) for t in (END_OF_INPUT_TIME, CLOSING_TIME)])
    stream = source.unionByName(end.stream())
    drain(lambda: hot_items_queries(stream, work), end if end_of_input else None,
          input_complete=max_files_per_trigger is None)
    return read_ranked(spark, f"{work}/ranked", "item_id")


def hot_urls_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                    max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Top 5 GET URLs per sliding minute from raw traffic lines read as a stream.

    Ten seconds of disorder are tolerated; lines that do not parse go to a
    quarantine sink written by a second query on the same source.
    """
    work = work or new_work_dir(spark, "hot_urls_stream")
    source = stream_table(spark, data_dir, "traffic_lines", max_files_per_trigger)
    end = EndOfInput(spark, f"{work}/end_of_input", source.schema,
                     [(f"0.0.0.0 - - {t:%d/%m/%Y:%H:%M:%S} +0000 GET /",) for t in (END_OF_INPUT_TIME, CLOSING_TIME)])
    stream = source.unionByName(end.stream())
    drain(lambda: hot_urls_queries(stream, work), end if end_of_input else None,
          input_complete=max_files_per_trigger is None)
    return read_ranked(spark, f"{work}/ranked", "url")


def hot_items_feed_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                          max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Top 3 viewed items per sliding hour from the message feed table read as a stream."""
    work = work or new_work_dir(spark, "hot_items_feed_stream")
    source = stream_table(spark, data_dir, "behavior_feed", max_files_per_trigger)
    end = EndOfInput(spark, f"{work}/end_of_input", source.schema,
                     [(-1, -1 - k, f"0,0,0,pv,{int(t.timestamp())}", t)
                      for k, t in enumerate((END_OF_INPUT_TIME, CLOSING_TIME))])
    stream = source.unionByName(end.stream())
    drain(lambda: feed_hot_items_queries(stream, work), end if end_of_input else None,
          input_complete=max_files_per_trigger is None)
    return read_ranked(spark, f"{work}/ranked", "item_id")
