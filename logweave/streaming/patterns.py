"""Login patterns over a stream, however late its events arrive.

An event can arrive days after its time and still complete or break a
pattern.  So no watermark drops anything: every micro-batch is appended to
an event table filed by hour, and the batch operator runs again over the
hours that the new events can change, with the events just around them.
Its results replace the earlier ones of these hours.  A hot user costs no
more than in the batch job, and hours without news are not read.

Both tables only grow by whole micro-batches.  A micro-batch that is
repeated after a crash appends the same events, which the operators count
once, and the same results, which readers take once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators import patterns
from logweave.session import new_work_dir
from logweave.sources.tables import stream_table
from logweave.streaming.runner import run_available

HOUR = 3_600_000_000


def _hour(ts: str, shift_us: int = 0) -> Column:
    """Hours since 1970 of a time moved by some microseconds."""
    return F.floor((F.unix_micros(ts) + shift_us) / F.lit(HOUR)).cast("long")


def pattern_query(logins: DataFrame, work: str, find: Callable[[DataFrame], DataFrame], result_time: str,
                  reach_seconds: int, trigger: dict | None = None) -> StreamingQuery:
    """Keep the results of a batch operator up to date over any login stream.

    ``find`` turns login events into results dated by the column
    ``result_time``.  An event may only change results dated within
    ``reach_seconds`` of it, and a result may only depend on events as
    near.  ``latest_results`` reads the current results below ``work``.
    """
    reach = reach_seconds * 1_000_000
    events = f"{work}/events"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.where("ts is not null")
        around = F.explode(F.array(_hour("ts", -reach), _hour("ts"), _hour("ts", reach)))
        hours = sorted(row[0] for row in dated.select(around).distinct().collect())
        if not hours:
            return
        dated.withColumn("hour", _hour("ts")).write.mode("append").partitionBy("hour").parquet(events)
        # Only folders of these hours and their neighbours are listed.
        named = sorted({str(hour + step) for hour in hours for step in (-1, 0, 1)})
        stored = spark.read.schema(batch.schema).parquet(f"{events}/hour={{{','.join(named)}}}")
        near = stored.where(_hour("ts").isin(hours) | _hour("ts", -reach).isin(hours) | _hour("ts", reach).isin(hours))
        found = find(near).withColumn("hour", _hour(result_time)).where(F.col("hour").isin(hours))
        # One row without a result for each hour shows that the hour was computed, even if it has none left.
        computed = spark.createDataFrame([(hour,) for hour in hours], "hour long")
        results = found.unionByName(computed, allowMissingColumns=True).withColumn("batch", F.lit(batch_id).cast("long"))
        results.write.mode("append").parquet(f"{work}/results")

    return (logins.writeStream.foreachBatch(update).option("checkpointLocation", f"{work}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_results(spark: SparkSession, work: str, result_time: str) -> DataFrame:
    """Each hour's results as its last micro-batch left them."""
    results = spark.read.parquet(f"{work}/results")
    last = results.groupBy("hour").agg(F.max("batch").alias("batch"))
    return results.join(last, ["hour", "batch"]).where(F.col(result_time).isNotNull()).drop("hour", "batch").distinct()


def failure_burst_query(logins: DataFrame, work: str, gap_seconds: int = 2, min_count: int = 2,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep failure bursts up to date; ``latest_results(spark, work, "ts")`` reads them.

    A burst is dated by its first failure.  Its timer rings one gap later,
    and which failures set that timer depends on those one more gap back.
    """
    return pattern_query(logins, work, lambda e: patterns.failure_bursts(e, gap_seconds, min_count), "ts",
                         3 * gap_seconds, trigger)


def consecutive_failure_query(logins: DataFrame, work: str, within_seconds: int = 2,
                              trigger: dict | None = None) -> StreamingQuery:
    """Keep adjacent failure pairs up to date; ``latest_results(spark, work, "second_ts")`` reads them."""
    return pattern_query(logins, work, lambda e: patterns.consecutive_failures(e, within_seconds), "second_ts",
                         within_seconds, trigger)


def sequence_query(logins: DataFrame, work: str, steps: list[str], within_seconds: int,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep runs of given steps up to date; ``latest_results(spark, work, "last_ts")`` reads them."""
    return pattern_query(logins, work, lambda e: patterns.match_sequence(e, steps, within_seconds), "last_ts",
                         within_seconds, trigger)


def login_fail_alerts_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure bursts per two-second timer from ``login_events`` read as a stream."""
    work = work or new_work_dir(spark, "login_fail_alerts_stream")
    run_available(failure_burst_query(stream_table(spark, data_dir, "login_events", max_files_per_trigger), work))
    return latest_results(spark, work, "ts")


def consecutive_login_failures_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Adjacent failure pairs from ``login_events`` read as a stream."""
    work = work or new_work_dir(spark, "consecutive_login_failures_stream")
    run_available(consecutive_failure_query(stream_table(spark, data_dir, "login_events", max_files_per_trigger), work))
    return latest_results(spark, work, "second_ts")
