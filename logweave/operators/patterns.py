"""Login-failure detection: timer bursts and adjacent failure pairs.

Both patterns look back a fixed horizon (two seconds by default) within
one user's events.  A window partitioned by user alone would put a hot
user's whole history in one task, so events are partitioned by user and
a coarse time bucket instead.  Each event is also copied, as a read-only
helper, into the next bucket when it lies within the horizon of that
bucket's start.  Every event then sees all the events it needs, results
are exact, and the largest task holds one bucket of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAIL = "fail"


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts))


def _bucketed(events: DataFrame, horizon_us: int, bucket_us: int) -> DataFrame:
    """Events tagged with their own bucket, plus helper copies for the next one."""
    if bucket_us < horizon_us:
        raise ValueError("bucket must be at least as long as the horizon")
    us = _micros("ts")
    own = F.floor(us / F.lit(bucket_us)).cast("long")
    reach = F.floor((us + F.lit(horizon_us)) / F.lit(bucket_us)).cast("long")
    copies = F.when(reach > own, F.array(F.struct(own.alias("b"), F.lit(True).alias("primary")),
                                         F.struct(reach.alias("b"), F.lit(False).alias("primary"))))\
        .otherwise(F.array(F.struct(own.alias("b"), F.lit(True).alias("primary"))))
    return (events.withColumn("_c", F.explode(copies))
            .withColumn("_bucket", F.col("_c.b")).withColumn("_primary", F.col("_c.primary"))
            .drop("_c"))


def _partitioned_distinct(bucketed: DataFrame, key: str = "user_id") -> DataFrame:
    """Hash-partition by (user, bucket) and drop repeated deliveries there.

    Copies of an event share user and time, hence bucket, so they meet in
    one partition.  The window that follows is partitioned by the same
    keys, so the whole pattern needs this single shuffle.
    """
    parted = bucketed.repartition(key, "_bucket")
    first = F.row_number().over(Window.partitionBy(key, "_bucket", "event_id").orderBy("ts"))
    return parted.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def failure_bursts(logins: DataFrame, gap_seconds: int = 2, min_count: int = 2,
                   bucket_seconds: int = 3600, key: str = "user_id") -> DataFrame:
    """Failures caught by one timer, two or more per timer.

    Each failure at ``t`` sets a timer at ``t + gap``; a failure belongs
    to the earliest timer at or after its time, which is ``gap`` after the
    earliest failure in ``[t - gap, t]``.  A timer holding ``min_count`` or
    more failures gives one row describing its earliest failure.  Timers
    are kept per ``key``: the user by default, or e.g. the client address.
    """
    gap_us = gap_seconds * 1_000_000
    fails = logins.where(F.col("event_type") == FAIL)
    b = _partitioned_distinct(_bucketed(fails.select("event_id", "user_id", "ip", "ts"), gap_us,
                                        bucket_seconds * 1_000_000), key)
    frame = (Window.partitionBy(key, "_bucket").orderBy(_micros("ts"))
             .rangeBetween(-gap_us, 0))
    timed = (b.withColumn("_timer", F.min(_micros("ts")).over(frame) + F.lit(gap_us))
             .where("_primary"))
    first = F.min_by(F.struct("event_id", "user_id", "ip", "ts"), F.struct(_micros("ts"), F.col("event_id")))
    grouped = (timed.groupBy(key, "_timer")
               .agg(first.alias("f"), F.count(F.lit(1)).alias("fail_count"))
               .where(F.col("fail_count") >= min_count))
    return grouped.select(F.col("f.event_id").alias("event_id"), F.col("f.user_id").alias("user_id"),
                          F.col("f.ip").alias("ip"), F.col("f.ts").alias("ts"), F.col("fail_count").cast("long"))


def consecutive_failures(logins: DataFrame, within_seconds: int = 2,
                         bucket_seconds: int = 3600) -> DataFrame:
    """Adjacent events of one user, both failures, less than ``within`` apart.

    Events of any type are ordered by time then event id; any event in
    between breaks a pair, and pairs may overlap.
    """
    within_us = within_seconds * 1_000_000
    ev = logins.select("event_id", "user_id", "ip", "event_type", "ts")
    b = _partitioned_distinct(_bucketed(ev, within_us, bucket_seconds * 1_000_000))
    w = Window.partitionBy("user_id", "_bucket").orderBy(F.col("ts"), F.col("event_id"))
    prev = F.lag(F.struct("event_id", "ip", "event_type", "ts")).over(w)
    paired = b.withColumn("_prev", prev).where("_primary")
    hit = ((F.col("event_type") == FAIL) & (F.col("_prev.event_type") == FAIL)
           & ((_micros("ts") - F.unix_micros(F.col("_prev.ts"))) < within_us))
    return paired.where(hit).select(
        "user_id",
        F.col("_prev.event_id").alias("first_event_id"), F.col("_prev.ip").alias("first_ip"),
        F.col("event_id").alias("second_event_id"), F.col("ip").alias("second_ip"),
        F.col("ts").alias("second_ts"))


def match_sequence(logins: DataFrame, steps: list[str], within_seconds: int,
                   bucket_seconds: int = 3600) -> DataFrame:
    """Runs of adjacent events of one user whose types are exactly ``steps``.

    Events of any type are ordered by time then event id, so any other
    event in between breaks a run.  The last event comes less than
    ``within_seconds`` after the first.  Runs may overlap; each gives one
    row with the ids and addresses of its events in order.
    """
    if not steps:
        raise ValueError("a sequence needs at least one step")
    within_us = within_seconds * 1_000_000
    events = logins.select("event_id", "user_id", "ip", "event_type", "ts")
    b = _partitioned_distinct(_bucketed(events, within_us, max(bucket_seconds * 1_000_000, within_us)))
    order = Window.partitionBy("user_id", "_bucket").orderBy(F.col("ts"), F.col("event_id"))
    run = F.collect_list(F.struct("event_id", "ip", "event_type", "ts")).over(order.rowsBetween(1 - len(steps), 0))
    ended = b.withColumn("_run", run).where("_primary")
    took = _micros("ts") - F.unix_micros(F.col("_run")[0]["ts"])
    matched = ended.where((F.col("_run.event_type") == F.array(*map(F.lit, steps))) & (took < within_us))
    return matched.select(
        "user_id", F.col("_run")[0]["event_id"].alias("first_event_id"), F.col("_run.event_id").alias("event_ids"),
        F.col("_run.ip").alias("ips"), F.col("_run")[0]["ts"].alias("first_ts"), F.col("ts").alias("last_ts"))
