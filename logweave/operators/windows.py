"""Counts per key over sliding event-time windows, for tables.

A sliding window of ``size`` moving by ``slide`` covers ``size / slide``
slide intervals.  Rows are first counted per key and interval — with a
partial aggregate that combines hot keys before the shuffle, unless most
keys are rare.  From one
window to the next a key's count changes only where an interval enters or
leaves, so a running sum over these changes gives all its windows in time
order.  Shuffles and memory hold two rows per distinct (key, interval),
however many windows an interval lies in.
Windows are half-open and aligned to the epoch; empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT_US = {"millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
            "day": 86_400_000_000}


def duration_us(text: str) -> int:
    """``'5 minutes'`` and the like in microseconds."""
    number, unit = text.split()
    return int(number) * _UNIT_US[unit.rstrip("s")]


def spreadable(size: str, slide: str) -> bool:
    return duration_us(size) % duration_us(slide) == 0


def in_small_parts(df: DataFrame, *cols: str) -> DataFrame:
    """The rows dealt by ``cols`` into all ``spark.sql.shuffle.partitions`` parts.

    Adaptive execution joins parts by their compressed size, until each
    core has one; sorted or counted in memory they are many times larger.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def slide_counts(df: DataFrame, keys: list[str], ts: str, size: str, slide: str, many_keys: bool = False) -> DataFrame:
    """``_end_us`` (window end in microseconds), the keys and ``cnt``.

    With ``many_keys``, most keys come about once in an interval.  Counting
    before the shuffle would then hold nearly every row in memory and
    combine few, so rows are dealt into small parts first.  A hot key's
    intervals go to different parts.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    rows = (df.where(F.col(ts).isNotNull())
            .select(*keys, F.floor(F.unix_micros(ts) / F.lit(slide_us)).cast("long").alias("_slot")))
    if many_keys:
        rows = in_small_parts(rows, *keys, "_slot")
    per_slot = rows.groupBy(*keys, "_slot").agg(F.count(F.lit(1)).alias("_c"))
    return follow_slots(in_small_parts(per_slot, *keys) if many_keys else per_slot, keys, size_us, slide_us)


def follow_slots(per_slot: DataFrame, keys: list[str], size_us: int, slide_us: int) -> DataFrame:
    """The same from counts ``_c`` per key and slide interval ``_slot``, numbered from the epoch."""
    enters = F.struct((F.col("_slot") + 1).alias("_end"), F.col("_c").alias("_change"))
    leaves = F.struct((F.col("_slot") + 1 + size_us // slide_us).alias("_end"), (-F.col("_c")).alias("_change"))
    order = Window.partitionBy(*keys).orderBy("_end")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several changes at one window end, the last has the whole sum.
    runs = (per_slot.select(*keys, F.inline(F.array(enters, leaves)))
            .select(*keys, "_end", F.sum("_change").over(so_far).alias("cnt"), F.lead("_end").over(order).alias("_next"))
            .where("cnt > 0 and _next > _end"))
    ends = F.explode(F.sequence("_end", F.col("_next") - 1)).alias("_e")
    return runs.select(*keys, "cnt", ends).select((F.col("_e") * F.lit(slide_us)).alias("_end_us"), *keys, "cnt")
