"""Shop visits: sessions of a user, and the way from a view to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.windows import duration_us


def sessions(visits: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Sessions of every user: a row ``pause`` or more after the one before it begins a new one.

    Rows within one slot of that length never lie a pause apart, so they are first summed per slot.
    Only slots are put in order, and their number grows with time, not with a busy user's rows.
    Rows without a time are left out.
    """
    length = duration_us(pause)
    timed = visits.where("ts is not null").withColumn("us", F.unix_micros("ts"))
    is_a = lambda behavior: F.count(F.when(F.col("behavior") == behavior, 1))
    parts = timed.groupBy("user_id", F.floor(F.col("us") / F.lit(length)).alias("slot"), "item_id").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count("*").alias("events"),
        is_a("pv").alias("views"), is_a("buy").alias("purchases"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(by_time)
    begins = F.when(before.isNull() | (F.col("first") - before >= length), F.col("first"))
    starts = slots.select("user_id", "slot", begins.alias("begins")).select(
        F.col("user_id").alias("user"), F.col("slot").alias("at"), F.max("begins").over(by_time).alias("start"))
    joined = parts.join(starts, F.col("user_id").eqNullSafe(F.col("user")) & (F.col("slot") == F.col("at")))
    items = joined.groupBy("user_id", "start", "item_id").agg(
        F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("events", "views", "purchases")))
    return items.groupBy("user_id", "start").agg(
        F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("events", "views", "purchases")),
        F.count("item_id").alias("items")).select(
        "user_id", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "events", "views", "purchases", "items")


def funnel(visits: DataFrame) -> DataFrame:
    """Per item, users who viewed it, then put it in the cart, then bought it; any time may pass between.

    A user is a buyer if a cart row lies between their first view and their last purchase, so one
    comparison per cart row is enough and no user's rows are put in order.
    """
    timed = visits.where("ts is not null and behavior in ('pv', 'cart', 'buy')")
    when = lambda behavior: F.when(F.col("behavior") == behavior, F.col("ts"))
    bounds = timed.groupBy("item_id", "user_id").agg(
        F.min(when("pv")).alias("viewed"), F.max(when("cart")).alias("carted"), F.max(when("buy")).alias("bought")
    ).where("viewed is not null")
    carts = timed.where("behavior = 'cart'").select("item_id", "user_id", "ts").distinct()
    buyers = (bounds.where("carted >= viewed and bought >= viewed").join(carts, ["item_id", "user_id"])
              .where("ts between viewed and bought").groupBy("item_id", "user_id").agg(F.lit(1).alias("buyer"))
              .groupBy("item_id").agg(F.count("*").alias("buyers")))
    seen = bounds.groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count(F.when(F.col("carted") >= F.col("viewed"), 1)).alias("carters"))
    return seen.join(buyers, "item_id", "left").select(
        "item_id", "viewers", "carters", F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"))


def retention(activity: DataFrame) -> DataFrame:
    """Of the devices first seen on a day, how many are active each number of days later: from ``mid, day``.

    Rows are first reduced to one per device and day, so a busy device weighs no more than others.
    """
    days = activity.where("mid != '' and day is not null").select("mid", "day").distinct()
    first = days.withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    counts = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("returned"))
    devices = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("devices", devices).select(
        "first_day", "days_later", "devices", "returned", (F.col("returned") / F.col("devices")).alias("share"))
