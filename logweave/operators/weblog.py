"""Access-log reports: requests per minute and hour, busiest minutes and clients.

Counts use partial aggregation, so a client sending a large share of the
lines is combined map-side before the shuffle.  Global top-N reports are
``orderBy(...).limit(n)``, which Spark runs as TakeOrderedAndProject: each
task keeps its own top ``n`` and only those reach the final merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def requests_per_minute(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(F.date_trunc("minute", "ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def errors_per_minute(requests: DataFrame) -> DataFrame:
    """Requests with a 4xx or 5xx status per minute and status class."""
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    return (requests.where(F.col("status").rlike(r"^[45][0-9]{2}\z"))
            .groupBy(F.date_trunc("minute", "ts").alias("minute"), status_class.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``limit`` keeps the sort bounded per task; the final ``row_number``
    runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rnk", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_minutes(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` minutes with most requests, ties by the earlier minute."""
    return _ranked_top(requests_per_minute(requests), [F.col("cnt").desc(), F.col("minute").asc()], n)


def top_clients_in_a_minute(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` (client, minute) pairs with most requests, ties by ip then minute."""
    pairs = (requests.groupBy("ip", F.date_trunc("minute", "ts").alias("minute"))
             .agg(F.count(F.lit(1)).alias("cnt")))
    return _ranked_top(pairs, [F.col("cnt").desc(), F.col("ip").asc(), F.col("minute").asc()], n)


def hourly_client_requests(requests: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Requests per client and hour for times in ``[lo, hi]``, both ends inclusive."""
    kept = requests.where(F.col("ts").between(F.lit(lo), F.lit(hi)))
    return (kept.groupBy("ip", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def count_matching_requests(requests: DataFrame, needle: str = "swfupload.swf") -> DataFrame:
    """One global row: requests whose request line contains ``needle`` (0 if none)."""
    return requests.agg(F.count(F.when(F.col("url").contains(needle), 1)).alias("cnt"))
