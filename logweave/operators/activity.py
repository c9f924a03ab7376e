"""Reports over parsed order lines and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_revenue(orders: DataFrame) -> DataFrame:
    """Order lines and revenue per category and product."""
    return (orders.groupBy("category", "product")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(28,2)").alias("revenue")))


def daily_activity_summary(activity: DataFrame) -> DataFrame:
    """Per day: distinct users who logged in, distinct payers, amount paid and reads.

    Distinct users come from one row per (day, kind, user) first, so each
    shuffle carries at most one row per user and day.
    """
    per_user = (activity.groupBy("dt", "kind", "user_id")
                .agg(F.sum("amount").alias("_amount"), F.sum("read_count").alias("_reads")))
    return per_user.groupBy("dt").agg(
        F.count(F.when(F.col("kind") == "login", 1)).alias("login_users"),
        F.count(F.when(F.col("kind") == "payment", 1)).alias("paying_users"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.sum("_reads"), F.lit(0)).cast("long").alias("reads"))
