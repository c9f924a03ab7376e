"""Reports on how shop users and app devices come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import applog, visits
from logweave.plans.applog import APP_LOG_BASE_FIELDS_SQL, app_lines
from logweave.sources.tables import read_table


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of shop users, cut at pauses of 30 minutes, with what was done in each."""
    return visits.sessions(read_table(spark, data_dir, "shop_visits"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how many viewers put it in the cart and how many of those bought it."""
    return visits.funnel(read_table(spark, data_dir, "shop_visits"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices come back to the app, by first day and days since."""
    usable = applog.base_fields_flagged(app_lines(spark, data_dir)).where("usable")
    day = F.to_date(F.timestamp_millis(F.col("server_time").cast("long")))
    return visits.retention(usable.select("mid", day.alias("day")))


# Expected results in DuckDB SQL over the same tables.
USER_SESSIONS_SQL = """
WITH a AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM shop_visits WHERE ts IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN ts - prev < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
        OVER (PARTITION BY user_id ORDER BY ts, prev NULLS FIRST ROWS UNBOUNDED PRECEDING) AS n FROM a)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS purchases,
  count(DISTINCT item_id) AS items
FROM b GROUP BY user_id, n
"""

PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts) AS t FROM shop_visits WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL),
c AS (SELECT v.item_id, v.user_id, min(s.ts) AS t FROM v JOIN shop_visits s USING (item_id, user_id)
      WHERE s.behavior = 'cart' AND s.ts >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT c.item_id, c.user_id FROM c JOIN shop_visits s USING (item_id, user_id)
      WHERE s.behavior = 'buy' AND s.ts >= c.t)
SELECT v.item_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (item_id, user_id) LEFT JOIN b USING (item_id, user_id) GROUP BY v.item_id
"""

DEVICE_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT mid, CAST(epoch_ms(CAST(server_time AS BIGINT)) AS DATE) AS day
           FROM ({APP_LOG_BASE_FIELDS_SQL}) WHERE mid <> ''),
f AS (SELECT mid, min(day) AS first_day FROM d GROUP BY mid),
n AS (SELECT first_day, count(*) AS devices FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, devices, count(*) AS returned,
  count(*) / devices AS share
FROM d JOIN f USING (mid) JOIN n USING (first_day) GROUP BY first_day, day, devices
"""
