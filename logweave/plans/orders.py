"""Order-log and daily-activity parsing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import activity, parsing
from logweave.operators.quarantine import accepted, read_accepted, write_split
from logweave.session import new_work_dir
from logweave.sources.tables import read_table


def order_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsing.parse_order_log(read_table(spark, data_dir, "order_lines"))
    out = write_split(parsed, new_work_dir(spark, "order_log_parse"), parsing.ORDER_COLUMNS, ["value"])
    return read_accepted(spark, out, parsing.ORDER_COLUMNS)


def activity_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsing.parse_activity(read_table(spark, data_dir, "activity_lines"))
    out = write_split(parsed, new_work_dir(spark, "activity_parse"), parsing.ACTIVITY_COLUMNS, ["kind", "value"])
    return read_accepted(spark, out, parsing.ACTIVITY_COLUMNS)


# Expected results in DuckDB SQL over the same tables.
ORDER_LOG_PARSE_SQL = r"""
WITH t AS (SELECT string_split(rtrim(value, ' '), ' ') AS tok FROM order_lines),
i AS (SELECT tok, string_split(tok[3], ':') AS it FROM t WHERE len(tok) = 3)
SELECT tok[1] AS user_id, tok[2] AS ip, it[1] AS category, it[2] AS product, CAST(it[3] AS DECIMAL(18,2)) AS price
FROM i WHERE len(it) = 3 AND regexp_full_match(it[3], '[0-9]+(\.[0-9]{1,2})?')
"""

ACTIVITY_PARSE_SQL = r"""
WITH t AS (SELECT kind, string_split(value, ' ') AS tok FROM activity_lines)
SELECT kind, CAST(tok[1] AS DATE) AS dt, CAST(tok[2] AS BIGINT) AS user_id,
       CASE WHEN kind = 'payment' THEN CAST(tok[3] AS DECIMAL(18,2)) END AS amount,
       CASE WHEN kind = 'reading' THEN CAST(tok[3] AS INTEGER) END AS read_count
FROM t
WHERE ((kind = 'login' AND len(tok) = 2) OR (kind IN ('payment', 'reading') AND len(tok) = 3))
  AND regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(tok[1], '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(tok[2], '[0-9]+') AND TRY_CAST(tok[2] AS BIGINT) IS NOT NULL
  AND (kind <> 'payment' OR regexp_full_match(tok[3], '[0-9]+(\.[0-9]{1,2})?'))
  AND (kind <> 'reading' OR (regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS INTEGER) IS NOT NULL))
"""


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and revenue per category and product, from parsed order lines."""
    parsed = parsing.parse_order_log(read_table(spark, data_dir, "order_lines"))
    return activity.order_revenue(accepted(parsed, parsing.ORDER_COLUMNS))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login users, paying users, amount paid and reads per day, from parsed activity."""
    parsed = parsing.parse_activity(read_table(spark, data_dir, "activity_lines"))
    return activity.daily_activity_summary(accepted(parsed, parsing.ACTIVITY_COLUMNS))


ORDER_REVENUE_SQL = f"""
SELECT category, product, count(*) AS orders, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM ({ORDER_LOG_PARSE_SQL}) GROUP BY ALL
"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""
SELECT dt, count(DISTINCT user_id) FILTER (WHERE kind = 'login') AS login_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'payment') AS paying_users,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount, CAST(coalesce(sum(read_count), 0) AS BIGINT) AS reads
FROM ({ACTIVITY_PARSE_SQL}) GROUP BY dt
"""
