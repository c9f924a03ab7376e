"""Login-failure detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import patterns
from logweave.sources.tables import read_table


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.failure_bursts(login_events(spark, data_dir), gap_seconds=2, min_count=2)


def login_fail_alerts_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure bursts per client address: one address failing for many users."""
    return patterns.failure_bursts(login_events(spark, data_dir), gap_seconds=2, min_count=2, key="ip")


def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.consecutive_failures(login_events(spark, data_dir), within_seconds=2)


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guessed passwords: two failures and then a success within two seconds."""
    return patterns.match_sequence(login_events(spark, data_dir), ["fail", "fail", "success"], within_seconds=2)


# Expected results in DuckDB SQL over the same tables, stated directly:
# every failure joins every timer of its user at or after it and keeps the
# earliest one.
LOGIN_FAIL_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT event_id, user_id, ip, ts FROM login_events WHERE event_type = 'fail'),
timers AS (SELECT DISTINCT user_id, ts + INTERVAL 2 SECOND AS timer FROM f),
owned AS (SELECT f.event_id, f.user_id, f.ip, f.ts, min(t.timer) AS timer
          FROM f JOIN timers t ON t.user_id = f.user_id AND t.timer >= f.ts GROUP BY ALL)
SELECT arg_min(event_id, (ts, event_id)) AS event_id, user_id, arg_min(ip, (ts, event_id)) AS ip,
       min(ts) AS ts, count(*) AS fail_count
FROM owned GROUP BY user_id, timer HAVING count(*) >= 2
"""

CONSECUTIVE_LOGIN_FAILURES_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ip, event_type, ts FROM login_events),
o AS (SELECT *, lag(event_id) OVER w AS p_id, lag(ip) OVER w AS p_ip, lag(event_type) OVER w AS p_type,
             lag(ts) OVER w AS p_ts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
SELECT user_id, p_id AS first_event_id, p_ip AS first_ip, event_id AS second_event_id, ip AS second_ip, ts AS second_ts
FROM o WHERE event_type = 'fail' AND p_type = 'fail' AND ts - p_ts < INTERVAL 2 SECOND
"""

LOGIN_FAIL_ALERTS_BY_IP_SQL = """
WITH f AS (SELECT DISTINCT event_id, user_id, ip, ts FROM login_events WHERE event_type = 'fail'),
timers AS (SELECT DISTINCT ip, ts + INTERVAL 2 SECOND AS timer FROM f),
owned AS (SELECT f.event_id, f.user_id, f.ip, f.ts, min(t.timer) AS timer
          FROM f JOIN timers t ON t.ip = f.ip AND t.timer >= f.ts GROUP BY ALL)
SELECT arg_min(event_id, (ts, event_id)) AS event_id, arg_min(user_id, (ts, event_id)) AS user_id, ip,
       min(ts) AS ts, count(*) AS fail_count
FROM owned GROUP BY ip, timer HAVING count(*) >= 2
"""

MATCH_SEQUENCE_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ip, event_type, ts FROM login_events),
o AS (SELECT *, list(event_type) OVER w AS kinds, list(event_id) OVER w AS event_ids, list(ip) OVER w AS ips,
             first(ts) OVER w AS first_ts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT user_id, event_ids[1] AS first_event_id, event_ids, ips, first_ts, ts AS last_ts
FROM o WHERE kinds = ['fail', 'fail', 'success'] AND ts - first_ts < INTERVAL 2 SECOND
"""
