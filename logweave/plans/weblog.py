"""Access-log jobs: parsing and request reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import parsing, weblog
from logweave.operators.quarantine import accepted, read_accepted, write_split
from logweave.session import new_work_dir
from logweave.sources.tables import read_table

# Range of the hourly client report, wall clock as in the log, both ends inclusive.
HOURLY_RANGE = (dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc),
                dt.datetime(2026, 3, 4, 23, 59, 59, tzinfo=dt.timezone.utc))


def access_requests(spark: SparkSession, data_dir: str, clock: int = 24) -> DataFrame:
    parsed = parsing.parse_access_log(read_table(spark, data_dir, "access_lines"), clock=clock)
    return accepted(parsed, parsing.ACCESS_COLUMNS)


def _parse_with_quarantine(spark: SparkSession, data_dir: str, clock: int) -> DataFrame:
    parsed = parsing.parse_access_log(read_table(spark, data_dir, "access_lines"), clock=clock)
    out = write_split(parsed, new_work_dir(spark, "access_log_parse"), parsing.ACCESS_COLUMNS, ["value"])
    return read_accepted(spark, out, parsing.ACCESS_COLUMNS)


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_with_quarantine(spark, data_dir, 24)


def access_log_parse_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_with_quarantine(spark, data_dir, 12)


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.requests_per_minute(access_requests(spark, data_dir))


def access_errors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.errors_per_minute(access_requests(spark, data_dir))


def busiest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.busiest_minutes(access_requests(spark, data_dir))


def top_clients_in_a_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.top_clients_in_a_minute(access_requests(spark, data_dir))


def hourly_client_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.hourly_client_requests(access_requests(spark, data_dir), *HOURLY_RANGE)


def count_matching_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.count_matching_requests(access_requests(spark, data_dir))


# Expected results in DuckDB SQL over the same tables.
ACCESS_LOG_PARSE_SQL = r"""
WITH a AS (SELECT value, regexp_extract(value, '^[^\[]*\[([^\]]*)\][^"]*"([^"]*)"', 1) AS br,
             regexp_extract(value, '^[^\[]*\[([^\]]*)\][^"]*"([^"]*)"', 2) AS url,
             regexp_matches(value, '^[^\[]*\[([^\]]*)\][^"]*"([^"]*)"') AS ok FROM access_lines),
b AS (SELECT *, regexp_extract(br, '^(\S+)( [+-][0-9]{4})?$', 1) AS tt FROM a
      WHERE ok AND regexp_full_match(br, '(\S+)( [+-][0-9]{4})?')),
c AS (SELECT *, try_strptime(tt, '%d/%b/%Y:%H:%M:%S') AS ts, string_split(rtrim(value, ' '), ' ') AS tok FROM b
      WHERE regexp_full_match(tt, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT split_part(value, ' ', 1) AS ip, strftime(ts, '%Y%m%d%H%M%S') AS time, url,
       tok[len(tok) - 1] AS status, tok[len(tok)] AS size, ts
FROM c WHERE ts IS NOT NULL
"""

ACCESS_LOG_PARSE_12H_SQL = ACCESS_LOG_PARSE_SQL.replace("%Y%m%d%H%M%S", "%Y%m%d%I%M%S")

REQUESTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', ts) AS minute, count(*) AS cnt FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY 1
"""

BUSIEST_MINUTES_SQL = f"""
SELECT minute, cnt, row_number() OVER (ORDER BY cnt DESC, minute) AS rnk
FROM ({REQUESTS_PER_MINUTE_SQL}) QUALIFY rnk <= 5
"""

TOP_CLIENTS_IN_A_MINUTE_SQL = f"""
SELECT ip, minute, cnt, row_number() OVER (ORDER BY cnt DESC, ip, minute) AS rnk FROM (
  SELECT ip, date_trunc('minute', ts) AS minute, count(*) AS cnt FROM ({ACCESS_LOG_PARSE_SQL}) GROUP BY 1, 2)
QUALIFY rnk <= 5
"""

HOURLY_CLIENT_REQUESTS_SQL = f"""
SELECT ip, date_trunc('hour', ts) AS hour, count(*) AS cnt FROM ({ACCESS_LOG_PARSE_SQL})
WHERE ts BETWEEN TIMESTAMP '2026-03-03 00:00:00' AND TIMESTAMP '2026-03-04 23:59:59' GROUP BY 1, 2
"""

COUNT_MATCHING_REQUESTS_SQL = f"""
SELECT count(*) FILTER (WHERE contains(url, 'swfupload.swf')) AS cnt FROM ({ACCESS_LOG_PARSE_SQL})
"""

ACCESS_ERRORS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', ts) AS minute, status[1] || 'xx' AS status_class, count(*) AS cnt
FROM ({ACCESS_LOG_PARSE_SQL}) WHERE regexp_full_match(status, '[45][0-9][0-9]') GROUP BY ALL
"""
