"""Trending jobs: hot items and hot URLs per sliding window, their reports and parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import parsing, trending
from logweave.operators.quarantine import accepted, read_accepted, write_split
from logweave.session import new_work_dir
from logweave.sources.sinks import write_table
from logweave.sources.tables import read_table


def behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 viewed items per 1-hour window sliding by 5 minutes."""
    return trending.hot_items(behavior(spark, data_dir))


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending.item_window_counts(behavior(spark, data_dir))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending.hot_items_report(hot_items(spark, data_dir))


def parsed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_traffic_log(read_table(spark, data_dir, "traffic_lines"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(parsed_traffic(spark, data_dir), parsing.TRAFFIC_COLUMNS)


def traffic_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request records; lines that do not fit go to a quarantine table."""
    out = write_split(parsed_traffic(spark, data_dir), new_work_dir(spark, "traffic_log_parse"),
                      parsing.TRAFFIC_COLUMNS, ["value"])
    return read_accepted(spark, out, parsing.TRAFFIC_COLUMNS)


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 GET URLs per 1-minute window sliding by 5 seconds."""
    return trending.hot_urls(requests(spark, data_dir))


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending.url_window_counts(requests(spark, data_dir))


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending.hot_urls_report(hot_urls(spark, data_dir))


FEED_COLUMNS = ["feed_partition", "feed_offset"] + parsing.BEHAVIOR_COLUMNS + ["error"]


def parsed_feed(feed: DataFrame) -> DataFrame:
    """One parsed row per message: redelivered copies of a message are identical.

    Copies are dropped first; the parse then runs after that shuffle, in
    as many tasks as it has partitions.
    """
    distinct = feed.dropDuplicates(["feed_partition", "feed_offset"])
    return parsing.parse_behavior_csv(distinct).select(*FEED_COLUMNS)


def behavior_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows per distinct message; unparseable ones carry an error
    and are also written to a quarantine table with their partition and offset."""
    out = new_work_dir(spark, "behavior_feed_parse")
    write_table(parsed_feed(read_table(spark, data_dir, "behavior_feed")), out)
    result = spark.read.parquet(out)
    write_table(result.where("error is not null"), new_work_dir(spark, "behavior_feed_quarantine"))
    return result


# Expected results in DuckDB SQL over the same tables: a row lies in the 12
# windows whose ends are the next 12 slide boundaries after it.
ITEM_WINDOW_COUNTS_SQL = """
WITH pv AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL)
SELECT (us // 300000000 + i) * 300000 AS window_end_ms, item_id, count(*) AS cnt
FROM pv, range(1, 13) AS r(i) GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
SELECT window_end_ms, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rnk
  FROM ({ITEM_WINDOW_COUNTS_SQL})) WHERE rnk <= 3
"""

TRAFFIC_LOG_PARSE_SQL = r"""
WITH t AS (SELECT string_split(rtrim(value, ' '), ' ') AS tok FROM traffic_lines)
SELECT tok[1] AS ip, tok[2] AS user_id, strptime(tok[4], '%d/%m/%Y:%H:%M:%S') AS ts, tok[6] AS method, tok[7] AS url
FROM t WHERE len(tok) >= 7 AND regexp_full_match(tok[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL
"""

URL_WINDOW_COUNTS_SQL = f"""
WITH g AS (SELECT url, epoch_us(ts) AS us FROM ({TRAFFIC_LOG_PARSE_SQL}) WHERE method = 'GET')
SELECT (us // 5000000 + i) * 5000 AS window_end_ms, url, count(*) AS cnt
FROM g, range(1, 13) AS r(i) GROUP BY ALL
"""

HOT_URLS_SQL = f"""
SELECT window_end_ms, url, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url) AS rnk
  FROM ({URL_WINDOW_COUNTS_SQL})) WHERE rnk <= 5
"""

BEHAVIOR_FEED_PARSE_SQL = r"""
WITH m AS (SELECT DISTINCT feed_partition, feed_offset, value FROM behavior_feed),
f AS (SELECT *, string_split(value, ',') AS p FROM m),
c AS (SELECT *, len(p) >= 5
        AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
        AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
        AND regexp_full_match(p[5], '-?[0-9]{1,10}') AS ok FROM f)
SELECT feed_partition, feed_offset,
  CASE WHEN ok THEN CAST(p[1] AS BIGINT) END AS user_id, CASE WHEN ok THEN CAST(p[2] AS BIGINT) END AS item_id,
  CASE WHEN ok THEN CAST(p[3] AS INTEGER) END AS category_id, CASE WHEN ok THEN p[4] END AS behavior,
  CASE WHEN ok THEN make_timestamp(CAST(p[5] AS BIGINT) * 1000000) END AS ts,
  CASE WHEN ok THEN NULL ELSE 'bad' END AS error
FROM c
"""


def _report_sql(top_sql: str, key: str, rule_top: int, rule_bottom: int, time_label: str, key_label: str,
                count_label: str, gap: str) -> str:
    return f"""
SELECT window_end_ms,
  repeat('=', {rule_top}) || chr(10) || '{time_label}' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S')
  || '.0' || chr(10)
  || string_agg('No' || rnk || ':' || '{gap}' || '{key_label}' || {key} || '{gap}' || '{count_label}' || cnt || chr(10), '' ORDER BY rnk)
  || repeat('=', {rule_bottom}) || chr(10) || chr(10) AS report
FROM ({top_sql}) GROUP BY window_end_ms
"""


HOT_ITEMS_REPORT_SQL = _report_sql(HOT_ITEMS_SQL, "item_id", 41, 40, "时间：", "商品ID=", "浏览量=", "   ")
HOT_URLS_REPORT_SQL = _report_sql(HOT_URLS_SQL, "url", 36, 36, "时间: ", "URL=", "流量=", "  ")

# The stream jobs equal the batch jobs on input read in one micro-batch;
# on the feed, each distinct parsed message counts once.
HOT_ITEMS_FEED_SQL = f"""
SELECT window_end_ms, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS rnk FROM (
    SELECT (epoch_us(ts) // 300000000 + i) * 300000 AS window_end_ms, item_id, count(*) AS cnt
    FROM ({BEHAVIOR_FEED_PARSE_SQL}), range(1, 13) AS r(i)
    WHERE error IS NULL AND behavior = 'pv' GROUP BY ALL)) WHERE rnk <= 3
"""


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 viewed categories per 1-hour window sliding by 5 minutes."""
    return trending.hot_categories(behavior(spark, data_dir))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 viewed items of each shop category per 1-hour window sliding by 5 minutes."""
    return trending.hot_items_per_category(read_table(spark, data_dir, "shop_visits"))


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique viewing users per hour."""
    return trending.hourly_page_views(behavior(spark, data_dir))


HOT_CATEGORIES_SQL = """
WITH pv AS (SELECT category_id, epoch_us(ts) AS us FROM user_behavior
            WHERE behavior = 'pv' AND ts IS NOT NULL AND category_id IS NOT NULL),
c AS (SELECT (us // 300000000 + i) * 300000 AS window_end_ms, category_id, count(*) AS cnt
      FROM pv, range(1, 13) AS r(i) GROUP BY ALL)
SELECT window_end_ms, category_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, category_id) AS rnk FROM c)
WHERE rnk <= 3
"""

HOT_ITEMS_PER_CATEGORY_SQL = """
WITH pv AS (SELECT category_id, item_id, epoch_us(ts) AS us FROM shop_visits
            WHERE behavior = 'pv' AND ts IS NOT NULL AND category_id IS NOT NULL),
c AS (SELECT (us // 300000000 + i) * 300000 AS window_end_ms, category_id, item_id, count(*) AS cnt
      FROM pv, range(1, 13) AS r(i) GROUP BY ALL)
SELECT window_end_ms, category_id, item_id, cnt, rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id) AS rnk FROM c)
WHERE rnk <= 3
"""

HOURLY_PAGE_VIEWS_SQL = """
SELECT date_trunc('hour', ts) AS hour, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY 1
"""
