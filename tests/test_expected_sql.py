"""Each job against DuckDB SQL that states its result over the same tables."""

import collections

import pytest
from compare import duckdb_rows, diff, spark_rows

from logweave.plans import applog, departments, logins, orders, scores, streams, trending, visits, weblog, words
from logweave.streaming import applog as applog_stream
from logweave.streaming import patterns as patterns_stream
from logweave.streaming import trending as trending_stream
from logweave.streaming import words as words_stream

CASES = {
    "hot_items": (trending.hot_items, trending.HOT_ITEMS_SQL),
    "item_window_counts": (trending.item_window_counts, trending.ITEM_WINDOW_COUNTS_SQL),
    "hot_urls": (trending.hot_urls, trending.HOT_URLS_SQL),
    "url_window_counts": (trending.url_window_counts, trending.URL_WINDOW_COUNTS_SQL),
    "traffic_log_parse": (trending.traffic_log_parse, trending.TRAFFIC_LOG_PARSE_SQL),
    "access_log_parse": (weblog.access_log_parse, weblog.ACCESS_LOG_PARSE_SQL),
    "access_log_parse_12h": (weblog.access_log_parse_12h, weblog.ACCESS_LOG_PARSE_12H_SQL),
    "requests_per_minute": (weblog.requests_per_minute, weblog.REQUESTS_PER_MINUTE_SQL),
    "busiest_minutes": (weblog.busiest_minutes, weblog.BUSIEST_MINUTES_SQL),
    "top_clients_in_a_minute": (weblog.top_clients_in_a_minute, weblog.TOP_CLIENTS_IN_A_MINUTE_SQL),
    "hourly_client_requests": (weblog.hourly_client_requests, weblog.HOURLY_CLIENT_REQUESTS_SQL),
    "count_matching_requests": (weblog.count_matching_requests, weblog.COUNT_MATCHING_REQUESTS_SQL),
    "app_log_validity": (applog.app_log_validity, applog.APP_LOG_VALIDITY_SQL),
    "app_log_ingest": (applog.app_log_ingest, applog.APP_LOG_INGEST_SQL),
    "app_log_base_fields": (applog.app_log_base_fields, applog.APP_LOG_BASE_FIELDS_SQL),
    "app_log_tag_by_event": (applog.app_log_tag_by_event, applog.APP_LOG_TAG_BY_EVENT_SQL),
    "app_log_quarantine_counts": (applog.app_log_quarantine_counts, applog.APP_LOG_QUARANTINE_COUNTS_SQL),
    "app_log_events": (applog.app_log_events, applog.APP_LOG_EVENTS_SQL),
    "app_event_daily_counts": (applog.app_event_daily_counts, applog.APP_EVENT_DAILY_COUNTS_SQL),
    "app_event_comment": (applog.app_event_comment, applog.APP_EVENT_COMMENT_SQL),
    "app_event_praise": (applog.app_event_praise, applog.APP_EVENT_PRAISE_SQL),
    "app_event_favorites": (applog.app_event_favorites, applog.APP_EVENT_FAVORITES_SQL),
    "app_event_error": (applog.app_event_error, applog.APP_EVENT_ERROR_SQL),
    "app_event_start": (applog.app_event_start, applog.APP_EVENT_START_SQL),
    "app_event_display": (applog.app_event_display, applog.APP_EVENT_DISPLAY_SQL),
    "dept_rows": (departments.dept_rows, departments.DEPT_ROWS_SQL),
    "dept_get_rows": (departments.dept_get_rows, departments.DEPT_GET_ROWS_SQL),
    "dept_scan_prefix": (departments.dept_scan_prefix, departments.DEPT_SCAN_PREFIX_SQL),
    "dept_scan_value": (departments.dept_scan_value, departments.DEPT_SCAN_VALUE_SQL),
    "dept_add_subtree": (departments.dept_add_subtree, departments.DEPT_ADD_SUBTREE_SQL),
    "hot_items_report": (trending.hot_items_report, trending.HOT_ITEMS_REPORT_SQL),
    "hot_categories": (trending.hot_categories, trending.HOT_CATEGORIES_SQL),
    "hourly_page_views": (trending.hourly_page_views, trending.HOURLY_PAGE_VIEWS_SQL),
    "hot_urls_report": (trending.hot_urls_report, trending.HOT_URLS_REPORT_SQL),
    "dept_cell_merge": (departments.dept_cell_merge, departments.DEPT_CELL_MERGE_SQL),
    "dept_hierarchy_report": (departments.dept_hierarchy_report, departments.DEPT_HIERARCHY_REPORT_SQL),
    "dept_hierarchy_by_level": (departments.dept_hierarchy_by_level, departments.DEPT_HIERARCHY_BY_LEVEL_SQL),
    "dept_hierarchy_by_name": (departments.dept_hierarchy_by_name, departments.DEPT_HIERARCHY_BY_NAME_SQL),
    "dept_hierarchy_by_names": (departments.dept_hierarchy_by_names, departments.DEPT_HIERARCHY_BY_NAMES_SQL),
    "dept_subtree_sizes": (departments.dept_subtree_sizes, departments.DEPT_SUBTREE_SIZES_SQL),
    "dept_paths": (departments.dept_paths, departments.DEPT_PATHS_SQL),
    "class_totals": (scores.class_totals, scores.CLASS_TOTALS_SQL),
    "class_stats": (scores.class_stats, scores.CLASS_STATS_SQL),
    "top_by_subject": (scores.top_by_subject, scores.TOP_BY_SUBJECT_SQL),
    "top_by_total": (scores.top_by_total, scores.TOP_BY_TOTAL_SQL),
    "score_tiles": (scores.score_tiles, scores.SCORE_TILES_SQL),
    "user_sessions": (visits.user_sessions, visits.USER_SESSIONS_SQL),
    "purchase_funnel": (visits.purchase_funnel, visits.PURCHASE_FUNNEL_SQL),
    "device_retention": (visits.device_retention, visits.DEVICE_RETENTION_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "word_count_ignore_case": (words.word_count_ignore_case, words.WORD_COUNT_IGNORE_CASE_SQL),
    "windowed_word_count": (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    "login_fail_alerts": (logins.login_fail_alerts, logins.LOGIN_FAIL_ALERTS_SQL),
    "login_fail_alerts_by_ip": (logins.login_fail_alerts_by_ip, logins.LOGIN_FAIL_ALERTS_BY_IP_SQL),
    "consecutive_login_failures": (logins.consecutive_login_failures, logins.CONSECUTIVE_LOGIN_FAILURES_SQL),
    "connect_streams": (streams.connect_streams, streams.CONNECT_STREAMS_SQL),
    "order_log_parse": (orders.order_log_parse, orders.ORDER_LOG_PARSE_SQL),
    "activity_parse": (orders.activity_parse, orders.ACTIVITY_PARSE_SQL),
    "order_revenue": (orders.order_revenue, orders.ORDER_REVENUE_SQL),
    "daily_activity_summary": (orders.daily_activity_summary, orders.DAILY_ACTIVITY_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    want = duckdb_rows(data_dir, sql)
    assert got == want, diff(got, want)


def _error_as_flag(rows):
    out = collections.Counter()
    for r, n in rows.items():
        out[r[:-1] + (r[-1] is not None,)] += n
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_parse_matches_expected_sql(spark, data_root, folder):
    """Error wording is free; compare which messages fail and the parsed values."""
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(trending.behavior_feed_parse(spark, data_dir))
    want = duckdb_rows(data_dir, trending.BEHAVIOR_FEED_PARSE_SQL)
    got, want = _error_as_flag(got), _error_as_flag(want)
    assert got == want, diff(got, want)


STREAM_CASES = {
    "hot_items_stream": (trending_stream.hot_items_stream, trending.HOT_ITEMS_SQL),
    "hot_items_feed_stream": (trending_stream.hot_items_feed_stream, trending.HOT_ITEMS_FEED_SQL),
    "hot_urls_stream": (trending_stream.hot_urls_stream, trending.HOT_URLS_SQL),
    "windowed_word_count_stream": (words_stream.windowed_word_count_stream, words.WINDOWED_WORD_COUNT_SQL),
    "app_log_ingest_stream": (applog_stream.app_log_ingest_stream, applog.APP_LOG_INGEST_SQL),
    "hot_items_per_category": (trending.hot_items_per_category, trending.HOT_ITEMS_PER_CATEGORY_SQL),
    "access_errors_per_minute": (weblog.access_errors_per_minute, weblog.ACCESS_ERRORS_PER_MINUTE_SQL),
    "match_sequence": (logins.match_sequence, logins.MATCH_SEQUENCE_SQL),
    "login_fail_alerts_stream": (patterns_stream.login_fail_alerts_stream, logins.LOGIN_FAIL_ALERTS_SQL),
    "consecutive_login_failures_stream": (patterns_stream.consecutive_login_failures_stream,
                                          logins.CONSECUTIVE_LOGIN_FAILURES_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_read_at_once_matches_expected_sql(spark, data_root, name):
    """A table read as one micro-batch has no late rows, so the stream equals the batch result."""
    job, sql = STREAM_CASES[name]
    data_dir = f"{data_root}/odd"
    got = spark_rows(job(spark, data_dir))
    want = duckdb_rows(data_dir, sql)
    assert got == want, diff(got, want)
