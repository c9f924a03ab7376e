"""Plan checks: batch jobs stay on the JVM and never pair every row with every row."""

import re

import pytest
from pyspark.sql import functions as F

from logweave.plans import applog, departments, logins, orders, scores, trending, visits, weblog, words

BATCH_JOBS = [
    trending.hot_items, trending.hot_urls, trending.hot_items_report, trending.behavior_feed_parse,
    weblog.access_log_parse, weblog.busiest_minutes, weblog.top_clients_in_a_minute,
    applog.app_log_base_fields, applog.app_log_events, applog.app_event_comment, applog.app_log_tag_by_event,
    logins.login_fail_alerts, logins.consecutive_login_failures,
    scores.class_stats, scores.top_by_subject, scores.top_by_total, scores.score_tiles,
    words.word_count_ignore_case, words.windowed_word_count,
    departments.dept_hierarchy_report, departments.dept_hierarchy_by_names, departments.dept_add_subtree,
    departments.dept_subtree_sizes, departments.dept_paths, departments.dept_get_rows,
    orders.order_log_parse, orders.activity_parse,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pairing_of_all_rows(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{node} in plan of {job.__name__}"


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    plan = _plan(trending.hot_items(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


@pytest.mark.parametrize("job", [visits.device_retention, applog.app_event_daily_counts], ids=lambda j: j.__name__)
def test_filters_do_not_parse_app_log_lines_again(spark, data_root, job):
    assert _plan(job(spark, f"{data_root}/sf0.001")).count("parseJson") == 1


def test_event_names_are_looked_up_once_per_step(spark, data_root):
    plan = _plan(applog.app_event_daily_counts(spark, f"{data_root}/sf0.001"))
    assert plan.count("$.en") == 2, "one filter and one projection"


def test_top_n_is_limited_before_the_shuffle(spark, data_root):
    df = trending.hot_items(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_window_counts_are_final_once_spread(spark, data_root):
    plan = _plan(trending.item_window_counts(spark, f"{data_root}/sf0.001"))
    assert "Aggregate" not in plan[:plan.index("Generate explode")]


@pytest.mark.parametrize("job", [trending.hot_items_report, trending.hot_categories], ids=lambda j: j.__name__)
def test_counts_that_cannot_rank_are_not_sorted(spark, data_root, job):
    assert "_least" in _plan(job(spark, f"{data_root}/sf0.001"))


def test_bounds_of_rankings_take_four_groups_a_rank(spark, data_root):
    assert re.search(r"pmod\(xxhash64\(item_id#\w+, 42\), 12\)", _plan(trending.hot_items(spark, f"{data_root}/sf0.001")))


@pytest.mark.parametrize("job", [trending.item_window_counts, trending.hot_items_report, trending.hot_items_per_category],
                         ids=lambda j: j.__name__)
def test_views_are_dealt_out_before_items_are_counted(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    before_shuffle = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle


def test_item_counts_stay_in_small_parts(spark, data_root):
    counts = trending.item_window_counts(spark, f"{data_root}/sf0.001")
    parts = counts.select(F.spark_partition_id().alias("part")).distinct().count()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
