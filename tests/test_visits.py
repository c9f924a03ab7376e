"""Sessions, funnel and retention on small rows made up for the tests."""

import datetime as dt

from logweave.operators import visits

START = dt.datetime(2026, 3, 1, 23, 50)


def shop(spark, rows):
    rows = [(u, i, b, None if s is None else START + dt.timedelta(seconds=s)) for u, i, b, s in rows]
    return spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts timestamp")


def test_a_pause_of_exactly_half_an_hour_begins_a_session(spark):
    rows = [(1, 7, "pv", 0), (1, 7, "pv", 0), (1, 8, "buy", 1799), (1, None, None, 3599), (1, 9, "pv ", 3599 + 1798),
            (1, 7, "pv", 3599 + 1798 + 1800), (2, 7, "pv", 5), (2, 7, "pv", None), (None, 7, "buy", 5)]
    found = {(r.user_id, (r.session_start - START).seconds): tuple(r)[3:] for r in visits.sessions(shop(spark, rows)).collect()}
    assert found == {(1, 0): (3, 2, 1, 2), (1, 3599): (2, 0, 0, 1), (1, 7197): (1, 1, 0, 1), (2, 5): (1, 1, 0, 1),
                     (None, 5): (1, 0, 1, 1)}


def test_funnel_steps_count_only_in_order(spark):
    rows = [(1, 5, "cart", 0), (1, 5, "pv", 5), (1, 5, "buy", 9),
            (2, 5, "pv", 1), (2, 5, "cart", 1), (2, 5, "buy", 1), (2, 5, "buy", 1),
            (3, 5, "pv", 0), (3, 5, "buy", 4), (3, 5, "cart", 6), (4, 6, "buy", 0), (4, 6, "PV", 0), (4, 7, "pv", 3)]
    assert sorted(map(tuple, visits.funnel(shop(spark, rows)).collect())) == [(5, 3, 2, 1), (7, 1, 0, 0)]


def test_retention_counts_each_device_once_a_day(spark):
    day = lambda n: dt.date(2026, 3, n)
    rows = [("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(1)), ("c", day(3)), ("", day(1)), (None, day(2))]
    found = visits.retention(spark.createDataFrame(rows, "mid string, day date")).collect()
    assert sorted(map(tuple, found)) == [(day(1), 0, 2, 2, 1.0), (day(1), 2, 2, 1, 0.5), (day(3), 0, 1, 1, 1.0)]


def test_no_rows_give_no_rows(spark):
    empty = shop(spark, [])
    assert visits.sessions(empty).count() == visits.funnel(empty).count() == 0
