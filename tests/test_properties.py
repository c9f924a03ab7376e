"""Random inputs checked against direct Python statements of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import split_fields
from logweave.operators import patterns

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(text: str, sep: str) -> list[str]:
    """Split at every ``sep`` and drop trailing empty pieces; '' stays ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet="ab| \t", max_size=8), min_size=1, max_size=20))
def test_split_fields_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(split_fields(F.col("value"), r"\|")).collect()]
    assert got == [java_split(t, "|") for t in texts]


def _bursts_model(events, gap=2.0, min_count=2):
    out = set()
    by_user = {}
    for e in events:
        if e[3] == "fail":
            by_user.setdefault(e[1], {})[e[0]] = e
    for fails in by_user.values():
        timers = sorted({f[4] + gap for f in fails.values()})
        groups = {}
        for f in fails.values():
            owner = min(t for t in timers if t >= f[4])
            groups.setdefault(owner, []).append(f)
        for members in groups.values():
            if len(members) >= min_count:
                first = min(members, key=lambda f: (f[4], f[0]))
                out.add((first[0], len(members)))
    return out


def _pairs_model(events, within=2.0):
    out = set()
    by_user = {}
    for e in events:
        by_user.setdefault(e[1], {})[e[0]] = e
    for evs in by_user.values():
        ordered = sorted(evs.values(), key=lambda e: (e[4], e[0]))
        for a, b in zip(ordered, ordered[1:]):
            if a[3] == b[3] == "fail" and b[4] - a[4] < within:
                out.add((a[0], b[0]))
    return out


login_events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["fail", "fail", "success", "FAIL"]),
              st.integers(0, 40).map(lambda t: t / 4)),
    min_size=1, max_size=40)


@SETTINGS
@given(login_events, st.integers(1, 3))
def test_login_patterns_match_models(spark, raw, repeats):
    # Made-up login attempts; some are delivered twice.
    events = [(i + 1, u, f"10.0.0.{u}", kind, t) for i, (u, kind, t) in enumerate(raw)]
    rows = [(e[0], e[1], e[2], e[3], BASE + dt.timedelta(seconds=e[4])) for e in events]
    rows += rows[:repeats]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ip string, event_type string, ts timestamp")
    bursts = {(r.event_id, r.fail_count) for r in patterns.failure_bursts(df, bucket_seconds=3).collect()}
    assert bursts == _bursts_model(events)
    pairs = {(r.first_event_id, r.second_event_id)
             for r in patterns.consecutive_failures(df, bucket_seconds=2).collect()}
    assert pairs == _pairs_model(events)


def test_contenders_keep_all_that_can_rank(spark):
    from logweave.operators.trending import contenders

    # Window 1 has 2,000 items with counts 1 to 1,000, each twice; window 2 has fewer items than are ranked.
    counts = spark.range(2000).selectExpr("1L window_end_ms", "id item_id", "id div 2 + 1 cnt").union(
        spark.range(2).selectExpr("2L", "id", "1L"))
    kept = {(r.window_end_ms, r.item_id) for r in contenders(counts, "item_id", 3).collect()}
    assert {(1, 1999), (1, 1998), (1, 1997), (1, 1996), (2, 0), (2, 1)} <= kept and len(kept) < 50
