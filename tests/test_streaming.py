"""Streams replayed over several files and a restart equal the batch jobs."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
from compare import spark_rows

from logweave.operators import patterns, trending
from logweave.sources.tables import stream_table
from logweave.streaming import patterns as stream_patterns
from logweave.streaming import trending as stream_trending
from logweave.streaming.runner import run_available

LOGIN_SCHEMA = "event_id long, user_id long, ip string, event_type string, ts timestamp"
LOGIN_ARROW = pa.schema([("event_id", pa.int64()), ("user_id", pa.int64()), ("ip", pa.string()),
                         ("event_type", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])
BEHAVIOR_ARROW = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()),
                            ("behavior", pa.string()), ("ts", pa.timestamp("us", tz="UTC"))])


def _write_parquet(path, rows, schema):
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)


def _made_up_logins(seed=7, n=400):
    # Made-up login attempts: bursts per user, some repeats and some late rows.
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rnd.choice([0.0, 0.4, 0.9, 1.5, 2.5, 30.0])
        user = rnd.choice([1, 2, 3, 5000000017, 5000000017])
        kind = rnd.choice(["fail", "fail", "fail", "success", "FAIL"])
        rows.append((i + 1, user, f"10.0.0.{user % 250}", kind, BASE + dt.timedelta(seconds=t)))
    return rows


def _logins_folder(spark, tmp_path, rows, chunks):
    """Write rows as ``chunks`` files named like the table, in order."""
    folder = tmp_path / "data"
    folder.mkdir()
    size = (len(rows) + chunks - 1) // chunks
    for k in range(chunks):
        part = rows[k * size:(k + 1) * size]
        name = "login_events.parquet" if k == 0 else f"login_events_{k:03d}.parquet"
        _write_parquet(folder / name, part, LOGIN_ARROW)
    return str(folder)


def _shuffle_some(rows, seed=3):
    # Deliver a few rows late and a few twice.
    rnd = random.Random(seed)
    rows = list(rows)
    late = [rows.pop(rnd.randrange(len(rows))) for _ in range(15)]
    rows += late + [rows[rnd.randrange(len(rows))] for _ in range(10)]
    return rows


def test_hot_items_stream_bounds_with_late_rows(spark, tmp_path):
    # Made-up views over three hours; two rows arrive two hours late.
    rows = [(1, 100 + (i % 4), 1, "pv", BASE + dt.timedelta(minutes=i)) for i in range(180)]
    late = [(1, 999, 1, "pv", BASE + dt.timedelta(minutes=5)), (1, 999, 1, "pv", BASE + dt.timedelta(minutes=6))]
    ordered = rows[:170] + late + rows[170:]
    folder = tmp_path / "data"
    folder.mkdir()
    schema = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
    for k in range(4):
        part = ordered[k * 50:(k + 1) * 50]
        name = "user_behavior.parquet" if k == 0 else f"user_behavior_{k:03d}.parquet"
        _write_parquet(folder / name, part, BEHAVIOR_ARROW)
    got = spark_rows(stream_trending.hot_items_stream(spark, str(folder), work=str(tmp_path / "w"), max_files_per_trigger=1))
    full = spark_rows(trending.hot_items(spark.createDataFrame(ordered, schema)))
    on_time = spark_rows(trending.hot_items(spark.createDataFrame(rows, schema)))
    late_windows = {r[0] for r in full if r[1] == 999}
    assert {r for r in got if r[0] not in late_windows} == {r for r in full if r[0] not in late_windows}
    assert {r for r in got if r[0] in late_windows} == {r for r in on_time if r[0] in late_windows}


def test_each_micro_batch_is_computed_once(spark, tmp_path):
    # Made-up views; the accumulator counts how often the stream's rows are read.
    seen = spark.sparkContext.accumulator(0)
    sink = stream_trending._closed_slots_sink(str(tmp_path), "item_id", "1 hour", "5 minutes", 3)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    slots = spark.createDataFrame([(300_000_000 * i, 7, i) for i in range(1, 41)], "slot_end_us long, item_id long, cnt long")
    sink(slots.mapInArrow(counted, slots.schema), 0)
    assert seen.value == 40
    ranked = stream_trending.read_ranked(spark, f"{tmp_path}/ranked", "item_id").orderBy("window_end_ms").collect()
    assert [r.cnt for r in ranked] == [sum(range(max(1, i - 11), i + 1)) for i in range(1, 41)]


FEED_ARROW = pa.schema([("feed_partition", pa.int32()), ("feed_offset", pa.int64()), ("value", pa.string()),
                        ("broker_ts", pa.timestamp("us", tz="UTC"))])


def test_feed_stream_counts_each_message_once_across_batches_and_restart(spark, tmp_path):
    from logweave.plans import trending as batch_trending

    # Made-up feed messages: in-order views, some redelivered in later files, some malformed.
    t0 = int(BASE.timestamp())
    msgs = [(i % 3, i // 3, f"{i},{100 + i % 5},1,pv,{t0 + 37 * i}", BASE) for i in range(300)]
    msgs += [(0, 1000, "", BASE), (1, 1000, "1,item123,1,pv,5", BASE), (2, 1000, f"1,2,3,pv,{t0}000", BASE)]
    files = [msgs[:120], msgs[100:220] + msgs[5:9], msgs[220:] + msgs[150:152]]
    folder = tmp_path / "data"
    folder.mkdir()
    _write_parquet(folder / "behavior_feed.parquet", files[0], FEED_ARROW)
    work = str(tmp_path / "w")
    stream_trending.hot_items_feed_stream(spark, str(folder), work=work, max_files_per_trigger=1, end_of_input=False)
    for k, part in enumerate(files[1:], start=1):
        _write_parquet(folder / f"behavior_feed_{k:03d}.parquet", part, FEED_ARROW)
    got = spark_rows(stream_trending.hot_items_feed_stream(spark, str(folder), work=work, max_files_per_trigger=1))
    every = spark.createDataFrame([m for f in files for m in f], "feed_partition int, feed_offset long, value string, broker_ts timestamp")
    parsed = batch_trending.parsed_feed(every).where("error is null")
    want = spark_rows(trending.hot_items(parsed))
    assert got == want


def test_app_ingest_stream_restart_writes_each_line_once(spark, tmp_path):
    from logweave.operators import applog
    from logweave.streaming import applog as stream_applog

    # Made-up app log lines, some invalid.
    good = [f"{1772409600000 + i * 1000}|{{\"cm\":{{\"mid\":\"m{i}\"}},\"et\":[]}}" for i in range(40)]
    lines = good + ["", "123|{}", "1772409600000|oops"]
    schema = pa.schema([("value", pa.string())])
    folder = tmp_path / "data"
    folder.mkdir()
    _write_parquet(folder / "app_log_lines.parquet", [(v,) for v in lines[:20]], schema)
    work = str(tmp_path / "w")
    stream_applog.app_log_ingest_stream(spark, str(folder), work=work)
    _write_parquet(folder / "app_log_lines_001.parquet", [(v,) for v in lines[20:]], schema)
    got = spark_rows(stream_applog.app_log_ingest_stream(spark, str(folder), work=work))
    want = spark_rows(applog.ingest(spark.createDataFrame([(v,) for v in lines], "value string")))
    assert got == want


def test_login_streams_keep_up_with_late_rows_repeats_and_a_restart(spark, tmp_path):
    # Made-up attempts; one that completes a burst arrives ten days late, one that breaks a pair an hour late.
    rows = [r for r in _shuffle_some(_made_up_logins(seed=21)) if r[0] != 3]
    late = BASE + dt.timedelta(days=10)
    rows[:0] = [(9001, 1, "a", "fail", BASE), (9002, 2, "a", "fail", BASE + dt.timedelta(seconds=3599)),
                (9003, 2, "a", "fail", BASE + dt.timedelta(seconds=3600, milliseconds=500))]
    rows += [(9010, 1, "b", "fail", late), (9004, 1, "a", "fail", BASE + dt.timedelta(seconds=1)),
             (9005, 2, "a", "success", BASE + dt.timedelta(seconds=3600)), (9010, 1, "b", "fail", late), (9011, 1, "b", "success", late)]
    folder = _logins_folder(spark, tmp_path, rows[:300], 2)
    guessed = lambda df: patterns.match_sequence(df, ["fail", "success"], 2)

    def guesses(spark, folder, work, max_files_per_trigger=1):
        stream = stream_table(spark, folder, "login_events", max_files_per_trigger)
        run_available(stream_patterns.sequence_query(stream, work, ["fail", "success"], 2))
        return stream_patterns.latest_results(spark, work, "last_ts")

    jobs = [(stream_patterns.login_fail_alerts_stream, patterns.failure_bursts),
            (stream_patterns.consecutive_login_failures_stream, patterns.consecutive_failures), (guesses, guessed)]
    for seen in (rows[:300], rows):
        if len(seen) > 300:
            _write_parquet(tmp_path / "data" / "login_events_009.parquet", rows[300:], LOGIN_ARROW)
        every = spark.createDataFrame(seen, LOGIN_SCHEMA)
        for number, (job, batch) in enumerate(jobs):
            got = job(spark, folder, work=str(tmp_path / f"w{number}"), max_files_per_trigger=1)
            assert spark_rows(got) == spark_rows(batch(every)) and got.count()
