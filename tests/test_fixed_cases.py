"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweave.functions.text import is_decimal_text, is_digits, split_fields
from logweave.operators import applog, hierarchy, parsing, patterns, scores, streams, trending
from logweave.plans import applog as applog_jobs

UTC = dt.timezone.utc


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_split_fields_drops_trailing_empties_only(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("a||b||",)], "value string")
    got = [r[0] for r in df.select(split_fields(F.col("value"), r"\s").alias("t")).collect()]
    assert got[0] == ["", "a", "", "b"]
    assert got[1] == [""]
    assert got[2] == []
    pipes = df.select(split_fields(F.col("value"), r"\|").alias("t")).collect()[3][0]
    assert pipes == ["a", "", "b"]


def test_hot_items_by_hand(spark):
    noon = 1775044800  # 2026-04-01 12:00:00 UTC
    views = {41: [0, 1, 7], 52: [1, 2], 63: [3]}  # minutes past noon
    rows = [(9, item, 5, "pv", _ts(noon + 60 * m)) for item, minutes in views.items() for m in minutes]
    rows += [(9, 41, 5, "PV", _ts(noon)), (9, 41, 5, "cart", _ts(noon)), (9, 41, 5, None, _ts(noon)), (9, 41, 5, "pv", None)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    top = trending.hot_items(df).collect()
    # Twelve windows end by 13:00 and hold all three items; the one ending 13:05 holds only the view of 12:07.
    assert len(top) == 12 * 3 + 1
    first = sorted((r.rnk, r.item_id, r.cnt) for r in top if r.window_end_ms == (noon + 300) * 1000)
    assert first == [(1, 41, 2), (2, 52, 2), (3, 63, 1)]
    report = trending.hot_items_report(spark.createDataFrame(
        [((noon + 300) * 1000, 41, 2, 1), ((noon + 300) * 1000, 52, 2, 2)],
        "window_end_ms long, item_id long, cnt long, rnk int")).collect()[0].report
    assert report == ("=" * 41 + "\n时间：2026-04-01 12:05:00.0\n"
                      "No1:   商品ID=41   浏览量=2\nNo2:   商品ID=52   浏览量=2\n" + "=" * 40 + "\n\n")


def test_a_final_line_feed_counts(spark):
    df = spark.createDataFrame([("a|\n",), ("12\n",), ("1.5\n",)], "value string")
    got = df.select(split_fields(F.col("value"), r"\|"), is_digits("value"), is_decimal_text("value")).collect()
    assert got[0][0] == ["a", "\n"]
    assert not got[1][1] and not got[2][2]


def test_a_price_that_does_not_fit_is_an_error(spark):
    df = spark.createDataFrame([("u 10.0.0.1 c:p:" + "9" * 17,), ("u 10.0.0.1 c:p:9.50",)], "value string")
    got = {r.error: r.price for r in parsing.parse_order_log(df).collect()}
    assert got["price is too large"] is None and str(got[None]) == "9.50"


def _logins(spark, events):
    rows = [(i + 1, 7, f"10.0.0.{i}", kind, _ts(t)) for i, (kind, t) in enumerate(events)]
    return spark.createDataFrame(rows, "event_id long, user_id long, ip string, event_type string, ts timestamp")


def test_failure_bursts_cases(spark):
    cases = [
        ([("fail", 0), ("fail", 2)], [(1, 2)]),
        ([("fail", 0), ("success", 0.5), ("fail", 1)], [(1, 2)]),
        ([("fail", 0), ("fail", 1), ("fail", 2)], [(1, 3)]),
        ([("fail", 0), ("fail", 1), ("fail", 3), ("fail", 4)], [(1, 2)]),
        ([("fail", 0), ("FAIL", 1)], []),
    ]
    for events, want in cases:
        got = sorted((r.event_id, r.fail_count) for r in patterns.failure_bursts(_logins(spark, events)).collect())
        assert got == want, events


def test_consecutive_failure_cases(spark):
    cases = [
        ([("fail", 0), ("fail", 2)], []),
        ([("fail", 0), ("success", 0.5), ("fail", 1)], []),
        ([("fail", 0), ("fail", 1), ("fail", 2)], [(1, 2), (2, 3)]),
        ([("fail", 0), ("fail", 1), ("fail", 3), ("fail", 4)], [(1, 2), (3, 4)]),
    ]
    for events, want in cases:
        got = sorted((r.first_event_id, r.second_event_id)
                     for r in patterns.consecutive_failures(_logins(spark, events)).collect())
        assert got == want, events


def test_sequences_of_any_steps(spark):
    # Made-up attempts of one user, ids rising.
    events = [("fail", 0), ("fail", 0), ("fail", 1), ("success", 1), ("FAIL", 1.5), ("success", 2)]
    logins = _logins(spark, events)
    found = lambda steps, within: sorted(tuple(r.event_ids) for r in patterns.match_sequence(logins, steps, within).collect())
    ids = [r.event_id for r in logins.orderBy("event_id").collect()]
    assert found(["fail", "fail", "success"], 2) == [tuple(ids[1:4])]
    assert found(["fail"] * 3 + ["success"], 1) == [] and found(["fail"] * 3 + ["success"], 2) == [tuple(ids[:4])]
    assert found(["success"], 1) == [(ids[3],), (ids[5],)]
    pairs = {(r.first_event_id, r.second_event_id) for r in patterns.consecutive_failures(logins).collect()}
    assert set(found(["fail", "fail"], 2)) == pairs


def test_patterns_across_bucket_edges_match_unbucketed(spark):
    # Made-up bursts straddling the one-hour bucket edge, with a repeated delivery.
    events = [("fail", 3598.5), ("fail", 3599.9), ("fail", 3600.4), ("success", 3601), ("fail", 3601.2),
              ("fail", 3602.0), ("fail", 7199), ("fail", 7200.5)]
    df = _logins(spark, events)
    df = df.unionByName(df.limit(1))
    small = sorted(tuple(r) for r in patterns.failure_bursts(df, bucket_seconds=2).collect())
    large = sorted(tuple(r) for r in patterns.failure_bursts(df, bucket_seconds=86400).collect())
    assert small == large and small
    small = sorted(tuple(r) for r in patterns.consecutive_failures(df, bucket_seconds=2).collect())
    large = sorted(tuple(r) for r in patterns.consecutive_failures(df, bucket_seconds=86400).collect())
    assert small == large and small


def test_scores_examples(spark):
    rows = [(1, "C01", i + 1, 50, m, 50) for i, m in enumerate([90, 90, 80, 70, 70, 60])]
    rows += [(1, "C01", 7, 50, None, 50), (2, "C02", 8, 10, 10, None), (2, "C02", 9, 20, 20, 20)]
    df = spark.createDataFrame(rows, "departmentid int, classid string, studentid long, language int, math int, english int")
    ranks = sorted((r.studentid, r.rnk) for r in scores.top_by_subject(df).collect() if r.departmentid == 1)
    assert ranks == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 3)]
    tiles = sorted((r.studentid, r.tile) for r in scores.score_tiles(df).collect() if r.departmentid == 1)
    # Seven students: tiles of 2, 2, 1, 1, 1; the null score sorts last.
    assert tiles == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, 4), (7, 5)]
    top = sorted((r.departmentid, r.rnk, r.studentid, r.total) for r in scores.top_by_total(df).collect())
    assert top[-2:] == [(2, 1, 9, 60), (2, 2, 8, None)]


def test_class_stats_rounds_half_away_from_zero(spark):
    rows = [(1, "C", i, v, v, v) for i, v in enumerate([72, 72, 72, 72, 72, 72, 72, 73])]
    df = spark.createDataFrame(rows, "departmentid int, classid string, studentid long, language int, math int, english int")
    r = scores.class_stats(df).collect()[0]
    assert r.math_avg == 72.13 and r.math_sum == 577


def test_app_log_cases(spark):
    t = "1577808106052"
    j = '{"cm":{"mid":"m1"},"et":[]}'
    # Made-up log lines, some deliberately malformed.
    lines = [f"{t}|{j}", f"{t}|{j}|", f"{t}|{j}|x", f"123|{j}", f"{t}|{{oops}}", f'{t}|{{"et":[]}}',
             f'{t}|{{"cm":{{"mid":"m1"}}}}', f'{t}|{{"cm":{{"mid":"a|b"}}}}', f"{t}|", j]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.value: (r.strict_valid, r.lenient_valid) for r in applog.validity(df).collect()}
    assert [got[v] for v in lines] == [(True, True), (True, True), (True, True), (False, True), (True, True),
                                       (True, True), (True, True), (False, True), (False, False), (False, False)]
    text = {r.value: r.fields for r in applog.base_fields_text(df, "mid,uid").collect()}
    assert [text[v] for v in lines] == [f"m1\t\t[]\t{t}\t", f"m1\t\t[]\t{t}\t", "", "m1\t\t[]\t123\t", "", "",
                                        "m1\t\t", "", "", ""]


def test_event_expansion_skips_non_objects(spark):
    line = '1577808106052|{"cm":{"mid":"m1"},"et":[{"en":"a"},3,"{\\"en\\":\\"q\\"}",{"z":1},{"en":"b","kv":{"id":"7"}}]}'
    df = spark.createDataFrame([(line,), ("1577808106052|{\"cm\":{},\"et\":[]}",)], "value string")
    ev = applog.events(df).collect()
    assert [r.event_name for r in ev] == ["a", "b"]


def test_typed_event_table_int_fields(spark):
    ev = spark.createDataFrame(
        [("m", "u", 1, "praise", '{"ett":"5","en":"praise","kv":{"id":"-12","userid":3,"target_id":"1.5","type":" 4"}}')],
        "mid string, uid string, server_time long, event_name string, event_json string")
    r = applog.event_table(ev, "praise").collect()[0]
    assert (r.ett, r.id, r.userid, r.target_id, r.type, r.add_time) == ("5", -12, 3, None, None, None)


def test_pack_round_trip(spark):
    lines = ['1577808106052|{"ap":"app","cm":{"mid":"m1","uid":"u1"},"et":[{"ett":"1","en":"a","kv":{"x":"1"}},3,'
             '{"ett":"2","en":"b","kv":{}}]}',
             '1577808106053|{"ap":"app","cm":{"mid":"m2"},"et":[5]}']
    df = spark.createDataFrame([(v,) for v in lines], "value string").withColumn("_line_id", F.monotonically_increasing_id())
    packed = applog.pack_app_log(applog.events(df, keep_envelope=True))
    again = applog.events(packed).select("mid", "uid", "server_time", "event_name", "event_json").collect()
    first = applog.events(df).select("mid", "uid", "server_time", "event_name", "event_json").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first)) and len(first) == 2
    assert applog.validity(packed).where("not strict_valid").count() == 0


def test_words_and_numbers(spark):
    df = spark.createDataFrame([("Hi,hi hi! café 数据",)], "value string")
    assert sorted(map(tuple, streams.word_count(df).collect())) == [("Hi", 1), ("caf", 1), ("hi", 2)]
    nums = spark.createDataFrame([(v, _ts(v)) for v in range(6)], "value long, ts timestamp")
    sums = [r.total for r in streams.tumbling_sum(nums).orderBy("window_start").collect()]
    assert sums == [1, 5, 9]
    assert [r.total for r in streams.tumbling_sum(streams.keep_even(nums)).orderBy("window_start").collect()] == [0, 2, 4]
    assert [r.total for r in streams.tumbling_sum(streams.union_streams(nums, nums)).orderBy("window_start").collect()] == [2, 10, 18]


def _cells(spark, puts):
    return spark.createDataFrame([(k, f, q, v, 1) for k, f, q, v in puts],
                                 "row_key string, family string, qualifier string, value string, version long")


def _department(key, name, parent=None, **children):
    puts = [(key, "deptinfo", "dname", name)] + [(key, "childdeptinfo", k.lstrip("k"), v) for k, v in children.items()]
    return puts + ([(key, "deptinfo", "super", parent)] if parent else [])


HARBOUR = [
    *_department("1_10", "harbour", k2_20="cranes", k2_30="ships"),
    *_department("2_20", "cranes", "1_10", k3_21="north crane", k3_29="gone"),
    *_department("2_30", "ships", "1_10", k3_31="ferry", k3_32="tug", k3_33="barge"),
    *_department("3_21", "north crane", "2_20"),
    *_department("3_31", "ferry", "2_30"),
    *_department("3_32", "tug", "2_30", k4_40="crew"),
    *_department("3_33", "barge", "2_30"),
    *_department("4_40", "crew", "3_32"),
]


def test_hierarchy_report_by_hand(spark):
    rows = hierarchy.rows(hierarchy.merge_cells(_cells(spark, HARBOUR)))
    rep = {r.row_key: (r.node_id, r.name, r.parent_name, r.children) for r in hierarchy.hierarchy_report(rows).collect()}
    assert rep["1_10"] == ("10", "harbour", "无", "cranes,ships")
    assert rep["2_20"] == ("20", "cranes", "harbour", "north crane")
    assert rep["2_30"] == ("30", "ships", "harbour", "ferry,tug,barge")
    assert rep["4_40"] == ("40", "crew", "tug", "无")
    assert len(rep) == 8


def test_move_subtree_rekeys_and_rejects(spark):
    current = hierarchy.merge_cells(_cells(spark, HARBOUR))
    # The second move would put the ships below their own crane, the third names no department.
    moves = spark.createDataFrame([(1, "2_20", "3_31"), (2, "2_30", "5_21"), (3, "9_99", "1_10")],
                                  "move_id long, row_key string, new_parent_key string")
    start, final, log = hierarchy.move_subtrees(hierarchy.rows(current), moves)
    assert {r.row_key: r.parent_key for r in final.collect()} == {
        "1_10": None, "2_30": "1_10", "3_31": "2_30", "3_32": "2_30", "3_33": "2_30", "4_40": "3_32",
        "4_20": "3_31", "5_21": "4_20"}
    assert [r.status for r in log.orderBy("move_id").collect()] == ["applied", "rejected", "rejected"]
    cells = hierarchy.rekeyed_cells(current, start, final)
    report = {r.row_key: (r.name, r.parent_name, r.children)
              for r in hierarchy.hierarchy_report(hierarchy.rows(cells)).collect()}
    assert report["1_10"] == ("harbour", "无", "ships")
    assert report["3_31"] == ("ferry", "ships", "cranes")
    assert report["4_20"] == ("cranes", "ferry", "north crane")
    assert report["5_21"] == ("north crane", "cranes", "无")


def test_move_rejects_taken_key(spark):
    puts = HARBOUR + _department("3_20", "spare", "2_30")
    rows = hierarchy.rows(hierarchy.merge_cells(_cells(spark, puts)))
    moves = spark.createDataFrame([(1, "3_20", "1_10")], "move_id long, row_key string, new_parent_key string")
    _, final, log = hierarchy.move_subtrees(rows, moves)
    assert log.collect()[0].status == "rejected"
    assert "3_20" in {r.row_key for r in final.collect()}


def test_read_tokens_and_tap(spark, tmp_path):
    from pyspark.sql import Observation

    from logweave.sources.tables import read_tokens

    path = tmp_path / "lines.txt"
    path.write_text("2019-08-06 1 55.6\n\na  b \n")
    got = [r.value for r in read_tokens(spark, str(path)).collect()]
    assert got == [["2019-08-06", "1", "55.6"], [""], ["a", "", "b"]]
    obs = Observation("seen")
    df = spark.createDataFrame([(i,) for i in range(5)], "value long").observe(obs, F.count(F.lit(1)).alias("rows"))
    assert streams.keep_even(df).count() == 3 and obs.get["rows"] == 5
    assert streams.tap(df, "tapped").count() == 5


def test_tree_walk_leaves_cycles_null(spark):
    puts = [("1_01", "deptinfo", "dname", "root"),
            ("2_02", "deptinfo", "dname", "a"), ("2_02", "deptinfo", "super", "1_01"),
            ("3_03", "deptinfo", "dname", "b"), ("3_03", "deptinfo", "super", "3_04"),
            ("3_04", "deptinfo", "dname", "c"), ("3_04", "deptinfo", "super", "3_03"),
            ("4_05", "deptinfo", "super", "3_04"),
            ("2_06", "deptinfo", "dname", "d"), ("2_06", "deptinfo", "super", "root")]
    node_table = hierarchy.nodes(hierarchy.rows(hierarchy.merge_cells(_cells(spark, puts))))
    sizes = {r.row_key: (r.descendants, r.depth) for r in hierarchy.subtree_sizes(node_table).collect()}
    assert sizes == {"1_01": (1, 1), "2_02": (0, 2), "3_03": (None, None), "3_04": (None, None),
                     "4_05": (None, None), "2_06": (0, 1)}
    paths = {r.row_key: (r.root_key, r.path) for r in hierarchy.paths(node_table).collect()}
    assert paths["2_02"] == ("1_01", "root/a") and paths["4_05"] == (None, None)
    assert paths["2_06"] == ("2_06", "d")


def test_sql_over_dataframes_matches_the_job(spark, data_root):
    """Spark SQL over DataFrames (no temp views) gives the same per-department top 3."""
    from logweave.plans import scores as score_jobs

    data_dir = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{data_dir}/student_scores.parquet")
    sql = spark.sql(
        """SELECT departmentid, rnk, studentid, classid, total FROM (
             SELECT *, row_number() OVER (PARTITION BY departmentid
                                          ORDER BY total DESC NULLS LAST, studentid) AS rnk
             FROM (SELECT *, language + math + english AS total FROM {scores}))
           WHERE rnk <= 3""", scores=table)
    assert sorted(map(tuple, sql.collect())) == sorted(map(tuple, score_jobs.top_by_total(spark, data_dir).collect()))


def test_all_event_tables_from_one_parse(spark, data_root, tmp_path):
    from logweave.plans import applog as app_jobs

    data_dir = f"{data_root}/odd"
    paths = app_jobs.write_event_tables(spark, data_dir, str(tmp_path / "tables"))
    for name in ("comment", "error", "start"):
        one = sorted(map(tuple, spark.read.parquet(paths[name]).collect()))
        alone = sorted(map(tuple, app_jobs.event_table(spark, data_dir, name).collect()))
        assert one == alone and one


def test_publish_snapshot_creates_then_repoints_the_table(spark, tmp_path):
    from logweave.sources.sinks import publish_snapshot

    first = spark.createDataFrame([("1_01", "deptinfo", "dname", "ceo", 1)],
                                  "row_key string, family string, qualifier string, value string, version long")
    publish_snapshot(first, "cells_snapshot_test", str(tmp_path / "v1"))
    assert spark.catalog.tableExists("cells_snapshot_test")
    second = first.unionByName(first.withColumn("row_key", F.lit("2_02")))
    publish_snapshot(second, "cells_snapshot_test", str(tmp_path / "v2"))
    assert spark.table("cells_snapshot_test").count() == 2
    assert spark.read.parquet(str(tmp_path / "v1")).count() == 1


def test_app_log_values_keep_their_spelling(spark, tmp_path):
    # Made-up lines: odd numbers, a repeated key, text after the object, line ends inside the line, an empty name.
    head = "1772409600000|"
    lines = [head + body for body in (
        '{"cm":{"mid":1.50,"uid":1e3,"vc":"2.50","vn":{"a":[1.0,"3"]}},"et":[{"en":"praise","kv":{"id":3.0,"userid":3,"type":"4"}},{"en":""}]}',
        '{"cm":{"mid":"a","mid":"b"}}', '{"cm":{"mid":"a"}}{"x":1}', '{"cm":{"mid":"a"}},{}', '{"cm":{"mid":01}}', '{"cm":{}\r\n}\r')]
    pq.write_table(pa.table({"value": lines}), tmp_path / "app_log_lines.parquet")
    found = [tuple(r)[:4] for r in applog.base_fields(spark.read.parquet(str(tmp_path))).collect()]
    assert sorted(found) == [("", "", "", ""), ("1.50", "1e3", "2.50", '{"a":[1.0,"3"]}'), ("b", "", "", "")]
    row = applog_jobs.event_table(spark, str(tmp_path), "praise").first()
    assert (row.mid, row.id, row.userid, row.type) == ("1.50", None, 3, 4)
    assert sorted(r.event_name for r in applog_jobs.app_log_events(spark, str(tmp_path)).collect()) == ["", "praise"]
    assert sorted(r.value for r in applog_jobs.app_log_ingest(spark, str(tmp_path)).collect()) == sorted(lines)
