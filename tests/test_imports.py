"""Import of made-up text logs."""

from logweave.plans.imports import FORMATS, import_logs


def test_lines_are_typed_or_quarantined_unchanged(spark, tmp_path):
    texts = {"order": b"U1 10.0.0.1 tea:green:2.50\r\nbad line\r\rU2 10.0.0.2 tea:black:3\x0b\nU3 10.0.0.3 tea:black:3",
             "login": b"2026-03-02 7\n2026/03/02 7\n", "payment": b""}
    for log, text in texts.items():
        (tmp_path / log).write_bytes(text)
    out = str(tmp_path / "out")
    counts = import_logs(spark, {log: str(tmp_path / log) for log in texts}, out)
    assert sorted(map(tuple, counts.collect())) == [("login", 2, 1, 1), ("order", 5, 2, 3), ("payment", 0, 0, 0)]
    orders = spark.read.parquet(f"{out}/order")
    assert sorted(r.user_id for r in orders.where("accepted = 'true'").select(*FORMATS["order"][1]).collect()) == ["U1", "U3"]
    rejected = orders.where("accepted = 'false'").select("log", "value").collect()
    assert sorted(map(tuple, rejected)) == [("order", ""), ("order", "U2 10.0.0.2 tea:black:3\x0b"), ("order", "bad line")]
