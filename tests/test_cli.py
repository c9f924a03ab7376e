"""The command line runs a named job and writes its result."""

import pytest

from logweave.__main__ import resolve
from logweave.plans import trending
from logweave.streaming import patterns


def test_resolve_names():
    assert resolve("trending.hot_items") is trending.hot_items
    assert resolve("streaming.patterns.login_fail_alerts_stream") is patterns.login_fail_alerts_stream
    with pytest.raises(SystemExit):
        resolve("trending.no_such_job")
    with pytest.raises(SystemExit):
        resolve("hot_items")


def test_job_writes_parquet(spark, data_root, tmp_path):
    job = resolve("scores.class_totals")
    out = str(tmp_path / "out")
    job(spark, f"{data_root}/sf0.001").write.parquet(out)
    assert spark.read.parquet(out).count() == job(spark, f"{data_root}/sf0.001").count()
