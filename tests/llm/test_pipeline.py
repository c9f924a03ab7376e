"""The corpus pipeline on the odd tables, and its stages on repeated rows, null ids and clashing columns."""

import random

import pytest

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, _key int, _found int, spans int"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_lose_no_text(spark, stage):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("aeioutnsrhld", k=rng.randint(2, 9))) for _ in range(120)) + "."
    rows = [(i, text, "en", "s", len(text), "own", 1, 2, 3) for i, text in ((i, prose()) for i in (1, 2, None, None))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))
    assert stage(spark, docs.where("false"), "").count() == 0


def test_cutting_passages_takes_one_python_worker_a_task(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    plan = corpus_pipeline.cut_repeated_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_repeated_row_keeps_its_text(spark):
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("aeioutnsrhld", k=6)) for _ in range(150))
    docs = spark.createDataFrame([(1, text, "en", "s", 9, "", 0, 0, 0)] * 2, SCHEMA)
    once = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert [r.text for r in corpus_pipeline.cut_repeated_passages(spark, once, "").collect()] == [text]
