"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.packing import TOKENIZER_FILE, pack
from logweave.llm.passages import drop_repeated_passages
from logweave.llm.pii import mask_documents
from logweave.llm.quality import keep_good
from logweave.llm.similar import keep_one_of_each
from logweave.session import new_work_dir
from logweave.sources.tables import read_table


def reject_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not compress as prose does."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the texts that also stand in other places."""
    return drop_repeated_passages(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of fixed length.

    Executors still hold memory of the stages before, so the word cache and the slices of text are kept small.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(docs, "doc_id", "text", tokenizer, kept_words=100_000, slice_bytes=1_000_000)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", reject_poor_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result to the shared work folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
