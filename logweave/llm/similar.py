"""Group documents whose word shingles overlap almost wholly.

All sets are ordered by how many texts hold each shingle, rarest first.  The
first shingle that two similar sets share then stands in the short prefix of
both, and if it is rare, it alone leads them to each other.  Sets with too few
rare shingles for a prefix extend it over their frequent ones, which are
indexed in combinations: dealt by hash into more parts than similar sets may
have differences, at least one part is equal in both.  Counts decide only
which candidates are compared: any counts that all tasks share give exact results.

Pairs found by rare shingles are first held against the parities of their
sets, which rule out nearly all that are not similar.  What is left forms
families, whose members are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.shingles import mix, shingle_set
from logweave.llm.tables import stored
from logweave.sources.tables import read_table

WORDS = 3
PERCENT = 90

#: When only one document of a group is kept, also copies with some new or changed sentences count as near.
KEEP_WORDS = 5
KEEP_PERCENT = 80

#: Texts are counted per hash of their shingles, in a table of fixed size (16 MB) that every task receives.
COUNTER_BITS = 22
SLICE = 1024

#: A shingle is frequent if its counter exceeds the usual one by this many texts and by five times the usual spread.
FREQUENT = 8

#: A family is compared in blocks of at most about this many sets and shingles.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 2_000_000

#: Shared shingles compared at once.
COLUMNS = 4096


def text_set(text: str | None, words: int) -> np.ndarray:
    return shingle_set(np.frombuffer((text or "").encode(), np.uint8), words)


def set_id(shingles: np.ndarray) -> int:
    """The same number for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def size_class(size: int, percent: int) -> int:
    """Classes grow by the greatest size ratio of similar sets, so similar sets are in one or in neighbours."""
    return int(np.ceil(np.log(size) / np.log(100 / percent) - 1e-9))


def combinations(shingles: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Hashes of combinations of some shingles of a set of ``size``, for its own size class and the next.

    There are more combinations than needed, so some may be empty; only sets with more empty
    ones than that list those too.
    """
    found, mixed = [], mix(shingles)
    own = size_class(size, percent)
    for sizes in (own, own + 1):
        largest = (100 / percent) ** sizes
        differences = int(2 * largest * (100 - percent) / (100 + percent) + 1e-6)
        spare = 1 + differences // 8 if differences else 0
        n = differences + 1 + spare
        part = (shingles % np.uint64(n)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sums = np.append(np.uint64(0), np.cumsum(mixed[order], dtype=np.uint64))
        cuts = np.searchsorted(part[order], np.arange(n + 1))
        filled = np.diff(cuts) > 0
        if (~filled).sum() > spare:
            filled[:] = True
        hashes = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(sizes << 32)))
        found.append(hashes[filled])
    return np.concatenate(found)


def parities(shingles: np.ndarray) -> bytes:
    """About one bit per shingle: whether an odd number of them falls on it."""
    bits = 1 << max(6, int(len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def may_be_similar(a: bytes, b: bytes, sizes: int, percent: int) -> bool:
    """False only if more shingles differ than similar sets of these sizes together may have.

    Every bit that differs stands for at least one shingle that is in one set only.
    """
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    folded = np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)
    return int(np.bitwise_count(folded ^ short).sum()) * (100 + percent) <= sizes * (100 - percent)


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def document_sets(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Size, number and parities of every row's shingle set: ``id, size, set, bits``; null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [text_set(text, words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([parities(s) if len(s) else None for s in sets], pa.binary())], ["id", "size", "set", "bits"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, size long, set long, bits binary")


def count_texts(docs: DataFrame, text_column: str, words: int) -> np.ndarray:
    """For every counter, how many texts hold a shingle that falls on it: never less than hold any one of them.

    Tasks count on their own; their tables are cut into slices and summed on the cluster.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(1 << COUNTER_BITS, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(counter(text_set(text.as_py(), words)))
                held += len(waiting[-1])
                if held > len(total):
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        slices = total.reshape(-1, SLICE)
        filled = np.flatnonzero(slices.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array([slices[i].tobytes() for i in filled], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[number] = total.get(number, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int64()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    counts = np.zeros((1 << COUNTER_BITS) // SLICE * SLICE, np.uint32).reshape(-1, SLICE)
    for row in docs.select(text_column).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        counts[row["slice"]] = np.minimum(np.frombuffer(row["counts"], np.int64), np.iinfo(np.uint32).max)
    return counts.ravel()


def index_entries(docs: DataFrame, text_column: str, words: int, percent: int) -> DataFrame:
    """What every set is found by: ``key, set, single``; keys are rare shingles or combinations of frequent ones."""
    counts = count_texts(docs, text_column, words)
    usual = float(np.median(counts))
    most = usual + 5 * usual ** 0.5 + FREQUENT
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def entries(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = sent.value[counter(shingles)]
        rare, missing = held <= most, len(shingles) * (100 - percent) // 100
        singles = shingles[rare][np.argsort(held[rare], kind="stable")[:missing + 1]]
        if len(singles) > missing:
            return singles, singles[:0]
        return singles, combinations(shingles[~rare], len(shingles), percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                shingles = text_set(text.as_py(), words)
                if len(shingles):
                    singles, combined = entries(shingles)
                    keys = np.concatenate([singles, combined]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(np.full(len(keys), set_id(shingles))),
                         pa.array(np.arange(len(keys)) < len(singles))], ["key", "set", "single"])

    return docs.select(text_column).mapInArrow(run, "key long, set long, single boolean")


def pairs_by_rare(entries: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that share a rare shingle and may be similar.

    A rare shingle stands in a bounded number of texts, so its list of sets is short.
    """
    lists = entries.where("single").select("key", "set").repartition("key").groupBy("key").agg(
        F.array_sort(F.collect_set("set")).alias("sets")).where(F.size("sets") > 1)
    pairs = lists.select("sets", F.posexplode("sets").alias("at", "a")).where(F.col("at") + 1 < F.size("sets")).select(
        "a", F.explode(F.slice("sets", F.col("at") + 2, F.size("sets"))).alias("b")).distinct()
    one, other = (holders.select(F.col("set").alias(c), F.col("size").alias(f"size_{c}"), F.col("bits").alias(f"bits_{c}"))
                  for c in "ab")
    near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    sized = pairs.join(one.hint("merge"), "a").join(other.hint("merge"), "b").where(near).select(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "bits_a", "bits_b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (3, 4, 2)), strict=True)
            kept = pa.array([may_be_similar(a, b, sizes, percent) for a, b, sizes in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(kept)

    return sized.mapInArrow(check, "a long, b long")


def pairs_by_combination(entries: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that join all sets with a common combination to the least of them."""
    rows = entries.where("not single").select("key", "set").distinct()
    shared = rows.groupBy("key").agg(F.min("set").alias("b"), F.max("set").alias("top")).where("b < top").select("key", "b")
    # Both sides grow with the documents, so neither is ever sent whole to every task.
    return rows.join(shared.hint("merge"), "key").where("set != b").select(F.col("set").alias("a"), "b").distinct()


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a bounded number of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join each group of similar sets: every set with the first of its group."""
    sizes = np.array([len(s) for s in sets])
    both = overlaps(sets)
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    label = np.full(len(sets), -1)
    for i in range(len(sets)):
        if label[i] < 0:
            label[i], edge = i, np.array([i])
            while len(edge):
                edge = np.flatnonzero(similar[edge].any(axis=0) & (label < 0))
                label[edge] = i
    return [(int(ids[i]), int(ids[k])) for i, k in enumerate(label) if i != k]


def family_links(docs: DataFrame, text_column: str, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links within families.  ``docs`` has an ``id``; ``families`` has ``id, set, family, blocks``.

    A large family is cut into blocks, and each pair of blocks is one group.
    """
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = families.withColumn("own", own).withColumn("other", other).where("blocks = 1 or own != other").select(
        "id", "set", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [text_set(text, words) for text in group["text"]]
        return pd.DataFrame(link_sets(group["set"].to_numpy(), sets, percent), columns=["a", "b"])

    texts = docs.select("id", F.col(text_column).alias("text"))
    return texts.join(pairs.hint("merge"), "id").groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")


def similar_groups(docs: DataFrame, id_column: str, text_column: str,
                   words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row its set size and the smallest id of its group: ``id, size, group``.

    Texts link when ``percent`` of their joint shingles are in both; groups are all texts reachable by
    links.  Texts with fewer words than a shingle have one shingle of them all.  Null and empty texts,
    and those without words, link with nothing.  Ids are meant to be unique.
    """
    sets = stored(document_sets(docs, id_column, text_column, words))
    holders = sets.where("set is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("bits").alias("bits"))
    entries = stored(index_entries(docs, text_column, words, percent))
    families = components(pairs_by_rare(entries, holders, percent).union(pairs_by_combination(entries)))
    families = families.union(families.select("root", "root")).distinct().toDF("set", "family")
    families = stored(families.join(holders.drop("bits"), "set"))
    blocks = families.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("long").alias("blocks"))
    texts = docs.select(F.col(id_column).alias("id"), text_column)
    groups = components(family_links(texts, text_column, families.join(blocks, "family"), words, percent))
    rooted = holders.select("set", "id").join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "id", F.coalesce("root", "set").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("group"))
    grouped = rooted.join(least, "root").select("set", "group")
    return sets.join(grouped, "set", "left").select("id", "size", F.coalesce("group", "id").alias("group"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of similar ones, with all its columns.

    Of rows that repeat an id and a text one stays.  Rows without an id cannot be told apart by it,
    so they are compared with nothing and stay.
    """
    named = docs.where("doc_id is not null")
    groups = similar_groups(named, "doc_id", "text", words=KEEP_WORDS, percent=KEEP_PERCENT)
    first = groups.where(F.col("id") == F.col("group")).select(F.col("id").alias("doc_id")).distinct()
    kept = named.join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.where("doc_id is null")).dropDuplicates(["doc_id", "text"])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies for every document."""
    return similar_groups(read_table(spark, data_dir, "documents"), "doc_id", "text").toDF(
        "doc_id", "n_shingles", "component_id")
