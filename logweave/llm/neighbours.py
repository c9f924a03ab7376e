"""Nearest vectors by cosine with a hierarchical k-means tree, searched best bin first.

A tree of cluster centres is trained on a bounded sample, then every vector
is put into its leaf.  A query visits leaves in the order of a priority queue
over the tree's branches, nearest centre first, and as many leaves as the
sample showed to be needed for the wished recall.  Vectors without clear
clusters need a large share of all leaves; leaves are then made larger, so
that a query is sent to a bounded number of them.  Leaves are cut into
blocks, so that a leaf with very many vectors is searched by many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.session import cut_lineage
from logweave.sources.tables import read_table

#: The tree and the number of leaves to visit are fitted on at most this many vectors.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97

BRANCHES = 8
LEAF_ROWS = 256
#: Leaves grow until no query needs to visit more of them than this.
MOST_VISITS = 64
#: A block holds vectors of about this many numbers in all.
BLOCK_NUMBERS = 1 << 22
ROUNDS = 8


class Node(NamedTuple):
    centres: np.ndarray
    #: Per centre a node, or the number of a leaf.
    children: list


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(vectors: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres on the unit sphere and each vector's centre; empty clusters are left out."""
    centres = vectors[random.choice(len(vectors), k, replace=False)]
    for _ in range(ROUNDS):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centres = unit(sums)
    return centres, np.argmax(vectors @ centres.T, axis=1)


class Tree:
    """Centres of clusters within clusters, down to leaves of about ``leaf_rows`` sampled vectors."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.leaves = 0
        self.leaf_rows = leaf_rows
        self.random = np.random.default_rng(7)
        self.root = self._grow(sample)

    def _grow(self, vectors: np.ndarray) -> Node | int:
        if len(vectors) > max(self.leaf_rows, BRANCHES):
            centres, own = k_means(vectors, BRANCHES, self.random)
            if np.bincount(own).max() < len(vectors):
                kept = np.unique(own)
                return Node(centres[kept], [self._grow(vectors[own == c]) for c in kept])
        self.leaves += 1
        return self.leaves - 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest centre at every node."""
        leaf = np.zeros(len(vectors), np.int64)
        todo = [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaf[rows] = node
                continue
            own = np.argmax(vectors[rows] @ node.centres.T, axis=1)
            todo += [(child, rows[own == i]) for i, child in enumerate(node.children) if (own == i).any()]
        return leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves by the nearness of the best branch not yet followed."""
        queue = [(-1.0, 0, self.root)]
        pushed = 1
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for nearness, child in zip((node.centres @ query).tolist(), node.children, strict=True):
                heapq.heappush(queue, (-nearness, pushed, child))
                pushed += 1


def calibrate(tree: Tree, sample: np.ndarray, k: int) -> int:
    """Leaves to visit so that queries from the sample find TARGET_RECALL of their k nearest in it."""
    leaf = tree.assign(sample)
    queries = sample[:CALIBRATION_QUERIES]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.arange(len(queries))] = -2
    needed = []
    for query, row in zip(queries, near, strict=True):
        turn = {found: n for n, found in enumerate(tree.visit(query), 1)}
        needed += [turn[leaf[i]] for i in np.argsort(-row)[:k]]
    return int(np.ceil(np.quantile(needed, TARGET_RECALL))) if needed else 1


def fit(sample: np.ndarray, leaf_rows: int, k: int) -> tuple[Tree, int]:
    """The tree with the smallest leaves that needs at most MOST_VISITS of them, and how many it needs."""
    while True:
        tree = Tree(sample, leaf_rows)
        visits = calibrate(tree, sample, k)
        if visits <= MOST_VISITS:
            return tree, visits
        leaf_rows *= 2


def usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with a finite vector that is not zero, as ``id, vector`` in double precision."""
    vector = F.col(vector_column).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.where(F.col(vector_column).isNotNull()).select(F.col(id_column).alias("id"), vector.alias("vector"), odd.alias("odd"))
    return rows.where(~F.col("odd") & F.exists("vector", lambda x: x != 0)).select("id", "vector")


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(df: DataFrame, id_column: str, vector_column: str, is_query: str, k: int) -> DataFrame:
    """For every row where ``is_query`` holds (an expression over ``id``), its k nearest other rows.

    Returns ``query_id, rank, id, score``: the cosine in double precision, ties by smaller id.  Rows
    whose vector is null, zero or has null or infinite parts take no part.  With fewer than k other
    rows all are returned; an empty table gives an empty result.
    """
    spark, rows = df.sparkSession, usable(df, id_column, vector_column)
    id_kind = rows.schema["id"].dataType.simpleString()
    total = rows.count()
    picked = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow().column(0).combine_chunks()
    sample = unit(_matrix(picked)) if len(picked) else np.zeros((0, 1))
    tree, visits = fit(sample, max(8, LEAF_ROWS * len(sample) // max(total, 1)), k)
    shared = spark.sparkContext.broadcast(tree)

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.assign(unit(_matrix(batch.column(1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "vector", "leaf"])

    placed = cut_lineage(rows.mapInArrow(to_leaf, f"id {id_kind}, vector array<double>, leaf long"))
    sizes = np.zeros(tree.leaves, np.int64)
    for found in placed.groupBy("leaf").count().collect():  # one row per leaf; the sample bounds their number
        sizes[found["leaf"]] = found["count"]
    blocks = np.maximum(1, -(-sizes * sample.shape[1] // BLOCK_NUMBERS))

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, leaf, block = [], [], []
            for i, query in enumerate(unit(_matrix(batch.column(1)))):
                seen = met = 0
                for found in shared.value.visit(query):
                    index += [i] * int(blocks[found])
                    leaf += [found] * int(blocks[found])
                    block += range(int(blocks[found]))
                    seen, met = seen + 1, met + sizes[found]
                    if seen >= visits and met > k:
                        break
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(index, pa.int64())) for c in batch.columns[:2]),
                                              pa.array(leaf, pa.int64()), pa.array(block, pa.int64())],
                                             ["id", "vector", "leaf", "block"])

    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            ids, vectors = points["id"].to_numpy(), np.stack(points["vector"])
            norms, units = np.sqrt((vectors * vectors).sum(axis=1)), unit(vectors)
            for query_id, query in zip(queries["id"], queries["vector"], strict=True):
                rough = np.where(ids == query_id, -2.0, units @ (query / np.linalg.norm(query)))
                least = np.partition(rough, -k)[-k] if len(rough) > k else -1.5
                at = np.flatnonzero(rough >= max(least, -1.5) - 1e-12)
                exact = (vectors[at] * query).sum(axis=1) / (norms[at] * np.sqrt((query * query).sum()))
                found += [(query_id, ids[at[i]], exact[i]) for i in np.lexsort((ids[at], -exact))[:k]]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    block = F.pmod(F.xxhash64("id"), F.get(F.lit(blocks.tolist()), F.col("leaf").cast("int"))) if total else F.lit(0)
    points = placed.withColumn("block", block.cast("long"))
    queries = placed.where(is_query).mapInArrow(to_visits, f"id {id_kind}, vector array<double>, leaf long, block long")
    found = points.groupBy("leaf", "block").cogroup(queries.groupBy("leaf", "block")).applyInPandas(
        search, f"query_id {id_kind}, id {id_kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    found = nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "id % 50 = 0", 5)
    return found.withColumnRenamed("id", "vec_id")
