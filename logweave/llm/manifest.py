"""Prove of every row that it belongs to a dataset with a known root digest.

The rows of each group are the leaves of a Merkle tree, up to 16 nodes to a
parent; the tops of the groups' trees are the leaves of a last tree, whose
top is the root.  The trees are stored as records from a node's digest to its
children's digests.  A leaf's rank in its group, written in base 16, says
which child to take at each step down from the root.  The children not taken
are the leaf's proof: with them anyone can fold a copy of the row back to the
root, without the other rows.

Leaves of one parent share their way down, so each parent is visited once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import group_name, stored

#: Children of a node: 2 ** BITS.
BITS = 4

STEP = "struct<left:string,right:string>"


class Tree(NamedTuple):
    """``levels[n]`` holds the nodes ``n`` steps above the leaves; ``tops`` one row per tree."""

    levels: list[DataFrame]
    tops: DataFrame


def leaf_digest(fields: Iterable[Column]) -> Column:
    """SHA-256 of all fields: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds each leaf's ``rank`` in its tree, from 0, and the tree's ``size``.

    All rows are sorted over the cluster; only counts per tree and partition are summed up in
    one place, so a tree may hold most of the rows.
    """
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    counts = rows.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return (rows.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def grow(leaves: DataFrame) -> Tree:
    """Build all trees from ``tree, rank, size, digest``, one level a step, and store their records."""
    levels = [leaves.select("tree", "rank", "size", "digest")]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        runs = levels[-1].where("size > 1").groupBy(
            "tree", F.shiftright("rank", BITS).alias("rank"), F.shiftright(F.col("size") - 1, BITS).alias("size"))
        children = F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest")
        levels.append(stored(runs.agg(children.alias("children"))
                             .withColumn("size", F.col("size") + 1)
                             .withColumn("digest", F.sha2(joined(F.col("children")), 256))))
        widest = (widest - 1 >> BITS) + 1
    tops = [level.where("size = 1").select("tree", "digest", F.lit(n).alias("height")) for n, level in enumerate(levels)]
    return Tree(levels, reduce(DataFrame.union, tops))


def step(children: Column, taken: Column) -> Column:
    """The digests left and right of the child taken, each joined to one text."""
    return F.struct(joined(F.slice(children, F.lit(1), taken)).alias("left"),
                    joined(F.slice(children, taken + 2, F.size(children))).alias("right"))


def descend(tree: Tree, starts: DataFrame) -> DataFrame:
    """Every lowest parent with the steps from the root to it: ``tree, run, children, path``.

    ``starts`` has the steps from the root to each tree's top: ``tree, path``.  A tree of one
    leaf has no parent; its row has null children.
    """
    waiting = tree.tops.join(starts, "tree").withColumn("rank", F.lit(0).cast("long"))
    found = [waiting.where("height = 0").select(
        "tree", F.col("rank").alias("run"), F.lit(None).cast("array<string>").alias("children"), "path")]
    if len(tree.levels) == 1:
        return found[0]
    here = waiting.where(F.col("height") == len(tree.levels) - 1)
    for height in range(len(tree.levels) - 1, 0, -1):
        records = tree.levels[height].select("digest", "children").dropDuplicates(["digest"])
        here = here.select("tree", "rank", "digest", "path").join(records, "digest")
        if height > 1:
            below = here.select("tree", "rank", "path", F.col("children").alias("all"), F.posexplode("children").alias("taken", "digest"))
            here = stored(below.select(
                "tree", (F.shiftleft("rank", BITS) + F.col("taken")).alias("rank"), "digest",
                F.array_append("path", step(F.col("all"), F.col("taken"))).alias("path")).unionByName(
                    waiting.where(F.col("height") == height - 1).select("tree", "rank", "digest", "path")))
    return found[0].union(here.select("tree", F.col("rank").alias("run"), "children", "path"))


def proofs(leaves: DataFrame, tree: Tree, starts: DataFrame) -> DataFrame:
    """Adds to each leaf its ``path``: the digests beside the way, from the root down to the leaf."""
    runs = descend(tree, starts)
    taken = F.col("rank").bitwiseAND((1 << BITS) - 1).cast("int")
    last = F.when(F.col("children").isNotNull(), F.array(step(F.col("children"), taken))).otherwise(
        F.array().cast(f"array<{STEP}>"))
    return (leaves.withColumn("run", F.shiftright("rank", BITS)).join(runs, ["tree", "run"])
            .withColumn("path", F.concat("path", last)).drop("run", "children"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def prove(rows: DataFrame, row_id: str, group: str, fields: Iterable[Column], copy: Iterable[Column]) -> DataFrame:
    """``id, leaf, copy, subroot, root, path`` for every row, repeated ones included; paths lead up from the leaf.

    ``fields`` are what a leaf covers, ``copy`` the same fields as somebody received them.  The groups are
    ordered by name, a null group first; the rows of a group by id, nulls first, equal ids by digest.  Other
    columns are ignored, whatever their names.  An empty table gives no rows.
    """
    leaves = ranked(stored(rows.select(
        group_name(group).alias("tree"), F.col(row_id).alias("id"),
        leaf_digest(fields).alias("digest"), leaf_digest(copy).alias("copy"))), "id", "digest")
    groups = grow(leaves)
    tops = ranked(groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    whole = grow(tops)
    nowhere = whole.tops.select("tree", F.array().cast(f"array<{STEP}>").alias("path"))
    starts = stored(proofs(tops, whole, nowhere).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path"))
    root = whole.tops.select(F.col("digest").alias("root"))
    found = proofs(leaves, groups, starts.select("tree", "path")).join(starts.select("tree", "subroot"), "tree")
    top = root.first()
    return found.select("id", F.col("digest").alias("leaf"), "copy", "subroot",
                        F.lit(top["root"] if top else None).cast("string").alias("root"), F.reverse("path").alias("path"))


def verify_documents(docs: DataFrame, received: str) -> DataFrame:
    """Check the received text of every document against the root of ``docs``.

    ``proof_sha256`` digests the proof; ``folded_root`` is the root that the received copy leads to.
    """
    def fields(text: str) -> list[Column]:
        return [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)]

    found = prove(docs, "doc_id", "source", fields("text"), fields(received))
    beside = F.transform("path", lambda s: F.concat(s["left"], s["right"]))
    folded = found.withColumn("folded_root", fold(F.col("copy"), F.col("path")))
    return folded.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(joined(beside), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
