"""Merkle trees against a plain model; proofs of altered copies; odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from logweave.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_text string, tree string, digest int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def tree(nodes):
    """The top of a tree and every leaf's steps up: digests before and after it among its parent's children."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(steps):
            first = at[i] // 16 * 16
            way.append((nodes[first:at[i]], nodes[at[i] + 1:first + 16]))
            at[i] //= 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], steps


def model(rows):
    sources, found = {}, []
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    groups = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        groups.append((members, *tree([leaf(r, r[4]) for r in members])))
    root, above = tree([top for _, top, _ in groups])
    for (members, top, ways), up in zip(groups, above, strict=True):
        for row, way in zip(members, ways, strict=True):
            folded = leaf(row, row[5])
            for left, right in way + up:
                folded = digest(*left, folded, *right)
            proof = digest(*(d for left, right in way + up for d in left + right))
            found.append((row[0], leaf(row, row[4]), top, root, proof, folded, folded == root))
    return sorted(found, key=str)


def rows_of(count, source):
    return [(i, source(i), "en", i % 7 or None, f"text é {i}", f"text é {i}" if i % 3 else "altered", "own", 1) for i in range(count)]


@pytest.mark.parametrize("rows", [
    rows_of(700, lambda i: None if i % 50 == 0 else "big" if i % 3 else f"s{i % 40}"),
    rows_of(256, lambda i: "one"), rows_of(1, lambda i: None), rows_of(17, str),
    [(None, "", None, None, None, None, "t", 2)] * 40 + [(2, None, "", 0, "", "", "t", 2)] * 2, []])
def test_proofs_equal_the_model(spark, rows):
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), "received_text")
    assert sorted(map(tuple, found.collect()), key=str) == (model(rows) if rows else [])


def test_a_proof_needs_no_other_rows(spark):
    docs = spark.createDataFrame(rows_of(100, lambda i: f"s{i % 3}"), SCHEMA)
    fields = [F.col("doc_id"), F.col("text")]
    row = manifest.prove(docs, "doc_id", "source", fields, fields).where("id = 42").first()
    here = row.leaf
    for step in row.path:
        here = digest(step.left, here, step.right)
    assert here == row.root
