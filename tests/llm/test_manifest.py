"""Digest trees agree with a plain version, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import FANOUT, proof_digest, proved_rows

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of some nodes and, for each, what stands before and after it per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = nodes[k - k % FANOUT:k - k % FANOUT + FANOUT]
            path.append(("".join(run[:k % FANOUT]), "".join(run[k % FANOUT + 1:])))
        nodes = [digest("".join(nodes[k:k + FANOUT])) for k in range(0, len(nodes), FANOUT)]
        at = [k // FANOUT for k in at]
    return nodes[0], paths


@pytest.mark.parametrize("sources", [["one"], [None, "", "a", "é", "Z", *(f"s{i}" for i in range(20))]])
def test_digests_and_proofs(spark, sources):
    draw = random.Random(3)
    rows = [(i, draw.choice(sources[:1] * 9 + sources), draw.choice([None, "", "é\n", f"Text {i}"]), "x") for i in draw.sample(range(9999), 600)]
    rows += [rows[0], rows[0], (None, sources[0], "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, group string").withColumn("told", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = proved_rows(docs, FIELDS, "source", "doc_id", {"text": "told"}).withColumn("proof", proof_digest(F.col("path"))).collect()
    groups = {}
    for r in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0])):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda s: b"" if s is None else b"=" + s.encode())
    trees = {s: tree([leaf(r[:3]) for r in groups[s]]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    want = []
    for s, beyond in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            told = r[2].lower() if r[0] is not None and r[0] % 3 == 0 and r[2] else r[2]
            node = leaf((r[0], r[1], told))
            for before, after in path + beyond:
                node = digest(before + node + after)
            want.append((r[0], leaf(r[:3]), trees[s][0], root, digest("".join(a + b for a, b in path + beyond)), node, told == r[2]))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) for r in got), key=str) == sorted(want, key=str)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "only")], "doc_id long, source string, text string")
    (row,) = proved_rows(docs, FIELDS, "source", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == leaf((1, "s", "only")) and row.verified and row.path == []
    assert proved_rows(docs.limit(0), FIELDS, "source", "doc_id").collect() == []
