"""Roots and proofs against a plain hash tree, and against changed rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from alertlens.llm import manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, path int, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes, fanout):
    """The root of ``nodes``, and for each of them the siblings on its way up."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for own in run:
                for leaf in under[own]:
                    paths[leaf] += [nodes[i] for i in run if i != own]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_proofs(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    subroots, found = [], []
    for _, members in sorted(groups.items()):
        members.sort(key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in members]
        subroot, paths = plain_tree(leaves, fanout)
        found += [(r[0], leaf, len(subroots), path) for r, leaf, path in zip(members, leaves, paths)]
        subroots.append(subroot)
    root, upper = plain_tree(subroots, fanout)
    return sorted(((i, leaf, subroots[g], root, "".join(path + upper[g])) for i, leaf, g, path in found), key=str)


@pytest.mark.parametrize("fanout,groups", [(3, 5), (2, 1), (4, 30)])
def test_equals_a_plain_tree(spark, fanout, groups):
    rng = random.Random(fanout)
    names = [None, "", "é", "z", "Z", "-", "="] + [f"s{i}" for i in range(30)]
    rows = [(i, names[rng.randrange(groups) if rng.random() < 0.6 else 0], "wört\n" * rng.randrange(4)) for i in range(150)]
    rows += [(7, "twice", "a"), (7, "twice", "b"), (7, "twice", "b"), (None, "twice", None), (500, "alone", None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    found = manifest.prove(docs, COLUMNS, fanout=fanout, keep=["path", "tree"])
    assert found.columns == ["id", "leaf", "subroot", "root", "path", "path", "tree"]
    found = found.toDF("id", "leaf", "subroot", "root", "way", "path", "tree")
    got = found.select("id", "leaf", "subroot", "root", manifest.siblings(F.col("way"))).collect()
    assert sorted(map(tuple, got), key=str) == plain_proofs(rows, fanout)
    assert found.where(manifest.folded(F.col("leaf"), F.col("way")) != F.col("root")).isEmpty()
    assert found.where(manifest.folded(F.sha2("leaf", 256), F.col("way")) == F.col("root")).isEmpty()


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "only", 1, "x")], SCHEMA)
    leaf = plain_leaf((1, None, "only"))
    assert [tuple(r) for r in manifest.prove(docs, COLUMNS).collect()] == [(1, leaf, leaf, leaf, [])]
    assert manifest.prove(docs.limit(0), COLUMNS).collect() == []
