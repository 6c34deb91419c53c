"""Exact duplicates and Merkle manifests on small tables made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import exact_copies, merkle

SCHEMA = "doc_id long, text string, source string, hash string, length int, item string, path string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 6))) for _ in range(300)]
    texts += [None, "", " \t\x0b\x0c\r\n", "long " * 20_000, "long" * 20_000, "a b", "ab"]
    rows = [(i, t, ["a", "a", "é", None][i % 4], "x", 1, None, "p") for i, t in enumerate(texts)]
    rows += [(None, "a b", "a", None, 1, "x", None), (None, "no key", "a", None, 1, "x", None), rows[7], rows[7]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("hash_digits", [exact_copies.HASH_DIGITS, 1])
def test_one_row_stays_of_equal_texts_even_if_hashes_collide(documents, hash_digits):
    groups = defaultdict(list)
    for row in documents.collect():
        groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append((-len(row.text or ""), row.doc_id is None, row.doc_id))
    expected = []
    for text, rows in groups.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2] or 0))
        expected += [(r[2], rows[0][2], len(rows), i == 0, digest(text)) for i, r in enumerate(rows)]
    found = exact_copies.copy_groups(documents, hash_digits=hash_digits).select("key", "keep", "group_size", "kept", "digest")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_copies_are_dropped_with_all_columns_kept(documents):
    kept = exact_copies.drop_copies(documents)
    assert kept.columns == documents.columns
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in kept.collect()]
    everything = {re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in documents.collect()}
    assert len(texts) == len(set(texts)) and set(texts) == everything
    assert exact_copies.drop_copies(documents.limit(0)).count() == 0


def plain_tree(nodes):
    """Root and, for each leaf, what stands left and right of it, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = at // 16 * 16
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
            own[i] = at // 16
        nodes = [digest("".join(nodes[run:run + 16])) for run in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [merkle.LEVELS, 1])
def test_proofs_are_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small blocks make several tiers
    monkeypatch.setattr(merkle, "BLOCK", merkle.WIDTH ** levels)
    sizes = {None: 1, "a": 290, "b": 16, "c": 17, "é": 2, **{f"s{i}": 1 for i in range(20)}}
    rows = [(source, key, digest(f"{source} {key}"), "x", "y") for source, n in sizes.items() for key in range(n)]
    rows += [("c", 5, digest("second of its key"), "x", None), ("c", None, digest("no key"), "x", None)]
    random.Random(4).shuffle(rows)
    leaves = spark.createDataFrame(rows, "source string, id int, leaf string, root string, block string")
    trees = {}
    for source in sizes:
        own = sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[source] = [r[2] for r in own], *plain_tree([r[2] for r in own])
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([trees[s][1] for s in order])
    expected = {leaf: (trees[s][1], root, path + top) for s, top in zip(order, tops) for leaf, path in zip(trees[s][0], trees[s][2])}
    proven = merkle.prove(leaves.drop("root", "block"), "id", "source", "leaf")
    found = proven.select("*", merkle.folded(F.col("leaf"), F.col("path")).alias("end")).collect()
    assert {r.leaf: (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == expected
    assert len(found) == len(rows) and {r.end for r in found} == {root}


def test_changed_records_are_found(documents):
    received = documents.withColumn("received", F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text")))
    checked = merkle.verify(received, ["doc_id", "source", "text"], {"text": "received"}, "doc_id", "source")
    rows = checked.collect()
    assert len(rows) == documents.count()
    assert [r.doc_id for r in rows if not r.verified] == [3]
    assert {r.leaf for r in rows if r.doc_id == 0} == {
        digest("".join(f"{len(str(v).encode())}:{v}" for v in documents.where("doc_id = 0").select("doc_id", "source", "text").first()))}
    assert merkle.verify(received.limit(0), ["doc_id"], {}, "doc_id", "source").count() == 0
