"""Merkle manifests of made-up documents against a plain recomputation."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from airshed.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_and_siblings(nodes):
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for found, i in zip(siblings, at, strict=True):
            found += nodes[i ^ 1 : (i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def expected(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[2]].append(row)
    languages = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [root_and_siblings([leaf(r) for r in groups[name]]) for name in languages]
    root, tops = root_and_siblings([t[0] for t in trees])
    return {
        row[0]: (leaf(row), subroot, root, h(*below, *top))
        for name, (subroot, siblings), top in zip(languages, trees, tops, strict=True)
        for row, below in zip(groups[name], siblings, strict=True)
    }


def test_manifest_matches_plain_recomputation(spark, monkeypatch):
    monkeypatch.setattr(manifest, "SLOT_BITS", 3)  # several rounds of slots with few rows
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1, *range(100, 170)]
    langs = [None, "", "é", "z", "en", "en", "en"]
    rows = [(i, None if k % 3 else "web", langs[k % 7], None if k % 5 == 0 else k, ["", None, "ü x", "word " * 400_000][k % 4 if k < 8 else k % 3]) for k, i in enumerate(ids)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", tree string")
    found = manifest.leaf_hash(n_chars=F.col("n_chars") + F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0))
    got = {r.doc_id: r for r in manifest.dataset_manifest(docs, found).collect()}
    want = expected(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    assert {i: r.verified for i, r in got.items()} == {r[0]: r[3] is None or r[0] % 2 != 0 for r in rows}
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_repeated_and_missing_ids(spark):
    rows = [(1, None, "en", 1, "a"), (1, None, "en", 1, "a"), (1, None, "en", 1, "b"), (None, None, "en", 1, "c"), (2, None, "en", 1, "d")]
    listed = min(rows[0], rows[2], key=leaf)
    want = expected([listed, rows[4]])
    got = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5
    for r in got:
        stands = r.leaf in (leaf(listed), leaf(rows[4]))
        assert r.verified == stands and (r.leaf, r.subroot, r.root, r.proof_sha256) == (want[r.doc_id] if stands else (r.leaf, None, None, None))


def test_one_document_and_none(spark):
    row = (7, "s", None, 1, "x")
    got = manifest.dataset_manifest(spark.createDataFrame([row], SCHEMA)).collect()[0]
    assert (got.subroot, got.root, got.proof_sha256, got.verified) == (leaf(row), leaf(row), h(), True)
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
