"""N-gram Jaccard join: classes of documents that share most of their word n-grams.

Documents are sets of hashed runs of five words.  Two documents are linked when
the Jaccard similarity of their sets reaches 0.8, and a class is everything that
links connect.

Candidates come from a MinHash LSH forest.  Every tree orders all distinct
documents by their own sequence of minimum hashes, so a sorted table is the
prefix trie: documents that share a longer prefix lie closer together.  Each
document is compared with its predecessors, longest shared prefix first, and the
prefix is shortened until it meets a similar document or until a pair at the
threshold would have been found in some tree with the target recall.  Sorting
deals rows out by range, so a large group of copies is no larger a task than
anything else.

Candidates only decide which documents are checked together.  Within each
connected group of candidates every pair of different documents is verified on
its full n-gram sets, in blocks, and only counts and a few links per block leave
a task.  A group that fits one block is sent once; a larger one is sent once per
block that it fills.  Exact copies are folded into one node before all of this.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.graph import connected_components
from airshed.llm.grouping import sorted_groups
from airshed.llm.hashing import shingle_hashes, text_slices, word_hashes
from airshed.llm.membership import may_contain
from airshed.llm.workspace import Workspace

TREES = 12
#: Minimum hashes in a tree's key, two bytes each.
DEPTH = 8
#: Minimum hashes kept, one byte each, to estimate similarity.
SKETCH = 64
#: Documents, and n-grams of all of them, on one side of a verification block, on average.
BLOCK = 1024
BLOCK_NGRAMS = 1 << 20
#: N-grams held by more documents of a block are compared as columns of a matrix, others pair by pair.
RARE = 16
#: Cells of such a matrix that are held at once.
CELLS = 1 << 24
#: Estimated similarity from which two documents are checked together, this far below the threshold.
MARGIN = 0.2


def stop_depth(threshold: float, recall: float, trees: int = TREES) -> int:
    """Shortest prefix to follow: some tree holds a pair at the threshold together with this recall."""
    needed = 1 - (1 - recall) ** (1 / trees)
    return max(1, min(DEPTH, math.floor(math.log(needed) / math.log(threshold))))


def _sketch(ngram: int):
    """Per document: node (hash of its n-gram set), number of n-grams, tree keys and similarity sketch."""
    random = np.random.default_rng(7)
    count = TREES * DEPTH
    factors = (random.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    shifts = random.integers(0, 1 << 32, count, dtype=np.uint32)[:, None]

    def minima(shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.full(count, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(low), 2048):
            np.minimum(out, (low[None, i : i + 2048] * factors + shifts).min(axis=1), out=out)
        return out * np.uint32(0x85EBCA6B)  # minima are small numbers; spread them over all bits

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys, sketches = [], [], [], []
            for _, data, ends in text_slices(batch.column("text")):
                words, at = word_hashes(data, ends)
                for start, stop in zip(at[:-1], at[1:], strict=True):
                    shingles = shingle_hashes(words[start:stop], ngram)
                    if len(shingles) == 0:
                        nodes.append(None), sizes.append(0), keys.append(None), sketches.append(None)
                        continue
                    values = minima(shingles)
                    nodes.append(_node(shingles)), sizes.append(len(shingles))
                    keys.append((values >> np.uint32(16)).astype(">u2").tobytes())
                    sketches.append((values[:SKETCH] >> np.uint32(8)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "copy_key", "node", "ngrams", "tree_keys", "sketch"],
            )

    return run


def _node(shingles: np.ndarray) -> int:
    """Signed 64-bit hash of a sorted n-gram set."""
    position = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    total = np.bitwise_xor.reduce(shingles * (position * np.uint64(2) + np.uint64(1)))
    return int((total + np.uint64(len(shingles))).astype(np.int64))


def _neighbours(depth: int, least: float, enough: float):
    """Link each row of a sorted trie to predecessors, shortening the shared prefix to ``depth``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            node = batch.column("node").to_numpy()
            key = np.stack([np.frombuffer(k, np.uint8) for k in batch.column("tree_key").to_pylist()])
            prefix = np.concatenate([batch.column("tree").to_numpy()[:, None].astype(np.uint8), key[:, : 2 * depth]], axis=1)
            sketch = np.stack([np.frombuffer(k, np.uint8) for k in batch.column("sketch").to_pylist()])
            old = 0
            if held is not None:
                old = len(held[0])
                node, prefix, sketch = (np.concatenate(x) for x in zip(held, (node, prefix, sketch), strict=True))
            first = np.ones(len(node), bool)
            first[1:] = (prefix[1:] != prefix[:-1]).any(axis=1)
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(node)), 0))
            active, step, a, b = np.arange(old, len(node)), 1, [], []
            while len(active := active[active - step >= run_start[active]]):
                alike = (sketch[active] == sketch[active - step]).mean(axis=1)
                near = active[alike >= least]
                a.append(near)
                b.append(near - step)
                active, step = active[alike < enough], step + 1
            if a:
                root = _connect(len(node), np.concatenate(a), np.concatenate(b))
                linked = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])
            held = tuple(x[run_start[-1] :] for x in (node, prefix, sketch))

    return run


def _connect(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least row that each of ``n`` rows is connected to by the links between ``a`` and ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _shingles(ngram: int):
    """Replace each text by its sorted n-gram hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, data, ends in text_slices(batch.column("text")):
                words, at = word_hashes(data, ends)
                sets += [shingle_hashes(words[i:j], ngram).tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"])

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets share."""
    n = len(sets)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, row = values[order], np.repeat(np.arange(n), [len(x) for x in sets])[order]
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    count = np.diff(np.append(start, len(values)))
    common = np.zeros(n * n, np.float32)
    rare = start[(count > 1) & (count <= RARE)], count[(count > 1) & (count <= RARE)]
    for i in range(RARE - 1):
        for j in range(i + 1, RARE):
            at = rare[0][rare[1] > j]
            np.add.at(common, row[at + i] * n + row[at + j], np.float32(1))
    common = common.reshape(n, n)
    common += common.T.copy()
    frequent = np.flatnonzero(count > RARE)
    step = max(1, CELLS // n)
    for first in range(0, len(frequent), step):
        here = frequent[first : first + step]
        column = np.repeat(np.arange(len(here)), count[here])
        within = np.arange(len(column)) - np.repeat(np.cumsum(count[here]) - count[here], count[here])
        held = np.zeros((n, len(here)), np.float32)
        held[row[start[here][column] + within], column] = 1
        common += held @ held.T
    return common


def _verify(threshold: float):
    """Compare all pairs of a block; per document: similar rows on the other side, and the least node it reaches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "left", "right"]):
            node, copies, part = (group.column(c).to_numpy() for c in ("node", "copies", "part"))
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles").chunk(0)]
            sizes = np.array([len(x) for x in sets], np.float64)
            common = _common(sets)
            similar = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
            np.fill_diagonal(similar, False)
            if group.column("left")[0] != group.column("right")[0]:
                similar &= part[:, None] != part[None, :]
            a, b = np.nonzero(similar)
            links = np.bincount(a, weights=copies[b], minlength=len(node)).astype(np.int64)
            order = np.argsort(node)
            rank = np.argsort(order)
            root = node[order[_connect(len(node), rank[a], rank[b])[rank]]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, links, root)], ["node", "links", "root"])

    return run


def near_duplicates(docs: DataFrame, ngram: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of the class) and ``n_links`` (rows of other documents at or above
    ``threshold``, exact copies included).

    Texts shorter than ``ngram`` words count as one n-gram.  Null texts and texts
    without a word have no n-grams: each is a class of its own without links.  A
    null ``doc_id`` is kept; it names a class only if the class has no other id.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    return work.result(_classified(docs, work, ngram, threshold, recall).select("doc_id", "class_id", "n_links"))


def _classified(docs: DataFrame, work: Workspace, ngram: int, threshold: float, recall: float) -> DataFrame:
    """``near_duplicates`` with the ``copy_key`` of every row and that of its class's first row (``kept_key``).

    A ``copy_key`` is the hash of ``doc_id`` and ``text``.  The first row has the
    smallest ``doc_id``, then the smallest ``copy_key``.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("copy_key")).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketched = work.store(
        rows.mapInArrow(_sketch(ngram), "doc_id long, copy_key long, node long, ngrams long, tree_keys binary, sketch binary")
    )
    nodes = work.store(
        sketched.where("node is not null").groupBy("node").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy_key")).alias("first"),
            F.first("ngrams").alias("ngrams"),
            F.first("tree_keys").alias("tree_keys"),
            F.first("sketch").alias("sketch"),
        )
    )
    trie = (
        nodes.select("node", "tree_keys", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("node", "sketch", "tree", F.expr(f"substring(tree_keys, tree * {2 * DEPTH} + 1, {2 * DEPTH})").alias("tree_key"))
        .repartitionByRange("tree", "tree_key", "node")
        .sortWithinPartitions("tree", "tree_key", "node")
    )
    near = trie.mapInArrow(_neighbours(stop_depth(threshold, recall), threshold - MARGIN, threshold), "a long, b long")
    families = connected_components(work.store(near.distinct()), work).withColumnRenamed("root", "family")
    families = work.store(families.union(families.select(F.col("family").alias("node"), "family")).distinct())
    related = work.store(families.join(nodes.select("node", "copies", "ngrams", "first.copy_key"), "node"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("ngrams") / BLOCK_NGRAMS)).alias("parts")
    members = work.store(
        related.join(related.groupBy("family").agg(parts), "family")
        .select("node", "family", "copies", "copy_key", "parts")
        .withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    )
    checked = work.store(
        rows.select("copy_key", "text").where(may_contain(members, "copy_key")(F.col("copy_key"))).join(members, "copy_key").dropDuplicates(["node"])
        .mapInArrow(_shingles(ngram), "copy_key long, node long, family long, copies long, parts long, part long, shingles binary")
        .select("node", "family", "copies", "part", "shingles", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
        .withColumns({"left": F.least("part", "other"), "right": F.greatest("part", "other")})
        .drop("other")
        .repartition("family", "left", "right")
        .sortWithinPartitions("family", "left", "right")
        .mapInArrow(_verify(threshold), "node long, links long, root long")
    )
    counts = work.store(checked.groupBy("node").agg(F.sum("links").alias("links")))
    roots = connected_components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")), work)
    grouped = work.store(
        nodes.select("node", "first", "copies").join(roots, "node", "left").join(counts, "node", "left")
        .select("node", "first", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    classes = work.store(grouped.groupBy("root").agg(F.min("first").alias("kept")))
    found = work.store(grouped.join(classes, "root").select("node", F.col("kept.doc_id").alias("class_id"), F.col("kept.copy_key").alias("kept_key"), "n_links"))
    return (
        sketched.where("node is not null").join(found, "node").select("doc_id", "class_id", "n_links", "copy_key", "kept_key")
        .union(sketched.where("node is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"), "copy_key", "copy_key"))
    )


def drop_near_duplicates(docs: DataFrame, ngram: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest ``doc_id``.

    Rows repeated with the same ``doc_id`` and ``text`` count once; different
    texts under one ``doc_id`` are documents of their own.  Rows without a
    ``doc_id`` cannot be told apart and all stay.
    """
    work = Workspace(docs.sparkSession, "drop-near-duplicates")
    steps = Workspace(docs.sparkSession, "near-duplicates")
    classes = steps.result(_classified(docs, steps, ngram, threshold, recall).where("doc_id is not null").select("copy_key", "kept_key"))
    counted = work.store(
        classes.groupBy("copy_key").agg(F.count("*").alias("n"), F.min("kept_key").alias("kept_key")).where("n > 1 or kept_key <> copy_key")
    )
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("copy_key"), F.struct("*").alias("row"))
    listed = may_contain(counted, "copy_key")(F.col("copy_key"))
    suspects = keyed.where(listed)
    others = keyed.where(~listed).unionByName(suspects.join(counted, "copy_key", "left_anti"))
    repeated = suspects.join(counted.where("kept_key = copy_key"), "copy_key", "left_semi").dropDuplicates(["copy_key"])
    return others.unionByName(repeated).select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
