"""Merkle manifest of a document table: one hash that vouches for every row.

A leaf is the hash of a document's fields.  The leaves of a language, in order of
``doc_id``, form a binary tree; the roots of these trees form another one, whose root
stands for the whole table.  The hashes beside a document's path to the root prove that
the document belongs to the table, and show if it was changed since.

No step sorts the documents.  The ``doc_id`` values of a language are merged into a
bitmap of 64-bit words, of which only those with a bit set are kept.  A directory holds
the number of bits before each word, so a document finds its place among the leaves by
counting bits: those before its word and those before it within the word.  The place
says into which array of up to 1024 leaves it goes, and at which index.  Each such slot
is hashed up ten levels at once, and what comes out fills the slots of the next round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from airshed.llm.workspace import Workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels hashed in one round; a slot holds 2 ** SLOT_BITS nodes.
SLOT_BITS = 10
#: Entries of the directory that are summed up together are at most 2 ** BLOCK_BITS.
BLOCK_BITS = 20

PROOF = "doc_id long, tree string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document's fields, each as its length in bytes, ``:`` and its value, or ``-`` if null.

    A field given by name is taken from that column instead of the table's own.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def node_hash(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def hash_levels(nodes: list[str], rounds: int) -> list[list[str]]:
    """``nodes`` and the levels above them.  The last node of an odd level is hashed alone."""
    levels = [nodes]
    for _ in range(rounds):
        last = levels[-1]
        levels.append([node_hash(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def path_beside(levels: list[list[str]], place: int) -> list[str]:
    """Siblings on the way up from ``place``: ``<`` or ``>`` for the side and the hash, or nothing for a lone node."""
    path = []
    for level in levels[:-1]:
        beside = place ^ 1
        path.append("" if beside >= len(level) else "<>"[beside > place] + level[beside])
        place >>= 1
    return path


def fold(leaf: str, path: Iterable[str]) -> str:
    """The root that ``leaf`` and the siblings of its path lead to."""
    for beside in path:
        leaf = node_hash(beside[1:], leaf) if beside[:1] == "<" else node_hash(leaf, beside[1:])
    return leaf


def _slot_nodes(places: Iterable[int], digests: Iterable[str]) -> list[str]:
    """The nodes of a slot, each put at its place."""
    nodes = dict(zip(places, digests, strict=True))
    return [nodes[i] for i in range(len(nodes))]


@F.pandas_udf(StringType())
def _slot_top(places: pd.Series, digests: pd.Series, rounds: pd.Series) -> pd.Series:
    return pd.Series([hash_levels(_slot_nodes(p, d), r)[-1][0] for p, d, r in zip(places, digests, rounds, strict=True)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _slot_paths(places: pd.Series, digests: pd.Series, rounds: pd.Series) -> pd.Series:
    slots = (hash_levels(_slot_nodes(p, d), r) for p, d, r in zip(places, digests, rounds, strict=True))
    return pd.Series([[path_beside(levels, place) for place in range(len(levels[0]))] for levels in slots], dtype=object)


def _prove_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PROOF.split(", ")]
    kinds = [pa.int64()] + [pa.string()] * (len(names) - 1)
    for batch in batches:
        for slot in batch.to_pylist():
            levels = hash_levels(_slot_nodes((m["place"] for m in slot["members"]), (m["digest"] for m in slot["members"])), slot["rounds"])
            rows = []
            for m in slot["members"]:
                path = path_beside(levels, m["place"]) + slot["above"]
                proof = node_hash(*(beside[1:] for beside in path))
                rows.append((m["doc_id"], slot["tree"], m["digest"], slot["subroot"], slot["root"], proof, fold(m["found"], path)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _with_bits_before(entries: DataFrame, key_bits: int = 58) -> DataFrame:
    """Add ``before``, the sum of ``n`` over the smaller keys of the tree; blocks of keys are summed up first."""
    window = Window.partitionBy("tree", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("block", F.shiftright("key", BLOCK_BITS) if key_bits > BLOCK_BITS else F.lit(0))
    summed = entries.withColumn("before", F.coalesce(F.sum("n").over(window), F.lit(0)))
    if key_bits > BLOCK_BITS:
        blocks = entries.groupBy("tree", F.col("block").alias("key")).agg(F.sum("n").alias("n"))
        offsets = _with_bits_before(blocks, key_bits - BLOCK_BITS).select("tree", F.col("key").alias("block"), F.col("before").alias("offset"))
        summed = summed.join(offsets, ["tree", "block"]).withColumn("before", F.col("before") + F.col("offset")).drop("offset")
    return summed.drop("block")


def _places(work: Workspace, listed: DataFrame) -> DataFrame:
    """``position`` of each ``doc_id`` among those of its tree, and the ``depth`` of the tree."""
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    keyed = listed.withColumn("key", F.shiftright("doc_id", 6))
    words = work.store(keyed.groupBy("tree", "key").agg(F.bit_or(bit).alias("bits")).withColumn("n", F.bit_count("bits").cast("long")))
    depths = words.groupBy("tree").agg(_depth(F.sum("n")).alias("depth"))
    directory = _with_bits_before(words).join(depths, "tree").select("tree", "key", "bits", "before", "depth")
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, cast(doc_id & 63 as int))")))
    return keyed.join(directory, ["tree", "key"]).withColumn("position", F.col("before") + smaller).drop("key", "bits", "before")


def _depth(leaves: Column) -> Column:
    """Levels above that many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _grow(work: Workspace, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash the trees of ``nodes`` (``tree``, ``depth``, ``position``, ``digest``) up to their roots.

    Returns the slots of every round, lowest first, and one node per tree.  Other columns stay with the lowest slots.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    slots = []
    for done in range(0, max(deepest, 1), SLOT_BITS):
        place = F.col("position").bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).alias("place")
        members = F.collect_list(F.struct(place, *(c for c in nodes.columns if c not in ("tree", "depth", "position"))))
        grouped = nodes.groupBy("tree", "depth", F.shiftright("position", SLOT_BITS).alias("slot")).agg(members.alias("members"))
        rounds = F.least(F.greatest(F.col("depth") - done, F.lit(0)), F.lit(SLOT_BITS))
        slots.append(work.store(grouped.withColumn("rounds", rounds)))
        nodes = slots[-1].select("tree", "depth", F.col("slot").alias("position"), _slot_top("members.place", "members.digest", "rounds").alias("digest"))
    return slots, nodes


def _descend(slots: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings above every node of the lowest of ``slots``, given those above each tree's root (``tree``, ``slot``, ``above``)."""
    for level in reversed(slots):
        paths = F.posexplode(_slot_paths("members.place", "members.digest", "rounds")).alias("place", "own")
        own = level.select("tree", "slot", paths).join(above, ["tree", "slot"])
        above = own.withColumn("slot", F.shiftleft("slot", SLOT_BITS) + F.col("place")).withColumn("above", F.concat("own", "above")).drop("place", "own")
    return above


def dataset_manifest(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Manifest of ``docs`` and a check of the leaves ``found`` later (by default those of ``docs`` themselves).

    Returns per row: ``doc_id``, ``leaf``, the ``subroot`` of its language, the ``root`` of the table,
    ``proof_sha256`` (hash of the siblings on its path), ``folded_root`` (the root that the found leaf leads to
    with these siblings) and ``verified`` (whether that is the table's root).

    A null language has a tree of its own and comes first.  A ``doc_id`` stands once in its language's tree:
    repeated rows share a leaf; of rows that differ, the one with the least leaf is listed, and the others, like
    rows without a ``doc_id``, come back with null proofs and unverified.  Empty texts and any other null are
    values like others.  An empty table gives no rows; other columns are not read.
    """
    work = Workspace(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = work.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_hash().alias("leaf"), (leaf_hash() if found is None else found).alias("found")))
    listed = leaves.where(F.col("doc_id").isNotNull()).groupBy("tree", "doc_id").agg(F.min(F.struct("leaf", "found")).alias("least"))
    nodes = work.store(_places(work, listed.select("tree", "doc_id", F.col("least.leaf").alias("digest"), F.col("least.found").alias("found"))))
    slots, subroots = _grow(work, nodes)

    order = F.row_number().over(Window.orderBy("tree")) - 1  # one row per language
    languages = work.store(subroots.select(F.lit("").alias("tree"), order.cast("long").alias("position"), "digest", F.col("tree").alias("language")))
    count = F.lit(languages.count())
    tops, roots = _grow(work, languages.withColumn("depth", _depth(count)))
    start = roots.select("tree", F.col("position").alias("slot"), F.array().cast("array<string>").alias("above"), F.col("digest").alias("root"))
    above = _descend(tops, start).join(languages.select(F.col("position").alias("slot"), "language", F.col("digest").alias("subroot")), "slot")
    above = _descend(slots[1:], above.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("slot"), "above", "root", "subroot"))

    proofs = slots[0].join(above, ["tree", "slot"]).mapInArrow(_prove_leaves, PROOF)
    rows = leaves.drop("found").join(proofs, ["doc_id", "tree", "leaf"], "left")
    return work.result(rows.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))
