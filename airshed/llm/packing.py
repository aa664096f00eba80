"""Packing of documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are filled, so its at
most 2048 entries are all that reaches the driver.  A configuration is a multiset
of lengths that fits one sequence; the configuration linear program asks for the
fewest sequences whose configurations hold all pieces.  It is solved by
multiplicative weights: lengths that lag behind get a higher price, a knapsack
dynamic program finds the configuration of the highest total price, and that
configuration is taken a whole number of times, which rounds the solution as it
grows.  What is left when no step fits is placed best-fit, longest first.

Pieces of one length are interchangeable.  Each gets its number among them from
counts per bucket, and the number is its place in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings of the vocabulary that are one token wherever they stand in a text; the ranks do not list them.
SPECIAL = {"<|endoftext|>": 50256}
#: Runs of white space too long for the split pattern, which looks back over a whole run.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Pieces in one bucket when they are numbered, on average.
BUCKET = 20_000
#: How steeply the price of a length rises with the share of its pieces still unplaced.
URGENCY = 0.3
#: Places at which a solution may be cut off, evenly spread.
CUTS = 12


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokens:
    """Token ids of whole texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.words = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.space = tiktoken.Encoding("space", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        for run in LONG_SPACE.finditer(text):
            # The pattern takes a run as a whole, but leaves its last character to a word that follows.
            alone = run.end() == len(text) or text.startswith(tuple(SPECIAL), run.end())
            end = run.end() if alone else run.end() - 1
            ids += self.words.encode(text[at : run.start()], allowed_special="all")
            ids += self.space.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.words.encode(text[at:], allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: str, size: int) -> DataFrame:
    """Tokenise every whole text, end it with id 0, and cut what is longer than ``size``.

    All pieces of a cut document but the first have length ``size``.  The
    vocabulary file is read here and travels with the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(ranks.value)
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*tokens.of(text.as_py() or ""), 0], "<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    for column, value in zip(out, (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Plan(NamedTuple):
    """Places of the pieces of every length, in runs of consecutive pieces and sequences."""

    #: For each length, where its runs begin in the other arrays.
    at: np.ndarray
    #: Number of the first piece, first sequence, and offset in it, of every run.
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def _price_configuration(lengths: np.ndarray, prices: np.ndarray, most: np.ndarray, size: int) -> dict[int, int]:
    """Knapsack: the multiset of lengths within ``size`` of greatest total price, at most ``most`` of each."""
    items = []  # copies of one length in bundles of 1, 2, 4 and so on, so that any number can be made up
    for k, copies in enumerate(np.minimum(most, size // lengths).tolist()):
        bundle = 1
        while copies:
            items.append((k, min(bundle, copies)))
            copies, bundle = copies - min(bundle, copies), bundle * 2
    best, taken = np.zeros(size + 1), np.zeros((len(items), size + 1), bool)
    for i, (k, n) in enumerate(items):
        weight = int(lengths[k]) * n
        worth = best[: size + 1 - weight] + prices[k] * n
        taken[i, weight:] = worth > best[weight:]
        best[weight:] = np.maximum(best[weight:], worth)
    used: dict[int, int] = defaultdict(int)
    room = size
    for i in range(len(items) - 1, -1, -1):
        if taken[i, room]:
            k, n = items[i]
            used[k] += n
            room -= int(lengths[k]) * n
    return dict(used)


def solve_configurations(counts: np.ndarray, size: int, steps: int = 100) -> list[tuple[list[int], int]]:
    """Configurations (piece lengths of a sequence) with the number of sequences each fills.

    ``counts[l]`` is the number of pieces of length ``l``.  Steps start large and
    are halved whenever no configuration of frequent lengths fills a sequence.
    Late steps use up pieces that the rest would need, so the solution is cut off
    where it and the best-fit placement of the rest come to the fewest sequences.
    """
    plan = [([size], int(counts[size]))] if counts[size] else []
    left = counts.astype(np.int64).copy()
    left[size] = 0
    demand = left.copy()
    # Nearly all tokens lie in lengths with a full step's pieces; else frequent short pieces would be
    # used up before the rare long ones that need them.
    order = np.argsort(-left)
    tokens = np.cumsum((left * np.arange(size + 1))[order])
    stride = max(1, int(left[order][np.searchsorted(tokens, 0.95 * tokens[-1])]) // 2)
    for _ in range(steps):
        lengths = np.flatnonzero(left >= stride)
        if len(lengths):
            behind = left[lengths] / demand[lengths]
            prices = lengths * np.exp(URGENCY * (behind - behind.mean()))
            used = _price_configuration(lengths, prices, left[lengths] // stride, size)
        if not len(lengths) or sum(int(lengths[k]) * n for k, n in used.items()) < 0.999 * size:
            if stride == 1:
                break
            stride = (stride + 1) // 2
            continue
        many = min(2 * stride, *(int(left[lengths[k]]) // n for k, n in used.items()))
        for k, n in used.items():
            left[lengths[k]] -= n * many
        plan.append(([int(lengths[k]) for k, n in used.items() for _ in range(n)], many))
    cuts = sorted({len(plan) * k // CUTS for k in range(CUTS + 1)}, reverse=True)
    return min((_completed(plan[:cut], counts, size) for cut in cuts), key=lambda whole: sum(many for _, many in whole))


def _completed(plan: list[tuple[list[int], int]], counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """``plan`` with all pieces that it doesn't hold placed best-fit."""
    left = counts.astype(np.int64).copy()
    for lengths, many in plan:
        np.subtract.at(left, lengths, many)
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Place pieces longest first, each in the fullest open sequence that has room; equal sequences move together."""
    open_: dict[int, list[tuple[tuple, int]]] = defaultdict(list)
    for length in range(size, 0, -1):
        n, room = int(left[length]), length
        while n:
            while room <= size and not open_.get(room):
                room += 1
            if room > size:
                each = min(n, size // length)
                fresh = n // each
                open_[size - each * length].append(((length, each, None), fresh))
                n -= fresh * each
                room = length
                continue
            held, many = open_[room].pop()
            each = min(room // length, n)
            moved = min(many, n // each)
            open_[room - each * length].append(((length, each, held), moved))
            if many > moved:
                open_[room].append((held, many - moved))
            n -= moved * each
    plan = []
    for groups in open_.values():
        for held, many in groups:
            lengths: list[int] = []
            while held:
                lengths += [held[0]] * held[1]
                held = held[2]
            plan.append((lengths, many))
    return plan


def lay_out(plan: list[tuple[list[int], int]], size: int) -> Plan:
    """Number the sequences of a plan and list the places of every length."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
    used = [0] * (size + 1)
    sequence = 0
    for lengths, many in plan:
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    flat = np.array([run for of in runs for run in of], np.int64).reshape(-1, 3)
    return Plan(np.cumsum([0, *map(len, runs)]), flat[:, 0], flat[:, 1], flat[:, 2], sequence)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Place every document in a sequence of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary`` is the path of a
    ``.tiktoken`` file of a byte-level vocabulary.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``.  Pieces fill each sequence from 0 without gaps.

    A null or empty text is one piece holding only the final id 0.  Repeated rows
    are packed as often as they occur.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.store(token_pieces(docs, vocabulary, size))
    histogram = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        histogram[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(tuple(lay_out(solve_configurations(histogram, size), size)))
    buckets = max(1, -(-int(histogram.sum()) // BUCKET)) * 16
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = work.store(dealt.groupBy("length", "bucket").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(starts, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = Plan(*plan.value)
        # Runs are sorted by length and first piece, so one search over both finds a piece's run.
        scale = int(p.first.max(initial=0)) + int(1 << 40)
        keys = np.repeat(np.arange(len(p.at) - 1), np.diff(p.at)) * scale + p.first
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = np.searchsorted(keys, length * scale + number, "right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(p.sequence[run] + number - p.first[run]), pa.array(p.offset[run])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("number").cast("long")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; the vocabulary lies in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
