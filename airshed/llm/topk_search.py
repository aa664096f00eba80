"""Exact top-k inner-product search by a uniform threshold in three phases.

A vector's components are divided among two lists; its score is the sum of its
two local scores.

1. Every block of candidates reports, for each query, the best entries of each
   list with their full scores.  The k-th best score gathered over all blocks is
   a safe cutoff: no vector below it can be among the k best.
2. The cutoff goes back to the blocks.  A vector that reaches it must reach half
   of it in at least one list, so only such entries are collected.
3. The remaining scores are resolved exactly and ranked.

Queries and candidates meet in blocks of bounded size, so no task and no
broadcast grows with either table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.workspace import Workspace

#: Vectors in one block of queries or candidates, on average.
BLOCK = 4096
#: Sums of products below this are exact in double precision.
EXACT = 1 << 53


def _matrix(ids: np.ndarray, data: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their integer vectors."""
    rows = np.stack([np.frombuffer(x.as_buffer(), np.int64) for x in data])
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``."""
    if a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _search(k: int):
    """Best entries of every (query block, candidate block); with a cutoff, only what can still count."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row].values for n in ("queries", "query_rows", "cutoffs", "candidates", "candidate_rows")}
                given = one["queries"].to_numpy()
                queries, q = _matrix(given, one["query_rows"])
                cutoff = one["cutoffs"].to_numpy()[np.argsort(given, kind="stable")]
                ids, c = _matrix(one["candidates"].to_numpy(), one["candidate_rows"])
                half = q.shape[1] // 2
                for i in range(0, len(queries), 512):
                    yield _best(queries[i : i + 512], cutoff[i : i + 512], ids, _products(q[i : i + 512, :half], c[:, :half]), _products(q[i : i + 512, half:], c[:, half:]), k)

    return run


def _best(queries: np.ndarray, cutoffs: np.ndarray, ids: np.ndarray, left: np.ndarray, right: np.ndarray, k: int) -> pa.RecordBatch:
    total = left + right
    found = [], [], []
    for i, query in enumerate(queries):
        if cutoffs[i] == np.iinfo(np.int64).min:
            lists = [np.argpartition(-s[i], min(k, len(ids) - 1))[: k + 1] for s in (left, right)]
            picked = np.union1d(*lists)
        else:
            picked = np.flatnonzero((2 * left[i] >= cutoffs[i]) | (2 * right[i] >= cutoffs[i]))
            picked = picked[total[i, picked] >= cutoffs[i]]
        picked = picked[ids[picked] != query]
        picked = picked[np.lexsort((ids[picked], -total[i, picked]))[:k]]
        for out, values in zip(found, (np.full(len(picked), query), ids[picked], total[i, picked]), strict=True):
            out.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in found], ["query_id", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the greatest inner product for every query.

    Both tables need ``vec_id`` and ``embedding``.  A component x counts as
    floor(``scale`` * x), so scores are integers.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a
    query gets fewer rows if there are fewer candidates.  A query is never its own
    candidate.

    Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors count as padded with zeros.  Repeated rows count once.  Either
    table may be empty.
    """
    work = Workspace(vectors.sparkSession, "top-k")

    def integers(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        used = df.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite)
        return used.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")).distinct()

    rows, asked = work.store(integers(vectors)), work.store(integers(queries))
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    m, query_width = asked.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 1, query_width or 1, 2)

    def blocks(df: DataFrame, count: int, ids: str, data: str) -> DataFrame:
        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = batch.column("v")
                out = np.zeros((len(v), width), np.int64)
                sizes = np.diff(v.offsets.to_numpy())
                out[np.repeat(np.arange(len(v)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = v.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([x.tobytes() for x in out], pa.binary())], ["vec_id", "row"])

        packed = df.mapInArrow(pack, "vec_id long, row binary").withColumn("block", F.expr(f"pmod(xxhash64(vec_id, row), {max(1, -(-count // BLOCK))})"))
        return packed.groupBy("block").agg(F.collect_list(F.struct("vec_id", "row")).alias("b")).select("block", F.col("b.vec_id").alias(ids), F.col("b.row").alias(data))

    query_blocks = work.store(blocks(asked, m, "queries", "query_rows"))
    candidate_blocks = work.store(blocks(rows, n, "candidates", "candidate_rows"))
    last = max(0, -(-m // BLOCK) - 1)
    paired = candidate_blocks.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, vec_id long, score long"
    no_cutoff = F.lit(-(1 << 63)).cast("long")
    opening = query_blocks.withColumn("cutoffs", F.transform("queries", lambda _: no_cutoff))
    gathered = opening.join(paired, "block").repartition("block", F.xxhash64("candidates")).mapInArrow(_search(k), schema)
    cutoffs = work.store(gathered.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")))
    settled = work.store(
        query_blocks.select("block", F.explode(F.arrays_zip("queries", "query_rows")).alias("q")).select("block", F.col("q.queries").alias("vec_id"), F.col("q.query_rows").alias("row"))
        .join(cutoffs, "vec_id", "left")
        .groupBy("block").agg(F.collect_list(F.struct("vec_id", "row", F.coalesce("cutoff", no_cutoff).alias("cutoff"))).alias("b"))
        .select("block", F.col("b.vec_id").alias("queries"), F.col("b.row").alias("query_rows"), F.col("b.cutoff").alias("cutoffs"))
    )
    resolved = settled.join(paired, "block").repartition("block", F.xxhash64("candidates")).mapInArrow(_search(k), schema)
    return resolved.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every vector of ``embeddings`` whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))
