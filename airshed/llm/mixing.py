"""Document rates that bring a corpus to target weights.

A document need not belong to one domain: a classifier trained on a labelled
table gives its membership in every domain.  The rates say how often each
document is used, and are fitted so that the expected tokens of every domain
meet its target.  The fit is a least-squares problem over nonnegative rates,
solved by projected gradient descent: each step sums the domains' tokens over
the whole corpus and moves every rate by its document's share in the errors.

Memberships are kept in steps of 1/32.  Documents with equal memberships always
have equal rates, so the steps run on one row per distinct membership.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.features import bounded_sample, fit_softmax, softmax, trigram_counts, unit_rows
from airshed.llm.workspace import Workspace

SIZE = 1024
STEPS = 32


class DomainModel(NamedTuple):
    domains: list[str]
    weights: np.ndarray


def _features(counts: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts)) * np.float32(8)


def fit_domains(labelled: DataFrame, sample: int = 400) -> DomainModel:
    """Train the classifier on about ``sample`` rows of each ``domain`` (columns ``doc_id``, ``text``, ``domain``)."""

    def features(batches):
        for batch in batches:
            rows = [x.tobytes() for _, c in trigram_counts(batch.column("text"), SIZE, True) for x in _features(c)]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(rows, pa.binary())], ["domain", "x"])

    known = labelled.where("domain is not null and text is not null").withColumn("domain", F.col("domain").cast("string"))
    rows = sorted(bounded_sample(known, "domain", sample).select("domain", "text").mapInArrow(features, "domain string, x binary").collect())
    domains = sorted({r.domain for r in rows})
    if not rows:
        return DomainModel([], np.zeros((SIZE + 1, 0), np.float32))
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows])
    return DomainModel(domains, fit_softmax(x, np.array([domains.index(r.domain) for r in rows]), len(domains)))


def memberships(text: Column, model: DomainModel) -> Column:
    """Share of a text in every domain, in 32nds; the shares add up to 32."""

    @F.arrow_udf("array<int>")
    def share(column: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(model.domains)), np.int32)]
        for _, counts in trigram_counts(column, SIZE, True):
            p = np.round(softmax(_features(counts) @ model.weights[:-1] + model.weights[-1]) * STEPS).astype(np.int32)
            p[np.arange(len(p)), p.argmax(axis=1)] += STEPS - p.sum(axis=1)
            parts.append(p)
        flat = np.concatenate(parts)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel(), pa.int32()))

    return share(text)


def rate(membership: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given gradient steps, which start at 1 and stop at 0."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, g)) for g in steps))
    return F.aggregate(
        moves, F.lit(1.0),
        lambda r, g: F.greatest(F.lit(0.0), r - sum(F.get(membership, F.lit(k)) * F.get(g, F.lit(k)) for k in range(len(steps[0]))) / STEPS),
    )


def _domain_tokens(cells: DataFrame, domains: int, steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of every domain after the given steps, and those that pairs of domains share in documents still in use."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((domains + 1, domains))
        for batch in batches:
            share = batch.column("membership").flatten().to_numpy().reshape(batch.num_rows, domains) / STEPS
            tokens, rates = batch.column("tokens").to_numpy().astype(float), np.ones(batch.num_rows)
            for step in steps:
                rates = np.maximum(0.0, rates - share @ np.array(step))
            total[0] += (tokens * rates) @ share
            total[1:] += (share * (tokens * (rates > 0))[:, None]).T @ share
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r.sums).reshape(domains + 1, domains) for r in cells.mapInArrow(sums, "sums binary").toLocalIterator()]
    total = sum(parts, np.zeros((domains + 1, domains)))
    return total[0], total[1:]


def fit_rates(corpus: DataFrame, domains: int, weights: list[float] | None = None, tolerance: float = 1e-3, most_steps: int = 60) -> list[list[float]]:
    """Gradient steps that bring the domains' tokens to their targets.

    ``corpus`` has ``tokens`` and ``membership``.  ``weights`` are target shares
    of the tokens; by default they follow the square root of the present totals,
    which lifts small domains.  The total is the least at which no domain has to
    shrink.  Errors count relative to their targets.  A domain without tokens has
    no target.

    The gradient is scaled by the tokens that domains hold and share, so a small
    domain gets to its target as fast as a large one.  Raises ValueError if a
    target is still missed by ``tolerance`` after ``most_steps``, as when no
    document belongs to one domain more than to another.
    """
    cells = corpus.groupBy("membership").agg(F.sum("tokens").alias("tokens"))
    present, whole = _domain_tokens(cells, domains, []) if domains else (np.zeros(0), np.zeros((0, 0)))
    if not present.sum():
        return []
    wanted = np.sqrt(present) if weights is None else np.where(present > 0, weights, 0.0)
    held = np.flatnonzero(wanted > 0)
    target = wanted[held] * (present[held] / wanted[held]).max()
    steps: list[list[float]] = []
    now, shared = present, whole
    while True:
        error = now[held] - target
        missed = np.abs(error) / target >= tolerance
        if not missed.any():
            return steps
        if len(steps) == most_steps:
            raise ValueError(f"no rates found that meet the targets of domains {held[missed].tolist()} (numbered from 0)")
        # A domain whose documents are all at rate 0 can only come back by the scale of the whole corpus.
        scale = (shared if (np.diag(shared)[held] > 0).all() else whole)[np.ix_(held, held)]
        size = np.sqrt(np.diag(scale))
        step = np.zeros(domains)
        step[held] = np.linalg.pinv(scale / np.outer(size, size), rcond=1e-9, hermitian=True) @ (error / size) / size
        steps.append(step.tolist())
        now, shared = _domain_tokens(cells, domains, steps)


def _tokens(text: Column) -> Column:
    """Tokens of a text, counted as words."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> tuple[DataFrame, DomainModel, list[list[float]]]:
    """Rate of every document, with the classifier and steps that give it.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``tokens``, ``membership`` (in 32nds, in the order of the model's
    domains) and ``rate`` (to the nearest hundredth).  Null and empty texts have no tokens; they get the
    rate of their membership, which no target depends on.  Without labelled rows
    every rate is 1.
    """
    work = Workspace(docs.sparkSession, "mixing")
    model = fit_domains(labelled)
    corpus = work.store(docs.select(F.col("doc_id").cast("long"), _tokens(F.col("text")).cast("long").alias("tokens"), memberships(F.col("text"), model).alias("membership")))
    steps = fit_rates(work.store(corpus.groupBy("membership").agg(F.sum("tokens").alias("tokens"))), len(model.domains), weights and [weights.get(d, 0.0) for d in model.domains])
    return corpus.withColumn("rate", F.round(rate(F.col("membership"), steps), 2)), model, steps


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with every row repeated as often as its rate says.

    A fraction of a repetition goes to the documents whose hashed ``doc_id`` falls
    below it, so the result is the same on every run.
    """
    _, model, steps = document_rates(docs, labelled, weights)
    if not steps:
        return docs
    fraction = F.expr("pmod(xxhash64(doc_id), 1000000) / 1000000").alias("fraction")
    parted = docs.select(memberships(F.col("text"), model).alias("membership"), fraction, F.struct("*").alias("row"))
    copies = F.floor(F.round(rate(F.col("membership"), steps), 2) + F.col("fraction")).cast("int")
    return parted.select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that lift the smaller languages of ``documents`` to their target share of tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return document_rates(docs, docs.withColumn("domain", F.col("lang")))[0]
