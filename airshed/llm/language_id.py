"""Language identification by nearest centroid.

A text is a TF-IDF vector of hashed letter trigrams, scaled to length 1.  Every
language has several centroids, found by clustering its training texts, because
one language holds several kinds of text.  The nearest centroid by cosine gives
the language; a text farther from it than nearly all training texts of that
cluster is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.features import bounded_sample, trigram_counts, unit_rows

SIZE = 2048
CENTROIDS = 4


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Inverse document frequency of every trigram cell.
    idf: np.ndarray
    #: One row per centroid, its language number, and the least cosine it accepts.
    centroids: np.ndarray
    owner: np.ndarray
    least: np.ndarray


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * idf)


def fit_languages(docs: DataFrame, sample: int = 400) -> LanguageModel:
    """Learn from ``text`` and ``lang`` (rows with a null in either are ignored).

    Document frequencies cover all rows.  Centroids are clustered from about
    ``sample`` rows of every language.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SIZE + 1, np.int64), 0
        for batch in batches:
            for _, counts in trigram_counts(batch.column("text"), SIZE, True):
                total[:SIZE] += (counts > 0).sum(axis=0)
            rows += batch.num_rows
        total[SIZE] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE + 1)), pa.array(total)], ["cell", "n"])

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.astype(np.float32).tobytes() for _, c in trigram_counts(batch.column("text"), SIZE, True) for r in c]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "counts"])

    found = np.zeros(SIZE + 1)
    for cell, n in known.select("text").mapInArrow(frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        found[cell] = n
    idf = np.log((1 + found[SIZE]) / (1 + found[:SIZE])).astype(np.float32) + 1
    rows = sorted(bounded_sample(known, "lang", sample).select("text", "lang").mapInArrow(vectors, "lang string, counts binary").collect())
    languages = sorted({r.lang for r in rows})
    centroids, owner, least = [], [], []
    for number, lang in enumerate(languages):
        x = _vectors(np.stack([np.frombuffer(r.counts, np.float32) for r in rows if r.lang == lang]), idf)
        for centre, cosines in _cluster(x):
            centroids.append(centre), owner.append(number), least.append(np.quantile(cosines, 0.01) - 0.1)
    return LanguageModel(languages, idf, np.array(centroids, np.float32).reshape(-1, SIZE), np.array(owner, int), np.array(least))


def _cluster(x: np.ndarray, rounds: int = 20) -> list[tuple[np.ndarray, np.ndarray]]:
    """Spherical k-means: each centroid with the cosines of its members."""
    centres = x[[0]]
    while len(centres) < min(CENTROIDS, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        member = (x @ centres.T).argmax(axis=1)
        centres = unit_rows(np.stack([x[member == k].mean(axis=0) for k in np.unique(member)]))
    cosines = x @ centres.T
    member = cosines.argmax(axis=1)
    return [(centres[k], cosines[member == k, k]) for k in np.unique(member)]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``lang_pred``,
    ``score`` (cosine with the nearest centroid, 0 to 1) and ``accepted``.  A null
    text, a text without a letter, and any text under a model without languages
    gets ``und`` with score 0.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, accepted = [], [], []
            for _, counts in trigram_counts(batch.column("text"), SIZE, True):
                cosines = _vectors(counts, model.idf) @ model.centroids.T
                best = cosines.argmax(axis=1)
                top = cosines[np.arange(len(best)), best]
                lang += [model.languages[i] for i in model.owner[best]]
                score.append(np.clip(top, 0, 1).astype(np.float64)), accepted.append(top >= model.least[best])
            empty = [np.zeros(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(np.concatenate(score or empty)), pa.array(np.concatenate(accepted or empty).astype(bool)), batch.column("letters")],
                ["doc_id", "lang_pred", "score", "accepted", "letters"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model.languages:
        rows = rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean, letters boolean")
    else:
        rows = rows.selectExpr("doc_id", "'und' as lang_pred", "0D as score", "false as accepted", "false as letters")
    return rows.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("letters") & F.col("accepted")).alias("accepted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
