"""Toxicity classifier trained from toxic examples and unlabelled text.

Nobody confirms that a text is harmless, so there are no negative examples.
Training minimises the non-negative positive-unlabelled risk: the loss of
unlabelled text as non-toxic, less the part that the toxic share of it explains,
never below zero.  The model is a logistic regression on which words a text
holds, over the words that toxic examples hold more often than unlabelled text.

All unlabelled texts take part.  They are dealt out in equal parts, each part is
fitted against the same toxic examples in a task of its own, and the model is the
mean of these fits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.features import LETTERS, averaged_fit, bounded_sample
from airshed.llm.hashing import text_slices, word_hashes


class ToxicityModel(NamedTuple):
    #: Sorted word hashes with their weights.
    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _words(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct word hashes of every text, ignoring case, digits and punctuation."""
    for _, data, ends in text_slices(column):
        words, at = word_hashes(LETTERS[data], ends)
        for i, j in zip(at[:-1], at[1:], strict=True):
            yield np.unique(words[i:j])


def _texts_with(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many texts of ``docs`` hold each of ``words`` (sorted hashes)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for held in _words(batch.column("text")):
                place = np.searchsorted(words, held).clip(max=len(words) - 1)
                total[place[words[place] == held]] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["word", "texts"])

    out = np.zeros(len(words), np.int64)
    for word, texts in docs.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts")).collect():
        out[word] = texts
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 4000, per_fit: int = 12000) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and the toxic rows of ``labels`` (``doc_id``, ``toxic``).

    About ``positives`` toxic examples are used, or all if there are fewer, and
    every text of ``docs`` as unlabelled text, ``per_fit`` to a task.  The model
    knows all words that mark the examples against their frequency in all texts.
    The toxic share is that of the labelled rows.  Repeated rows count repeatedly.
    Without a toxic example, or a word that marks them, every score is low.
    """
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -4.0)
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = marks.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return none
    prior = min(0.5, toxic / total)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in _words(batch.column("text"))], pa.binary())], ["words"])

    texts = docs.where("text is not null").select("doc_id", "text")
    examples = bounded_sample(marks.where("toxic = 1"), "toxic", positives)
    rows = texts.join(F.broadcast(examples), "doc_id").select("text").mapInArrow(hashed, "words binary").collect()
    if not rows:
        return none
    held = [np.frombuffer(r.words, np.uint64) for r in rows]
    vocabulary, hits = np.unique(np.concatenate(held), return_counts=True)
    vocabulary, hits = vocabulary[hits >= 3], hits[hits >= 3]
    if not len(vocabulary):
        return none
    words = vocabulary[_telling(hits / len(held), _texts_with(texts, vocabulary), texts.count(), len(held))]
    positive = Counter(_places(t, words) for t in held)

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_places(t, words) for t in _words(batch.column("text"))], pa.binary())], ["places"])

    def fit(part: pa.Table) -> np.ndarray:
        return _fit(_presence(positive, len(words)), _presence(Counter(part["places"].to_pylist()), len(words)), prior)

    found = averaged_fit(texts.select("text").mapInArrow(places, "places binary"), per_fit, fit)
    return ToxicityModel(words, found[:-1], float(found[-1]))


def _telling(share: np.ndarray, texts: np.ndarray, total: int, examples: int) -> np.ndarray:
    """Places of the words that examples hold more often than chance explains."""
    usual = (texts + 0.5) / (total + 1)
    excess = (share - usual) / np.sqrt(usual * (1 - usual).clip(1e-9) / examples + 1e-12)
    return np.flatnonzero((excess > 5) & (share > 2 * usual))


def _places(text: np.ndarray, words: np.ndarray) -> bytes:
    """Which of ``words`` a text holds, as 32-bit places."""
    return np.flatnonzero(np.isin(words, text, assume_unique=True)).astype(np.int32).tobytes()


def _presence(texts: Counter[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """A row per distinct set of words held, with a last column of ones, and each row's share of the texts."""
    rows = np.zeros((len(texts), words + 1), np.float32)
    rows[:, -1] = 1
    for row, places in zip(rows, texts, strict=True):
        row[np.frombuffer(places, np.int32)] = 1
    return rows, np.fromiter(texts.values(), np.float32) / texts.total()


def _fit(positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float, l2: float = 1e-4, rounds: int = 1500) -> np.ndarray:
    """Weights and intercept, by gradient descent on the non-negative risk with the logistic loss."""
    (x, toxic), (y, usual) = positive, unlabelled
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        p, u = (1 / (1 + np.exp(-np.clip(rows @ w, -30, 30))) for rows in (x, y))
        as_toxic = -prior * ((toxic * (1 - p)) @ x)
        as_harmless = (usual * u) @ y - prior * ((toxic * p) @ x)
        risk = prior * (toxic @ np.log1p(-p.clip(max=1 - 1e-6))) - usual @ np.log1p(-u.clip(max=1 - 1e-6))
        gradient = as_toxic + as_harmless if risk >= 0 else -as_harmless
        gradient[:-1] += l2 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every whole text; a null text counts as empty."""

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [model.weights[np.isin(model.words, w, assume_unique=True)].sum() for w in _words(batch.column("text"))]
            score = 1 / (1 + np.exp(-(np.array(total, np.float64) + model.intercept)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fixed fifth of the documents is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
