"""Quality classifier by co-training on two views of a document.

One classifier sees only the text's content (hashed letter and symbol trigrams),
the other only page metadata (source, language, length and layout).  Starting
from few labels, each labels the unlabelled documents it is most sure of and
hands them to the other as training data, over several rounds.  Both are then
calibrated on labelled documents that they were not trained on, alone and
together, and the calibrated combination scores every document.

All unlabelled documents take part.  They are dealt out in equal parts, each part
runs the exchange with the same labelled documents in a task of its own, and
every view is the mean of its classifiers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.features import averaged_fit, bounded_sample, fit_softmax, trigram_counts, unit_rows

SIZE = 1024
HASHED = 32


class QualityModel(NamedTuple):
    content: np.ndarray
    metadata: np.ndarray
    #: Mean and deviation of the metadata features.
    centre: np.ndarray
    spread: np.ndarray
    #: Slopes and intercepts that turn log odds into calibrated ones: of each view, then of both together.
    alone: list[np.ndarray]
    together: np.ndarray


def _metadata(docs: DataFrame) -> Column:
    """Layout measures, then indicators of hashed source and language."""
    text = F.coalesce("text", F.lit(""))
    chars = F.length(text)
    words = F.greatest(chars - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1, F.lit(1))
    lines = F.greatest(chars - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1))
    measures = [F.log1p(chars), chars / words, F.log1p(words / lines), F.octet_length(text) / F.greatest(chars, F.lit(1))]
    names = [F.xxhash64(F.lit(c), F.col(c)) for c in ("source", "lang") if c in docs.columns]
    hashed = [F.when(F.pmod(n, F.lit(HASHED)) == i, 1.0).otherwise(0.0) for n in names for i in range(HASHED)]
    return F.array(*(m.cast("double") for m in measures), *hashed)


def _views(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, "text", _metadata(docs).alias("metadata"))


def _log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    scores = x @ w[:-1] + w[-1]
    return scores[:, 1] - scores[:, 0]


def _content(counts: np.ndarray) -> np.ndarray:
    return unit_rows(np.sqrt(counts)) * np.float32(8)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = 2000, per_fit: int = 4000, rounds: int = 5) -> QualityModel | None:
    """Train both views on about ``labelled`` rows of each label and all texts of ``docs``, ``per_fit`` to a task.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  A quarter of the labelled
    rows calibrates the views and teaches them nothing; where a label would be
    missing from either part, all labelled rows do both.  Repeated rows count
    repeatedly.  Returns None if one of the labels is missing.
    """
    marks = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    good, total = marks.agg(F.sum("quality"), F.count("*")).first()
    if not good or good == total:
        return None
    share = min(0.98, max(0.02, float(good) / total))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.astype(np.float16).tobytes() for _, c in trigram_counts(batch.column("text"), SIZE, False) for x in _content(c)]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(rows, pa.binary())], [*names, "content"])

    apart = F.expr("pmod(xxhash64(doc_id, 'calibration'), 4) = 0").alias("apart")
    sample = bounded_sample(marks, "quality", labelled).select("doc_id", "quality", apart)
    known = _views(docs.join(F.broadcast(sample), "doc_id"), "quality", "apart").mapInArrow(features, "quality int, apart boolean, metadata array<double>, content binary").toArrow()
    y, tested = (known[c].to_numpy() for c in ("quality", "apart"))
    if not {0, 1} <= set(y.tolist()):
        return None
    taught = ~tested
    if min(len(set(y[part].tolist())) for part in (taught, tested)) < 2:
        taught = tested = np.ones(len(y), bool)
    content, metadata = _content_rows(known), np.array(known["metadata"].to_pylist(), np.float32)
    centre, spread = metadata.mean(axis=0), np.maximum(metadata.std(axis=0), 0.1)
    views = [content, (metadata - centre) / spread]
    examples = [x[taught].astype(np.float16) for x in views]
    first = [fit_softmax(x[taught], y[taught], 2, l2=1e-3) for x in views]

    def fit(part: pa.Table) -> np.ndarray:
        own = _content_rows(part), (np.array(part["metadata"].to_pylist(), np.float32) - centre) / spread
        both = [np.concatenate([x.astype(np.float32), o]) for x, o in zip(examples, own, strict=True)]
        known_or_not = np.concatenate([y[taught], np.full(part.num_rows, -1, y.dtype)])
        return np.concatenate([w.ravel() for w in _co_train(both, known_or_not, first, share, rounds)])

    found = averaged_fit(_views(docs).mapInArrow(features, "metadata array<double>, content binary"), per_fit, fit).astype(np.float32)
    weights = [w.reshape(-1, 2) for w in np.split(found, [2 * (SIZE + 1)])]
    odds = np.stack([_log_odds(x[tested], w) for x, w in zip(views, weights, strict=True)], axis=1).astype(np.float64)
    # The sample holds both labels in other shares than the table; the table's odds are put back.
    shift = np.log(share / (1 - share)) - np.log((y[tested] == 1).sum() / (y[tested] == 0).sum())
    alone = [_calibrate(odds[:, [i]], y[tested], shift) for i in (0, 1)]
    return QualityModel(weights[0], weights[1], centre, spread, alone, _calibrate(odds, y[tested], shift))


def _content_rows(table: pa.Table) -> np.ndarray:
    return np.stack([np.frombuffer(x.as_buffer(), np.float16) for x in table["content"]]).astype(np.float32)


def _co_train(views: list[np.ndarray], y: np.ndarray, weights: list[np.ndarray], share: float, rounds: int) -> list[np.ndarray]:
    """Exchange confident pseudo-labels, from classifiers of the labelled rows on; returns the last one of each view."""
    taught = [y.copy(), y.copy()]
    per_round = max(2, int((y < 0).sum()) // (4 * rounds))
    for _ in range(rounds):
        for me, other in ((0, 1), (1, 0)):
            free = np.flatnonzero(taught[other] < 0)
            odds = _log_odds(views[me][free], weights[me])
            order = np.argsort(odds)
            bad = order[: max(1, int(per_round * (1 - share)))] if len(free) else order
            fine = order[::-1][: max(1, int(per_round * share))] if len(free) else order
            taught[other][free[bad[odds[bad] < -2]]] = 0
            taught[other][free[fine[odds[fine] > 2]]] = 1
        weights = [fit_softmax(x[t >= 0], t[t >= 0], 2, l2=1e-3, rounds=100, start=w) for x, t, w in zip(views, taught, weights, strict=True)]
    return weights


def _calibrate(odds: np.ndarray, y: np.ndarray, shift: float, l2: float = 1e-3) -> np.ndarray:
    """Slope of each column of log odds and the intercept, by logistic regression on the labels.

    A column that the others make worse than useless gets no weight.
    """
    size = np.abs(odds).mean(axis=0) + 1e-9
    x = np.hstack([odds / size, np.ones((len(odds), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x.T * (p * (1 - p))) @ x / len(x) + l2 * np.eye(len(w))
        w -= np.linalg.solve(curvature, x.T @ (p - y) / len(x) + l2 * w)
    if (against := w[:-1] < 0).any():
        return _calibrate(np.where(against, 0.0, odds), y, shift, l2)
    return np.append(w[:-1] / size, w[-1] + shift)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and both views' own scores for every whole text.

    A null text counts as empty; null metadata counts as a value of its own.
    Without a model every document scores 0.5.
    """
    if model is None:
        half = F.lit(0.5)
        return docs.select(F.col("doc_id").cast("long"), half.alias("quality"), half.alias("content_quality"), half.alias("metadata_quality"))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            metadata = batch.column("metadata").flatten().to_numpy().reshape(batch.num_rows, -1)
            content = np.concatenate([_log_odds(_content(c), model.content) for _, c in trigram_counts(batch.column("text"), SIZE, False)])
            odds = [content, _log_odds((metadata - model.centre) / model.spread, model.metadata)]
            both = np.stack(odds, axis=1) @ model.together[:-1] + model.together[-1]
            calibrated = [both, *(o * slope + base for o, (slope, base) in zip(odds, model.alone, strict=True))]
            out = [pa.array((1 / (1 + np.exp(-np.clip(o, -50, 50)))).astype(np.float64)) for o in calibrated]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out], ["doc_id", "quality", "content_quality", "metadata_quality"])

    rows = _views(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id")
    return rows.mapInArrow(scores, "doc_id long, quality double, content_quality double, metadata_quality double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).withColumn("kept", F.col("quality") >= 0.5)
