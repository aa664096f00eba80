"""Hashed text features, bounded training samples and small linear models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.hashing import text_slices

#: Lower-case letters and bytes of letters outside ASCII stay; all else becomes a space.
LETTERS = np.full(256, 0x20, np.uint8)
LETTERS[128:] = np.arange(128, 256)
for _i in range(26):
    LETTERS[97 + _i] = LETTERS[65 + _i] = 97 + _i


def trigram_counts(column: pa.Array, size: int, letters_only: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of hashed three-byte sequences: (first row, matrix of rows by ``size``) for runs of rows.

    ``size`` is a power of two.  ``letters_only`` ignores case, digits and punctuation.
    """
    shift = np.uint32(32 - size.bit_length() + 1)
    for row, data, ends in text_slices(column):
        b = (LETTERS[data] if letters_only else data).astype(np.uint32)
        key = (b[:-2] << np.uint32(16)) + (b[1:-1] << np.uint32(8)) + b[2:]
        cell = (key * np.uint32(0x9E3779B1)) >> shift
        if letters_only:
            cell[key == 0x202020] = size
        out = np.zeros((len(ends) - 1, size), np.float32)
        for i, (start, stop) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            if stop - start > 2:
                out[i] = np.bincount(cell[start : stop - 2], minlength=size)[:size]
        yield row, out


def bounded_sample(df: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of every value of ``label`` (all, if there are fewer), chosen by a hash of ``doc_id``."""
    counts = {row[0]: row[1] for row in df.groupBy(label).count().collect() if row[0] is not None}
    if not counts:
        return df.limit(0)
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))))
    return df.where(F.expr("pmod(xxhash64(doc_id), 1000000)") < 1_000_000 * F.element_at(share, F.col(label)))


def averaged_fit(rows: DataFrame, per_fit: int, fit: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
    """Mean of the parameters that ``fit`` finds on equal parts of ``rows``, about ``per_fit`` rows each.

    Rows are dealt out in turn, so every part resembles the whole, each row takes
    part in one fit, and no task grows with the table.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if part := [b for b in batches if b.num_rows]:
            found = fit(pa.Table.from_batches(part)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "value"])

    parts = rows.repartition(max(1, round(rows.count() / per_fit))).mapInArrow(run, "place long, value double")
    return np.array([value for _, value in sorted(parts.groupBy("place").agg(F.avg("value")).collect())])


def fit_softmax(x: np.ndarray, y: np.ndarray, classes: int, l2: float = 1e-4, rounds: int = 300, start: np.ndarray | None = None) -> np.ndarray:
    """Weights (features and intercept by classes) of a softmax regression; ``y`` holds class numbers.

    From the weights of a similar problem as ``start``, fewer ``rounds`` suffice.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    target = np.eye(classes, dtype=x.dtype)[y]
    w = np.zeros((x.shape[1], classes), x.dtype) if start is None else start.astype(x.dtype)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, rounds + 1):
        gradient = x.T @ (softmax(x @ w) - target) / len(x) + l2 * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
