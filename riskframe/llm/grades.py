"""Ordinal quality grades of texts by cumulative-link regression on hashed words.

All grades share one weight per hashed feature; ordered thresholds on the summed weights part them.
That gives each text an expected grade and the probability of reaching any grade or a better one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import slices, text_bytes
from riskframe.llm.shingles import mixed, prefix_sums, span_hashes, word_spans

BITS = 18
# Most labelled texts that a model is fitted on: those with the smallest hashed identifiers.
MAX_LABELLED = 8_000
_SCALE, _POWER = 30.0, 0.75


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words (whole word, first four and last three bytes) and words per text."""
    starts, ends, counts = word_spans(data, offsets)
    sums = prefix_sums(data)
    spans = ((starts, ends), (starts, np.minimum(starts + 4, ends)), (np.maximum(ends - 3, starts), ends))
    hashed = [mixed(span_hashes(sums, a, b), k) >> np.uint64(64 - BITS) for k, (a, b) in enumerate(spans)]
    return np.stack(hashed, axis=1).astype(np.int32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text, the probability of grade 1 or better, 2 or better, and so on."""
        found, counts = features(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found].sum(axis=1))])
        ends = np.cumsum(counts)
        score = (sums[ends] - sums[ends - counts]) * _SCALE / np.maximum(3 * counts, 1) ** _POWER
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def fit(rows: np.ndarray, found: np.ndarray, values: np.ndarray, grades: np.ndarray, steps: int = 150) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps; ``rows`` sorted, one entry per text and feature."""
    n, top = len(grades), max(int(grades.max()), 1) if len(grades) else 1
    share = np.array([(grades < k).mean() if n else 0.5 for k in range(1, top + 1)]).clip(0.01, 0.99)
    thresholds = np.log(share / (1 - share)) + np.arange(top) * 1e-3
    weights = np.zeros(1 << BITS)
    if not n or not len(rows):
        return GradeModel(weights, thresholds)
    seen, seen_thresholds = np.full(1 << BITS, 1e-6), np.full(top, 1e-6)
    for _ in range(steps):
        score = np.bincount(rows, weights[found] * values, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = np.where(np.isinf(edges), edges > 0, _sigmoid(np.nan_to_num(edges)[None, :] - score[:, None]))
        upper, lower = below[np.arange(n), grades + 1], below[np.arange(n), grades]
        p = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / p / n, lower * (1 - lower) / p / n
        slope = np.bincount(found, (d_upper - d_lower)[rows] * values, 1 << BITS) + 1e-6 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
        shift = np.array([d_lower[grades == k].sum() - d_upper[grades == k - 1].sum() for k in range(1, top + 1)])
        seen_thresholds += shift**2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * shift / np.sqrt(seen_thresholds))
    return GradeModel(weights, thresholds)


def train_grades(docs: DataFrame, ratings: DataFrame, max_labelled: int = MAX_LABELLED) -> GradeModel:
    """A model from ``ratings`` (doc_id, grade from 0 up), fitted on at most ``max_labelled`` texts."""
    chosen = ratings.where("grade is not null").select("doc_id", "grade").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts = features(*text_bytes(batch.column("text")))
            pairs, times = np.unique(
                (np.repeat(np.arange(len(counts)), counts)[:, None] << BITS | found).ravel(), return_counts=True)
            text = pairs >> BITS
            values = times * _SCALE / (3 * counts[text]) ** _POWER
            cuts = np.searchsorted(text, np.arange(1, len(counts)))
            yield pa.RecordBatch.from_arrays([
                batch.column("grade").cast(pa.int32()),
                pa.array([x.astype("<i4").tobytes() for x in np.split(pairs & ((1 << BITS) - 1), cuts)], pa.binary()),
                pa.array([x.astype("<f4").tobytes() for x in np.split(values, cuts)], pa.binary()),
            ], names=["grade", "found", "values"])

    # At most max_labelled rows reach the driver.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
    table = rated.mapInArrow(run, "grade int, found binary, values binary").toArrow()
    found = [np.frombuffer(x, "<i4") for x in table.column("found").to_pylist()]
    values = [np.frombuffer(x, "<f4") for x in table.column("values").to_pylist()]
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return fit(np.repeat(np.arange(len(found)), [len(x) for x in found]), join(found, np.int32), join(values, np.float32),
               table.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """(doc_id, expected_grade, at_least) per row; ``at_least[k]`` is the probability of grade k + 1 or better.

    A null or empty text is scored as one without words, by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tails = shared.value.at_least(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                names=["doc_id", "expected_grade", "at_least"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, at_least array<double>")
