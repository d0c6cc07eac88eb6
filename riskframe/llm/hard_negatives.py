"""Hard negatives of anchors: rows of another label that score nearly as high as a positive.

Scores are inner products of integer vectors. Each vector is cut into segments, and their means and
deviations bound the score of a pair: a segment adds the product of the means, give or take that of the
deviations, times its length. Pairs whose bounds leave them out are dropped; the others are bounded
again on finer segments, and only what remains is scored exactly. Rows are dealt to blocks, every block
meets all anchors a batch at a time, and the best of each block are merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved

SCALE = 256
# Numbers of segments, coarse to fine.
SEGMENTS = (4, 16)
# Anchors and rows that are bounded against each other at a time.
ANCHORS, ROWS = 256, 4096
# Pairs of one step beyond which all of it is scored by one product of matrices.
DENSE = 0.1
# Greatest score that can be ranked together with a row's place in a step.
MOST = 1 << 50


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector): components times ``scale``, rounded down to whole numbers.

    Rows with a null ``vec_id``, label or vector, or any null or non-finite component, are left out. Of
    rows with the same ``vec_id`` the one with the smallest label and vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    )


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal width; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Summaries:
    """Vectors with the mean and deviation of their segments, coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        if len(vectors) and np.abs(vectors).max() ** 2.0 * vectors.shape[1] >= MOST:
            raise ValueError(f"vectors too long to compare: scores must stay below {MOST}")
        self.levels = []
        for n in SEGMENTS:
            size = -(-max(vectors.shape[1], 1) // n)
            filled = np.zeros((len(vectors), size * n))
            filled[:, : vectors.shape[1]] = self.vectors
            parts = filled.reshape(len(vectors), n, size)
            root = np.sqrt(size)
            self.levels.append((parts.mean(axis=2) * root, parts.std(axis=2) * root))


def survivors(a: Summaries, b: Summaries, rows: slice, pairs: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Scores of the asked ``pairs`` that can lie between ``least`` and ``most`` of their anchor, else a low number.

    ``pairs`` marks what to look at, one row per anchor of ``a`` and one column per row of ``b[rows]``.
    """
    left = pairs.copy()
    out = np.full(pairs.shape, -np.inf)
    for level, ((mean_a, dev_a), (mean_b, dev_b)) in enumerate(zip(a.levels, b.levels)):
        if level == 0:
            middle, spread = mean_a @ mean_b[rows].T, dev_a @ dev_b[rows].T
            slack = 1 + 1e-9 * (np.abs(middle) + spread)
            left &= (middle + spread + slack >= least[:, None]) & (middle - spread - slack <= most[:, None])
        elif np.count_nonzero(left) <= DENSE * left.size:
            i, j = np.nonzero(left)
            middle = np.einsum("ij,ij->i", mean_a[i], mean_b[rows][j])
            spread = np.einsum("ij,ij->i", dev_a[i], dev_b[rows][j])
            slack = 1 + 1e-9 * (np.abs(middle) + spread)
            left[i, j] = (middle + spread + slack >= least[i]) & (middle - spread - slack <= most[i])
    # Whole numbers below 2**53 are exact as doubles.
    if np.count_nonzero(left) > DENSE * left.size:
        np.copyto(out, a.vectors @ b.vectors[rows].T, where=left)
    else:
        i, j = np.nonzero(left)
        out[i, j] = np.einsum("ij,ij->i", a.vectors[i], b.vectors[rows][j])
    return out


class Best:
    """The ``k`` highest scores of every anchor so far; of equal ones those with the smallest ``vec_id``."""

    def __init__(self, anchors: int, k: int):
        self.scores = np.full((anchors, k), -np.inf)
        self.ids = np.full((anchors, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a column for each of ``ids``, which ascend."""
        k, n = self.scores.shape[1], scores.shape[1]
        some = np.flatnonzero((scores >= self.scores[:, -1:]).any(axis=1) & (scores > -np.inf).any(axis=1))
        if not len(some):
            return
        scores = scores[some]
        if n > k:
            # The place breaks ties, so equal scores never crowd out the first ones.
            ranked = np.where(scores > -np.inf, scores, -MOST).astype(np.int64) * n + (n - 1 - np.arange(n))
            top = np.argpartition(ranked, n - k, axis=1)[:, n - k :]
        else:
            top = np.tile(np.arange(n), (len(some), 1))
        scores = np.concatenate([self.scores[some], np.take_along_axis(scores, top, 1)], axis=1)
        ids = np.concatenate([self.ids[some], ids[top]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[some], self.ids[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Each block's rows with the anchors it meets, some at a time; rows come before anchors."""
    block, held, rows, anchors = None, [], None, []

    def flush() -> Iterator[tuple[pa.Table, pa.Table]]:
        nonlocal anchors
        if anchors and rows is not None:
            yield rows, pa.Table.from_batches(anchors).combine_chunks()
        anchors = []

    for batch in batches:
        keys = batch.column("block").to_numpy() * 2 + batch.column("anchor").to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if first == last:
                continue
            part, (own, is_anchor) = batch.slice(first, last - first), divmod(int(keys[first]), 2)
            if own != block:
                yield from flush()
                block, held, rows = own, [], None
            if not is_anchor:
                held.append(part)
                continue
            if held:
                rows, held = pa.Table.from_batches(held).combine_chunks(), []
            for at in range(0, part.num_rows, ANCHORS):
                anchors.append(part.slice(at, ANCHORS))
                if sum(a.num_rows for a in anchors) >= ANCHORS:
                    yield from flush()
    yield from flush()


def _compared(batches: Iterator[pa.RecordBatch], k: int, low: float, high: float, size: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for its anchors: same label without ``bars``, else another label below each bar."""
    last = None
    for rows, anchors in _blocks(batches):
        width = max(pa.compute.max(pa.compute.list_value_length(t.column("vector"))).as_py() or 0 for t in (rows, anchors))
        if last is None or last[0] is not rows or last[1] < width:
            last = rows, width, Summaries(_matrix(rows.column("vector"), width))
        width, b = last[1:]
        a = Summaries(_matrix(anchors.column("vector"), width))
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        own, of = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        bars = _matrix(anchors.column("bars"), pa.compute.max(pa.compute.list_value_length(anchors.column("bars"))).as_py())
        n_bars = np.diff(anchors.column("bars").combine_chunks().offsets.to_numpy()) if bars.shape[1] else np.zeros(len(own), int)
        found = [Best(len(own), k) for _ in range(max(bars.shape[1], 1))]
        for first in range(0, len(ids), size):
            step = slice(first, first + size)
            same = labels[step] == of[:, None]
            if not bars.shape[1]:
                pairs = same & (ids[step] != own[:, None])
                found[0].add(survivors(a, b, step, pairs, found[0].scores[:, -1], np.full(len(own), np.inf)), ids[step])
                continue
            # A negative must score between its share of some bar and, once there are enough, the worst one held.
            used = np.arange(bars.shape[1]) < n_bars[:, None]
            worst = np.maximum(np.stack([f.scores[:, -1] for f in found], axis=1), bars * low / 100)
            least = np.where(used, worst, np.inf).min(axis=1)
            most = np.where(used, bars * high / 100, -np.inf).max(axis=1)
            scores = survivors(a, b, step, ~same, least, most)
            for p, best in enumerate(found):
                bar = np.where(used[:, p], bars[:, p], np.nan)[:, None].astype(np.float64)
                inside = (low * bar <= 100 * scores) & (100 * scores <= high * bar)
                best.add(np.where(inside, scores, -np.inf), ids[step])
        for p, best in enumerate(found):
            i, j = np.nonzero(best.scores > -np.inf)
            if len(i):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[i]), pa.array(np.full(len(i), p, np.int32)), pa.array(best.ids[i, j]),
                     pa.array(best.scores[i, j].astype(np.int64))], names=["anchor_id", "place", "vec_id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, size: int, k: int, low: float = 0, high: float = 0) -> DataFrame:
    """(anchor_id, place, vec_id, score, rank): the ``k`` best of all blocks per anchor and bar."""
    columns = ("block", "anchor", "vec_id", "label", "vector", "bars")
    none = F.array().cast("array<long>").alias("bars")
    dealt = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("anchor"), "vec_id", "label",
        "vector", none)
    every = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("anchor", F.lit(1))
    best = (
        dealt.unionByName(every.select(*columns)).repartition(blocks, "block")
        .sortWithinPartitions("block", "anchor", "vec_id")
        .mapInArrow(lambda b: _compared(b, k, low, high, size), "anchor_id long, place int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: float = 50, high: float = 95,
    size: int = ROWS
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; see ``quantized`` for the rows that take part.
    An anchor's positives are the other rows of its label that score highest. For each of them, the
    negatives are the highest-scoring rows of other labels between ``low`` and ``high`` percent of its
    score; equal scores go by the smallest ``vec_id``. A positive without negatives gives no row, so a
    table without rows, anchors or second label gives an empty result. Missing components count as 0.
    An anchor is compared with ``size`` rows at a time. The number of blocks follows the square root of the number of rows, so a block and the anchors sent
    to it grow alike.
    """
    rows = saved(quantized(vectors), "negatives-vectors")
    blocks = isqrt(rows.count()) // 32 + 1
    anchors = rows.where(is_anchor)
    none = F.array().cast("array<long>")
    best = saved(_search(rows, anchors.withColumn("bars", none), blocks, size, positives), "negatives-positives")
    bars = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("x")).select(
        F.col("anchor_id").alias("vec_id"), F.col("x.score").alias("bars"))
    found = _search(rows, anchors.join(bars, "vec_id"), blocks, size, negatives, low, high)
    positive = best.select(
        F.col("anchor_id").alias("of"), (F.col("rank") - 1).alias("of_place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    return found.join(positive, (F.col("anchor_id") == F.col("of")) & (F.col("place") == F.col("of_place"))).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
