"""Pairs of texts that may be near copies, found exactly by the rarest shingles of each.

With the shingles of every set in one common order, two sets as similar as asked share a shingle among
the first of each. How many must be looked at follows from the similarity alone, so no pair is missed.
The order puts rare shingles first, where few texts meet; boilerplate that a whole crowd shares comes last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import groups, saved, slices, text_bytes
from riskframe.llm.shingles import shingle_sets

# The order is taken from about this many texts; any order gives the same similar pairs.
ORDER_TEXTS = 20_000
ORDER_SHINGLES = 1 << 18
# Texts of one shingle that a task compares with as many others of it.
BLOCK = 4000
CELLS = 1 << 21


def _common(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that occur often, sorted, and the number of texts of a sample that hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, _ = shingle_sets(*text_bytes(batch.column("text")), width)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], names=["shingle"])

    every = max(1, texts.count() // ORDER_TEXTS)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    found = (
        sample.mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 1")
        .orderBy(F.desc("count"), "shingle").limit(ORDER_SHINGLES).toArrow())
    values = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], found.column("count").to_numpy()[order]


def _first_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(shingle, doc_id, n, rest): the shingles by which a text must be found, the size of its set, and
    how many of its shingles are left from this one on."""
    common = texts.sparkSession.sparkContext.broadcast(_common(texts, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value
        for batch in slices(batches):
            values, counts = shingle_sets(*text_bytes(batch.column("text")), width)
            often = np.zeros(len(values), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                often = np.where(known[at] == values, times[at], 0)
            text = np.repeat(np.arange(len(counts)), counts)
            values = values[np.lexsort((values, often, text))]
            n = counts[text]
            rest = n - (np.arange(len(values)) - (np.cumsum(counts) - counts)[text])
            first = 100 * rest >= percent * n
            yield pa.RecordBatch.from_arrays([
                pa.array(values[first].view(np.int64)), batch.column("doc_id").take(pa.array(text[first])),
                pa.array(n[first].astype(np.int64)), pa.array(rest[first].astype(np.int64)),
            ], names=["shingle", "doc_id", "n", "rest"])

    return texts.mapInArrow(run, "shingle long, doc_id long, n long, rest long")


def _pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, "part"):
        ids, n, rest, linked, short, other = (
            group.column(c).to_numpy() for c in ("doc_id", "n", "rest", "linked", "short", "other"))
        small, others = np.flatnonzero(short), np.flatnonzero(other)
        step = max(1, CELLS // max(len(small), 1))
        for first in range(0, len(others), step):
            x, y = small[:, None], others[None, first : first + step]
            near = (n[x] <= n[y]) & (100 * n[x] >= percent * n[y]) & (linked[x] != linked[y])
            near &= np.minimum(rest[x], rest[y]) * (100 + percent) >= percent * (n[x] + n[y])
            a, b = np.nonzero(near)
            if len(a):
                a, b = ids[small[a]], ids[others[first + b]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def possible_pairs(texts: DataFrame, known: DataFrame, width: int, percent: int, block: int = BLOCK) -> DataFrame:
    """(a, b), a < b: every pair of ``texts`` (doc_id, text) that can be ``percent`` similar, and some that are not.

    Pairs within a component of ``known`` (node, component) are left out. The smaller set of a pair
    is found by still fewer of its shingles, so a shingle that none needs is not compared at all.
    """
    rows = _first_shingles(texts, width, percent).join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = saved(rows.select(
        "shingle", "doc_id", "n", "rest", F.coalesce("component", "doc_id").alias("linked"),
        (F.col("rest") * (100 + percent) >= F.col("n") * (2 * percent)).alias("short")), "near-shingles")
    shared = rows.groupBy("shingle").agg(
        F.count_if("short").alias("n_short"), F.count(F.lit(1)).alias("n_all"), F.min("linked").alias("least"),
        F.max("linked").alias("most"),
    ).where("n_short > 0 and least < most").select(
        "shingle", F.ceil(F.col("n_short") / block).cast("int").alias("down"), F.ceil(F.col("n_all") / block).cast("int").alias("across"))
    # The texts of a shingle meet in a grid: each has a line of cells as the smaller one of a pair and a
    # column as the other, so no cell holds more than two blocks of them.
    line, column = F.pmod(F.xxhash64("doc_id"), F.col("down")), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("across"))
    cell = lambda i, j: F.struct(
        i.cast("int").alias("i"), j.cast("int").alias("j"), (F.col("short") & (i == line)).alias("short"), (j == column).alias("other"))
    to = lambda n: F.sequence(F.lit(0), n - 1)
    cells = F.array_union(
        F.transform(to(F.col("down")), lambda i: cell(i, column)),
        F.when(F.col("short"), F.transform(to(F.col("across")), lambda j: cell(line, j))).otherwise(F.array().cast(
            "array<struct<i:int,j:int,short:boolean,other:boolean>>")))
    dealt = rows.join(shared, "shingle").withColumn("cell", F.explode(cells)).select(
        F.xxhash64("shingle", "cell.i", "cell.j").alias("part"), "doc_id", "n", "rest", "linked", "cell.short", "cell.other")
    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _pairs(batches, percent), "a long, b long").distinct()
