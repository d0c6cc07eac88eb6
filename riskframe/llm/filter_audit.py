"""How filters of a corpus interact: what each removes in every order they could run in.

Which filters a document fails makes a mask of bits. For every mask, one wide integer holds the outcome
of each step of each order in a field of its own, so adding the integers of many documents counts all
steps at once. Fields are wide enough for any table, so no count can reach its neighbour. Masks are
counted by Spark first; each part of the corpus then adds at most a few integers per mask.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.llm.quality_rules import let, words_of

# Filters in the order of their bits in a mask; E is the one that looks at other documents.
FILTERS = "ABCDE"
FIELD = 64
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long")


def _text_rules() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [
        F.col("n_words") < 200,
        100 * F.col("n_distinct") < 50 * F.col("n_words"),
        100 * F.length(F.regexp_replace(text, "[^A-Z]", "")) > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic, n): how many documents of a source fail exactly these filters.

    A: under 200 words; B: under half of the words distinct; C: over 2 % capitals; D: has symbols; E: the
    text of a smaller ``doc_id``. A null text counts as empty and a null source as "". Null identifiers
    come last. Rows that repeat a document with its source all pass E or all fail it; repeated labels of
    a document count as one that has every mark. A text's first document is found by hashes, so texts
    of any length and number of copies stay where they are.
    """
    text = F.coalesce("text", F.lit(""))
    words = let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct")))
    counted = docs.select("doc_id", "text", "source", words.alias("words")).select("*", "words.*")
    bits = [F.when(rule, 1 << k).otherwise(0) for k, rule in enumerate(_text_rules())]
    rows = counted.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), sum(bits, F.lit(0)).alias("mask"),
        F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))
    of = labels.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ("part", "mask", "good", "toxic")
    rows = saved(
        rows.join(of, F.col("doc_id") == F.col("of_doc"), "left").fillna(0, ["good", "toxic"])
        .groupBy("text_a", "text_b", "doc_id", *kind).agg(F.count(F.lit(1)).alias("n")),
        "filter-masks")
    # Every row is first taken as a copy; those of each text's first document are then moved back. So
    # a text with very many copies is one row per task, and nothing is joined to all of them.
    first = (
        rows.groupBy("text_a", "text_b")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *kind, "n")).alias("x")).select("x.*"))
    copied = (F.col("mask") + (1 << len(bits))).alias("mask")
    return (
        rows.select("part", copied, "good", "toxic", "n")
        .unionByName(first.select("part", copied, "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(first.select(*kind, "n"))
        .groupBy(*kind).agg(F.sum("n").alias("n")).where("n > 0")
    )


@lru_cache(maxsize=4)
def packed_outcomes(filters: int) -> list[tuple[int, int]]:
    """For every mask, two integers with a field per order and step.

    A field of the first is 1 where that step removes the document, one of the second where the step
    would have, had not an earlier one.
    """
    out = []
    for mask in range(1 << filters):
        removed = redundant = 0
        for k, order in enumerate(permutations(range(filters))):
            fails = [step for step, f in enumerate(order) if mask >> f & 1]
            for step in fails:
                field = 1 << FIELD * (k * filters + step)
                if step == fails[0]:
                    removed += field
                else:
                    redundant += field
        out.append((removed, redundant))
    return out


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum, one row per order and one column per step."""
    n = factorial(filters) * filters
    return np.frombuffer(total.to_bytes(n * FIELD // 8, "little"), "<i8").reshape(-1, filters)


def _steps(part: pa.Table, filters: str) -> pa.Table:
    outcomes = packed_outcomes(len(filters))
    documents = removed = redundant = good = toxic = 0
    for mask, is_good, is_toxic, n in zip(*(part.column(c).to_pylist() for c in ("mask", "good", "toxic", "n"))):
        documents += n
        removed += n * outcomes[mask][0]
        redundant += n * outcomes[mask][1]
        good += n * is_good * outcomes[mask][0]
        toxic += n * is_toxic * outcomes[mask][0]
    removed, redundant, good, toxic = (unpack(x, len(filters)) for x in (removed, redundant, good, toxic))
    order = np.array(list(permutations(range(len(filters)))))
    # What the last step removes fails no other filter.
    alone, shapley = np.zeros((2, len(filters)), np.int64)
    alone[order[:, -1]] = removed[:, -1]
    np.add.at(shapley, order, removed)
    names = np.repeat(["".join(filters[f] for f in row) for row in order], len(filters))
    columns = [
        documents - np.cumsum(removed, axis=1), removed, redundant, alone[order], good, toxic, shapley[order]]
    return pa.Table.from_arrays(
        [pa.array([part.column("part")[0].as_py()] * order.size), pa.array(names),
         pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(order))), *[pa.array(c.ravel()) for c in columns]],
        names=[c.split()[0] for c in STEPS.split(", ")])


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step: what that step keeps and removes there.

    ``counts`` is as from ``failure_masks``, with bit k of ``mask`` for the k-th letter of ``filters``.
    ``redundant`` documents fail the step's filter but went earlier, ``unique_fails`` fail no other,
    ``good_lost`` and ``toxic_lost`` are removed here and labelled so, and ``shapley`` is what the filter
    removes in all orders together. Counts of zero are given too; without rows the result is empty.
    """
    return counts.groupBy("part").applyInArrow(lambda part: _steps(part, filters), STEPS)
