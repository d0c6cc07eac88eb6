"""Removal of repeated lines, judged by overlapping three-line windows.

Three consecutive lines are hashed together and looked up in the whole corpus. The first occurrence
of a window keeps its lines; every later one marks the lines it covers. Single repeated lines, such
as headings, are left alone. Only built-in functions run on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.quality_rules import SPACE, let

WINDOW = 3


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """(key_a, key_b, doc_id, text_key, lines) per window: two hashes and the covered line numbers."""
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, i: F.struct(F.rtrim(line).alias("line"), i.alias("i")))
    filled = F.filter(lines, lambda x: x["line"].rlike(f"[^{SPACE}]"))

    def windows(x):
        at = lambda i: F.slice(x, i, size)
        return F.transform(F.sequence(F.lit(1), F.size(x) - size + 1), lambda i: let(at(i), lambda part: F.struct(
            F.xxhash64(part["line"]).alias("key_a"), F.xxhash64(F.lit(1), part["line"]).alias("key_b"),
            part["i"].alias("lines"))))

    found = let(filled, lambda x: F.when(F.size(x) >= size, windows(x)))
    return docs.select("doc_id", "text_key", F.explode(found).alias("w")).select("w.*", "doc_id", "text_key")


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``document`` (all columns of ``docs``), ``kept_text``, ``n_lines`` and ``n_removed`` per row.

    Lines end at a line feed; blank lines are no part of windows and stay, and spaces at a line's end
    don't count. The first occurrence is the one with the smallest (doc_id, line); a later one that
    overlaps it, as in a line repeated many times, still loses all its lines. A text with fewer
    filled lines than a window is unchanged, a null text stays null with no lines. Rows that repeat
    both ``doc_id`` and text are one document and get the same result.
    """
    keyed = docs.select(
        F.struct("*").alias("document"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = _windows(keyed, window)
    place = F.struct("doc_id", "text_key", "lines")
    first = (
        windows.groupBy("key_a", "key_b")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .drop("last")
    )
    covered = (
        windows.join(first, ["key_a", "key_b"])
        .where(place != F.col("first"))
        .select("doc_id", "text_key", F.explode("lines").alias("line"))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_key"))
        .agg(F.array_sort(F.collect_set("line")).alias("covered"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_key"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(
        let(lines, lambda x: F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n")))
    return keyed.join(covered, same, "left").select(
        "document",
        text.alias("kept_text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"),
    )
