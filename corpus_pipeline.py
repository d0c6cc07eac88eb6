"""From raw documents to packed training sequences, one saved table per stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and works on all that
the stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.llm.line_windows import remove_repeated_lines
from riskframe.llm.near_duplicates import near_duplicate_groups
from riskframe.llm.packing import pack_documents
from riskframe.llm.pseudonyms import pseudonymize, secret_key
from riskframe.llm.quality_rules import passing_documents
from riskframe.sources.tables import TableSet


def _with_text(changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``document`` with another text, and its length where the table carries one."""
    document = F.col("document").withField("text", text)
    if "n_chars" in changed.schema["document"].dataType.names:
        document = document.withField("n_chars", F.length(text).cast("long"))
    return changed.select(document.alias("document")).select("document.*")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the adaptive limits of their language and source."""
    return passing_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without repeated lines. A document of which nothing is left repeats others and goes."""
    cleaned = remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    return _with_text(cleaned.where(~F.coalesce(emptied, F.lit(False))), F.col("kept_text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: of the smallest identifier, null ones last.

    Rows are told apart by a hash of all their columns, so repeated rows become one, and different texts
    under one identifier are judged each. Texts without words have no duplicates but repeated rows.
    """
    row = F.xxhash64(*[F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind])
    groups = near_duplicate_groups(docs.select(row.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row"), "component_id").distinct()
    named = docs.select(row.alias("row"), "doc_id").join(groups, "row")
    kept = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")).select("first.row")
    rows = docs.select(F.struct("*").alias("document"), row.alias("row"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def private_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts with pseudonyms, by the key of ``PSEUDONYM_KEY`` or one made for this run."""
    return _with_text(pseudonymize(docs, secret_key()), F.col("safe_text"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens in the corpus's own mixture of sources."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())


STAGES = [
    ("quality_rules", quality),
    ("line_dedup", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("private_values", private_values),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = TableSet(spark, tables_dir).read("documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
