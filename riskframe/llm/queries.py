"""The corpus operators as reports: ``(spark, tables_dir) -> DataFrame`` over the whole tables.

``TOKENIZER_DIR`` names the folder with the public vocabulary files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bpe import encode_documents
from riskframe.llm.exact_copies import exact_groups
from riskframe.llm.filter_audit import failure_masks, filter_interactions
from riskframe.llm.grades import grade_documents, train_grades
from riskframe.llm.leaked_secrets import confirmed_secrets, reviewed_candidates
from riskframe.llm.license_notices import license_labels
from riskframe.llm.line_windows import remove_repeated_lines
from riskframe.llm.near_duplicates import near_duplicate_groups
from riskframe.llm.packing import pack_documents
from riskframe.llm.pseudonyms import pseudonymize, secret_key
from riskframe.llm.quality_rules import quality_verdicts
from riskframe.llm.repeated_passages import remove_repeated_passages
from riskframe.plans.reviews import settled_findings
from riskframe.sources.tables import TableSet


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).read("documents")


def _vocabulary(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the text they decode to."""
    encoded = encode_documents(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens with the corpus's own mixture of sources."""
    return pack_documents(_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat an earlier three-line window of the corpus."""
    return remove_repeated_lines(_documents(spark, tables_dir)).select(
        "document.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and adaptive verdict of every document."""
    return quality_verdicts(_documents(spark, tables_dir))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical documents and the one of each that stays."""
    return exact_groups(_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more over four-word shingles."""
    return near_duplicate_groups(_documents(spark, tables_dir), width=4, percent=80)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that also start elsewhere."""
    return remove_repeated_passages(_documents(spark, tables_dir), width=200).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 poor, 2 good) and whether it is selected as good."""
    docs = _documents(spark, tables_dir)
    labels = TableSet(spark, tables_dir).read("labels")
    ratings = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    graded = grade_documents(docs, train_grades(docs, ratings))
    return graded.select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"), F.col("at_least")[1].alias("p_good"),
        (F.col("at_least")[1] >= 0.5).alias("kept"))


def private_values(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms for its private numbers, dates and addresses; see ``secret_key``."""
    return pseudonymize(_documents(spark, tables_dir), key or secret_key()).select(
        "document.doc_id", "n_values", F.col("safe_text").alias("text"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible secrets of all documents, judged by a forest that learned from reviewed findings."""
    tables = TableSet(spark, tables_dir)
    texts = tables.read("review_documents")
    reviewed = settled_findings(tables.read("secret_reviews"), texts)
    labelled = reviewed_candidates(texts.select(F.col("DOC_ID").alias("doc_id"), F.col("TEXT").alias("text")), reviewed)
    return confirmed_secrets(_documents(spark, tables_dir), labelled)


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters keeps and removes at every step of every order, per source."""
    labels = TableSet(spark, tables_dir).read("labels")
    return filter_interactions(failure_masks(_documents(spark, tables_dir), labels))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_labels(_documents(spark, tables_dir))
