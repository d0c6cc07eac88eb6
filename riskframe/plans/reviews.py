"""Findings that people reviewed, settled from their verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.lookups import top_per_key

FINDING_KEYS = ("DOC_ID", "START_POS", "END_POS")


def settled_findings(reviews: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per reviewed place of a document: its text, the votes and what they settle.

    Only the latest review of each reviewer counts (the greatest ``REVIEW_ID`` of the same instant); any
    verdict but the two known ones withdraws it. ``IS_SECRET`` is null where votes are equal. ``FINDING`` is
    null where the document is missing or the place lies outside its text. Votes are added up before the
    documents are joined, so a text meets one row per place.
    """
    latest = top_per_key(reviews, [*FINDING_KEYS, "REVIEWER"], ["REVIEWED_TS", "REVIEW_ID"], ["VERDICT"])
    verdict = F.lower(F.trim("VERDICT"))
    votes = latest.groupBy(*FINDING_KEYS).agg(
        F.count_if(verdict == "secret").alias("SECRET_VOTES"), F.count_if(verdict == "not secret").alias("OTHER_VOTES"))
    start, end = F.col("START_POS"), F.col("END_POS")
    inside = (start >= 0) & (start < end) & (end <= F.length("TEXT"))
    return votes.join(documents.select("DOC_ID", "TEXT"), "DOC_ID", "left").select(
        *FINDING_KEYS,
        F.when(inside, F.substring("TEXT", start + 1, end - start)).alias("FINDING"),
        "SECRET_VOTES", "OTHER_VOTES",
        F.when(F.col("SECRET_VOTES") != F.col("OTHER_VOTES"), F.col("SECRET_VOTES") > F.col("OTHER_VOTES")).alias("IS_SECRET"))
