"""Reports on reviewed findings, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import reviews as plan
from riskframe.sources.tables import TableSet


def secret_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible secrets that people reviewed, with their votes, from every load."""
    t = TableSet(spark, tables_dir)
    return plan.settled_findings(t.read("secret_reviews"), t.read("review_documents"))
