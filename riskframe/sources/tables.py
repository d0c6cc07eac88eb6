"""Reading named tables and their current state.

Source tables are snapshot logs: every load appends rows stamped with the same
``INGESTION_TS``, and the current state of a table is the set of rows at the
table-wide greatest stamp (not the newest row per key). The newest-load filter is
written as a scalar subquery so it stays lazy and Spark pushes it into the Parquet
scan; when the log is partitioned by load the same filter prunes partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WATERMARK_COL = "INGESTION_TS"


class TableSet:
    """Named Parquet tables under one folder, read lazily as ``<folder>/<name>.parquet``.

    A folder of plain Parquet files stands in for a catalog here; ``read`` is the only
    place that knows the layout, so pointing the jobs at catalog tables means
    replacing this one method (``spark.table(name)``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_history(self.spark, self.path(name))

    def latest(self, name: str, watermark_col: str = WATERMARK_COL) -> DataFrame:
        return latest_snapshot(self.read(name), watermark_col)


def read_history(spark: SparkSession, source: str) -> DataFrame:
    """Every row of every load of a table: a Parquet path, or a catalog name."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def latest_snapshot(df: DataFrame, watermark_col: str = WATERMARK_COL) -> DataFrame:
    """All rows at the table-wide maximum of ``watermark_col``.

    A partial or interrupted load stamped before the newest one is excluded, and
    repeated rows of the newest load stay repeated.
    """
    newest = df.select(F.max(watermark_col)).scalar()
    return df.where(F.col(watermark_col) == newest)


def latest_snapshot_where(
    df: DataFrame,
    predicate: Column,
    watermark_col: str = WATERMARK_COL,
    filter_first: bool = True,
) -> DataFrame:
    """The newest load among the rows that match ``predicate``.

    With ``filter_first`` (the default) the maximum is taken over the matching rows
    only, so rows of other dates or scenarios never decide which load is newest.
    ``filter_first=False`` takes the table-wide newest load, then filters it.
    """
    if filter_first:
        return latest_snapshot(df.where(predicate), watermark_col)
    return latest_snapshot(df, watermark_col).where(predicate)


def older_loads(history: DataFrame, current: DataFrame, watermark_col: str = WATERMARK_COL) -> DataFrame:
    """Rows of ``history`` loaded before those of ``current``; none when ``current`` is empty."""
    return history.where(F.col(watermark_col) < current.select(F.max(watermark_col)).scalar())


def newest_loads(tables: Mapping[str, DataFrame], watermark_col: str = WATERMARK_COL) -> dict[str, int | None]:
    """Newest load of each table that has rows, in microseconds; null for a table without load stamps.

    One pass over one column of every table tells both which are empty and which rows are current.
    """
    stamps = [
        df.select(F.lit(name).alias("TABLE"), (
            F.unix_micros(watermark_col) if watermark_col in df.columns else F.lit(None).cast("long")).alias("LOAD"))
        for name, df in tables.items()
    ]
    return {r.TABLE: r.LOAD for r in reduce(DataFrame.unionAll, stamps).groupBy("TABLE").agg(F.max("LOAD").alias("LOAD")).collect()}


def at_load(df: DataFrame, load: int, watermark_col: str = WATERMARK_COL) -> DataFrame:
    """The rows of one load of ``newest_loads``; the filter is a constant, so scans skip other loads."""
    return df.where(F.col(watermark_col) == F.timestamp_micros(F.lit(load)))


def inline_mapping(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A typed lookup table from literal rows, exact repeated rows removed."""
    return spark.createDataFrame(list(rows), schema).distinct()


def query_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL over frames passed by name, with bound (not pasted) parameters."""
    return spark.sql(sql, args=dict(args or {}), **dict(tables))
