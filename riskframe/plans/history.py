"""What changed between the loads of a table: validity dates and differences of a repeated delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.sources.tables import WATERMARK_COL


def validity(history: DataFrame, columns: Sequence[str], load_col: str = WATERMARK_COL) -> DataFrame:
    """One row per distinct row of ``columns`` and unbroken run of loads that carry it.

    ``VALID_FROM`` is the first load of the run, ``VALID_TO`` the first one after it that lacks the row,
    null while the newest load has it. Nulls are equal and repeats within a load don't matter. The windows
    hold one row per load, and one per load that a row was in.
    """
    loads = history.select(F.col(load_col).alias("VALID_FROM")).distinct()
    every = Window.orderBy("VALID_FROM")
    loads = loads.select(
        "VALID_FROM", F.row_number().over(every).alias("_N"), F.lead("VALID_FROM").over(every).alias("_NEXT"))
    carried = history.select(*columns, F.col(load_col).alias("VALID_FROM")).distinct().join(loads, "VALID_FROM")
    own = Window.partitionBy(*columns).orderBy("_N")
    return (
        carried.withColumn("_RUN", F.col("_N") - F.row_number().over(own))
        .groupBy(*columns, "_RUN")
        .agg(F.min("VALID_FROM").alias("VALID_FROM"), F.max(F.struct("_N", "_NEXT"))["_NEXT"].alias("VALID_TO"))
        .drop("_RUN")
    )


def reload_differences(history: DataFrame, part_col: str = "FEED", load_col: str = WATERMARK_COL) -> DataFrame:
    """Rows that the newest load has more or less often than the one before it, with both numbers.

    Rows are compared as stored, nulls as equal. Only values of ``part_col`` that both loads have
    count; with fewer than two loads the result is empty. Equal rows are combined before they move.
    """
    load = F.col(load_col)
    newest = history.select(F.max(load_col)).scalar()
    before = history.where(load < newest).select(F.max(load_col)).scalar()
    both = history.where((load == newest) | (load == before))
    copies = lambda of: F.count_if(load == of)
    shared = both.groupBy(part_col).agg(F.count_if(load == newest).alias("n"), F.count_if(load == before).alias("o")).where("n > 0 and o > 0")
    parts = shared.agg(F.collect_set(part_col)).scalar()
    columns = [c for c in history.columns if c != load_col]
    return (
        both.where(F.array_contains(parts, F.col(part_col)))
        .groupBy(*columns).agg(copies(before).alias("OLD_COPIES"), copies(newest).alias("NEW_COPIES"))
        .where("OLD_COPIES != NEW_COPIES")
    )
