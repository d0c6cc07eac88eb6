"""Month-end FX rates: cleaning, restatements, newest rate, gaps.

The FX feed appends one fetch per month, which carries the previous month end and
sometimes restates the month before, so the newest load alone is not the history.
Rates are base-currency units per unit of the currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import FX_DATE_FORMAT, clean_code, date_expr
from riskframe.operators.lookups import top_per_key

FX_COLUMNS = ("CODE", "DATE", "BS_RATE")


def clean_fx(fx: DataFrame, currency_col: str = "CODE", date_col: str = "DATE", rate_col: str = "BS_RATE",
             date_format: str = FX_DATE_FORMAT) -> DataFrame:
    """``FX_CURRENCY`` (trimmed, upper-case), ``FX_DATE`` (parsed, null if unreadable), ``FX_RATE``."""
    return fx.select(
        clean_code(currency_col).alias("FX_CURRENCY"),
        date_expr(fx, date_col, [date_format]).alias("FX_DATE"),
        F.col(rate_col).cast("double").alias("FX_RATE"),
        *[c for c in fx.columns if c == "INGESTION_TS"],
    )


def unparsed_fx_dates(fx: DataFrame, date_col: str = "DATE", date_format: str = FX_DATE_FORMAT) -> DataFrame:
    """One row, ``UNPARSED_ROWS``: rows whose date is null or unreadable, repeats counted."""
    return fx.agg(F.count_if(date_expr(fx, date_col, [date_format]).isNull()).alias("UNPARSED_ROWS"))


def restated_fx_rates(fx: DataFrame, **clean_kw) -> DataFrame:
    """Per (currency, month-end date) over all loads, the rate of the most recent load.

    Ties within that load go to the greatest rate. Unreadable dates are dropped.
    """
    clean = clean_fx(fx, **clean_kw).where(F.col("FX_DATE").isNotNull())
    order = ["INGESTION_TS"] if "INGESTION_TS" in clean.columns else []
    best = top_per_key(clean, ["FX_CURRENCY", "FX_DATE"], order, ["FX_RATE"])
    return best.select("FX_CURRENCY", "FX_DATE", "FX_RATE")


def latest_fx_rates(fx: DataFrame, **clean_kw) -> DataFrame:
    """Per currency, the rate at its greatest readable date (greatest rate on ties)."""
    clean = clean_fx(fx, **clean_kw).where(F.col("FX_DATE").isNotNull())
    return top_per_key(clean, ["FX_CURRENCY"], ["FX_DATE"], ["FX_RATE"])


def fx_rate_gaps(restated: DataFrame) -> DataFrame:
    """Month ends missing from each currency's history, from its first to its last date.

    The candidate month ends of a currency are generated from the month of its
    first date to the month of its last, kept when inside that range; dates that
    are not month ends neither fill nor open a gap. The generated rows are bounded
    by the months spanned, per currency.
    """
    span = restated.groupBy("FX_CURRENCY").agg(F.min("FX_DATE").alias("_lo"), F.max("FX_DATE").alias("_hi"))
    months = span.select(
        "FX_CURRENCY",
        "_lo",
        "_hi",
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"),
    )
    candidates = months.select(
        "FX_CURRENCY", F.last_day("_m").alias("MISSING_DATE"), "_lo", "_hi"
    ).where((F.col("MISSING_DATE") >= F.col("_lo")) & (F.col("MISSING_DATE") <= F.col("_hi")))
    have = restated.select("FX_CURRENCY", F.col("FX_DATE").alias("MISSING_DATE"))
    return candidates.select("FX_CURRENCY", "MISSING_DATE").join(have, ["FX_CURRENCY", "MISSING_DATE"], "left_anti")


def restatement_log(fx: DataFrame, **clean_kw) -> DataFrame:
    """Per (currency, month-end date), every load that carried it, with the load that replaced it.

    One row per (``FX_CURRENCY``, ``FX_DATE``, ``INGESTION_TS``): the load's rate
    (the greatest if the load repeats the key), its row count, the next load that
    carries the same key (``REPLACED_BY_TS``, ``REPLACED_BY_RATE``; null for the
    rate in force), and ``RESTATED`` when that next load changed the rate.
    Unreadable dates are dropped.

    Rows are first reduced to one per key and load; the window that finds the next
    load then holds one row per load that carried the key (a month end appears in
    a handful of monthly fetches), however many rows each load has.
    """
    clean = clean_fx(fx, **clean_kw).where(F.col("FX_DATE").isNotNull())
    keys = ["FX_CURRENCY", "FX_DATE"]
    per_load = clean.groupBy(*keys, "INGESTION_TS").agg(
        F.max("FX_RATE").alias("FX_RATE"), F.count(F.lit(1)).alias("LOAD_ROWS")
    )
    nxt = Window.partitionBy(*keys).orderBy(F.col("INGESTION_TS").asc_nulls_first())
    out = per_load.select(
        *keys, "INGESTION_TS", "FX_RATE", "LOAD_ROWS",
        F.lead("INGESTION_TS").over(nxt).alias("REPLACED_BY_TS"),
        F.lead("FX_RATE").over(nxt).alias("REPLACED_BY_RATE"),
        F.lead(F.lit(True)).over(nxt).alias("_HAS_NEXT"),
    )
    return out.select(
        *keys, "INGESTION_TS", "FX_RATE", "LOAD_ROWS", "REPLACED_BY_TS", "REPLACED_BY_RATE",
        (F.coalesce(F.col("_HAS_NEXT"), F.lit(False)) & ~F.col("FX_RATE").eqNullSafe(F.col("REPLACED_BY_RATE"))).alias("RESTATED"),
    )
