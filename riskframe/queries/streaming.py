"""Streaming reports, each a function of ``(spark, tables_dir)``.

Each call starts a fresh state folder under the session's shared checkpoint folder,
streams the named tables of ``tables_dir`` through its job until every row present
is processed, and returns the maintained result. A long-running deployment keeps
one state folder and calls ``process`` again (or runs the same queries with a
processing-time trigger) as new files land in the table folders.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.sinks import new_folder
from riskframe.streaming.engine import table_stream
from riskframe.streaming.jobs import (
    ConsolidatedShocks,
    CuratedFactors,
    FxRestatements,
    MissingFeeds,
    PositionTotals,
    ScenarioPairs,
)

log = logging.getLogger("riskframe.streaming")


def streaming_fx_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = FxRestatements(spark, new_folder(spark, "fx_restatements"))
    job.process(table_stream(spark, tables_dir, "fx_rates_raw"))
    if dropped := job.dropped_rows().first().UNPARSED_ROWS:
        log.warning("FX restatements: %d rows with an unreadable date were dropped", dropped)
    return job.result()


def streaming_position_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = PositionTotals(spark, new_folder(spark, "position_totals"))
    job.process(table_stream(spark, tables_dir, "dv01_raw"))
    return job.result()


def streaming_missing_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = MissingFeeds(spark, new_folder(spark, "missing_feeds"))
    job.process(table_stream(spark, tables_dir, "dv01_raw"))
    return job.result()


def streaming_scenario_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = ScenarioPairs(spark, new_folder(spark, "scenario_pairs"))
    job.process(table_stream(spark, tables_dir, "scenario_pnl"))
    return job.result()


def streaming_curated_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = CuratedFactors(spark, new_folder(spark, "curated_factors"))
    job.process(table_stream(spark, tables_dir, "factor_propagation"), table_stream(spark, tables_dir, "country_currency"))
    return job.result()


def streaming_consolidated_shocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = ConsolidatedShocks(spark, new_folder(spark, "consolidated_shocks"))
    job.process(
        table_stream(spark, tables_dir, "market_scenarios"),
        table_stream(spark, tables_dir, "factor_scenarios"),
        table_stream(spark, tables_dir, "factor_propagation"),
        table_stream(spark, tables_dir, "country_currency"),
    )
    return job.result()
