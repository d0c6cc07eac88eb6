"""Reports of the stress asset-impact domain, each a function of ``(spark, tables_dir)``.

Inputs: ``scenario_pnl`` (the two credit-crisis runs under one risk model, newest
load among them) and the newest load of ``portfolio_details``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import impact as plan
from riskframe.plans.history import validity
from riskframe.sources.tables import TableSet


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = TableSet(spark, tables_dir)
    return plan.latest_scenario_pnl(t.read("scenario_pnl")), t.latest("portfolio_details")


def latest_scenario_pnl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inputs(spark, tables_dir)[0]


def scenario_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.pair_scenarios(_inputs(spark, tables_dir)[0])


def portfolio_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.portfolio_segments(_inputs(spark, tables_dir)[1])


def asset_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.asset_impact(*_inputs(spark, tables_dir))


def asset_impact_alda_pe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.asset_group_subset(plan.asset_impact(*_inputs(spark, tables_dir)))


def asset_impact_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.impact_by_segment(plan.pair_totals(*_inputs(spark, tables_dir)))


def fx_impact_top_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_fx_portfolios(plan.pair_totals(*_inputs(spark, tables_dir)))


def asset_impact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset impact per portfolio for every load of the stress P&L, to follow a scenario between runs."""
    t = TableSet(spark, tables_dir)
    return plan.impact_history(t.read("scenario_pnl"), t.latest("portfolio_details"))


def stress_scenario_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All scenarios ranked by loss within each reporting segment and risk model."""
    t = TableSet(spark, tables_dir)
    return plan.rank_scenarios(t.read("scenario_pnl"), plan.portfolio_segments(t.latest("portfolio_details")))


def unpaired_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.unpaired_portfolios(*_inputs(spark, tables_dir))


def portfolio_detail_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.detail_conflicts(_inputs(spark, tables_dir)[1])


def portfolio_detail_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every portfolio detail row with the loads from and until which it was in force."""
    columns = ("PORTFOLIO_CODE", "TAM_SEGMENT", "LEGAL_ID", "SUBFUND")
    return validity(TableSet(spark, tables_dir).read("portfolio_details"), columns)
