"""Reports of the scenario-shock domain, each a function of ``(spark, tables_dir)``.

Inputs: ``factor_propagation`` (current versions of the analysis date, newest load
among them), the newest loads of ``country_currency``, ``market_scenarios`` and
``factor_scenarios``.
"""

from __future__ import annotations

import datetime as dt
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans import curves, factors, shocks
from riskframe.plans import dv01 as dv01plan
from riskframe.sources.sinks import checkpointed
from riskframe.sources.tables import TableSet, latest_snapshot, older_loads


def parse_analysis_date(value) -> dt.date:
    """The analysis date of a run; it must be a valid ``yyyy-MM-dd`` date."""
    if isinstance(value, dt.date):
        return value
    try:
        return dt.datetime.strptime(str(value), "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"analysis date {value!r} is not a valid yyyy-MM-dd date") from exc


class ShockInputs:
    """The four inputs of the shock job, reduced as the job reads them."""

    def __init__(self, spark: SparkSession, tables_dir: str, analysis_date=factors.DEFAULT_ANALYSIS_DATE):
        self.tables = t = TableSet(spark, tables_dir)
        self.analysis_date = parse_analysis_date(analysis_date)
        self.propagation = factors.current_factor_versions(t.read("factor_propagation"), self.analysis_date)
        self.countries = t.latest("country_currency")
        self.market = t.latest("market_scenarios")
        self.factor = t.latest("factor_scenarios")

    def before(self) -> "ShockInputs":
        """The inputs as if the newest load of each shock feed had not come yet; the countries stay."""
        older, read = copy(self), self.tables.read
        older.market = latest_snapshot(older_loads(read("market_scenarios"), self.market))
        older.factor = latest_snapshot(older_loads(read("factor_scenarios"), self.factor))
        older.propagation = factors.current_factor_versions(
            older_loads(read("factor_propagation"), self.propagation), self.analysis_date)
        return older

    def as_named(self) -> dict[str, DataFrame]:
        return {"propagation": self.propagation, "countries": self.countries, "market": self.market,
                "factor": self.factor}

    def curated(self) -> DataFrame:
        return factors.curate_risk_factors(self.propagation, self.countries)

    def stacked(self, curated: DataFrame | None = None) -> DataFrame:
        return shocks.stack_feeds(self.market, self.factor, self.curated() if curated is None else curated)

    def eligible(self, curated: DataFrame | None = None) -> DataFrame:
        return shocks.eligible_shocks(self.stacked(curated))


def current_factor_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.current_factor_versions(TableSet(spark, tables_dir).read("factor_propagation"))


def classified_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = factors.current_factor_versions(TableSet(spark, tables_dir).read("factor_propagation"))
    return factors.classify_risk_factors(current).select(*factors.CLASSIFIED_COLUMNS)


def preferred_country_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.preferred_country_currency(TableSet(spark, tables_dir).latest("country_currency"))


def curated_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShockInputs(spark, tables_dir).curated()


def unresolved_factor_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.unresolved_currencies(ShockInputs(spark, tables_dir).curated())


def eligible_shocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ShockInputs(spark, tables_dir).eligible()


def rejected_shock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.rejected_shocks(ShockInputs(spark, tables_dir).stacked())


def rf_shock_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.rf_shock_buckets(ShockInputs(spark, tables_dir).eligible())


def spread_shock_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.spread_shock_weights(ShockInputs(spark, tables_dir).eligible())


def currency_shock_rebase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.currency_shock_rebase(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)


def equity_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.equity_overlay(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)


def unified_shocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.unified_shocks(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)


def consolidated_shocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    unified = shocks.counted_shocks(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)
    return shocks.consolidated_shocks(unified)


def consolidated_shocks_by_scenario(spark: SparkSession, tables_dir: str) -> DataFrame:
    unified = shocks.counted_shocks(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)
    return shocks.consolidated_shocks(unified, by_scenario=True)


def consolidated_shock_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each standard sensitivity's total weight moved since the previous load of the shock feeds."""
    now = ShockInputs(spark, tables_dir)
    return shocks.shock_moves(*[shocks.counted_shocks(i.eligible(), materialize=checkpointed) for i in (now.before(), now)])


def shock_weight_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scenario and bucketed subtype, raw shock size against the size spread over the sensitivities."""
    return shocks.weight_reconciliation(ShockInputs(spark, tables_dir).eligible(), materialize=checkpointed)


def scenario_anchor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shocks.scenario_anchor_report(ShockInputs(spark, tables_dir).eligible())


def rate_shock_pnl(partial: DataFrame, eligible: DataFrame, salts: int = 16) -> DataFrame:
    """Estimated P&L of each scenario's rate shocks per portfolio: sum of DV01 x shock over pairs.

    A partial DV01 row pairs with every eligible RF shock of its currency whose
    tenor is the row's whole-year tenor followed by ``Y``. Because the estimate is
    a sum of products, both sides are first summed per (currency, tenor) and their
    own grouping keys, and only those sums are joined: the join never produces
    the row-by-row pairs, only one row per (report date, portfolio, scenario,
    currency, tenor). ``PAIRS`` counts the pairs from the two row counts.
    """
    whole = F.col("TENOR_CD") == F.floor("TENOR_CD")
    dv = (
        partial.where(whole)
        .withColumn("_TENOR", F.concat(F.col("TENOR_CD").cast("int").cast("string"), F.lit("Y")))
        .groupBy("REPORT_DATE", "LOWEST_LEVEL_PORTFOLIO_NAME", F.col("SECURITY_CURRENCY").alias("_CCY"), "_TENOR")
        .agg(
            F.sum("SUM_PARTIAL_DV01").alias("_DV"),
            F.count(F.lit(1)).alias("_DV_ROWS"),
        )
    )
    sh = (
        eligible.where(F.col("RISK_FACTOR_SUBTYPE") == "RF")
        .groupBy("SCENARIO_NAME", "SCENARIO_TYPE", F.col("CURRENCY_CODE").alias("_CCY"), F.col("TENOR").alias("_TENOR"))
        .agg(F.sum("NORMALIZED_BPS_SHOCK").alias("_SH"), F.count(F.lit(1)).alias("_SH_ROWS"))
    )
    # Currencies and tenors are few, so each pair of them is spread over ``salts`` tasks.
    dv = dv.withColumn("_SALT", F.pmod(F.xxhash64("REPORT_DATE", "LOWEST_LEVEL_PORTFOLIO_NAME"), F.lit(salts)))
    sh = sh.withColumn("_SALT", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    pairs = dv.join(sh, ["_CCY", "_TENOR", "_SALT"], "inner")
    return pairs.groupBy("SCENARIO_NAME", "SCENARIO_TYPE", "REPORT_DATE", "LOWEST_LEVEL_PORTFOLIO_NAME").agg(
        F.sum(F.col("_DV") * F.col("_SH")).alias("EST_PNL"),
        F.sum(F.col("_DV_ROWS") * F.col("_SH_ROWS")).alias("PAIRS"),
    )


def rate_shock_pnl_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    partial = dv01plan.partial_dv01(dv01plan.Dv01Inputs.from_tables(TableSet(spark, tables_dir)))
    return rate_shock_pnl(partial, ShockInputs(spark, tables_dir).eligible())


def scenario_factor_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which risk subtypes and currencies drive each propagated scenario's P&L."""
    return factors.attribution(ShockInputs(spark, tables_dir).curated())


def nearest_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every scenario the other one that shares most of its shocks."""
    return shocks.nearest_scenarios(ShockInputs(spark, tables_dir).eligible())


def scenario_rate_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scenario's rate shocks per currency at all ten DV01 tenors."""
    return curves.rate_curves(ShockInputs(spark, tables_dir).stacked())


def rate_curve_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main shapes of the rate-shock curves of each currency."""
    return curves.curve_shapes(scenario_rate_curves(spark, tables_dir))
