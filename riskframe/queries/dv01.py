"""Reports of the partial DV01 domain, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per source name (``dv01_raw``,
``llp_mapping``, ``tax_hierarchy``, ``fx_rates_raw``, ...). Every function returns a
lazy ``DataFrame``; nothing runs until the caller acts on it, except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import quality
from riskframe.plans import dv01 as plan
from riskframe.plans import fx as fxplan
from riskframe.plans import hedging, history, reports
from riskframe.plans.audit import RunContext, Target, stamp_ingestion, write_audited
from riskframe.sources.sinks import shared_dir
from riskframe.sources.tables import TableSet


def _inputs(spark: SparkSession, tables_dir: str) -> plan.Dv01Inputs:
    return plan.Dv01Inputs.from_tables(TableSet(spark, tables_dir))


def _partial(spark: SparkSession, tables_dir: str, options: plan.Dv01Options = plan.FLAGSHIP) -> DataFrame:
    return plan.partial_dv01(_inputs(spark, tables_dir), options)


def _before_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.partial_dv01_before_default(_inputs(spark, tables_dir))


# ---------------------------------------------------------------- positions


def latest_snapshot_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest position load, unchanged."""
    return TableSet(spark, tables_dir).latest("dv01_raw")


def long_dv01(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned long DV01 rows of the newest load, tenor in years."""
    return plan.long_dv01(TableSet(spark, tables_dir).latest("dv01_raw"))


def long_dv01_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long DV01 rows keeping the bucket label (``003M``) beside ``TERM_YEARS``."""
    return plan.long_dv01(TableSet(spark, tables_dir).latest("dv01_raw"), plan.Dv01Options(tenor_label="both"))


def long_dv01_partitioned_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append the long rows, stamped with one run instant, partitioned by inception date.

    ``path`` is the table's folder, by default one under the shared folder that all runs add to.
    Returns the batch of this run, read back from storage. Each date goes to as few files as its
    size asks for.
    """
    run = RunContext.now()
    path = path or f"{shared_dir(spark)}/riskframe/tables/long_dv01_by_inception"
    rows = plan.long_dv01(TableSet(spark, tables_dir).latest("dv01_raw")).hint("rebalance", "INCEPTION_DATE")
    return write_audited(rows, Target("long_dv01", path, ("INCEPTION_DATE",), stamp_ingestion), run)


def total_dv01(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DV01 summed across the three feeds per report date, program, legal ID, currency, tenor."""
    return plan.total_dv01(TableSet(spark, tables_dir).latest("dv01_raw"))


def dv01_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed reconciliation of the newest load."""
    return reports.dv01_by_feed(TableSet(spark, tables_dir).latest("dv01_raw"))


def approx_dv01_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate P01/P50/P99 of long DV01 per currency and tenor."""
    return reports.dv01_quantiles(plan.long_dv01(TableSet(spark, tables_dir).latest("dv01_raw")))


def approx_distinct_position_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct position keys per load and feed, over the whole history."""
    return reports.distinct_position_keys(TableSet(spark, tables_dir).read("dv01_raw"))


# ---------------------------------------------------------------- lookups


def portfolio_mapping_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.portfolio_mapping(TableSet(spark, tables_dir).read("llp_mapping"))


def mapping_grain_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapping keys naming more than one portfolio."""
    mapping = plan.portfolio_mapping(TableSet(spark, tables_dir).read("llp_mapping"))
    return quality.grain_conflicts(mapping, list(plan.POSITION_KEYS), "LOWEST_LEVEL_PORTFOLIO_NAME", "PORTFOLIOS")


def latest_tax_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.latest_tax_rates(TableSet(spark, tables_dir).latest("tax_hierarchy"))


def latest_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fxplan.latest_fx_rates(TableSet(spark, tables_dir).latest("fx_rates_raw"))


def restated_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fxplan.restated_fx_rates(TableSet(spark, tables_dir).read("fx_rates_raw"))


def fx_restatement_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched rate per currency and month end, with the fetch that replaced it."""
    return fxplan.restatement_log(TableSet(spark, tables_dir).read("fx_rates_raw"))


def fx_rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fxplan.fx_rate_gaps(fxplan.restated_fx_rates(TableSet(spark, tables_dir).read("fx_rates_raw")))


def fx_restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past monthly results that a later FX fetch has changed, and by how much."""
    fx = TableSet(spark, tables_dir).read("fx_rates_raw")
    return plan.fx_restatement_impact(partial_dv01_backfill(spark, tables_dir), fx)


def unparsed_fx_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fxplan.unparsed_fx_dates(TableSet(spark, tables_dir).read("fx_rates_raw"))


# ---------------------------------------------------------------- the job and its versions


def partial_dv01(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship monthly result: dated FX over all loads, CAD defaulted to 1.0."""
    return _partial(spark, tables_dir)


def partial_dv01_newest_fx_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _partial(spark, tables_dir, plan.NEWEST_FX_LOAD)


def partial_dv01_same_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debugging version: same-month report date, every missing FX rate 1.0; raises on
    unmatched portfolio or tax keys."""
    return plan.run_partial_dv01(spark, _inputs(spark, tables_dir), plan.SAME_MONTH)


def partial_dv01_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial DV01 of every historical position load, as each run would have seen it."""
    t = TableSet(spark, tables_dir)
    return plan.partial_dv01_backfill(t.read("dv01_raw"), t.read("llp_mapping"), t.latest("tax_hierarchy"),
                                      t.read("fx_rates_raw"))


# ---------------------------------------------------------------- findings


def report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_dates(_partial(spark, tables_dir))


def unmatched_portfolio_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_keys(_partial(spark, tables_dir), "LOWEST_LEVEL_PORTFOLIO_NAME", list(plan.POSITION_KEYS))


def unmatched_tax_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_keys(_partial(spark, tables_dir), "TAX_RATE", ["LOWEST_LEVEL_PORTFOLIO_NAME"])


def unmatched_fx_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_keys(_partial(spark, tables_dir), "FX_RATE", ["SECURITY_CURRENCY", "REPORT_DATE"])


def unknown_holding_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_keys(_partial(spark, tables_dir), "ASSET_HOLDING", ["PROGRAM_CODE"])


def incomplete_partial_dv01(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_rows(_partial(spark, tables_dir), "SUM_PARTIAL_DV01")


def defaulted_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.defaulted_rates(_before_default(spark, tables_dir))


# ---------------------------------------------------------------- roll-ups


def dv01_tenor_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tenor_matrix(_partial(spark, tables_dir))


def dv01_by_portfolio_tenor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dv01_by_portfolio_tenor(_partial(spark, tables_dir))


def dv01_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After-tax DV01 change per portfolio and tenor between consecutive report dates.

    Each report date comes from the load that carried its full month, not from late rows of a later one.
    """
    return reports.dv01_month_over_month(reports.full_months(partial_dv01_backfill(spark, tables_dir)))


def hedge_dv01_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far bond DV01 offsets liability DV01 per report date, portfolio and tenor."""
    return reports.hedge_mismatch(_partial(spark, tables_dir))


def lookup_findings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every unmatched key of the job's lookups with the rows it affects, also appended to a findings table.

    ``path`` is the table's folder, by default one under the shared folder that all runs add to.
    """
    run = RunContext.now()
    path = path or f"{shared_dir(spark)}/riskframe/tables/lookup_findings"
    found = quality.lookup_findings(_partial(spark, tables_dir))
    batch = write_audited(found, Target("lookup_findings", path, stamp=stamp_ingestion), run).drop("INGESTION_TS")
    for r in batch.groupBy("LOOKUP").count().collect():
        quality.log.warning("%s lookup: %d unmatched keys", r.LOOKUP, r["count"])
    return batch


def position_load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every load and feed of the positions, before the monthly job reads them."""
    return reports.load_quality(TableSet(spark, tables_dir).read("dv01_raw"))


def position_reload_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that the newest position load added, dropped or repeats more or less often than the one before."""
    return history.reload_differences(TableSet(spark, tables_dir).read("dv01_raw"))


def tax_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the tax hierarchy that come closest to each portfolio name it lacks."""
    return plan.tax_name_suggestions(unmatched_tax_portfolios(spark, tables_dir), latest_tax_rates(spark, tables_dir))


def hedge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each bond program best offsets a portfolio's liabilities."""
    return hedging.hedge_weights(_partial(spark, tables_dir))


def dv01_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What moved each portfolio's after-tax DV01 from one month to the next."""
    return hedging.dv01_bridge(partial_dv01_backfill(spark, tables_dir))


def dv01_by_holding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dv01_by_holding(_partial(spark, tables_dir))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "DataFrame", "SparkSession"}]
