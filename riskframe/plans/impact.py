"""Stress asset impact: scenario P&L split into its currency and non-currency parts.

The P&L of a scenario run with currency effects is paired, per portfolio, with the
run of the same scenario without them; the difference is the FX impact. Portfolio
details add the reporting segment through an ordered rule chain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from riskframe.functions.columns import first_match
from riskframe.sources.tables import latest_snapshot, latest_snapshot_where

# The scenario run with currency effects and its run without them, and the risk model.
WITH_FX_SCENARIO = "Credit Crunch Extended"
NO_FX_SCENARIO = "Credit Crunch Extended - No Curr"
RISK_MODEL = "RM.L1"
# Asset groups written to their own table.
SUBSET_ASSET_GROUPS = ("ALDA", "Public Equity")

DETAIL_COLUMNS = ("PORTFOLIO_CODE", "TAM_SEGMENT", "LEGAL_ID", "SUBFUND")
IMPACT_COLUMNS = (
    "PORTFOLIO_CODE", "ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP", "ANALYSIS_DATE", "SCENARIO_NAME", "RISK_MODEL",
    "INITIAL_MARKET_VALUE", "MV_CHANGE_WITH_FX", "MV_CHANGE_NO_FX", "FX_IMPACT", "PCNT_MV_CHANGE_NO_FX",
)


@dataclass(frozen=True)
class SegmentRules:
    """Ordered reporting-segment rules; the first that applies wins.

    1. ``kept`` segments stay as they are (and block every later rule);
    2. ``renamed`` maps a segment to a new label;
    3. ``by_entity`` maps a (legal ID, subfund) pair to a label;
    4. ``by_portfolio`` maps a portfolio code to a label;
    otherwise the row keeps its own segment, possibly null.
    """

    kept: tuple[str, ...] = ("Guaranteed Income", "Universal Life Retail and Institutional")
    renamed: tuple[tuple[str, str], ...] = (("Surplus Account", "SURPLUS ACCOUNT"),)
    by_entity: tuple[tuple[str, str, str], ...] = (
        ("19", "145", "Retail UL Institutional"),
        ("102", "146", "Surplus Account"),
    )
    by_portfolio: tuple[tuple[str, str], ...] = (("000_00001_COLI", "External COLI"),)

    def expr(self) -> Column:
        seg = F.col("TAM_SEGMENT")
        rules = [(seg == k, seg) for k in self.kept]
        rules += [(seg == old, F.lit(new)) for old, new in self.renamed]
        rules += [((F.col("LEGAL_ID") == lid) & (F.col("SUBFUND") == sub), F.lit(label)) for lid, sub, label in self.by_entity]
        rules += [(F.col("PORTFOLIO_CODE") == code, F.lit(label)) for code, label in self.by_portfolio]
        return first_match(rules, seg)


DEFAULT_SEGMENT_RULES = SegmentRules()


def scenario_predicate(names: Sequence[str] = (WITH_FX_SCENARIO, NO_FX_SCENARIO), risk_model: str = RISK_MODEL) -> Column:
    return F.col("SCENARIO_NAME").isin(*names) & (F.col("RISK_MODEL") == risk_model)


def latest_scenario_pnl(pnl: DataFrame, names: Sequence[str] = (WITH_FX_SCENARIO, NO_FX_SCENARIO),
                        risk_model: str = RISK_MODEL) -> DataFrame:
    """The two runs' P&L rows under one model, from the newest load that has them."""
    return latest_snapshot_where(pnl, scenario_predicate(names, risk_model))


def pair_scenarios(pnl: DataFrame, with_fx: str = WITH_FX_SCENARIO, without_fx: str = NO_FX_SCENARIO,
                   keys: Sequence[str] = ("PORTFOLIO_CODE",)) -> DataFrame:
    """Every with-FX row joined to every without-FX row of the same keys, adding ``PNL_AMT_NO_FX``.

    The pairing is the result itself (m and n rows of a portfolio give m x n
    pairs); portfolios lacking either run give nothing.
    """
    a = pnl.where(F.col("SCENARIO_NAME") == with_fx)
    b = pnl.where(F.col("SCENARIO_NAME") == without_fx).select(*keys, F.col("PNL_AMT").alias("PNL_AMT_NO_FX"))
    return a.join(b, list(keys), "inner").select(*pnl.columns, "PNL_AMT_NO_FX")


def portfolio_segments(details_newest: DataFrame, rules: SegmentRules = DEFAULT_SEGMENT_RULES) -> DataFrame:
    """Distinct detail rows with their reporting segment."""
    return details_newest.select(*DETAIL_COLUMNS).distinct().withColumn("ES_SEGMENT_NAME", rules.expr())


def decompose_fx_impact(df: DataFrame) -> DataFrame:
    """FX impact and the percentage change without FX; a zero or null value gives null."""
    return df.select(
        "PORTFOLIO_CODE", "ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP", "ANALYSIS_DATE", "SCENARIO_NAME", "RISK_MODEL",
        F.col("INITIAL_MARKET_VALUE").cast("double").alias("INITIAL_MARKET_VALUE"),
        F.col("PNL_AMT").cast("double").alias("MV_CHANGE_WITH_FX"),
        F.col("PNL_AMT_NO_FX").cast("double").alias("MV_CHANGE_NO_FX"),
        (F.col("PNL_AMT") - F.col("PNL_AMT_NO_FX")).cast("double").alias("FX_IMPACT"),
        F.try_divide(F.col("PNL_AMT_NO_FX") * F.lit(100.0), F.col("INITIAL_MARKET_VALUE")).cast("double")
        .alias("PCNT_MV_CHANGE_NO_FX"),
    )


def asset_impact(pnl_latest: DataFrame, details_newest: DataFrame, rules: SegmentRules = DEFAULT_SEGMENT_RULES) -> DataFrame:
    """Per pair and matching detail row, the impact with and without currency effects.

    Pairs whose portfolio has no detail row drop out; a portfolio with two detail
    rows doubles its pairs.
    """
    pairs = pair_scenarios(pnl_latest)
    segments = portfolio_segments(details_newest, rules).select("PORTFOLIO_CODE", "ES_SEGMENT_NAME")
    return decompose_fx_impact(pairs.join(segments, "PORTFOLIO_CODE", "inner"))


def asset_group_subset(impact: DataFrame, groups: Sequence[str] = SUBSET_ASSET_GROUPS) -> DataFrame:
    return impact.where(F.col("ADJUSTED_ASSET_GROUP").isin(*groups))


def pair_totals(pnl_latest: DataFrame, details_newest: DataFrame, rules: SegmentRules = DEFAULT_SEGMENT_RULES,
                with_fx: str = WITH_FX_SCENARIO, without_fx: str = NO_FX_SCENARIO,
                pair_keys: Sequence[str] = ()) -> DataFrame:
    """Sums over the asset-impact rows per (segment, asset group, portfolio), without forming the pairs.

    Every with-FX row of a portfolio pairs with each of its ``n`` without-FX rows,
    and every pair repeats once per detail row of a segment (``d``), so a sum over
    the impact rows is a product of per-side totals: with ``m`` with-FX rows,
    ``sum(with) = d * n * sum(a)``, ``sum(without) = d * m * sum(b)`` and, over
    pairs where both amounts are known, ``sum(with - without) = d * (nb * sum(a) - na * sum(b))``
    with ``na``, ``nb`` the known amounts per side. Each side is aggregated per
    portfolio before the join, so a portfolio with many rows on both sides joins
    one row per side instead of producing ``m * n`` pairs; the sums skip nulls and
    stay null when nothing is summed, as the row-wise sums would. ``pair_keys``
    (such as the load stamp) must also be equal for two rows to pair, and lead
    the output columns.
    """
    extra = list(pair_keys)
    imv, pnl = F.col("INITIAL_MARKET_VALUE").cast("double"), F.col("PNL_AMT").cast("double")
    a = pnl_latest.where(F.col("SCENARIO_NAME") == with_fx).groupBy(*extra, "PORTFOLIO_CODE", "ADJUSTED_ASSET_GROUP").agg(
        F.count(F.lit(1)).alias("_M"),
        F.sum(imv).alias("_A_IMV"),
        F.sum(pnl).alias("_A_PNL"),
        F.count("PNL_AMT").alias("_A_KNOWN"),
    )
    b = pnl_latest.where(F.col("SCENARIO_NAME") == without_fx).groupBy(*extra, "PORTFOLIO_CODE").agg(
        F.count(F.lit(1)).alias("_N"),
        F.sum(pnl).alias("_B_PNL"),
        F.count("PNL_AMT").alias("_B_KNOWN"),
    )
    segments = (
        portfolio_segments(details_newest, rules)
        .groupBy("PORTFOLIO_CODE", "ES_SEGMENT_NAME")
        .agg(F.count(F.lit(1)).alias("_D"))
    )
    joined = a.join(b, [*extra, "PORTFOLIO_CODE"], "inner").join(segments, "PORTFOLIO_CODE", "inner")
    d, m, n = F.col("_D"), F.col("_M"), F.col("_N")
    both_known = (F.col("_A_KNOWN") > 0) & (F.col("_B_KNOWN") > 0)
    fx = F.col("_B_KNOWN") * F.col("_A_PNL") - F.col("_A_KNOWN") * F.col("_B_PNL")
    return joined.select(
        *extra, "ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP", "PORTFOLIO_CODE",
        (d * n * F.col("_A_IMV")).alias("INITIAL_MARKET_VALUE"),
        (d * n * F.col("_A_PNL")).alias("MV_CHANGE_WITH_FX"),
        (d * m * F.col("_B_PNL")).alias("MV_CHANGE_NO_FX"),
        F.when(both_known, d * fx).alias("FX_IMPACT"),
        (d * m * n).alias("ROWS"),
    )


def scenario_pnl_history(pnl: DataFrame, names: Sequence[str] = (WITH_FX_SCENARIO, NO_FX_SCENARIO),
                         risk_model: str = RISK_MODEL) -> DataFrame:
    """The two runs' P&L rows under one model from every load, each stamped with its load."""
    return pnl.where(scenario_predicate(names, risk_model))


def impact_history(pnl_all_loads: DataFrame, details_newest: DataFrame,
                   rules: SegmentRules = DEFAULT_SEGMENT_RULES) -> DataFrame:
    """Asset impact per load, segment, asset group and portfolio, pairing runs within each load.

    Runs pair only inside the load that carried them, so each load gives the
    result it would have given as the newest one; the percentage change without
    FX is taken on the summed values. Details are the newest load's, since they
    carry no validity dates.
    """
    totals = pair_totals(scenario_pnl_history(pnl_all_loads), details_newest, rules, pair_keys=["INGESTION_TS"])
    return totals.select(
        F.col("INGESTION_TS").alias("LOAD_TS"), "ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP", "PORTFOLIO_CODE",
        "INITIAL_MARKET_VALUE", "MV_CHANGE_WITH_FX", "MV_CHANGE_NO_FX", "FX_IMPACT",
        F.try_divide(F.col("MV_CHANGE_NO_FX") * F.lit(100.0), F.col("INITIAL_MARKET_VALUE")).alias("PCNT_MV_CHANGE_NO_FX"),
        F.col("ROWS").cast("bigint").alias("ROWS"),
    )


def impact_by_segment(totals: DataFrame) -> DataFrame:
    """Asset impact per (segment, asset group), from ``pair_totals``."""
    sums = totals.groupBy("ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP").agg(
        F.sum("INITIAL_MARKET_VALUE").alias("INITIAL_MARKET_VALUE"),
        F.sum("MV_CHANGE_WITH_FX").alias("MV_CHANGE_WITH_FX"),
        F.sum("MV_CHANGE_NO_FX").alias("MV_CHANGE_NO_FX"),
        F.sum("FX_IMPACT").alias("FX_IMPACT"),
        F.sum("ROWS").alias("ROWS"),
    )
    return sums.select(
        "ES_SEGMENT_NAME", "ADJUSTED_ASSET_GROUP", "INITIAL_MARKET_VALUE", "MV_CHANGE_WITH_FX", "MV_CHANGE_NO_FX",
        "FX_IMPACT",
        F.try_divide(F.col("MV_CHANGE_NO_FX") * F.lit(100.0), F.col("INITIAL_MARKET_VALUE")).alias("PCNT_MV_CHANGE_NO_FX"),
        F.col("ROWS").cast("bigint").alias("ROWS"),
    )


def top_fx_portfolios(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per segment, the ``k`` portfolios with the largest absolute summed FX impact, from ``pair_totals``.

    The window keeps only the first ``k`` rows per segment; Spark applies that
    limit within each partition before the shuffle, so a large segment never
    moves whole.
    """
    sums = (
        totals.groupBy("ES_SEGMENT_NAME", "PORTFOLIO_CODE")
        .agg(F.sum("FX_IMPACT").alias("FX_IMPACT"))
        .where(F.col("FX_IMPACT").isNotNull())
    )
    w = Window.partitionBy("ES_SEGMENT_NAME").orderBy(F.abs("FX_IMPACT").desc(), F.col("PORTFOLIO_CODE").asc())
    return (
        sums.withColumn("RANK", F.row_number().over(w))
        .where(F.col("RANK") <= k)
        .select("ES_SEGMENT_NAME", "PORTFOLIO_CODE", "FX_IMPACT", F.col("RANK").cast("int"))
    )


def unpaired_portfolios(pnl_latest: DataFrame, details_newest: DataFrame, with_fx: str = WITH_FX_SCENARIO,
                        without_fx: str = NO_FX_SCENARIO) -> DataFrame:
    """Portfolios of the two runs that have no impact row, with ``REASON`` no_pair or no_details."""
    sides = pnl_latest.groupBy("PORTFOLIO_CODE").agg(
        F.max(F.col("SCENARIO_NAME") == with_fx).alias("_a"),
        F.max(F.col("SCENARIO_NAME") == without_fx).alias("_b"),
    )
    known = details_newest.select("PORTFOLIO_CODE").distinct().withColumn("_d", F.lit(True))
    flagged = sides.join(known, "PORTFOLIO_CODE", "left")
    paired = F.coalesce(F.col("_a") & F.col("_b"), F.lit(False))
    return flagged.where(~paired | F.col("_d").isNull()).select(
        "PORTFOLIO_CODE", F.when(~paired, F.lit("no_pair")).otherwise(F.lit("no_details")).alias("REASON")
    )


def detail_conflicts(details_newest: DataFrame) -> DataFrame:
    return (
        details_newest.select(*DETAIL_COLUMNS).distinct()
        .groupBy("PORTFOLIO_CODE").agg(F.count(F.lit(1)).alias("DETAIL_ROWS"))
        .where(F.col("DETAIL_ROWS") >= 2)
    )


def details_newest(details: DataFrame) -> DataFrame:
    return latest_snapshot(details)


def rank_scenarios(pnl: DataFrame, segments: DataFrame) -> DataFrame:
    """Sums per (risk model, segment, scenario) over each model's newest load, ranked from the largest loss.

    P&L is summed per portfolio and segment rows are counted before the two meet, so repeats never
    form pairs. The ranking runs over scenarios, not over portfolios.
    """
    newest = pnl.groupBy(F.col("RISK_MODEL").alias("_M")).agg(F.max("INGESTION_TS").alias("_TS"))
    current = pnl.join(newest, F.col("RISK_MODEL").eqNullSafe(F.col("_M")) & (F.col("INGESTION_TS") == F.col("_TS")))
    amounts = ("INITIAL_MARKET_VALUE", "PNL_AMT")
    by_portfolio = current.groupBy("PORTFOLIO_CODE", "RISK_MODEL", "SCENARIO_NAME").agg(*[F.sum(a).alias(a) for a in amounts])
    counted = segments.groupBy("PORTFOLIO_CODE", "ES_SEGMENT_NAME").agg(F.count(F.lit(1)).alias("_N"))
    totals = by_portfolio.join(counted, "PORTFOLIO_CODE").groupBy("RISK_MODEL", "ES_SEGMENT_NAME", "SCENARIO_NAME").agg(
        *[F.sum(F.col(a) * F.col("_N")).alias(a) for a in amounts])
    order = Window.partitionBy("RISK_MODEL", "ES_SEGMENT_NAME").orderBy(F.round("PNL_AMT", 2).asc_nulls_last())
    return totals.select(
        "RISK_MODEL", "ES_SEGMENT_NAME", "SCENARIO_NAME", *amounts,
        F.try_divide(F.col("PNL_AMT") * 100, F.col("INITIAL_MARKET_VALUE")).alias("PCNT_MV_CHANGE"),
        F.when(F.col("PNL_AMT").isNotNull(), F.rank().over(order)).alias("LOSS_RANK"),
    )
