"""Scenario shocks expressed as weights on standard sensitivities.

Three feeds (vendor market scenarios, vendor factor scenarios, curated propagated
factors) are conformed to seven common columns and stacked. Eligible shocks are then
weighted by subtype:

* RF: the 50 and 100 bp sensitivities of the tenor. A shock strictly between the
  two nodes is split over both by linear interpolation; outside them the weight is
  proportional to its node (not capped).
* SS and CS: one sensitivity by sign, weight = size / 20 (SS) or size / 50 (CS).
* Curr: rebased on the scenario's CAD shock, ``(1 + s/100) / (1 + b/100) - 1``.
* PE: the shock itself; VND adds the scenario's emerging-markets anchor shock.

All weights come from one generator over an array of (label, weight) structs, and
both anchor kinds (CAD for Curr, EMM for PE) live in one small anchor table joined
once. The stacked feeds are aggregated into distinct rows with their counts in one
shuffle and every branch reads that aggregate; callers materialize it once (a
checkpoint in the shared folder) so the feeds are not recomputed per branch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators import similarity

COMMON_COLUMNS = (
    "SCENARIO_NAME", "SCENARIO_TYPE", "SCENARIO_SUBTYPE", "NORMALIZED_BPS_SHOCK", "RISK_FACTOR_SUBTYPE",
    "CURRENCY_CODE", "TENOR",
)
WEIGHTED_COLUMNS = (*COMMON_COLUMNS, "ES_SENSITIVITY_NAME", "SHOCK_FACTOR")
SCENARIO_KEYS = ("SCENARIO_NAME", "SCENARIO_TYPE")
SENSITIVITY_KEYS = ("RISK_FACTOR_SUBTYPE", "CURRENCY_CODE", "TENOR", "ES_SENSITIVITY_NAME")

# Standard tenors of the RF and SS sensitivities.
STANDARD_TENORS = ("2Y", "5Y", "7Y", "10Y", "20Y", "30Y")
TENORED_SUBTYPES = ("RF", "SS")
UNTENORED_SUBTYPES = ("PE", "Curr", "CS")
# RF interpolation nodes in bp, and the unit size in bp of the spread sensitivities.
RATE_NODES = (50, 100)
SPREAD_UNITS = {"SS": 20, "CS": 50}
BASE_CURRENCY = "CAD"
EQUITY_ANCHOR = "EMM"
EQUITY_TARGET = "VND"


# ---------------------------------------------------------------- stacking


def conform_market(market: DataFrame, *keep: str) -> DataFrame:
    """Vendor market shocks; the tenor is ``SHOCK_VARIABLE``, upper-cased (not trimmed). ``keep`` adds input columns."""
    return market.select(
        *keep,
        "SCENARIO_NAME", "SCENARIO_TYPE", F.col("SCENARIO_SUBTYPE").cast("string"),
        F.col("NORMALIZED_BPS_SHOCK").cast("double"), "RISK_FACTOR_SUBTYPE", "CURRENCY_CODE",
        F.upper("SHOCK_VARIABLE").alias("TENOR"),
    )


def conform_factor(factor: DataFrame, *keep: str) -> DataFrame:
    """Vendor factor shocks; no subtype. ``keep`` adds input columns."""
    return factor.select(
        *keep,
        "SCENARIO_NAME", "SCENARIO_TYPE", F.lit(None).cast("string").alias("SCENARIO_SUBTYPE"),
        F.col("NORMALIZED_BPS_SHOCK").cast("double"), "RISK_FACTOR_SUBTYPE", "CURRENCY_CODE",
        F.upper("TENOR").alias("TENOR"),
    )


def conform_curated(curated: DataFrame) -> DataFrame:
    """Curated propagated factors; the scenario name is ``STRESS_SCENARIO_NM``."""
    return curated.select(
        F.col("STRESS_SCENARIO_NM").alias("SCENARIO_NAME"), "SCENARIO_TYPE",
        F.lit(None).cast("string").alias("SCENARIO_SUBTYPE"), F.col("NORMALIZED_BPS_SHOCK").cast("double"),
        "RISK_FACTOR_SUBTYPE", "CURRENCY_CODE", F.upper("TENOR").alias("TENOR"),
    )


def stack_feeds(market: DataFrame, factor: DataFrame, curated: DataFrame) -> DataFrame:
    """The three conformed feeds stacked, repeats kept."""
    return conform_market(market).unionByName(conform_factor(factor)).unionByName(conform_curated(curated))


def eligible_predicate(tenors=STANDARD_TENORS) -> Column:
    st, tenor = F.col("RISK_FACTOR_SUBTYPE"), F.col("TENOR")
    return F.coalesce((st.isin(*TENORED_SUBTYPES) & tenor.isin(*tenors)) | st.isin(*UNTENORED_SUBTYPES), F.lit(False))


def eligible_shocks(stacked: DataFrame, tenors=STANDARD_TENORS) -> DataFrame:
    return stacked.where(eligible_predicate(tenors))


def rejected_shocks(stacked: DataFrame, tenors=STANDARD_TENORS) -> DataFrame:
    """Stacked rows that map to no standard sensitivity, with ``REASON`` subtype or tenor."""
    known = F.coalesce(F.col("RISK_FACTOR_SUBTYPE").isin(*TENORED_SUBTYPES, *UNTENORED_SUBTYPES), F.lit(False))
    return stacked.where(~eligible_predicate(tenors)).withColumn(
        "REASON", F.when(~known, F.lit("subtype")).otherwise(F.lit("tenor"))
    )


# ---------------------------------------------------------------- weights


def _sign(s: Column) -> Column:
    return F.when(s < 0, F.lit("-")).otherwise(F.lit("+"))


def rate_buckets(s: Column, tenor: Column, nodes=RATE_NODES) -> Column:
    """Array of (label, weight) structs for a rate shock ``s`` in bp.

    One struct below the low node or from the high node up, two in between; a null
    shock gives one (null, null) struct so the row is kept.
    """
    lo, hi = nodes
    a = F.abs(s)
    width = F.lit(float(hi - lo))

    def label(node: int) -> Column:
        return F.concat(F.lit("RF "), _sign(s), F.lit(f"{node}bps "), tenor, F.lit(" Only"))

    def bucket(node: int, weight: Column) -> Column:
        return F.struct(label(node).alias("ES_SENSITIVITY_NAME"), weight.cast("double").alias("SHOCK_FACTOR"))

    none = F.struct(F.lit(None).cast("string").alias("ES_SENSITIVITY_NAME"), F.lit(None).cast("double").alias("SHOCK_FACTOR"))
    return (
        F.when(s.isNull(), F.array(none))
        .when(a <= lo, F.array(bucket(lo, a / F.lit(float(lo)))))
        .when(a < hi, F.array(bucket(lo, (F.lit(float(hi)) - a) / width), bucket(hi, (a - F.lit(float(lo))) / width)))
        .otherwise(F.array(bucket(hi, a / F.lit(float(hi)))))
    )


def rf_shock_buckets(eligible: DataFrame, nodes=RATE_NODES) -> DataFrame:
    rf = eligible.where(F.col("RISK_FACTOR_SUBTYPE") == "RF")
    return rf.select(*COMMON_COLUMNS, F.inline(rate_buckets(F.col("NORMALIZED_BPS_SHOCK"), F.col("TENOR"), nodes)))


def spread_weights(s: Column, subtype: Column, units=SPREAD_UNITS) -> tuple[Column, Column]:
    label = F.when(subtype == "SS", F.concat(F.lit("SS "), _sign(s), F.lit(f"{units['SS']}bps"))).when(
        subtype == "CS", F.concat(F.lit("CS "), _sign(s), F.lit(f"{units['CS']}bps"))
    )
    weight = F.when(subtype == "SS", F.abs(s) / F.lit(float(units["SS"]))).when(
        subtype == "CS", F.abs(s) / F.lit(float(units["CS"]))
    )
    return label, weight


def spread_shock_weights(eligible: DataFrame, units=SPREAD_UNITS) -> DataFrame:
    rows = eligible.where(F.col("RISK_FACTOR_SUBTYPE").isin("SS", "CS"))
    label, weight = spread_weights(F.col("NORMALIZED_BPS_SHOCK"), F.col("RISK_FACTOR_SUBTYPE"), units)
    return rows.select(*COMMON_COLUMNS, label.alias("ES_SENSITIVITY_NAME"), weight.alias("SHOCK_FACTOR"))


# ---------------------------------------------------------------- anchors


def counted_rows(eligible: DataFrame, *extra_keys: str) -> DataFrame:
    """Distinct eligible rows (per ``extra_keys``, if given) with ``_N``, how often each occurs.

    Every weighted table is derived from this one aggregate: its shuffle is computed
    once and reused by each branch that reads it (the anchor table and the rows it
    weights), and exact repeats are combined map-side before they move.
    """
    return eligible.groupBy(*extra_keys, *COMMON_COLUMNS).agg(F.count(F.lit(1)).alias("_N"))


def anchors(rows: DataFrame, base: str = BASE_CURRENCY, equity_anchor: str = EQUITY_ANCHOR) -> DataFrame:
    """Distinct anchor values per (scenario, type, subtype): CAD for Curr, EMM for PE.

    A null shock is an anchor value of its own. The table holds a few rows per
    scenario, so it is small beside the shock rows it is joined to.
    """
    is_anchor = ((F.col("RISK_FACTOR_SUBTYPE") == "Curr") & (F.col("CURRENCY_CODE") == base)) | (
        (F.col("RISK_FACTOR_SUBTYPE") == "PE") & (F.col("CURRENCY_CODE") == equity_anchor)
    )
    return (
        rows.where(is_anchor)
        .select(*SCENARIO_KEYS, "RISK_FACTOR_SUBTYPE", F.col("NORMALIZED_BPS_SHOCK").alias("_ANCHOR"))
        .distinct()
        .withColumn("_HAS_ANCHOR", F.lit(True))
    )


def anchored_factor(base: str = BASE_CURRENCY, target: str = EQUITY_TARGET) -> Column:
    s, b = F.col("NORMALIZED_BPS_SHOCK"), F.col("_ANCHOR")
    hundred = F.lit(100.0)
    rebased = F.try_divide(F.lit(1.0) + s / hundred, F.lit(1.0) + b / hundred) - F.lit(1.0)
    curr = F.when(F.col("CURRENCY_CODE") == base, F.lit(0.0)).otherwise(
        F.when(F.col("_HAS_ANCHOR"), rebased)
    )
    pe = F.when(F.col("CURRENCY_CODE") == target, F.when(F.col("_HAS_ANCHOR"), s + b)).otherwise(s)
    return F.when(F.col("RISK_FACTOR_SUBTYPE") == "Curr", curr).otherwise(pe)


def shock_rows(eligible: DataFrame) -> DataFrame:
    """The eligible rows as they are weighted one by one: exact repeats of Curr rows removed, others kept."""
    is_currency = F.col("RISK_FACTOR_SUBTYPE") == "Curr"
    rows = eligible.select(*COMMON_COLUMNS)
    return rows.where(~is_currency).unionByName(rows.where(is_currency).distinct()).withColumn("_N", F.lit(1).cast("long"))


def _spread(rows: DataFrame, weights: Column) -> DataFrame:
    """One output row per (label, weight) struct; ``_COPIES`` says how often it counts.

    Curr rows count once, every other subtype as often as it occurs.
    """
    copies = F.when(F.col("RISK_FACTOR_SUBTYPE") == "Curr", F.lit(1).cast("long")).otherwise(F.col("_N"))
    return rows.select(*COMMON_COLUMNS, copies.alias("_COPIES"), F.inline(weights))


def _weight(label: Column, weight: Column) -> Column:
    return F.array(F.struct(label.cast("string").alias("ES_SENSITIVITY_NAME"), weight.cast("double").alias("SHOCK_FACTOR")))


def anchored_weights(counted: DataFrame, base: str = BASE_CURRENCY, equity_anchor: str = EQUITY_ANCHOR,
                     target: str = EQUITY_TARGET) -> DataFrame:
    """Curr and PE rows weighted against their scenario's anchor.

    Each row appears once per distinct anchor value of its scenario (two CAD
    values double a scenario's currency rows), or once without an anchor. Rows
    with a null scenario name or type find no anchor.
    """
    rows = counted.where(F.col("RISK_FACTOR_SUBTYPE").isin("Curr", "PE"))
    joined = rows.join(anchors(rows, base, equity_anchor), [*SCENARIO_KEYS, "RISK_FACTOR_SUBTYPE"], "left")
    return _spread(joined, _weight(F.lit(None), anchored_factor(base, target)))


def anchored_shocks(eligible: DataFrame, base: str = BASE_CURRENCY, equity_anchor: str = EQUITY_ANCHOR,
                    target: str = EQUITY_TARGET, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    rows = shock_rows(eligible)
    if materialize is not None:
        rows = materialize(rows)
    return anchored_weights(rows, base, equity_anchor, target).drop("_COPIES")


def currency_shock_rebase(eligible: DataFrame, base: str = BASE_CURRENCY,
                          materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    return anchored_shocks(eligible.where(F.col("RISK_FACTOR_SUBTYPE") == "Curr"), base=base, materialize=materialize)


def equity_overlay(eligible: DataFrame, anchor: str = EQUITY_ANCHOR, target: str = EQUITY_TARGET,
                   materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    return anchored_shocks(eligible.where(F.col("RISK_FACTOR_SUBTYPE") == "PE"), equity_anchor=anchor, target=target,
                           materialize=materialize)


# ---------------------------------------------------------------- unified and consolidated


def unified_shocks(eligible: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Every eligible shock on standard sensitivities: RF buckets, spreads, Curr and PE.

    Every eligible row is weighted by itself, so a row that repeats often stays spread over the tasks
    that hold its copies. The rows are read three times (rate and spread rows, anchored rows, anchor
    table); ``materialize`` (for example a reliable checkpoint) is applied to them first, so the feeds
    behind them are computed once.
    """
    rows = shock_rows(eligible)
    if materialize is not None:
        rows = materialize(rows)
    return weighted_rows(rows).drop("_COPIES")


def counted_shocks(eligible: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The distinct unified shocks with ``_COPIES``, for sums that need no row twice."""
    counted = counted_rows(eligible)
    return weighted_rows(counted if materialize is None else materialize(counted))


def weighted_rows(counted: DataFrame) -> DataFrame:
    """Weighted shocks, with ``_COPIES``, from eligible rows and their counts ``_N``."""
    st, s = F.col("RISK_FACTOR_SUBTYPE"), F.col("NORMALIZED_BPS_SHOCK")
    label, weight = spread_weights(s, st)
    direct = _spread(
        counted.where(st.isin("RF", "SS", "CS")),
        F.when(st == "RF", rate_buckets(s, F.col("TENOR"))).otherwise(_weight(label, weight)),
    )
    return direct.unionByName(anchored_weights(counted)).select(*WEIGHTED_COLUMNS, "_COPIES")


def weight_reconciliation(eligible: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per scenario and bucketed subtype (RF, SS, CS): raw shock size against the size the weights carry.

    ``RAW_BPS`` is the sum of absolute basis-point shocks of the eligible rows
    (repeats counted); ``WEIGHTED_BPS`` is the sum over the unified rows of weight
    times the bucket's size in bp (its node for RF, the unit for SS and CS).
    ``DIFF_BPS`` is their difference, zero when the split keeps the total. Rows
    with a null shock count in ``NULL_SHOCK_ROWS`` and add to neither sum.
    """
    keys = [*SCENARIO_KEYS, "RISK_FACTOR_SUBTYPE"]
    counted = counted_rows(eligible.where(F.col("RISK_FACTOR_SUBTYPE").isin("RF", "SS", "CS")))
    if materialize is not None:
        counted = materialize(counted)
    s = F.col("NORMALIZED_BPS_SHOCK")
    raw = counted.groupBy(*keys).agg(
        F.sum(F.abs(s) * F.col("_N")).alias("RAW_BPS"),
        F.sum("_N").alias("SHOCK_ROWS"),
        F.sum(F.when(s.isNull(), F.col("_N")).otherwise(F.lit(0))).alias("NULL_SHOCK_ROWS"),
    )
    size = F.regexp_extract("ES_SENSITIVITY_NAME", r"(\d+)bps", 1).try_cast("double")
    carried = weighted_rows(counted).groupBy(*[F.col(k).alias(f"_W_{k}") for k in keys]).agg(
        F.sum(F.col("SHOCK_FACTOR") * size * F.col("_COPIES")).alias("WEIGHTED_BPS"),
        F.sum("_COPIES").alias("WEIGHTED_ROWS"),
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_W_{k}"))
        cond = term if cond is None else cond & term
    joined = raw.join(carried, cond, "left")
    return joined.select(
        *keys, "SHOCK_ROWS", "NULL_SHOCK_ROWS", "WEIGHTED_ROWS", "RAW_BPS", "WEIGHTED_BPS",
        (F.col("RAW_BPS") - F.col("WEIGHTED_BPS")).alias("DIFF_BPS"),
    )


def consolidated_shocks(unified: DataFrame, by_scenario: bool = False) -> DataFrame:
    """Sum of ``SHOCK_FACTOR`` per standard sensitivity (and per scenario if asked).

    Takes unified shocks, or distinct ones with their number in ``_COPIES``.
    """
    keys = [*SCENARIO_KEYS, *SENSITIVITY_KEYS] if by_scenario else list(SENSITIVITY_KEYS)
    factor = F.col("SHOCK_FACTOR") * F.col("_COPIES") if "_COPIES" in unified.columns else F.col("SHOCK_FACTOR")
    return unified.groupBy(*keys).agg(F.sum(factor).alias("CONSOLIDATED_SHOCK_FACTOR"))


def shock_moves(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Total weight per scenario type and standard sensitivity in two sets of counted shocks, and its change.

    The scenario type tells which feed a weight comes from. A sensitivity found on one side only has a
    null total on the other, which counts as zero in ``CHANGE``.
    """
    keys = ["SCENARIO_TYPE", *SENSITIVITY_KEYS]
    factor, none = F.col("SHOCK_FACTOR") * F.col("_COPIES"), F.lit(None).cast("double")
    sides = previous.select(*keys, factor.alias("_BEFORE"), none.alias("_AFTER")).unionByName(
        current.select(*keys, none.alias("_BEFORE"), factor.alias("_AFTER")))
    totals = sides.groupBy(*keys).agg(F.sum("_BEFORE").alias("PREVIOUS_FACTOR"), F.sum("_AFTER").alias("CURRENT_FACTOR"))
    change = F.coalesce("CURRENT_FACTOR", F.lit(0.0)) - F.coalesce("PREVIOUS_FACTOR", F.lit(0.0))
    return totals.withColumn("CHANGE", F.round(change, 9))


def scenario_anchor_report(eligible: DataFrame, base: str = BASE_CURRENCY, equity_anchor: str = EQUITY_ANCHOR) -> DataFrame:
    """Per scenario, distinct non-null anchor values and the rows they weight."""
    st, ccy, s = F.col("RISK_FACTOR_SUBTYPE"), F.col("CURRENCY_CODE"), F.col("NORMALIZED_BPS_SHOCK")
    return eligible.groupBy(*SCENARIO_KEYS).agg(
        F.count_distinct(F.when((st == "Curr") & (ccy == base), s)).alias("CAD_ANCHORS"),
        F.count_distinct(F.when((st == "PE") & (ccy == equity_anchor), s)).alias("EMM_ANCHORS"),
        F.count_if(st == "Curr").alias("CURR_ROWS"),
        F.count_if(st == "PE").alias("PE_ROWS"),
    )


def nearest_scenarios(eligible: DataFrame) -> DataFrame:
    """For every scenario the other one that shares most of its shocks; a copy under another name has similarity 1.

    Equal scores go to the first by name, then type, nulls last. Only scenarios with a common shock are
    compared; one without any gets null names and zeros.
    """
    shock = F.struct("RISK_FACTOR_SUBTYPE", "CURRENCY_CODE", "TENOR", "NORMALIZED_BPS_SHOCK")
    sets = eligible.groupBy(*SCENARIO_KEYS).agg(F.collect_set(shock).alias("ELEMENTS"))
    own, others = [f"_{k}" for k in SCENARIO_KEYS], [f"_OTHER_{k}" for k in SCENARIO_KEYS]
    named = lambda names: sets.select(*[F.col(k).alias(n) for k, n in zip(SCENARIO_KEYS, names)], "ELEMENTS")
    pairs = similarity.shared_elements(named(own), named(others), own, others)
    pairs = pairs.where(~similarity.equal_keys(list(zip(own, others))))
    order = [(-F.col("SIMILARITY")).alias("S")]
    for k, n in zip(SCENARIO_KEYS, others):
        order += [F.col(n).isNull().alias(f"NO_{k}"), F.col(n).alias(k)]
    best = pairs.groupBy(*own).agg(F.min(F.struct(*order, "SHARED")).alias("X"))
    return sets.select(*SCENARIO_KEYS).join(best, similarity.equal_keys(list(zip(SCENARIO_KEYS, own))), "left").select(
        *SCENARIO_KEYS, F.col("X.SCENARIO_NAME").alias("NEAREST_NAME"), F.col("X.SCENARIO_TYPE").alias("NEAREST_TYPE"),
        F.coalesce("X.SHARED", F.lit(0)).cast("long").alias("SHARED_SHOCKS"), F.coalesce(-F.col("X.S"), F.lit(0.0)).alias("SIMILARITY"))
