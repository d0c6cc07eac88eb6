"""Curation of propagated stress factors: subtype, shock, tenor and currency.

Each propagated factor is classified into a risk subtype by an ordered rule chain,
its shock is turned into basis points for the rate-like subtypes, and its currency is
resolved against the country table. Currency resolution is a single keyed lookup:
every factor computes the (kind, key) it should be matched on, and one left join
against a distinct (kind, key, currency) table built from the preferred country rows
resolves all subtypes at once; equity factors get a second, fallback key that is
joined only where the first found nothing. The country table is small and fixed, so
Spark broadcasts it and the growing factor table is never shuffled for the lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import compact_key, first_match, on_day
from riskframe.operators.lookups import keep_preferred
from riskframe.sources.tables import latest_snapshot_where

DEFAULT_ANALYSIS_DATE = dt.date(2026, 12, 31)
# Currencies preferred when a country lists several (no order among them).
PREFERRED_CURRENCIES = ("EUR", "NZD", "GBP", "DKK", "AUD")
# Label of propagated factors in the stacked shock table.
PROPAGATION_SCENARIO_TYPE = "St Propagation"
# Pseudo-currency of emerging-markets equity, and the text that marks such a factor.
EMERGING_MARKETS_CODE = "EMM"
EMERGING_MARKETS_MARKER = "Emerging Markets"

MEASURE_COLUMNS = (
    "ACTIVE_FACTOR_EXPOSURE_AMT", "BENCHMARK_FACTOR_EXPOSURE_AMT", "PORTFOLIO_FACTOR_EXPOSURE_AMT",
    "FACTOR_PL_CONTRIBUTION_PCT", "ACTIVE_FACTOR_PL_CONTRIBUTION_PCT", "BENCHMARK_FACTOR_PL_CONTRIBUTION_PCT",
)
CLASSIFIED_COLUMNS = (
    "ST_PROPAGATION_KEY", "ASSET_CLASS_NM", "FACTOR_GROUP_NM", "FACTOR_SUBGROUP_NM", "STRESS_SCENARIO_NM",
    "FACTOR_SHOCK_AMT", "SCENARIO_TYPE", "TENOR", "RISK_FACTOR_SUBTYPE", "SCALED_SHOCK", "NORMALIZED_BPS_SHOCK",
)
CURATED_COLUMNS = (
    "ST_PROPAGATION_KEY", "ASSET_CLASS_NM", "ANALYSIS_DT", "FACTOR_GROUP_NM", "FACTOR_SUBGROUP_NM",
    "STRESS_SCENARIO_NM", *MEASURE_COLUMNS, "FACTOR_SHOCK_AMT", "SCENARIO_TYPE", "TENOR", "RISK_FACTOR_SUBTYPE",
    "SCALED_SHOCK", "NORMALIZED_BPS_SHOCK", "CURRENCY_CODE",
)

# Patterns on FACTOR_SUBGROUP_NM (regular expressions; group 1 is the extracted part).
RATE_TENOR_PATTERN = r"^[A-Z]{3} Rate ([A-Z0-9]+)$"
RATE_CURRENCY_PATTERN = r"^([A-Z]+)\sRate"
LEADING_TOKEN_PATTERN = r"^([A-Z]+)\s"
EQUITY_COUNTRY_PATTERN = r"^[A-Z]+\s(.*)\sMkt$"
EQUITY_COUNTRY_CODE_PATTERN = r"^([A-Z]+)\sCountry$"


def current_factor_versions(propagation: DataFrame, analysis_date: dt.date = DEFAULT_ANALYSIS_DATE,
                            filter_first: bool = True) -> DataFrame:
    """Current versions of the analysis date, from the newest load that has any."""
    pred = on_day("ANALYSIS_DT", analysis_date.isoformat()) & (F.col("CURRENT_VERSION") == "Y")
    return latest_snapshot_where(propagation, pred, filter_first=filter_first)


def subtype_rule(asset_class: Column, group: Column, subgroup: Column) -> Column:
    """Risk subtype by the ordered, case-sensitive rules; anything else is Unclassified."""
    common = asset_class == "Common Factor"
    return first_match(
        [
            (common & (group == "Term Structure"), F.lit("RF")),
            (common & (group == "Spread") & subgroup.contains("Corporate"), F.lit("CS")),
            (common & (group == "Spread") & subgroup.contains("Swap"), F.lit("SS")),
            (asset_class == "Currency", F.lit("Curr")),
            (common & group.isin("Country", "Market"), F.lit("PE")),
        ],
        F.lit("Unclassified"),
    )


def classify_risk_factors(current: DataFrame, scenario_type: str = PROPAGATION_SCENARIO_TYPE) -> DataFrame:
    """Subtype, scaled and basis-point shock, and rate tenor of each factor (all columns kept)."""
    subtype = subtype_rule(F.col("ASSET_CLASS_NM"), F.col("FACTOR_GROUP_NM"), F.col("FACTOR_SUBGROUP_NM"))
    out = current.withColumns({"SCENARIO_TYPE": F.lit(scenario_type), "RISK_FACTOR_SUBTYPE": subtype})
    rate_like = F.col("RISK_FACTOR_SUBTYPE").isin("RF", "SS", "CS")
    out = out.withColumn("SCALED_SHOCK", F.when(rate_like, -F.col("FACTOR_SHOCK_AMT").cast("double")))
    return out.withColumns(
        {
            "NORMALIZED_BPS_SHOCK": F.col("SCALED_SHOCK") * F.lit(100.0),
            "TENOR": F.when(
                F.col("RISK_FACTOR_SUBTYPE") == "RF",
                F.coalesce(F.regexp_extract("FACTOR_SUBGROUP_NM", RATE_TENOR_PATTERN, 1), F.lit("")),
            ),
        }
    )


def preferred_country_currency(countries: DataFrame, preferred=PREFERRED_CURRENCIES) -> DataFrame:
    """Per raw country value, its rows in a preferred currency if any, else all its rows; ties kept."""
    rows = countries.select("COUNTRY", "TWO_LETTER_COUNTRY_CODE", "CURRENCY", "CURRENCY_CODE")
    return keep_preferred(rows, ["COUNTRY"], F.col("CURRENCY_CODE").isin(*preferred))


def currency_lookup(preferred_rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct (``_KIND``, ``_KEY``, ``CURRENCY_CODE``) rows to resolve factor currencies.

    Kinds: ``code`` (currency code), ``country2`` (two-letter country code),
    ``name`` (currency name) and ``country`` (country name). Keys are compacted
    (upper-case, no white space); blank keys and null currencies are left out, so
    they never match. ``dedupe=False`` keeps one lookup row per country row, which
    repeats a factor once per country sharing its currency.
    """
    kinds = F.array(
        F.struct(F.lit("code").alias("k"), compact_key("CURRENCY_CODE").alias("v")),
        F.struct(F.lit("country2").alias("k"), compact_key("TWO_LETTER_COUNTRY_CODE").alias("v")),
        F.struct(F.lit("name").alias("k"), compact_key("CURRENCY").alias("v")),
        F.struct(F.lit("country").alias("k"), compact_key("COUNTRY").alias("v")),
    )
    out = (
        preferred_rows.select("CURRENCY_CODE", F.inline(kinds))
        .where(F.col("v").isNotNull() & F.col("CURRENCY_CODE").isNotNull())
        .select(F.col("k").alias("_KIND"), F.col("v").alias("_KEY"), "CURRENCY_CODE")
    )
    return out.distinct() if dedupe else out


def _factor_keys() -> dict[str, Column]:
    sub = F.col("FACTOR_SUBGROUP_NM")
    st = F.col("RISK_FACTOR_SUBTYPE")
    emerging = sub.contains(EMERGING_MARKETS_MARKER)
    kind = first_match(
        [
            (st == "RF", F.lit("code")),
            (st == "SS", F.lit("code")),
            (st == "CS", F.lit("country2")),
            (st == "Curr", F.lit("name")),
            ((st == "PE") & ~F.coalesce(emerging, F.lit(False)), F.lit("country")),
        ]
    )
    key = first_match(
        [
            (st == "RF", compact_key(F.regexp_extract(sub, RATE_CURRENCY_PATTERN, 1))),
            (st.isin("SS", "CS"), compact_key(F.regexp_extract(sub, LEADING_TOKEN_PATTERN, 1))),
            (st == "Curr", compact_key(F.col("FACTOR_GROUP_NM"))),
            (st == "PE", compact_key(F.regexp_extract(sub, EQUITY_COUNTRY_PATTERN, 1))),
        ]
    )
    fallback = F.when(
        (st == "PE") & ~F.coalesce(emerging, F.lit(False)),
        compact_key(F.regexp_extract(sub, EQUITY_COUNTRY_CODE_PATTERN, 1)),
    )
    return {"_KIND": kind, "_KEY": key, "_KEY2": fallback, "_EMERGING": (st == "PE") & F.coalesce(emerging, F.lit(False))}


def resolve_currency(classified: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``CURRENCY_CODE``: one row per factor and distinct resolved currency, or one null row.

    Equity factors that find no country by name fall back to the two-letter code;
    an emerging-markets equity factor always gets the pseudo-currency ``EMM``.
    """
    keyed = classified.withColumns(_factor_keys())
    first = keyed.join(lookup, ["_KIND", "_KEY"], "left")
    fallback = lookup.where(F.col("_KIND") == "country2").select(
        F.col("_KEY").alias("_KEY2_MATCH"), F.col("CURRENCY_CODE").alias("_FALLBACK_CODE")
    )
    # Only rows that found nothing by name carry the fallback key into the second join.
    second_key = F.when(F.col("CURRENCY_CODE").isNull(), F.col("_KEY2"))
    second = first.withColumn("_KEY2_MATCH", second_key).join(fallback, "_KEY2_MATCH", "left")
    code = F.when(F.col("_EMERGING"), F.lit(EMERGING_MARKETS_CODE)).otherwise(
        F.coalesce(F.col("CURRENCY_CODE"), F.col("_FALLBACK_CODE"))
    )
    return second.withColumn("CURRENCY_CODE", code).drop("_KIND", "_KEY", "_KEY2", "_KEY2_MATCH", "_FALLBACK_CODE", "_EMERGING")


def curate_risk_factors(current: DataFrame, countries_newest: DataFrame, dedupe_lookup: bool = True) -> DataFrame:
    """Classified factors with their measures and resolved currency, in the curated layout."""
    return curate_classified(classify_risk_factors(current), countries_newest, dedupe_lookup)


def curate_classified(classified: DataFrame, countries_newest: DataFrame, dedupe_lookup: bool = True) -> DataFrame:
    """The second half of the curation, for factors that were classified before."""
    lookup = currency_lookup(preferred_country_currency(countries_newest), dedupe_lookup)
    return resolve_currency(classified, lookup).select(*CURATED_COLUMNS)


def unresolved_currencies(curated: DataFrame) -> DataFrame:
    """Classified factors left without a currency, counted by subtype and factor name."""
    return (
        curated.where(F.col("CURRENCY_CODE").isNull() & (F.col("RISK_FACTOR_SUBTYPE") != "Unclassified"))
        .groupBy("RISK_FACTOR_SUBTYPE", "FACTOR_GROUP_NM", "FACTOR_SUBGROUP_NM")
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


def attribution(curated: DataFrame) -> DataFrame:
    """P&L contributions per scenario, subtype and currency; nulls group together and add nothing."""
    measures = ("FACTOR_PL_CONTRIBUTION_PCT", "BENCHMARK_FACTOR_PL_CONTRIBUTION_PCT", "ACTIVE_FACTOR_PL_CONTRIBUTION_PCT")
    return curated.groupBy("STRESS_SCENARIO_NM", "RISK_FACTOR_SUBTYPE", "CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("FACTORS"), *[F.sum(m).alias(m) for m in measures])
