"""Partial DV01: after-tax interest-rate sensitivity per tenor in the reporting currency.

Pipeline, per monthly run:

1. Take the newest load of the wide position feeds (three feeds in one table).
2. Clean the keys (codes, legal ID, inception date) and derive the report date, the
   month end before inception.
3. Total the DV01 per (report date, program, legal ID, currency, tenor) across feeds.
   The wide rows are summed per key *before* the tenor unpivot, so the shuffle carries
   one row per key with ten measures instead of ten rows, and map-side partial
   aggregation absorbs hot keys.
4. Look up the portfolio (mapping), its newest tax rate (by name, ignoring case and
   spacing) and the FX rate (by currency and report date, over all FX loads, with
   restated values replacing older ones). The lookups run on the aggregated totals,
   which are far smaller than the positions.
5. ``SUM_PARTIAL_DV01 = TOTAL_DV01 * FX_RATE * (1 - TAX_RATE)``; any null gives null.

``Dv01Options`` covers the four historical versions of the job (``FLAGSHIP`` is the
default, ``STRICT``, ``SAME_MONTH`` and ``NEWEST_FX_LOAD`` the others).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    POSITION_DATE_FORMATS,
    clean_code,
    date_expr,
    first_match,
    legal_id,
    name_key,
    previous_month_end,
    same_month_end,
)
from riskframe.operators import quality, similarity
from riskframe.operators.lookups import top_per_key
from riskframe.operators.reshape import TENOR_COLUMN_PATTERN, stack_tenors, tenor_columns
from riskframe.plans import fx as fxplan
from riskframe.sources.tables import TableSet, at_load, latest_snapshot, newest_loads

log = logging.getLogger("riskframe.dv01")

POSITION_KEYS = ("PROGRAM_CODE", "LEGAL_ID", "SECURITY_CURRENCY")
ID_COLUMNS = ("ASSET_TYPE", "INCEPTION_DATE", "PROGRAM_CODE", "LEGAL_ID", "SECURITY_CURRENCY", "SOURCE")
RESULT_COLUMNS = (
    "REPORT_DATE", "SECURITY_CURRENCY", "ASSET_HOLDING", "TENOR_CD", "PROGRAM_CODE",
    "LOWEST_LEVEL_PORTFOLIO_NAME", "LEGAL_ID", "TOTAL_DV01", "FX_RATE", "TAX_RATE", "SUM_PARTIAL_DV01",
)
LABELLED_RESULT_COLUMNS = (
    "REPORT_DATE", "SECURITY_CURRENCY", "ASSET_HOLDING", "TENOR_CD", "TERM_YEARS", "PROGRAM_CODE",
    "LOWEST_LEVEL_PORTFOLIO_NAME", "LEGAL_ID", "TOTAL_DV01", "FX_RATE", "TAX_RATE", "SUM_PARTIAL_DV01",
)

# Asset holding of a program code: (codes, holding), first match wins; others are null.
DEFAULT_HOLDING_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("GH_14", "GH_09", "GH_02"), "Bond"),
    (("GH_01",), "Liability"),
    (("MB_01",), "Bank"),
)

BASE_CURRENCY = "CAD"


@dataclass(frozen=True)
class Dv01Options:
    """Switches between the versions of the partial DV01 job.

    * ``tenor_label``: ``years`` gives ``TENOR_CD`` in years; ``both`` gives the
      bucket label as ``TENOR_CD`` and its length as ``TERM_YEARS``.
    * ``report_month``: ``previous`` (month end before inception) or ``same``.
    * ``fx_loads``: ``all`` loads (restatements win) or only the ``newest``.
    * ``fx_match``: ``date`` (currency and exactly the report date) or
      ``currency`` (each currency's latest rate, whatever its date).
    * ``fx_default``: ``base`` (1.0 for the base currency only), ``all`` (1.0 for
      every unmatched row) or ``none``.
    * ``strict``: unmatched portfolio, tax or FX lookups stop the job.
    """

    tenor_label: str = "years"
    report_month: str = "previous"
    fx_loads: str = "all"
    fx_match: str = "date"
    fx_default: str = "base"
    base_currency: str | None = BASE_CURRENCY
    strict: bool = False
    holding_rules: tuple = DEFAULT_HOLDING_RULES
    date_formats: tuple[str, ...] = POSITION_DATE_FORMATS
    tenor_pattern: str = TENOR_COLUMN_PATTERN

    @property
    def columns(self) -> tuple[str, ...]:
        return LABELLED_RESULT_COLUMNS if self.tenor_label == "both" else RESULT_COLUMNS


FLAGSHIP = Dv01Options()
STRICT = Dv01Options(tenor_label="both", fx_loads="newest", fx_match="currency", fx_default="none", strict=True)
SAME_MONTH = Dv01Options(
    tenor_label="both", report_month="same", fx_loads="newest", fx_match="currency", fx_default="all", strict=True
)
NEWEST_FX_LOAD = Dv01Options(fx_loads="newest")


# ---------------------------------------------------------------- positions


def clean_position_keys(raw: DataFrame, options: Dv01Options = FLAGSHIP) -> dict[str, Column]:
    """Cleaned id columns of a wide or long position frame."""
    return {
        "ASSET_TYPE": F.col("ASSET_TYPE"),
        "INCEPTION_DATE": date_expr(raw, "INCEPTION_DATE", options.date_formats),
        "PROGRAM_CODE": clean_code("PROGRAM_CODE"),
        "LEGAL_ID": legal_id("LEGAL_ID"),
        "SECURITY_CURRENCY": clean_code("SECURITY_CURRENCY"),
        "SOURCE": F.col("SOURCE"),
    }


def long_dv01(positions: DataFrame, options: Dv01Options = FLAGSHIP, keep: Sequence[str] = ()) -> DataFrame:
    """One cleaned row per position row and tenor bucket; null cells become 0.0.

    ``keep`` lists extra raw columns to carry (such as ``FEED``).
    """
    tenors = tenor_columns(positions, options.tenor_pattern)
    keys = clean_position_keys(positions, options)
    values = [F.coalesce(F.col(t.column).cast("double"), F.lit(0.0)) for t in tenors]
    names = ("TENOR_CD", "TERM_YEARS", "DV01_VALUE") if options.tenor_label == "both" else ("TENOR_CD", "DV01_VALUE")
    return positions.select(
        *[F.col(k) for k in keep],
        *[c.alias(n) for n, c in keys.items()],
        stack_tenors(tenors, values, options.tenor_label, names),
    )


def report_date(inception: Column, options: Dv01Options = FLAGSHIP) -> Column:
    return same_month_end(inception) if options.report_month == "same" else previous_month_end(inception)


def wide_totals(
    positions: DataFrame, options: Dv01Options = FLAGSHIP, extra_keys: Sequence[str | Column] = ()
) -> DataFrame:
    """Per (extra keys, report date, program, legal ID, currency), the sum of each tenor column.

    Null cells count as 0.0. The result keeps the wide layout (one column per tenor
    bucket, named as in the input), so the shuffle carries one row per key.
    """
    tenors = tenor_columns(positions, options.tenor_pattern)
    keys = clean_position_keys(positions, options)
    return positions.groupBy(
        *extra_keys,
        report_date(keys["INCEPTION_DATE"], options).alias("REPORT_DATE"),
        keys["PROGRAM_CODE"].alias("PROGRAM_CODE"),
        keys["LEGAL_ID"].alias("LEGAL_ID"),
        keys["SECURITY_CURRENCY"].alias("SECURITY_CURRENCY"),
    ).agg(*[F.sum(F.coalesce(F.col(t.column).cast("double"), F.lit(0.0))).alias(t.column) for t in tenors])


def unpivot_totals(wide: DataFrame, options: Dv01Options = FLAGSHIP) -> DataFrame:
    """``wide_totals`` rows as one row per key and tenor, with ``TOTAL_DV01``."""
    tenors = tenor_columns(wide, options.tenor_pattern)
    key_names = [c for c in wide.columns if c not in {t.column for t in tenors}]
    names = ("TENOR_CD", "TERM_YEARS", "TOTAL_DV01") if options.tenor_label == "both" else ("TENOR_CD", "TOTAL_DV01")
    return wide.select(*key_names, stack_tenors(tenors, [F.col(t.column) for t in tenors], options.tenor_label, names))


def total_dv01(
    positions: DataFrame, options: Dv01Options = FLAGSHIP, extra_keys: Sequence[str | Column] = ()
) -> DataFrame:
    """Sum of DV01 per (report date, program, legal ID, currency, tenor) across feeds.

    Equivalent to summing the rows of ``long_dv01``; the wide measures are summed
    per key first and unpivoted after the aggregation. ``extra_keys`` adds grouping
    columns (such as the load stamp) in front.
    """
    return unpivot_totals(wide_totals(positions, options, extra_keys), options)


# ---------------------------------------------------------------- lookups


def portfolio_mapping(mapping: DataFrame, counted: bool = False) -> DataFrame:
    """The typed portfolio lookup, exact repeated rows removed.

    ``counted`` adds ``PORTFOLIOS``, the number of different portfolios that a key names.
    """
    typed = mapping.select(
        F.col("PROGRAM_CODE").cast("string"),
        F.col("LEGAL_ID").cast("int"),
        F.col("SECURITY_CURRENCY").cast("string"),
        F.col("LOWEST_LEVEL_PORTFOLIO_NAME").cast("string"),
    )
    if not counted:
        return typed.distinct()
    named = typed.groupBy(*POSITION_KEYS).agg(F.collect_set(F.struct("LOWEST_LEVEL_PORTFOLIO_NAME")).alias("NAMES"))
    return named.select(*POSITION_KEYS, F.size("NAMES").alias("PORTFOLIOS"), F.inline("NAMES"))


def latest_tax_rates(tax: DataFrame) -> DataFrame:
    """Per normalised portfolio name, the rate at the greatest reporting date key.

    ``tax`` is the current (newest-load) hierarchy. Rates that disagree on the same
    date key resolve to the greatest non-null one.
    """
    prepared = tax.select(
        name_key("LOWEST_LEVEL_PORTFOLIO_NAME").alias("NAME_KEY"),
        F.col("REPORTING_DATE_KEY").cast("int").alias("REPORTING_DATE_KEY"),
        F.col("TAX_RATE").cast("double").alias("TAX_RATE"),
    )
    return top_per_key(prepared, ["NAME_KEY"], ["REPORTING_DATE_KEY"], ["TAX_RATE"])


def tax_name_suggestions(unmatched: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """For each portfolio name that the tax hierarchy lacks, the most similar names it has, all that tie.

    Names are compared by the runs of three characters they share, ignoring case and repeated spaces.
    ``unmatched`` may hold names that are known but have no rate; they need no suggestion.
    """
    name, key = F.col("LOWEST_LEVEL_PORTFOLIO_NAME"), name_key("LOWEST_LEVEL_PORTFOLIO_NAME")
    known = tax_rates.where(F.col("NAME_KEY").isNotNull()).select(F.col("NAME_KEY").alias("SUGGESTED_NAME"), "TAX_RATE")
    missing = unmatched.where(name.isNotNull()).distinct().select(name, key.alias("_KEY")).join(
        known, F.col("_KEY") == F.col("SUGGESTED_NAME"), "left_anti")
    pieces = lambda df, column: df.withColumn("ELEMENTS", similarity.text_pieces(F.col(column)))
    pairs = similarity.shared_elements(
        pieces(missing.select("LOWEST_LEVEL_PORTFOLIO_NAME", "_KEY"), "_KEY"), pieces(known, "SUGGESTED_NAME"),
        ["LOWEST_LEVEL_PORTFOLIO_NAME"], ["SUGGESTED_NAME", "TAX_RATE"])
    best = pairs.groupBy(name.alias("_NAME")).agg(F.max("SIMILARITY").alias("_BEST"))
    found = pairs.join(best, (name == F.col("_NAME")) & (F.col("SIMILARITY") == F.col("_BEST"))).drop("_NAME", "_BEST", "SHARED")
    return missing.select("LOWEST_LEVEL_PORTFOLIO_NAME").join(found, "LOWEST_LEVEL_PORTFOLIO_NAME", "left").select(
        "LOWEST_LEVEL_PORTFOLIO_NAME", "SUGGESTED_NAME", F.coalesce("SIMILARITY", F.lit(0.0)).alias("SIMILARITY"), "TAX_RATE")


def fx_lookup(fx: DataFrame, options: Dv01Options = FLAGSHIP) -> DataFrame:
    """FX rates keyed for the chosen match: by (currency, date) or by currency alone."""
    source = latest_snapshot(fx) if options.fx_loads == "newest" else fx
    if options.fx_match == "currency":
        return fxplan.latest_fx_rates(source).select("FX_CURRENCY", "FX_RATE")
    return fxplan.restated_fx_rates(source)


def holding_expr(program: Column, rules=DEFAULT_HOLDING_RULES) -> Column:
    return first_match([(program.isin(*codes), F.lit(label)) for codes, label in rules])


def attach_lookups(
    totals: DataFrame,
    mapping: DataFrame,
    tax_rates: DataFrame,
    fx_rates: DataFrame,
    options: Dv01Options = FLAGSHIP,
) -> DataFrame:
    """Portfolio, tax and FX rate on each total, before any FX default.

    All three are left joins on the aggregated totals; Spark broadcasts a lookup
    when its size is under the broadcast threshold and shuffles otherwise.
    """
    # ``PORTFOLIOS`` tells how many rows each total becomes.
    portfolios = portfolio_mapping(mapping, counted=True)
    with_llp = totals.join(portfolios, list(POSITION_KEYS), "left")
    tax = tax_rates.select(F.col("NAME_KEY").alias("_NAME_KEY"), "TAX_RATE")
    with_tax = (
        with_llp.withColumn("_NAME_KEY", name_key("LOWEST_LEVEL_PORTFOLIO_NAME"))
        .join(tax, "_NAME_KEY", "left")
        .drop("_NAME_KEY")
    )
    if options.fx_match == "currency":
        rates = fx_rates.select(F.col("FX_CURRENCY").alias("SECURITY_CURRENCY"), "FX_RATE")
        return with_tax.join(rates, ["SECURITY_CURRENCY"], "left")
    rates = fx_rates.select(
        F.col("FX_CURRENCY").alias("SECURITY_CURRENCY"), F.col("FX_DATE").alias("REPORT_DATE"), "FX_RATE"
    )
    return with_tax.join(rates, ["SECURITY_CURRENCY", "REPORT_DATE"], "left")


def default_rate(options: Dv01Options = FLAGSHIP) -> Column:
    """``FX_RATE``, or 1.0 where it is missing: for the base currency (``base``), every row (``all``) or none."""
    rate = F.col("FX_RATE")
    if options.fx_default == "all":
        return F.coalesce(rate, F.lit(1.0))
    if options.fx_default == "base" and options.base_currency:
        return F.coalesce(rate, F.when(F.col("SECURITY_CURRENCY") == options.base_currency, F.lit(1.0)))
    return rate


def default_fx(df: DataFrame, options: Dv01Options = FLAGSHIP) -> DataFrame:
    return df.withColumn("FX_RATE", default_rate(options))


def defaulted_rates(before_default: DataFrame, options: Dv01Options = FLAGSHIP) -> DataFrame:
    """Rows whose FX rate the default will fill, counted per currency (``ROWS``)."""
    filled = F.col("FX_RATE").isNull() & default_rate(options).isNotNull()
    return before_default.where(filled).groupBy("SECURITY_CURRENCY").agg(F.count(F.lit(1)).alias("ROWS"))


def finish(df: DataFrame, options: Dv01Options = FLAGSHIP, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Asset holding and the after-tax reporting-currency value, in output order."""
    out = df.withColumns(
        {
            "ASSET_HOLDING": holding_expr(F.col("PROGRAM_CODE"), options.holding_rules),
            "SUM_PARTIAL_DV01": F.col("TOTAL_DV01") * F.col("FX_RATE") * (F.lit(1.0) - F.col("TAX_RATE")),
        }
    )
    return out.select(*extra_cols, *options.columns)


@dataclass
class Dv01Inputs:
    """The frames the job reads, already reduced to what each step needs."""

    positions: DataFrame
    mapping: DataFrame
    tax: DataFrame
    fx: DataFrame
    known_filled: bool = False

    @staticmethod
    def current(tables: TableSet) -> "Dv01Inputs":
        """As ``from_tables``, with the newest loads looked up now; one error names every empty table."""
        names = {"positions": "dv01_raw", "mapping": "llp_mapping", "tax": "tax_hierarchy", "fx": "fx_rates_raw"}
        frames = {name: tables.read(table) for name, table in names.items()}
        loads = newest_loads(frames)
        quality.raise_if_empty([name for name in names if name not in loads], "partial DV01")
        return Dv01Inputs(
            at_load(frames["positions"], loads["positions"]), frames["mapping"], at_load(frames["tax"], loads["tax"]), frames["fx"],
            known_filled=True)

    @staticmethod
    def from_tables(tables: TableSet) -> "Dv01Inputs":
        return Dv01Inputs(
            positions=tables.latest("dv01_raw"),
            mapping=tables.read("llp_mapping"),
            tax=tables.latest("tax_hierarchy"),
            fx=tables.read("fx_rates_raw"),
        )

    def as_named(self) -> dict[str, DataFrame]:
        return {"positions": self.positions, "mapping": self.mapping, "tax": self.tax, "fx": self.fx}


def partial_dv01_before_default(inputs: Dv01Inputs, options: Dv01Options = FLAGSHIP,
                                extra_keys: Sequence[str | Column] = ()) -> DataFrame:
    totals = total_dv01(inputs.positions, options, extra_keys)
    return attach_lookups(totals, inputs.mapping, latest_tax_rates(inputs.tax), fx_lookup(inputs.fx, options), options)


def partial_dv01(inputs: Dv01Inputs, options: Dv01Options = FLAGSHIP) -> DataFrame:
    """The partial DV01 result of one run (no checks, no writes)."""
    return finish(default_fx(partial_dv01_before_default(inputs, options), options), options)


def partial_dv01_backfill(positions_all_loads: DataFrame, mapping: DataFrame, tax: DataFrame, fx: DataFrame,
                          options: Dv01Options = FLAGSHIP, load_col: str = "INGESTION_TS") -> DataFrame:
    """Partial DV01 of every position load as its own run, keyed by ``LOAD_TS``.

    One pass over the whole history: the load stamp is simply a leading grouping
    key, so loads never add to each other's totals and the lookups are joined once.
    """
    inputs = Dv01Inputs(positions_all_loads, mapping, tax, fx)
    before = partial_dv01_before_default(inputs, options, [F.col(load_col).alias("LOAD_TS")])
    return finish(default_fx(before, options), options, ["LOAD_TS"])


def fx_restatement_impact(backfill: DataFrame, fx: DataFrame, options: Dv01Options = FLAGSHIP) -> DataFrame:
    """Backfilled results whose FX rate differs from the one known when their positions were loaded.

    One row per load, report date and currency, with both rates and the after-tax DV01 at each. The
    rate known at a load is the one whose fetch was in force then, so each group meets one fetch.
    """
    groups = backfill.groupBy("LOAD_TS", "REPORT_DATE", "SECURITY_CURRENCY").agg(
        F.max("FX_RATE").alias("RATE_NOW"),
        F.sum("SUM_PARTIAL_DV01").alias("DV01_NOW"),
        F.sum(F.col("TOTAL_DV01") * (F.lit(1.0) - F.col("TAX_RATE"))).alias("_AFTER_TAX"),
    )
    in_force = (
        (F.col("SECURITY_CURRENCY") == F.col("FX_CURRENCY"))
        & (F.col("REPORT_DATE") == F.col("FX_DATE"))
        & (F.col("INGESTION_TS") <= F.col("LOAD_TS"))
        & (F.col("REPLACED_BY_TS").isNull() | (F.col("LOAD_TS") < F.col("REPLACED_BY_TS")))
    )
    known = default_fx(groups.join(fxplan.restatement_log(fx), in_force, "left"), options)
    then = F.col("_AFTER_TAX") * F.col("FX_RATE")
    return known.where(~F.col("FX_RATE").eqNullSafe(F.col("RATE_NOW"))).select(
        "LOAD_TS", "REPORT_DATE", "SECURITY_CURRENCY", F.col("FX_RATE").alias("RATE_THEN"), "RATE_NOW",
        then.alias("DV01_THEN"), "DV01_NOW", (F.col("DV01_NOW") - then).alias("CHANGE"),
    )


# ---------------------------------------------------------------- the job


def job_checks(options: Dv01Options = FLAGSHIP) -> dict[str, tuple[Column, Sequence[str]]]:
    """What the job looks for in its rows before the FX default: unmatched lookups, totals that several
    portfolios would count, rates set by default and rows without a result."""
    rate, holding = default_rate(options), holding_expr(F.col("PROGRAM_CODE"), options.holding_rules)
    checks = quality.missing_values(quality.DV01_LOOKUPS | {"fx": ("FX_RATE", ()), "holding": ("PROGRAM_CODE", ())})
    return checks | {
        "fx": (rate.isNull(), quality.DV01_LOOKUPS["fx"][1]),
        "holding": (holding.isNull(), quality.DV01_LOOKUPS["holding"][1]),
        "several portfolios": (F.col("PORTFOLIOS") > 1, POSITION_KEYS),
        "default fx": (F.col("FX_RATE").isNull() & rate.isNotNull(), ("SECURITY_CURRENCY",)),
        "no result": (F.col("TOTAL_DV01").isNull() | rate.isNull() | F.col("TAX_RATE").isNull(), ()),
    }


def run_partial_dv01(
    spark,
    inputs: Dv01Inputs,
    options: Dv01Options = FLAGSHIP,
    run=None,
    long_target=None,
    result_target=None,
) -> DataFrame:
    """Run the monthly job: checks, then (optionally) the two appends.

    Stops with one error naming every empty input, when the lookups would change
    the row count (a repeated mapping key double counts DV01), and, in strict
    versions, on any unmatched lookup. Otherwise warns with the number of unmatched keys,
    unreadable FX dates, defaulted rates and incomplete rows. All findings come from one pass over
    the looked-up totals and lie, key by key, in a table of their own under the shared folder that
    the log names. With targets and a ``RunContext``, appends the long rows and the result, each stamped with the
    run's audit columns; all blocking checks run before the first write.
    Returns the result without audit columns.
    """
    from riskframe.plans.audit import write_audited
    from riskframe.sources.sinks import checkpointed, new_folder

    if not inputs.known_filled:
        quality.require_nonempty(spark, inputs.as_named(), "partial DV01")
    before = checkpointed(partial_dv01_before_default(inputs, options))
    checks = job_checks(options)
    path = new_folder(spark, "dv01_findings")
    unread = quality.failures(
        fxplan.clean_fx(inputs.fx).select(F.col("FX_CURRENCY").alias("SECURITY_CURRENCY"), "FX_DATE", *[
            F.lit(None).cast(before.schema[c].dataType).alias(c) for c in quality.FINDING_COLUMNS if c != "SECURITY_CURRENCY"]),
        {"fx date": (F.col("FX_DATE").isNull(), ("SECURITY_CURRENCY",))})
    found = quality.save_findings(
        quality.findings(quality.failures(before, checks).unionByName(unread)), path, [*checks, "fx date"])
    for name, (keys, rows) in found.items():
        log.warning("partial DV01, %s: %d keys in %d rows, listed in %s", name, keys, rows, path)

    blocking = ["several portfolios", *(("portfolio", "tax", "fx") if options.strict else ())]
    if problems := [name for name in blocking if name in found]:
        table, told = spark.read.parquet(path), []
        for name in problems:
            quoted = quality.examples(table, name, checks[name][1])
            more = f" and {found[name][0] - len(quoted)} more" if found[name][0] > len(quoted) else ""
            what = "would be counted twice" if name == "several portfolios" else f"without {quality.DV01_LOOKUPS[name][0]}"
            told.append(f"{found[name][0]} keys {what}: {quoted}{more}")
        raise quality.DataQualityError(f"partial DV01, unmatched or repeated lookups: {'; '.join(told)}. All are in {path}")
    result = finish(default_fx(before, options), options)
    if run is not None:
        if long_target is not None:
            write_audited(long_dv01(inputs.positions, options), long_target, run)
        if result_target is not None:
            return write_audited(result, result_target, run).select(*result.columns)
    return result
