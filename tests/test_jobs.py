"""Job steps and reports on small hand-made tables: findings, appends, hot keys and odd rows."""

import datetime as dt
import logging
import os
import tempfile
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from support import tables_dir

from riskframe.functions.columns import previous_month_end, same_month_end
from riskframe.operators import quality
from riskframe.plans import dv01 as dv01_plan
from riskframe.plans import factors, impact, shocks
from riskframe.queries import dv01, stress
from riskframe.sources.sinks import append_table, write_outputs
from riskframe.sources.tables import inline_mapping, query_tables

D = dt.date(2026, 11, 30)
PARTIAL = "REPORT_DATE date, SECURITY_CURRENCY string, ASSET_HOLDING string, TENOR_CD double, PROGRAM_CODE string, " \
    "LOWEST_LEVEL_PORTFOLIO_NAME string, LEGAL_ID int, FX_RATE double, TAX_RATE double, SUM_PARTIAL_DV01 double"


def test_every_unmatched_key_is_counted_and_listed(spark, matched, caplog):
    one = matched.positions
    many = spark.range(130).select(F.concat(F.lit("P"), F.lpad("id", 3, "0")).alias("PROGRAM_CODE"))
    positions = one.drop("PROGRAM_CODE").limit(1).crossJoin(many).select(*one.columns)
    with pytest.raises(quality.DataQualityError, match="130 keys without LOWEST_LEVEL_PORTFOLIO_NAME.* and 110 more") as stop:
        dv01_plan.run_partial_dv01(spark, replace(matched, positions=positions), dv01_plan.STRICT)
    assert "'P000'" in str(stop.value)
    path = str(stop.value).rsplit("All are in ", 1)[1]
    listed = spark.read.parquet(path).where("LOOKUP = 'portfolio'").collect()
    assert {r.PROGRAM_CODE for r in listed} == {f"P{i:03}" for i in range(130)} and {r.ROWS for r in listed} == {1}


def test_a_tolerant_run_warns_with_every_number(spark, matched, caplog):
    ts = dt.datetime(2026, 12, 2)
    odd = spark.createDataFrame(
        [("a", "x", "2026-12-03", p, "7", c, "s", 10.0, ts) for p, c in [("GH_14", "CAD"), ("ZZ", "USD"), ("GH_14", "SEK")]],
        matched.positions.schema)
    fx = matched.fx.union(spark.createDataFrame([("EUR", "n/a", 1.0, ts)], matched.fx.schema))
    with caplog.at_level(logging.WARNING):
        dv01_plan.run_partial_dv01(spark, replace(matched, positions=matched.positions.union(odd), fx=fx))
    for told in ("portfolio: 3 keys in 3 rows", "tax: 1 keys in 3 rows", "fx: 1 keys in 1 rows", "holding: 1 keys in 1 rows",
                 "default fx: 1 keys in 1 rows", "no result: 1 keys in 3 rows", "fx date: 1 keys in 1 rows"):
        assert f"partial DV01, {told}," in caplog.text


def test_every_missing_rate_can_default_to_one(spark, matched):
    """Rates default for the base currency, for all currencies or for none."""
    fx = matched.fx.where("CODE != 'USD'").union(matched.fx.withColumn("CODE", F.lit("EUR")))
    run = lambda options: dv01_plan.partial_dv01(replace(matched, fx=fx), options).first()
    assert (run(dv01_plan.SAME_MONTH).FX_RATE, run(dv01_plan.FLAGSHIP).FX_RATE) == (1.0, None)
    assert run(dv01_plan.SAME_MONTH).SUM_PARTIAL_DV01 == pytest.approx(15.0 * 0.75)
    assert run(replace(dv01_plan.FLAGSHIP, base_currency="USD")).FX_RATE == 1.0


def test_mapping_keys_of_two_portfolios(spark, matched):
    """Only keys that name different portfolios are conflicts; repeated rows are not."""
    rows = [("A", 1, "CAD", "X"), ("A", 1, "CAD", "X"), ("A", 1, "CAD", "Y"), ("B", 1, "CAD", "X"), ("B", 1, "CAD", "X")]
    mapping = dv01_plan.portfolio_mapping(spark.createDataFrame(rows, matched.mapping.schema))
    found = quality.grain_conflicts(mapping, list(dv01_plan.POSITION_KEYS), "LOWEST_LEVEL_PORTFOLIO_NAME", "PORTFOLIOS")
    assert [tuple(r) for r in found.collect()] == [("A", 1, "CAD", 2)]


def test_lookup_findings_add_up(spark):
    rows = [
        (D, "CAD", None, 1.0, "A", None, 1, 1.0, None, None),
        (D, "CAD", None, 2.0, "A", None, 1, 1.0, None, None),
        (D, "SEK", "Bond", 1.0, None, "X", None, None, 0.2, None),
    ]
    found = quality.lookup_findings(spark.createDataFrame(rows, PARTIAL)).collect()
    assert Counter({(r.LOOKUP, r.PROGRAM_CODE, r.SECURITY_CURRENCY): r.ROWS for r in found}) == {
        ("portfolio", "A", "CAD"): 2, ("tax", None, None): 2, ("fx", None, "SEK"): 1, ("holding", "A", None): 2}


def test_lookup_findings_are_appended_each_run(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/findings"
    sizes = [dv01.lookup_findings(spark, tables_dir("0.001"), path).count() for _ in range(2)]
    stored = spark.read.parquet(path)
    assert sizes[0] == sizes[1] > 0 and stored.count() == sum(sizes)
    assert stored.select("INGESTION_TS").distinct().count() == 2


def test_partitioned_append_adds_a_batch_and_keeps_the_first(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/long"
    sizes = [dv01.long_dv01_partitioned_write(spark, tables_dir("0.001"), path).count() for _ in range(2)]
    batches = spark.read.parquet(path).groupBy("INGESTION_TS").count().collect()
    assert sizes[0] == sizes[1] and [b["count"] for b in batches] == sizes


def test_a_shock_repeated_very_often(spark):
    row = spark.range(100_000, numPartitions=4).select(
        F.lit("S").alias("SCENARIO_NAME"), F.lit("Market").alias("SCENARIO_TYPE"), F.lit(None).cast("string").alias("SCENARIO_SUBTYPE"),
        F.lit(20.0).alias("NORMALIZED_BPS_SHOCK"), F.lit("CS").alias("RISK_FACTOR_SUBTYPE"), F.lit("USD").alias("CURRENCY_CODE"),
        F.lit(None).cast("string").alias("TENOR"))
    unified = shocks.unified_shocks(row)
    assert unified.count() == 100_000
    total = unified.agg(F.sum("SHOCK_FACTOR")).first()[0]
    assert shocks.consolidated_shocks(shocks.counted_shocks(row)).first().CONSOLIDATED_SHOCK_FACTOR == pytest.approx(total)


def test_rate_factor_without_subgroup_has_an_empty_tenor(spark):
    found = stress.classified_risk_factors(spark, tables_dir("0.01")).where("RISK_FACTOR_SUBTYPE = 'RF'")
    assert found.where("TENOR is null").count() == 0


def test_scenarios_are_ranked_by_loss(spark):
    ts = dt.datetime(2026, 12, 1)
    pnl = [("A", s, "M", mv, v, ts) for s, mv, v in [("x", 100.0, -5.0), ("y", 100.0, -5.001), ("z", 0.0, 3.0), ("n", 1.0, None)]]
    pnl += [("A", "x", "M", 9.0, -99.0, ts - dt.timedelta(1)), ("B", "x", "M", 1.0, 1.0, ts)]
    table = spark.createDataFrame(
        pnl, "PORTFOLIO_CODE string, SCENARIO_NAME string, RISK_MODEL string, INITIAL_MARKET_VALUE double, PNL_AMT double, INGESTION_TS timestamp")
    segments = spark.createDataFrame([("A", "Seg"), ("A", "Seg")], "PORTFOLIO_CODE string, ES_SEGMENT_NAME string")
    got = {r.SCENARIO_NAME: (r.PNL_AMT, r.PCNT_MV_CHANGE, r.LOSS_RANK) for r in impact.rank_scenarios(table, segments).collect()}
    assert got == {"x": (-10.0, -5.0, 1), "y": (-10.002, pytest.approx(-5.001), 1), "z": (6.0, None, 3), "n": (None, None, None)}


def test_attribution_keeps_unclassified_factors(spark):
    rows = [("S", None, None, 1.0, None, 2.0), ("S", None, None, 2.0, None, None), ("S", "RF", "CAD", 4.0, 1.0, 3.0)]
    curated = spark.createDataFrame(rows, "STRESS_SCENARIO_NM string, RISK_FACTOR_SUBTYPE string, CURRENCY_CODE string, "
                                    "FACTOR_PL_CONTRIBUTION_PCT double, BENCHMARK_FACTOR_PL_CONTRIBUTION_PCT double, ACTIVE_FACTOR_PL_CONTRIBUTION_PCT double")
    got = {r.RISK_FACTOR_SUBTYPE: tuple(r)[3:] for r in factors.attribution(curated).collect()}
    assert got == {None: (2, 3.0, None, 2.0), "RF": (1, 4.0, 1.0, 3.0)}


@pytest.fixture
def matched(spark):
    """DV01 inputs in which every lookup finds its row."""
    ts = dt.datetime(2026, 12, 2)
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return dv01_plan.Dv01Inputs(
        frame([("a", "x", "2026-12-03", "GH_14", "7", "usd", "s", 10.0, ts), ("b", "x", "2026-12-09", "GH_14", "7", "USD", "s", 5.0, ts)],
              "FEED string, ASSET_TYPE string, INCEPTION_DATE string, PROGRAM_CODE string, LEGAL_ID string, "
              "SECURITY_CURRENCY string, SOURCE string, DV01_012M double, INGESTION_TS timestamp"),
        frame([("GH_14", 7, "USD", "Port A")],
              "PROGRAM_CODE string, LEGAL_ID int, SECURITY_CURRENCY string, LOWEST_LEVEL_PORTFOLIO_NAME string"),
        frame([("port  a", 20261130, 0.25, ts)],
              "LOWEST_LEVEL_PORTFOLIO_NAME string, REPORTING_DATE_KEY int, TAX_RATE double, INGESTION_TS timestamp"),
        frame([("USD", "30-Nov-26", 1.4, ts)], "CODE string, DATE string, BS_RATE double, INGESTION_TS timestamp"),
    )


@pytest.mark.parametrize("options, day", [(dv01_plan.STRICT, D), (dv01_plan.SAME_MONTH, dt.date(2026, 12, 31))])
def test_strict_versions_return_rows_when_every_lookup_matches(spark, matched, options, day):
    row, = dv01_plan.run_partial_dv01(spark, matched, options).collect()
    assert (row.REPORT_DATE, row.TENOR_CD, row.TERM_YEARS, row.TOTAL_DV01) == (day, "012M", 1.0, 15.0)
    assert row.SUM_PARTIAL_DV01 == pytest.approx(15.0 * 1.4 * 0.75)


def test_restated_rates_show_their_effect_on_past_results(spark):
    at = lambda m: dt.datetime(2026, m, 2)
    rows = [(at(11), "USD", 100.0, 0.5, 1.5), (at(12), "USD", 100.0, 0.5, 1.5), (at(11), "CAD", 10.0, 0.5, 1.0)]
    backfill = spark.createDataFrame(
        [(ts, dt.date(2026, 10, 31), c, total, rate, tax, total * rate * (1 - tax)) for ts, c, total, tax, rate in rows],
        "LOAD_TS timestamp, REPORT_DATE date, SECURITY_CURRENCY string, TOTAL_DV01 double, FX_RATE double, TAX_RATE double, SUM_PARTIAL_DV01 double")
    fx = spark.createDataFrame([("USD", "31-Oct-26", 1.2, at(11)), ("USD", "31-Oct-26", 1.5, at(12))],
                               "CODE string, DATE string, BS_RATE double, INGESTION_TS timestamp")
    row, = dv01_plan.fx_restatement_impact(backfill, fx).collect()
    assert tuple(row) == (at(11), dt.date(2026, 10, 31), "USD", 1.2, 1.5, 60.0, 75.0, 15.0)


def test_small_mappings_and_sql_over_named_tables(spark):
    mapping = inline_mapping(spark, [("A", 1), ("A", 1), ("B", None)], "CODE string, N int")
    assert mapping.count() == 2
    found = query_tables(spark, "SELECT CODE FROM {m} WHERE N = :n", {"m": mapping}, {"n": 1})
    assert [r.CODE for r in found.collect()] == ["A"]


def test_outputs_are_written_whole_and_filtered_and_appended(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        write_outputs(spark.range(5), {"all": None, "even": F.col("id") % 2 == 0}, lambda df, name: append_table(df, f"{folder}/{name}"))
    assert [spark.read.parquet(f"{folder}/{name}").count() for name in ("all", "even")] == [10, 6]


def test_report_dates_of_both_conventions(spark):
    day = F.lit("2026-03-31").cast("date")
    row = spark.range(1).select(previous_month_end(day).alias("before"), same_month_end(day).alias("own")).first()
    assert tuple(row) == (dt.date(2026, 2, 28), dt.date(2026, 3, 31))
