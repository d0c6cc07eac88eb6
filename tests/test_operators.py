"""Operators and plan steps against brute-force Python versions on small hand-built rows.

The rows are made up for the tests; each set includes nulls, exact repeats and
tied keys, the cases a distributed plan most easily gets wrong.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskframe.functions.columns import compact_key, first_match, tenor_to_years
from riskframe.operators.lookups import keep_preferred, top_per_key
from riskframe.operators.reshape import unpivot_tenors
from riskframe.plans import shocks
from riskframe.queries.stress import rate_shock_pnl
from riskframe.sources.tables import latest_snapshot


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def approx_counter(counter, digits=9):
    return Counter({tuple(round(v, digits) if isinstance(v, float) else v for v in k): n for k, n in counter.items()})


# ---------------------------------------------------------------- lookups


TOP_ROWS = [
    ("a", 1, 10.0), ("a", 3, 5.0), ("a", 3, 7.0), ("a", None, 99.0),
    ("b", None, 1.0), ("b", None, 2.0),
    (None, 2, 4.0), (None, 1, 8.0),
    ("c", 5, None), ("c", 5, 1.0),
]


def test_top_per_key_matches_brute_force(spark):
    df = spark.createDataFrame(TOP_ROWS, "k string, o int, v double")
    got = rows_of(top_per_key(df, ["k"], ["o"], ["v"]), ["k", "o", "v"])

    def rank(row):
        # Nulls rank lowest in both the order and the value columns.
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    best = {}
    for row in TOP_ROWS:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert got == Counter(best.values())


PREF_ROWS = [
    ("FR", "EUR"), ("FR", "XOF"), ("US", "USD"), ("US", "USN"), ("NZ", "NZD"), ("NZ", "NZD"),
    (None, "GBP"), (None, "XXX"), ("ZW", None),
]


def test_keep_preferred_matches_brute_force(spark):
    df = spark.createDataFrame(PREF_ROWS, "country string, ccy string")
    preferred = {"EUR", "NZD", "GBP"}
    got = rows_of(keep_preferred(df, ["country"], F.col("ccy").isin(*preferred)))
    groups = defaultdict(list)
    for row in PREF_ROWS:
        groups[row[0]].append(row)
    want = Counter()
    for members in groups.values():
        kept = [r for r in members if r[1] in preferred] or members
        want.update(kept)
    assert got == want


# ---------------------------------------------------------------- reshape and columns


def test_unpivot_tenors_keeps_every_cell(spark):
    rows = [("p1", 1.0, None, 3.0, 9.0), ("p1", 1.0, None, 3.0, 9.0), ("p2", None, 2.0, None, 0.0)]
    df = spark.createDataFrame(rows, "id string, DV01_003M double, DV01_012M double, DV01_120M double, TOTAL double")
    got = rows_of(unpivot_tenors(df, ["id"]), ["id", "TENOR_CD", "DV01_VALUE"])
    want = Counter()
    for r in rows:
        for months, cell in zip((3, 12, 120), r[1:4]):
            want[(r[0], months / 12.0, 0.0 if cell is None else cell)] += 1
    assert got == want
    kept = rows_of(unpivot_tenors(df, ["id"], fill=None), ["id", "TENOR_CD", "DV01_VALUE"])
    assert kept[("p2", 0.25, None)] == 1


def test_column_helpers(spark):
    df = spark.createDataFrame([(" us  dollar ", "003M", 1), (None, "360M", 2), ("eur", "12X", 3)], "s string, t string, n int")
    out = df.select(
        compact_key("s").alias("k"), tenor_to_years("t").alias("y"),
        first_match([(F.col("n") == 1, F.lit("one")), (F.col("n") >= 1, F.lit("many"))], F.lit("none")).alias("r"),
    ).collect()
    assert [r.k for r in out] == ["USDOLLAR", None, "EUR"]
    assert [r.y for r in out] == [0.25, 30.0, None]
    assert [r.r for r in out] == ["one", "many", "many"]


def test_latest_snapshot_keeps_repeats_of_newest_load(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("a", t1), ("b", t2), ("b", t2), ("c", t2), ("d", None)]
    df = spark.createDataFrame(rows, "k string, INGESTION_TS timestamp")
    assert rows_of(latest_snapshot(df), ["k"]) == Counter({("b",): 2, ("c",): 1})


# ---------------------------------------------------------------- shock weights


SHOCK_COLS = "SCENARIO_NAME string, SCENARIO_TYPE string, SCENARIO_SUBTYPE string, NORMALIZED_BPS_SHOCK double, " \
             "RISK_FACTOR_SUBTYPE string, CURRENCY_CODE string, TENOR string"
SHOCK_ROWS = [
    ("S1", "T", None, 30.0, "RF", "USD", "2Y"),
    ("S1", "T", None, 30.0, "RF", "USD", "2Y"),
    ("S1", "T", None, -75.0, "RF", "EUR", "5Y"),
    ("S1", "T", None, 100.0, "RF", "EUR", "10Y"),
    ("S1", "T", None, 250.0, "RF", "USD", "30Y"),
    ("S1", "T", None, None, "RF", "USD", "7Y"),
    ("S1", "T", None, -40.0, "SS", "USD", "5Y"),
    ("S1", "T", None, 0.0, "CS", "GBP", None),
    ("S1", "T", None, 10.0, "Curr", "CAD", None),
    ("S1", "T", None, 21.0, "Curr", "USD", None),
    ("S1", "T", None, 21.0, "Curr", "USD", None),
    ("S1", "T", None, -5.0, "PE", "EMM", None),
    ("S1", "T", None, 3.0, "PE", "VND", None),
    ("S1", "T", None, 3.0, "PE", "VND", None),
    ("S1", "T", None, 7.0, "PE", "USD", None),
    ("S2", "T", None, 10.0, "Curr", "CAD", None),
    ("S2", "T", None, 12.0, "Curr", "CAD", None),
    ("S2", "T", None, 5.0, "Curr", "JPY", None),
    ("S2", "T", None, 4.0, "PE", "VND", None),
    (None, "T", None, 1.0, "Curr", "CAD", None),
    (None, "T", None, 2.0, "Curr", "EUR", None),
]


def brute_force_unified(rows):
    """Weighted rows straight from the rule text, one row at a time."""
    out = Counter()
    curr_seen = set()
    for row in rows:
        name, typ, _, s, st, ccy, tenor = row
        sign = "-" if s is not None and s < 0 else "+"
        if st == "RF":
            if s is None:
                out[row + (None, None)] += 1
                continue
            a = abs(s)
            if a <= 50:
                parts = [(50, a / 50)]
            elif a < 100:
                parts = [(50, (100 - a) / 50), (100, (a - 50) / 50)]
            else:
                parts = [(100, a / 100)]
            for node, w in parts:
                out[row + (f"RF {sign}{node}bps {tenor} Only", w)] += 1
        elif st in ("SS", "CS"):
            unit = 20 if st == "SS" else 50
            out[row + (f"{st} {sign}{unit}bps", abs(s) / unit)] += 1
        elif st in ("Curr", "PE"):
            if st == "Curr":
                if row in curr_seen:
                    continue
                curr_seen.add(row)
            anchor_ccy = "CAD" if st == "Curr" else "EMM"
            found = set()
            if name is not None and typ is not None:
                found = {r[3] for r in rows if r[0] == name and r[1] == typ and r[4] == st and r[5] == anchor_ccy}
            for b in (sorted(found) or [None]):
                has = b is not None or bool(found)
                if st == "Curr":
                    w = 0.0 if ccy == "CAD" else ((1 + s / 100) / (1 + b / 100) - 1 if has else None)
                else:
                    w = (s + b if has else None) if ccy == "VND" else s
                out[row + (None, w)] += 1
    return out


def test_unified_shocks_matches_brute_force(spark):
    eligible = spark.createDataFrame(SHOCK_ROWS, SHOCK_COLS)
    got = rows_of(shocks.unified_shocks(eligible), list(shocks.WEIGHTED_COLUMNS))
    assert approx_counter(got) == approx_counter(brute_force_unified(SHOCK_ROWS))


def test_unified_shocks_with_checkpointed_aggregate(spark):
    eligible = spark.createDataFrame(SHOCK_ROWS, SHOCK_COLS)
    got = rows_of(shocks.unified_shocks(eligible, materialize=lambda df: df.checkpoint(eager=True)),
                  list(shocks.WEIGHTED_COLUMNS))
    assert approx_counter(got) == approx_counter(brute_force_unified(SHOCK_ROWS))


def test_consolidated_shocks_sum_the_unified_rows(spark):
    eligible = spark.createDataFrame(SHOCK_ROWS, SHOCK_COLS)
    got = rows_of(shocks.consolidated_shocks(shocks.unified_shocks(eligible)))
    sums = defaultdict(list)
    for row, n in brute_force_unified(SHOCK_ROWS).items():
        key = (row[4], row[5], row[6], row[7])
        sums[key].extend([row[8]] * n)
    want = Counter()
    for key, values in sums.items():
        present = [v for v in values if v is not None]
        want[key + (sum(present) if present else None,)] += 1
    assert approx_counter(got) == approx_counter(want)


def test_rejected_and_eligible_split_the_stack(spark):
    rows = SHOCK_ROWS + [("S3", "T", None, 1.0, "RF", "USD", "3Y"), ("S3", "T", None, 1.0, "XX", "USD", "2Y"),
                         ("S3", "T", None, 1.0, None, "USD", "2Y"), ("S3", "T", None, 1.0, "SS", "USD", None)]
    stacked = spark.createDataFrame(rows, SHOCK_COLS)
    eligible = shocks.eligible_shocks(stacked)
    rejected = shocks.rejected_shocks(stacked)
    assert eligible.count() + rejected.count() == len(rows)
    reasons = Counter(r.REASON for r in rejected.collect())
    assert reasons == Counter({"tenor": 2, "subtype": 2})


# ---------------------------------------------------------------- rate shock P&L


def test_rate_shock_pnl_matches_pairwise_sum(spark):
    partial = spark.createDataFrame(
        [
            (dt.date(2026, 1, 31), "P1", "USD", 2.0, 10.0),
            (dt.date(2026, 1, 31), "P1", "USD", 2.0, 5.0),
            (dt.date(2026, 1, 31), "P1", "USD", 0.25, 7.0),
            (dt.date(2026, 1, 31), "P2", "EUR", 5.0, -3.0),
            (dt.date(2026, 2, 28), "P1", "USD", 2.0, 1.0),
            (dt.date(2026, 2, 28), "P3", "JPY", 2.0, 1.0),
        ],
        "REPORT_DATE date, LOWEST_LEVEL_PORTFOLIO_NAME string, SECURITY_CURRENCY string, TENOR_CD double, "
        "SUM_PARTIAL_DV01 double",
    )
    shock_rows = SHOCK_ROWS + [("S2", "T", None, 8.0, "RF", "USD", "2Y"), ("S2", "T", None, 8.0, "RF", "USD", "2Y")]
    eligible = spark.createDataFrame(shock_rows, SHOCK_COLS)
    got = rows_of(rate_shock_pnl(partial, eligible),
                  ["SCENARIO_NAME", "SCENARIO_TYPE", "REPORT_DATE", "LOWEST_LEVEL_PORTFOLIO_NAME", "EST_PNL", "PAIRS"])
    sums, pairs = defaultdict(list), Counter()
    for p, s in itertools.product(partial.collect(), shock_rows):
        if s[4] != "RF" or p.TENOR_CD != int(p.TENOR_CD):
            continue
        if p.SECURITY_CURRENCY == s[5] and f"{int(p.TENOR_CD)}Y" == s[6]:
            key = (s[0], s[1], p.REPORT_DATE, p.LOWEST_LEVEL_PORTFOLIO_NAME)
            if s[3] is not None:
                sums[key].append(p.SUM_PARTIAL_DV01 * s[3])
            else:
                sums[key]
            pairs[key] += 1
    want = Counter({k + (sum(v) if v else None, pairs[k]): 1 for k, v in sums.items()})
    assert approx_counter(got) == approx_counter(want)


@pytest.mark.parametrize("shock", [-150.0, -100.0, -50.0, -49.5, 0.0, 1.0, 50.0, 50.5, 99.9, 100.0, 400.0])
def test_rate_buckets_keep_the_shock_size(spark, shock):
    df = spark.createDataFrame([(shock, "5Y")], "s double, t string")
    parts = df.select(F.inline(shocks.rate_buckets(F.col("s"), F.col("t")))).collect()
    nodes = [50 if "50bps" in p.ES_SENSITIVITY_NAME else 100 for p in parts]
    # The weighted nodes add back up to the shock size.
    assert sum(n * p.SHOCK_FACTOR for n, p in zip(nodes, parts)) == pytest.approx(abs(shock))


# ---------------------------------------------------------------- month over month


# ---------------------------------------------------------------- impact roll-ups


def test_impact_rollups_match_sums_over_the_pairs(spark):
    from riskframe.plans import impact

    a, b = impact.WITH_FX_SCENARIO, impact.NO_FX_SCENARIO
    day = dt.date(2026, 12, 31)
    pnl = spark.createDataFrame(
        [
            ("P1", a, "RM.L1", "ALDA", day, 1000.0, -150.0), ("P1", a, "RM.L1", "ALDA", day, 500.0, None),
            ("P1", a, "RM.L1", "Bonds", day, None, -20.0), ("P1", b, "RM.L1", "ALDA", day, 1000.0, -100.0),
            ("P1", b, "RM.L1", "Bonds", day, 1.0, -7.0), ("P1", b, "RM.L1", "Bonds", day, 1.0, None),
            ("P2", a, "RM.L1", None, day, 0.0, 5.0), ("P2", b, "RM.L1", None, day, 0.0, None),
            ("P3", a, "RM.L1", "ALDA", day, 10.0, 1.0), ("P4", b, "RM.L1", "ALDA", day, 10.0, 1.0),
            ("P5", a, "RM.L1", "Public Equity", day, 50.0, 9.0), ("P5", b, "RM.L1", "Public Equity", day, 50.0, 4.0),
        ],
        "PORTFOLIO_CODE string, SCENARIO_NAME string, RISK_MODEL string, ADJUSTED_ASSET_GROUP string, "
        "ANALYSIS_DATE date, INITIAL_MARKET_VALUE double, PNL_AMT double",
    )
    details = spark.createDataFrame(
        [("P1", "Seg A", "1", "1"), ("P1", "Seg B", "1", "2"), ("P1", "Seg B", "1", "3"), ("P2", None, "2", "1"),
         ("P3", "Seg A", "3", "1"), ("P4", "Seg A", "4", "1"), ("P5", "Seg A", "5", "1")],
        "PORTFOLIO_CODE string, TAM_SEGMENT string, LEGAL_ID string, SUBFUND string",
    )
    rows = impact.asset_impact(pnl, details).collect()
    totals = impact.pair_totals(pnl, details)

    def total(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    groups = defaultdict(list)
    for r in rows:
        groups[(r.ES_SEGMENT_NAME, r.ADJUSTED_ASSET_GROUP)].append(r)
    want = Counter()
    for key, members in groups.items():
        imv, no_fx = total([r.INITIAL_MARKET_VALUE for r in members]), total([r.MV_CHANGE_NO_FX for r in members])
        pct = None if imv in (None, 0) or no_fx is None else no_fx * 100 / imv
        want[key + (imv, total([r.MV_CHANGE_WITH_FX for r in members]), no_fx,
                    total([r.FX_IMPACT for r in members]), pct, len(members))] += 1
    assert approx_counter(rows_of(impact.impact_by_segment(totals))) == approx_counter(want)

    per_portfolio = defaultdict(list)
    for r in rows:
        per_portfolio[(r.ES_SEGMENT_NAME, r.PORTFOLIO_CODE)].append(r.FX_IMPACT)
    ranked = defaultdict(list)
    for (seg, code), values in per_portfolio.items():
        if total(values) is not None:
            ranked[seg].append((code, total(values)))
    want_top = Counter()
    for seg, items in ranked.items():
        items.sort(key=lambda x: (-abs(x[1]), x[0]))
        for i, (code, fx) in enumerate(items[:10], start=1):
            want_top[(seg, code, fx, i)] += 1
    assert approx_counter(rows_of(impact.top_fx_portfolios(totals))) == approx_counter(want_top)
