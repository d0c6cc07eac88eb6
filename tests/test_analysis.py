"""Reports that fit numbers, against numpy and their own laws, on small hand-made rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.plans import curves, history
from riskframe.plans.shocks import COMMON_COLUMNS

D = dt.date(2026, 11, 30)
PARTIAL = "REPORT_DATE date, LOWEST_LEVEL_PORTFOLIO_NAME string, PROGRAM_CODE string, ASSET_HOLDING string, TENOR_CD double, SUM_PARTIAL_DV01 double"


def holdings(spark, programs, scale=1.0, name="X", date=D):
    rows = [(date, name, p, "Liability" if p[0] == "L" else "Bond", float(t), None if v is None else v * (1 if p[0] == "L" else scale))
            for p, values in programs.items() for t, v in enumerate(values)]
    return spark.createDataFrame(rows, PARTIAL)


def rate_rows(spark, shocks):
    rows = [(s, "Market", None, bps, "RF", "CAD", tenor) for s, points in shocks.items() for tenor, bps in points]
    return spark.createDataFrame(rows, "SCENARIO_NAME string, SCENARIO_TYPE string, SCENARIO_SUBTYPE string, "
                                 "NORMALIZED_BPS_SHOCK double, RISK_FACTOR_SUBTYPE string, CURRENCY_CODE string, TENOR string").select(*COMMON_COLUMNS)


def test_curves_run_straight_between_their_points(spark):
    shocks = {"s": [("2Y", 10.0), (" 5Y ", 40.0), ("5Y", 40.0), ("0Y", 9.0), ("x", 9.0), ("1Y", None), ("Y", 1.0)], "m": [("12M", 1.0), ("1Y", 2.0)]}
    got = {(r.SCENARIO_NAME, r.TENOR_CD): (r.BPS_SHOCK, r.IS_GIVEN) for r in curves.rate_curves(rate_rows(spark, shocks)).collect()}
    assert [got["s", t] for t in (0.25, 2.0, 3.0, 5.0, 30.0)] == [(10.0, False), (10.0, True), (20.0, False), (40.0, True), (40.0, False)]
    assert got["m", 1.0] == (1.5, True) and len(got) == 20


def test_curve_shapes_are_principal_components(spark):
    rnd = np.random.default_rng(4)
    level, slope = rnd.normal(0, 50, 12), rnd.normal(0, 5, 12)
    tenors = ("2Y", "5Y", "10Y", "30Y")
    shape = lambda extra: {r[:3]: r[3:] for r in map(tuple, curves.curve_shapes(curves.rate_curves(rate_rows(spark, {
        f"s{i}": [(t, float(level[i] + slope[i] * k + extra * k * k)) for k, t in enumerate(tenors)] for i in range(12)}))).collect())}
    got, moved = shape(0.0), shape(7.0)
    wide = np.array([[r.BPS_SHOCK for r in curves.rate_curves(rate_rows(spark, {
        "s": [(t, float(level[i] + slope[i] * k)) for k, t in enumerate(tenors)]})).orderBy("TENOR_CD").collect()] for i in range(12)])
    _, size, parts = np.linalg.svd(wide - wide.mean(axis=0))
    assert {k[1] for k in got} == {1, 2}
    for k in (1, 2):
        rows = sorted((key[2], value) for key, value in got.items() if key[1] == k)
        assert rows[0][1][0] == pytest.approx(size[k - 1] ** 2 / (size**2).sum())
        assert [v[1] for _, v in rows] == pytest.approx((parts[k - 1] * np.sign(parts[k - 1][0])).tolist(), abs=1e-5)
        assert [v[1] for _, v in rows] == pytest.approx([moved[key][1] for key in sorted(got) if key[1] == k], abs=1e-5)


def test_rows_are_valid_until_a_load_lacks_them(spark):
    at = lambda n: dt.datetime(2026, n, 1)
    rows = [("p", None, at(n)) for n in (1, 2, 2, 4)] + [("q", "x", at(n)) for n in range(1, 6)]
    got = {tuple(r) for r in history.validity(spark.createDataFrame(rows, "P string, S string, INGESTION_TS timestamp"), ["P", "S"]).collect()}
    assert got == {("p", None, at(1), at(3)), ("p", None, at(4), at(5)), ("q", "x", at(1), None)}


def test_a_single_load_has_no_differences(spark):
    rows = spark.createDataFrame([("a", 1, dt.datetime(2026, 1, 1))] * 2, "FEED string, V int, INGESTION_TS timestamp")
    assert history.reload_differences(rows).collect() == []
    later = rows.limit(1).withColumn("INGESTION_TS", F.col("INGESTION_TS") + F.expr("INTERVAL 1 DAY"))
    assert [tuple(r) for r in history.reload_differences(rows.union(later)).collect()] == [("a", 1, 2, 1)]
