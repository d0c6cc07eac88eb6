"""Helpers shared by the tests: a local Spark session, the test tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb

TABLES = (
    "dv01_raw", "llp_mapping", "tax_hierarchy", "fx_rates_raw", "country_currency", "factor_propagation",
    "market_scenarios", "factor_scenarios", "portfolio_details", "scenario_pnl", "date_calendar", "forecast_calendar",
    "review_documents", "secret_reviews",
)


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def local_spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark


def duckdb_rows(sql: str, folder: str):
    """Rows and column names of ``sql`` run by DuckDB over the tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns


def _canon(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, unit: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=unit)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=unit)
    return a == b


def compare(spark_df, sql: str, folder: str, unit: float = 1e-9) -> list[str]:
    """Differences between a Spark result and DuckDB's result of ``sql``, as readable lines.

    Numbers may differ by ``unit``: sums added up in another order can round to the next one.
    """
    expected, exp_cols = duckdb_rows(sql, folder)
    got_cols = spark_df.columns
    problems = []
    if [c.upper() for c in exp_cols] != [c.upper() for c in got_cols]:
        return [f"columns differ: spark {got_cols} vs sql {exp_cols}"]
    got = sorted((tuple(_canon(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_canon(v) for v in r) for r in expected), key=_sort_key)
    if len(got) != len(exp):
        problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
    for g, e in zip(got, exp):
        if len(g) != len(e) or not all(_close(a, b, unit) for a, b in zip(g, e)):
            problems.append(f"first differing row: spark {g} vs sql {e}")
            break
    return problems
