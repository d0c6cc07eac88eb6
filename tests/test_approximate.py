"""The approximate reports stay within their stated error of the exact values.

Exact values come from DuckDB over the same tables: the sorted DV01 values of
each (currency, tenor) group, and the exact distinct position keys per load and
feed.
"""

from __future__ import annotations

import bisect

import pytest

from riskframe.queries import dv01
from support import _canon, data_root, duckdb_rows, tables_dir

FOLDERS = ("sf0.01", "odd")

# Cleaned long DV01 rows of every load, as the reports see them.
ALL_LOADS_LONG = r"""
WITH cells AS (
    SELECT * FROM dv01_raw UNPIVOT INCLUDE NULLS (CELL FOR BUCKET IN (COLUMNS('^DV01_[0-9]+M$')))
)
SELECT INGESTION_TS, FEED, upper(trim(PROGRAM_CODE)) AS PROGRAM_CODE, CAST(trim(LEGAL_ID) AS INTEGER) AS LEGAL_ID,
    upper(trim(SECURITY_CURRENCY)) AS SECURITY_CURRENCY,
    CAST(regexp_extract(BUCKET, '^DV01_([0-9]+)M$', 1) AS INTEGER) / 12.0 AS TENOR_CD,
    coalesce(CAST(CELL AS DOUBLE), 0.0) AS DV01_VALUE
FROM cells"""

SORTED_VALUES = f"""
WITH long AS ({ALL_LOADS_LONG})
SELECT SECURITY_CURRENCY, TENOR_CD, list(DV01_VALUE ORDER BY DV01_VALUE) AS VALS
FROM long WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM dv01_raw)
GROUP BY ALL"""

EXACT_KEYS = r"""
SELECT INGESTION_TS, FEED, count(*) AS ROWS,
    count(DISTINCT {'p': upper(trim(PROGRAM_CODE)), 'l': CAST(trim(LEGAL_ID) AS INTEGER),
                    'c': upper(trim(SECURITY_CURRENCY))}) AS KEYS
FROM dv01_raw GROUP BY ALL"""


def folder_of(name: str) -> str:
    return tables_dir(name[2:]) if name.startswith("sf") else f"{data_root()}/{name}"


@pytest.mark.parametrize("name", FOLDERS)
def test_quantiles_are_group_values_within_rank_error(spark, name):
    folder = folder_of(name)
    exact_rows, _ = duckdb_rows(SORTED_VALUES, folder)
    exact = {(r[0], r[1]): r[2] for r in exact_rows}
    got = dv01.approx_dv01_quantiles(spark, folder).collect()
    assert {(r.SECURITY_CURRENCY, r.TENOR_CD) for r in got} == set(exact)
    for r in got:
        values = exact[(r.SECURITY_CURRENCY, r.TENOR_CD)]
        n = len(values)
        assert r.ROWS == n
        for q, v in ((0.01, r.P01), (0.5, r.P50), (0.99, r.P99)):
            # Ranks (1-based) the returned value can take among the sorted values.
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert lo <= hi, f"{v} is not a value of the group"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n
        assert r.P01 <= r.P50 <= r.P99


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_keys_within_five_percent(spark, name):
    folder = folder_of(name)
    exact_rows, _ = duckdb_rows(EXACT_KEYS, folder)
    exact = {(_canon(r[0]), r[1]): (r[2], r[3]) for r in exact_rows}
    got = dv01.approx_distinct_position_keys(spark, folder).collect()
    assert {(_canon(r.INGESTION_TS), r.FEED) for r in got} == set(exact)
    for r in got:
        rows, keys = exact[(_canon(r.INGESTION_TS), r.FEED)]
        assert r.ROWS == rows
        assert r.KEYS <= r.ROWS
        assert abs(r.KEYS - keys) <= 0.05 * keys
