"""Reference SQL (DuckDB dialect) stating what the scenario-shock reports return.

Constants are named for the report they state and run over the source tables
registered as views under their own names. The tests compare every report with
its statement; the library never runs this SQL.
"""

from riskframe.queries.dv01_sql import _PARTIAL


def _compact(expr: str) -> str:
    """Upper-case text with all white space removed; empty text is null."""
    return f"nullif(upper(regexp_replace({expr}, '\\s+', '', 'g')), '')"


_SUB = "FACTOR_SUBGROUP_NM"

# Newest country load reduced to preferred currencies; current factor versions of 2026-12-31.
_FACTOR_INPUTS = """
cc AS (
    SELECT COUNTRY, TWO_LETTER_COUNTRY_CODE, CURRENCY, CURRENCY_CODE FROM country_currency
    WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM country_currency)
),
cc_flag AS (
    SELECT *, coalesce(CURRENCY_CODE IN ('EUR', 'NZD', 'GBP', 'DKK', 'AUD'), false) AS PREF FROM cc
),
preferred AS (
    SELECT COUNTRY, TWO_LETTER_COUNTRY_CODE, CURRENCY, CURRENCY_CODE FROM (
        SELECT *, bool_or(PREF) OVER (PARTITION BY COUNTRY) AS ANY_PREF FROM cc_flag
    ) WHERE PREF OR NOT ANY_PREF
),
cur_all AS (
    SELECT * FROM factor_propagation
    WHERE CAST(ANALYSIS_DT AS DATE) = DATE '2026-12-31' AND CURRENT_VERSION = 'Y'
),
cur AS (SELECT * FROM cur_all WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM cur_all))"""

_CLASSIFIED = f"""
cls_base AS (
    SELECT *, 'St Propagation' AS SCENARIO_TYPE,
        CASE WHEN ASSET_CLASS_NM = 'Common Factor' AND FACTOR_GROUP_NM = 'Term Structure' THEN 'RF'
             WHEN ASSET_CLASS_NM = 'Common Factor' AND FACTOR_GROUP_NM = 'Spread' AND contains({_SUB}, 'Corporate')
                 THEN 'CS'
             WHEN ASSET_CLASS_NM = 'Common Factor' AND FACTOR_GROUP_NM = 'Spread' AND contains({_SUB}, 'Swap') THEN 'SS'
             WHEN ASSET_CLASS_NM = 'Currency' THEN 'Curr'
             WHEN ASSET_CLASS_NM = 'Common Factor' AND FACTOR_GROUP_NM IN ('Country', 'Market') THEN 'PE'
             ELSE 'Unclassified' END AS RISK_FACTOR_SUBTYPE
    FROM cur
),
cls AS (
    SELECT *,
        CASE WHEN RISK_FACTOR_SUBTYPE IN ('RF', 'SS', 'CS') THEN -CAST(FACTOR_SHOCK_AMT AS DOUBLE) END AS SCALED_SHOCK,
        CASE WHEN RISK_FACTOR_SUBTYPE IN ('RF', 'SS', 'CS') THEN -CAST(FACTOR_SHOCK_AMT AS DOUBLE) * 100.0 END
            AS NORMALIZED_BPS_SHOCK,
        CASE WHEN RISK_FACTOR_SUBTYPE = 'RF' THEN coalesce(regexp_extract({_SUB}, '^[A-Z]{{3}} Rate ([A-Z0-9]+)$', 1), '') END AS TENOR
    FROM cls_base
)"""

_CURATED = f"""
lk AS (
    SELECT DISTINCT K, V, CURRENCY_CODE FROM (
        SELECT 'code' AS K, {_compact('CURRENCY_CODE')} AS V, CURRENCY_CODE FROM preferred
        UNION ALL SELECT 'country2', {_compact('TWO_LETTER_COUNTRY_CODE')}, CURRENCY_CODE FROM preferred
        UNION ALL SELECT 'name', {_compact('CURRENCY')}, CURRENCY_CODE FROM preferred
        UNION ALL SELECT 'country', {_compact('COUNTRY')}, CURRENCY_CODE FROM preferred
    ) WHERE V IS NOT NULL AND CURRENCY_CODE IS NOT NULL
),
keyed AS (
    SELECT *,
        RISK_FACTOR_SUBTYPE = 'PE' AND coalesce(contains({_SUB}, 'Emerging Markets'), false) AS EMERGING,
        CASE WHEN RISK_FACTOR_SUBTYPE IN ('RF', 'SS') THEN 'code'
             WHEN RISK_FACTOR_SUBTYPE = 'CS' THEN 'country2'
             WHEN RISK_FACTOR_SUBTYPE = 'Curr' THEN 'name'
             WHEN RISK_FACTOR_SUBTYPE = 'PE' AND NOT coalesce(contains({_SUB}, 'Emerging Markets'), false)
                 THEN 'country' END AS K,
        CASE WHEN RISK_FACTOR_SUBTYPE = 'RF' THEN {_compact(f"regexp_extract({_SUB}, '^([A-Z]+)\\sRate', 1)")}
             WHEN RISK_FACTOR_SUBTYPE IN ('SS', 'CS') THEN {_compact(f"regexp_extract({_SUB}, '^([A-Z]+)\\s', 1)")}
             WHEN RISK_FACTOR_SUBTYPE = 'Curr' THEN {_compact('FACTOR_GROUP_NM')}
             WHEN RISK_FACTOR_SUBTYPE = 'PE' THEN {_compact(f"regexp_extract({_SUB}, '^[A-Z]+\\s(.*)\\sMkt$', 1)")}
        END AS V,
        CASE WHEN RISK_FACTOR_SUBTYPE = 'PE' THEN {_compact(f"regexp_extract({_SUB}, '^([A-Z]+)\\sCountry$', 1)")}
        END AS V2
    FROM cls
),
by_first AS (
    SELECT keyed.*, lk.CURRENCY_CODE AS C1 FROM keyed LEFT JOIN lk ON lk.K = keyed.K AND lk.V = keyed.V
),
by_second AS (
    SELECT by_first.*, l2.CURRENCY_CODE AS C2 FROM by_first
    LEFT JOIN lk l2 ON l2.K = 'country2' AND l2.V = CASE WHEN by_first.C1 IS NULL THEN by_first.V2 END
),
curated AS (
    SELECT ST_PROPAGATION_KEY, ASSET_CLASS_NM, ANALYSIS_DT, FACTOR_GROUP_NM, FACTOR_SUBGROUP_NM, STRESS_SCENARIO_NM,
        ACTIVE_FACTOR_EXPOSURE_AMT, BENCHMARK_FACTOR_EXPOSURE_AMT, PORTFOLIO_FACTOR_EXPOSURE_AMT,
        FACTOR_PL_CONTRIBUTION_PCT, ACTIVE_FACTOR_PL_CONTRIBUTION_PCT, BENCHMARK_FACTOR_PL_CONTRIBUTION_PCT,
        FACTOR_SHOCK_AMT, SCENARIO_TYPE, TENOR, RISK_FACTOR_SUBTYPE, SCALED_SHOCK, NORMALIZED_BPS_SHOCK,
        CASE WHEN EMERGING THEN 'EMM' ELSE coalesce(C1, C2) END AS CURRENCY_CODE
    FROM by_second
)"""

_COMMON = "SCENARIO_NAME, SCENARIO_TYPE, SCENARIO_SUBTYPE, NORMALIZED_BPS_SHOCK, RISK_FACTOR_SUBTYPE, CURRENCY_CODE, TENOR"

_STACKED = f"""
market_n AS (
    SELECT * FROM market_scenarios WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM market_scenarios)
),
factor_n AS (
    SELECT * FROM factor_scenarios WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM factor_scenarios)
),
stacked AS (
    SELECT SCENARIO_NAME, SCENARIO_TYPE, CAST(SCENARIO_SUBTYPE AS VARCHAR) AS SCENARIO_SUBTYPE,
        CAST(NORMALIZED_BPS_SHOCK AS DOUBLE) AS NORMALIZED_BPS_SHOCK, RISK_FACTOR_SUBTYPE, CURRENCY_CODE,
        upper(SHOCK_VARIABLE) AS TENOR
    FROM market_n
    UNION ALL
    SELECT SCENARIO_NAME, SCENARIO_TYPE, CAST(NULL AS VARCHAR), CAST(NORMALIZED_BPS_SHOCK AS DOUBLE),
        RISK_FACTOR_SUBTYPE, CURRENCY_CODE, upper(TENOR)
    FROM factor_n
    UNION ALL
    SELECT STRESS_SCENARIO_NM, SCENARIO_TYPE, CAST(NULL AS VARCHAR), CAST(NORMALIZED_BPS_SHOCK AS DOUBLE),
        RISK_FACTOR_SUBTYPE, CURRENCY_CODE, upper(TENOR)
    FROM curated
),
stacked_flag AS (
    SELECT *, coalesce((RISK_FACTOR_SUBTYPE IN ('RF', 'SS') AND TENOR IN ('2Y', '5Y', '7Y', '10Y', '20Y', '30Y'))
        OR RISK_FACTOR_SUBTYPE IN ('PE', 'Curr', 'CS'), false) AS ELIGIBLE
    FROM stacked
),
eligible AS (SELECT {_COMMON} FROM stacked_flag WHERE ELIGIBLE)"""

_WEIGHTED = f"""
rf AS (
    SELECT *, CASE WHEN NORMALIZED_BPS_SHOCK < 0 THEN '-' ELSE '+' END AS SG, abs(NORMALIZED_BPS_SHOCK) AS A
    FROM eligible WHERE RISK_FACTOR_SUBTYPE = 'RF'
),
rf_out AS (
    SELECT {_COMMON},
        CASE WHEN A IS NOT NULL THEN 'RF ' || SG || '50bps ' || TENOR || ' Only' END AS ES_SENSITIVITY_NAME,
        CASE WHEN A <= 50 THEN A / 50.0 ELSE (100.0 - A) / 50.0 END AS SHOCK_FACTOR
    FROM rf WHERE A IS NULL OR A < 100
    UNION ALL
    SELECT {_COMMON}, 'RF ' || SG || '100bps ' || TENOR || ' Only',
        CASE WHEN A >= 100 THEN A / 100.0 ELSE (A - 50.0) / 50.0 END
    FROM rf WHERE A > 50
),
spread_out AS (
    SELECT {_COMMON},
        CASE WHEN RISK_FACTOR_SUBTYPE = 'SS' THEN 'SS ' ELSE 'CS ' END
            || CASE WHEN NORMALIZED_BPS_SHOCK < 0 THEN '-' ELSE '+' END
            || CASE WHEN RISK_FACTOR_SUBTYPE = 'SS' THEN '20bps' ELSE '50bps' END AS ES_SENSITIVITY_NAME,
        abs(NORMALIZED_BPS_SHOCK) / CASE WHEN RISK_FACTOR_SUBTYPE = 'SS' THEN 20.0 ELSE 50.0 END AS SHOCK_FACTOR
    FROM eligible WHERE RISK_FACTOR_SUBTYPE IN ('SS', 'CS')
),
curr AS (SELECT DISTINCT * FROM eligible WHERE RISK_FACTOR_SUBTYPE = 'Curr'),
cad AS (
    SELECT DISTINCT SCENARIO_NAME, SCENARIO_TYPE, NORMALIZED_BPS_SHOCK AS B FROM curr WHERE CURRENCY_CODE = 'CAD'
),
curr_out AS (
    SELECT c.SCENARIO_NAME, c.SCENARIO_TYPE, c.SCENARIO_SUBTYPE, c.NORMALIZED_BPS_SHOCK, c.RISK_FACTOR_SUBTYPE,
        c.CURRENCY_CODE, c.TENOR, CAST(NULL AS VARCHAR) AS ES_SENSITIVITY_NAME,
        CASE WHEN c.CURRENCY_CODE = 'CAD' THEN 0.0
             WHEN a.SCENARIO_NAME IS NULL THEN NULL
             ELSE (1.0 + c.NORMALIZED_BPS_SHOCK / 100.0) / nullif(1.0 + a.B / 100.0, 0.0) - 1.0 END AS SHOCK_FACTOR
    FROM curr c LEFT JOIN cad a ON a.SCENARIO_NAME = c.SCENARIO_NAME AND a.SCENARIO_TYPE = c.SCENARIO_TYPE
),
pe AS (SELECT * FROM eligible WHERE RISK_FACTOR_SUBTYPE = 'PE'),
emm AS (
    SELECT DISTINCT SCENARIO_NAME, SCENARIO_TYPE, NORMALIZED_BPS_SHOCK AS E FROM pe WHERE CURRENCY_CODE = 'EMM'
),
pe_out AS (
    SELECT p.SCENARIO_NAME, p.SCENARIO_TYPE, p.SCENARIO_SUBTYPE, p.NORMALIZED_BPS_SHOCK, p.RISK_FACTOR_SUBTYPE,
        p.CURRENCY_CODE, p.TENOR, CAST(NULL AS VARCHAR) AS ES_SENSITIVITY_NAME,
        CASE WHEN p.CURRENCY_CODE = 'VND' THEN
                 CASE WHEN e.SCENARIO_NAME IS NOT NULL THEN p.NORMALIZED_BPS_SHOCK + e.E END
             ELSE p.NORMALIZED_BPS_SHOCK END AS SHOCK_FACTOR
    FROM pe p LEFT JOIN emm e ON e.SCENARIO_NAME = p.SCENARIO_NAME AND e.SCENARIO_TYPE = p.SCENARIO_TYPE
),
unified AS (
    SELECT * FROM rf_out UNION ALL SELECT * FROM spread_out UNION ALL SELECT * FROM curr_out
    UNION ALL SELECT * FROM pe_out
)"""

_SHOCKS = f"WITH {_FACTOR_INPUTS}, {_CLASSIFIED}, {_CURATED}, {_STACKED}, {_WEIGHTED}"

PREFERRED_COUNTRY_CURRENCY = f"WITH {_FACTOR_INPUTS} SELECT * FROM preferred"

CURRENT_FACTOR_VERSIONS = f"WITH {_FACTOR_INPUTS} SELECT * FROM cur"

CLASSIFIED_RISK_FACTORS = f"""WITH {_FACTOR_INPUTS}, {_CLASSIFIED}
SELECT ST_PROPAGATION_KEY, ASSET_CLASS_NM, FACTOR_GROUP_NM, FACTOR_SUBGROUP_NM, STRESS_SCENARIO_NM, FACTOR_SHOCK_AMT,
    SCENARIO_TYPE, TENOR, RISK_FACTOR_SUBTYPE, SCALED_SHOCK, NORMALIZED_BPS_SHOCK
FROM cls"""

CURATED_RISK_FACTORS = f"WITH {_FACTOR_INPUTS}, {_CLASSIFIED}, {_CURATED} SELECT * FROM curated"

UNRESOLVED_FACTOR_CURRENCIES = f"""WITH {_FACTOR_INPUTS}, {_CLASSIFIED}, {_CURATED}
SELECT RISK_FACTOR_SUBTYPE, FACTOR_GROUP_NM, FACTOR_SUBGROUP_NM, CAST(count(*) AS BIGINT) AS ROWS
FROM curated WHERE CURRENCY_CODE IS NULL AND RISK_FACTOR_SUBTYPE <> 'Unclassified' GROUP BY ALL"""

ELIGIBLE_SHOCKS = f"{_SHOCKS} SELECT * FROM eligible"

REJECTED_SHOCK_ROWS = f"""{_SHOCKS}
SELECT {_COMMON},
    CASE WHEN coalesce(RISK_FACTOR_SUBTYPE IN ('RF', 'SS', 'CS', 'Curr', 'PE'), false) THEN 'tenor' ELSE 'subtype' END
        AS REASON
FROM stacked_flag WHERE NOT ELIGIBLE"""

RF_SHOCK_BUCKETS = f"{_SHOCKS} SELECT * FROM rf_out"

SPREAD_SHOCK_WEIGHTS = f"{_SHOCKS} SELECT * FROM spread_out"

CURRENCY_SHOCK_REBASE = f"{_SHOCKS} SELECT * FROM curr_out"

EQUITY_OVERLAY = f"{_SHOCKS} SELECT * FROM pe_out"

UNIFIED_SHOCKS = f"{_SHOCKS} SELECT * FROM unified"

CONSOLIDATED_SHOCKS = f"""{_SHOCKS}
SELECT RISK_FACTOR_SUBTYPE, CURRENCY_CODE, TENOR, ES_SENSITIVITY_NAME, sum(SHOCK_FACTOR) AS CONSOLIDATED_SHOCK_FACTOR
FROM unified GROUP BY ALL"""

CONSOLIDATED_SHOCKS_BY_SCENARIO = f"""{_SHOCKS}
SELECT SCENARIO_NAME, SCENARIO_TYPE, RISK_FACTOR_SUBTYPE, CURRENCY_CODE, TENOR, ES_SENSITIVITY_NAME,
    sum(SHOCK_FACTOR) AS CONSOLIDATED_SHOCK_FACTOR
FROM unified GROUP BY ALL"""

# The three shock feeds without the load that counts now, under the names of their tables.
_OLDER_FEEDS = """
market_scenarios AS (
    SELECT * FROM main.market_scenarios WHERE INGESTION_TS < (SELECT max(INGESTION_TS) FROM main.market_scenarios)
),
factor_scenarios AS (
    SELECT * FROM main.factor_scenarios WHERE INGESTION_TS < (SELECT max(INGESTION_TS) FROM main.factor_scenarios)
),
factor_propagation AS (
    SELECT * FROM main.factor_propagation WHERE INGESTION_TS < (SELECT max(INGESTION_TS) FROM main.factor_propagation
        WHERE CAST(ANALYSIS_DT AS DATE) = DATE '2026-12-31' AND CURRENT_VERSION = 'Y')
)"""
_TYPE_KEYS = "SCENARIO_TYPE, RISK_FACTOR_SUBTYPE, CURRENCY_CODE, TENOR, ES_SENSITIVITY_NAME"

CONSOLIDATED_SHOCK_MOVES = f"""WITH
newer AS ({_SHOCKS} SELECT {_TYPE_KEYS}, sum(SHOCK_FACTOR) AS FACTOR FROM unified GROUP BY ALL),
older AS (WITH {_OLDER_FEEDS}, {_SHOCKS[len("WITH "):]}
    SELECT {_TYPE_KEYS}, sum(SHOCK_FACTOR) AS FACTOR FROM unified GROUP BY ALL),
sides AS (
    SELECT {_TYPE_KEYS}, FACTOR AS PREVIOUS, CAST(NULL AS DOUBLE) AS CURRENT FROM older
    UNION ALL SELECT {_TYPE_KEYS}, NULL, FACTOR FROM newer
)
SELECT {_TYPE_KEYS}, sum(PREVIOUS) AS PREVIOUS_FACTOR, sum(CURRENT) AS CURRENT_FACTOR,
    round(coalesce(sum(CURRENT), 0) - coalesce(sum(PREVIOUS), 0), 9) AS CHANGE
FROM sides GROUP BY ALL"""

SCENARIO_ANCHOR_REPORT = f"""{_SHOCKS}
SELECT SCENARIO_NAME, SCENARIO_TYPE,
    CAST(count(DISTINCT NORMALIZED_BPS_SHOCK) FILTER (WHERE RISK_FACTOR_SUBTYPE = 'Curr' AND CURRENCY_CODE = 'CAD')
        AS BIGINT) AS CAD_ANCHORS,
    CAST(count(DISTINCT NORMALIZED_BPS_SHOCK) FILTER (WHERE RISK_FACTOR_SUBTYPE = 'PE' AND CURRENCY_CODE = 'EMM')
        AS BIGINT) AS EMM_ANCHORS,
    CAST(count(*) FILTER (WHERE RISK_FACTOR_SUBTYPE = 'Curr') AS BIGINT) AS CURR_ROWS,
    CAST(count(*) FILTER (WHERE RISK_FACTOR_SUBTYPE = 'PE') AS BIGINT) AS PE_ROWS
FROM eligible GROUP BY ALL"""

# Every partial DV01 row paired with every eligible RF shock of its currency and whole-year tenor.
# Raw absolute shock size against weight times bucket size, per scenario and bucketed subtype.
SHOCK_WEIGHT_RECONCILIATION = f"""{_SHOCKS},
raw AS (
    SELECT SCENARIO_NAME, SCENARIO_TYPE, RISK_FACTOR_SUBTYPE, sum(abs(NORMALIZED_BPS_SHOCK)) AS RAW_BPS,
        CAST(count(*) AS BIGINT) AS SHOCK_ROWS,
        CAST(count(*) FILTER (WHERE NORMALIZED_BPS_SHOCK IS NULL) AS BIGINT) AS NULL_SHOCK_ROWS
    FROM eligible WHERE RISK_FACTOR_SUBTYPE IN ('RF', 'SS', 'CS') GROUP BY ALL
),
carried AS (
    SELECT SCENARIO_NAME, SCENARIO_TYPE, RISK_FACTOR_SUBTYPE,
        sum(SHOCK_FACTOR * TRY_CAST(regexp_extract(ES_SENSITIVITY_NAME, '(\\d+)bps', 1) AS DOUBLE)) AS WEIGHTED_BPS,
        CAST(count(*) AS BIGINT) AS WEIGHTED_ROWS
    FROM unified WHERE RISK_FACTOR_SUBTYPE IN ('RF', 'SS', 'CS') GROUP BY ALL
)
SELECT r.SCENARIO_NAME, r.SCENARIO_TYPE, r.RISK_FACTOR_SUBTYPE, r.SHOCK_ROWS, r.NULL_SHOCK_ROWS, c.WEIGHTED_ROWS,
    r.RAW_BPS, c.WEIGHTED_BPS, r.RAW_BPS - c.WEIGHTED_BPS AS DIFF_BPS
FROM raw r LEFT JOIN carried c
    ON r.SCENARIO_NAME IS NOT DISTINCT FROM c.SCENARIO_NAME AND r.SCENARIO_TYPE IS NOT DISTINCT FROM c.SCENARIO_TYPE
    AND r.RISK_FACTOR_SUBTYPE = c.RISK_FACTOR_SUBTYPE"""

RATE_SHOCK_PNL_ESTIMATE = (
    _PARTIAL
    + ", "
    + _SHOCKS[len("WITH "):]
    + """
SELECT e.SCENARIO_NAME, e.SCENARIO_TYPE, r.REPORT_DATE, r.LOWEST_LEVEL_PORTFOLIO_NAME,
    sum(r.SUM_PARTIAL_DV01 * e.NORMALIZED_BPS_SHOCK) AS EST_PNL, CAST(count(*) AS BIGINT) AS PAIRS
FROM result r JOIN eligible e
    ON e.RISK_FACTOR_SUBTYPE = 'RF' AND e.CURRENCY_CODE = r.SECURITY_CURRENCY AND r.TENOR_CD = floor(r.TENOR_CD)
    AND e.TENOR = CAST(CAST(r.TENOR_CD AS INTEGER) AS VARCHAR) || 'Y'
GROUP BY ALL"""
)

NEAREST_SCENARIOS = f"""{_SHOCKS},
sets AS (
    SELECT SCENARIO_NAME AS N, SCENARIO_TYPE AS T,
        list(DISTINCT (RISK_FACTOR_SUBTYPE, CURRENCY_CODE, TENOR, NORMALIZED_BPS_SHOCK)) AS S
    FROM eligible GROUP BY 1, 2
),
pairs AS (
    SELECT a.N, a.T, b.N AS N2, b.T AS T2, len(list_intersect(a.S, b.S)) AS SHARED,
        len(list_intersect(a.S, b.S)) / (len(a.S) + len(b.S) - len(list_intersect(a.S, b.S))) AS J
    FROM sets a, sets b WHERE a.N IS DISTINCT FROM b.N OR a.T IS DISTINCT FROM b.T
),
best AS (
    SELECT * FROM pairs WHERE SHARED > 0
    QUALIFY row_number() OVER (PARTITION BY N, T ORDER BY J DESC, N2 NULLS LAST, T2 NULLS LAST) = 1
)
SELECT s.N AS SCENARIO_NAME, s.T AS SCENARIO_TYPE, N2 AS NEAREST_NAME, T2 AS NEAREST_TYPE,
    CAST(coalesce(SHARED, 0) AS BIGINT) AS SHARED_SHOCKS, coalesce(J, 0.0) AS SIMILARITY
FROM sets s LEFT JOIN best b ON s.N IS NOT DISTINCT FROM b.N AND s.T IS NOT DISTINCT FROM b.T"""

SCENARIO_RATE_CURVES = f"""{_SHOCKS},
labelled AS (
    SELECT SCENARIO_NAME, SCENARIO_TYPE, SCENARIO_SUBTYPE, CURRENCY_CODE, NORMALIZED_BPS_SHOCK AS S,
        regexp_extract(TENOR, '^\\s*0*([1-9][0-9]*)([MY])\\s*$', ['N', 'U']) AS X
    FROM stacked WHERE RISK_FACTOR_SUBTYPE = 'RF' AND NORMALIZED_BPS_SHOCK IS NOT NULL AND CURRENCY_CODE IS NOT NULL
),
points AS (
    SELECT SCENARIO_NAME, SCENARIO_TYPE, SCENARIO_SUBTYPE, CURRENCY_CODE,
        CAST(X.N AS DOUBLE) * CASE X.U WHEN 'Y' THEN 12 ELSE 1 END AS M, avg(DISTINCT S) AS V
    FROM labelled WHERE X.N <> '' GROUP BY ALL
),
curves AS (SELECT DISTINCT SCENARIO_NAME, SCENARIO_TYPE, SCENARIO_SUBTYPE, CURRENCY_CODE FROM points),
grid AS (SELECT *, unnest([3, 6, 12, 24, 36, 60, 84, 120, 240, 360]) AS AT_MONTH FROM curves),
sides AS (
    SELECT g.*, max(M) FILTER (WHERE M <= AT_MONTH) AS M0, arg_max(V, M) FILTER (WHERE M <= AT_MONTH) AS V0,
        min(M) FILTER (WHERE M >= AT_MONTH) AS M1, arg_min(V, M) FILTER (WHERE M >= AT_MONTH) AS V1
    FROM grid g JOIN points p ON g.SCENARIO_NAME IS NOT DISTINCT FROM p.SCENARIO_NAME AND g.CURRENCY_CODE = p.CURRENCY_CODE
        AND g.SCENARIO_TYPE IS NOT DISTINCT FROM p.SCENARIO_TYPE AND g.SCENARIO_SUBTYPE IS NOT DISTINCT FROM p.SCENARIO_SUBTYPE
    GROUP BY ALL
)
SELECT SCENARIO_NAME, SCENARIO_TYPE, SCENARIO_SUBTYPE, CURRENCY_CODE, AT_MONTH / 12 AS TENOR_CD,
    round(CASE WHEN M1 IS NULL OR M0 = AT_MONTH THEN V0 WHEN M0 IS NULL THEN V1 ELSE V0 + (V1 - V0) * (AT_MONTH - M0) / (M1 - M0) END, 6) AS BPS_SHOCK,
    coalesce(M0 = AT_MONTH, false) AS IS_GIVEN
FROM sides"""

STREAMING_CURATED_FACTORS = f"""WITH {_FACTOR_INPUTS}, {_CLASSIFIED}, {_CURATED}
SELECT ST_PROPAGATION_KEY, STRESS_SCENARIO_NM, RISK_FACTOR_SUBTYPE, TENOR, NORMALIZED_BPS_SHOCK, CURRENCY_CODE
FROM curated"""

STREAMING_CONSOLIDATED_SHOCKS = CONSOLIDATED_SHOCKS

SQL = {
    "nearest_scenarios": NEAREST_SCENARIOS,
    "scenario_rate_curves": SCENARIO_RATE_CURVES,
    "shock_weight_reconciliation": SHOCK_WEIGHT_RECONCILIATION,
    "preferred_country_currency": PREFERRED_COUNTRY_CURRENCY,
    "current_factor_versions": CURRENT_FACTOR_VERSIONS,
    "classified_risk_factors": CLASSIFIED_RISK_FACTORS,
    "unresolved_factor_currencies": UNRESOLVED_FACTOR_CURRENCIES,
    "eligible_shocks": ELIGIBLE_SHOCKS,
    "rejected_shock_rows": REJECTED_SHOCK_ROWS,
    "rf_shock_buckets": RF_SHOCK_BUCKETS,
    "spread_shock_weights": SPREAD_SHOCK_WEIGHTS,
    "currency_shock_rebase": CURRENCY_SHOCK_REBASE,
    "equity_overlay": EQUITY_OVERLAY,
    "consolidated_shock_moves": CONSOLIDATED_SHOCK_MOVES,
    "consolidated_shocks_by_scenario": CONSOLIDATED_SHOCKS_BY_SCENARIO,
    "scenario_anchor_report": SCENARIO_ANCHOR_REPORT,
    "rate_shock_pnl_estimate": RATE_SHOCK_PNL_ESTIMATE,
    "streaming_curated_factors": STREAMING_CURATED_FACTORS,
    "streaming_consolidated_shocks": STREAMING_CONSOLIDATED_SHOCKS,
}
