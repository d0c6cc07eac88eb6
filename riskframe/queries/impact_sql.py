"""Reference SQL (DuckDB dialect) stating what the asset-impact reports return.

Constants are named for the report they state and run over the source tables
registered as views under their own names. The tests compare every report with
its statement; the library never runs this SQL.
"""

_WITH_FX = "'Credit Crunch Extended'"
_NO_FX = "'Credit Crunch Extended - No Curr'"

_IMPACT = f"""WITH
pnl_kept AS (
    SELECT * FROM scenario_pnl WHERE SCENARIO_NAME IN ({_WITH_FX}, {_NO_FX}) AND RISK_MODEL = 'RM.L1'
),
pnl AS (SELECT * FROM pnl_kept WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM pnl_kept)),
pairs AS (
    SELECT a.*, b.PNL_AMT AS PNL_AMT_NO_FX FROM pnl a JOIN pnl b ON a.PORTFOLIO_CODE = b.PORTFOLIO_CODE
    WHERE a.SCENARIO_NAME = {_WITH_FX} AND b.SCENARIO_NAME = {_NO_FX}
),
det AS (
    SELECT DISTINCT PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND FROM portfolio_details
    WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM portfolio_details)
),
seg AS (
    SELECT *,
        CASE WHEN TAM_SEGMENT IN ('Guaranteed Income', 'Universal Life Retail and Institutional') THEN TAM_SEGMENT
             WHEN TAM_SEGMENT = 'Surplus Account' THEN 'SURPLUS ACCOUNT'
             WHEN LEGAL_ID = '19' AND SUBFUND = '145' THEN 'Retail UL Institutional'
             WHEN LEGAL_ID = '102' AND SUBFUND = '146' THEN 'Surplus Account'
             WHEN PORTFOLIO_CODE = '000_00001_COLI' THEN 'External COLI'
             ELSE TAM_SEGMENT END AS ES_SEGMENT_NAME
    FROM det
),
impact AS (
    SELECT p.PORTFOLIO_CODE, s.ES_SEGMENT_NAME, p.ADJUSTED_ASSET_GROUP, p.ANALYSIS_DATE, p.SCENARIO_NAME,
        p.RISK_MODEL, CAST(p.INITIAL_MARKET_VALUE AS DOUBLE) AS INITIAL_MARKET_VALUE,
        CAST(p.PNL_AMT AS DOUBLE) AS MV_CHANGE_WITH_FX, CAST(p.PNL_AMT_NO_FX AS DOUBLE) AS MV_CHANGE_NO_FX,
        CAST(p.PNL_AMT - p.PNL_AMT_NO_FX AS DOUBLE) AS FX_IMPACT,
        CAST(p.PNL_AMT_NO_FX * 100.0 / nullif(p.INITIAL_MARKET_VALUE, 0.0) AS DOUBLE) AS PCNT_MV_CHANGE_NO_FX
    FROM pairs p JOIN seg s ON s.PORTFOLIO_CODE = p.PORTFOLIO_CODE
)"""

LATEST_SCENARIO_PNL = f"{_IMPACT} SELECT * FROM pnl"

SCENARIO_PAIRS = f"{_IMPACT} SELECT * FROM pairs"

PORTFOLIO_SEGMENTS = f"{_IMPACT} SELECT * FROM seg"

ASSET_IMPACT = f"{_IMPACT} SELECT * FROM impact"

ASSET_IMPACT_ALDA_PE = f"{_IMPACT} SELECT * FROM impact WHERE ADJUSTED_ASSET_GROUP IN ('ALDA', 'Public Equity')"

ASSET_IMPACT_BY_SEGMENT = f"""{_IMPACT}
SELECT ES_SEGMENT_NAME, ADJUSTED_ASSET_GROUP, sum(INITIAL_MARKET_VALUE) AS INITIAL_MARKET_VALUE,
    sum(MV_CHANGE_WITH_FX) AS MV_CHANGE_WITH_FX, sum(MV_CHANGE_NO_FX) AS MV_CHANGE_NO_FX, sum(FX_IMPACT) AS FX_IMPACT,
    sum(MV_CHANGE_NO_FX) * 100.0 / nullif(sum(INITIAL_MARKET_VALUE), 0.0) AS PCNT_MV_CHANGE_NO_FX,
    CAST(count(*) AS BIGINT) AS ROWS
FROM impact GROUP BY ES_SEGMENT_NAME, ADJUSTED_ASSET_GROUP"""

FX_IMPACT_TOP_PORTFOLIOS = f"""{_IMPACT},
sums AS (
    SELECT ES_SEGMENT_NAME, PORTFOLIO_CODE, sum(FX_IMPACT) AS FX_IMPACT FROM impact GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ES_SEGMENT_NAME ORDER BY abs(FX_IMPACT) DESC, PORTFOLIO_CODE)
        AS INTEGER) AS RANK
    FROM sums WHERE FX_IMPACT IS NOT NULL
)
SELECT * FROM ranked WHERE RANK <= 10"""

UNPAIRED_PORTFOLIOS = f"""{_IMPACT},
sides AS (
    SELECT PORTFOLIO_CODE, bool_or(SCENARIO_NAME = {_WITH_FX}) AND bool_or(SCENARIO_NAME = {_NO_FX}) AS PAIRED
    FROM pnl GROUP BY 1
)
SELECT PORTFOLIO_CODE, CASE WHEN NOT PAIRED THEN 'no_pair' ELSE 'no_details' END AS REASON FROM sides
WHERE NOT PAIRED OR PORTFOLIO_CODE NOT IN (SELECT PORTFOLIO_CODE FROM det)"""

PORTFOLIO_DETAIL_CONFLICTS = f"""{_IMPACT}
SELECT PORTFOLIO_CODE, CAST(count(*) AS BIGINT) AS DETAIL_ROWS FROM det GROUP BY 1 HAVING count(*) >= 2"""

STREAMING_SCENARIO_PAIRS = SCENARIO_PAIRS

# Pairs formed within each load of the P&L (not only the newest), summed per load and portfolio.
ASSET_IMPACT_HISTORY = f"""{_IMPACT},
load_pairs AS (
    SELECT a.*, b.PNL_AMT AS PNL_AMT_NO_FX FROM pnl_kept a JOIN pnl_kept b
        ON a.PORTFOLIO_CODE = b.PORTFOLIO_CODE AND a.INGESTION_TS = b.INGESTION_TS
    WHERE a.SCENARIO_NAME = {_WITH_FX} AND b.SCENARIO_NAME = {_NO_FX}
),
load_impact AS (
    SELECT p.INGESTION_TS AS LOAD_TS, s.ES_SEGMENT_NAME, p.ADJUSTED_ASSET_GROUP, p.PORTFOLIO_CODE,
        CAST(p.INITIAL_MARKET_VALUE AS DOUBLE) AS IMV, CAST(p.PNL_AMT AS DOUBLE) AS W,
        CAST(p.PNL_AMT_NO_FX AS DOUBLE) AS NF, CAST(p.PNL_AMT - p.PNL_AMT_NO_FX AS DOUBLE) AS FX
    FROM load_pairs p JOIN seg s ON s.PORTFOLIO_CODE = p.PORTFOLIO_CODE
)
SELECT LOAD_TS, ES_SEGMENT_NAME, ADJUSTED_ASSET_GROUP, PORTFOLIO_CODE, sum(IMV) AS INITIAL_MARKET_VALUE,
    sum(W) AS MV_CHANGE_WITH_FX, sum(NF) AS MV_CHANGE_NO_FX, sum(FX) AS FX_IMPACT,
    sum(NF) * 100.0 / nullif(sum(IMV), 0.0) AS PCNT_MV_CHANGE_NO_FX, CAST(count(*) AS BIGINT) AS ROWS
FROM load_impact GROUP BY ALL"""

PORTFOLIO_DETAIL_VALIDITY = """
WITH loads AS (
    SELECT TS, row_number() OVER (ORDER BY TS) AS N, lead(TS) OVER (ORDER BY TS) AS NEXT
    FROM (SELECT DISTINCT INGESTION_TS AS TS FROM portfolio_details)
),
carried AS (
    SELECT DISTINCT PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND, TS, N, NEXT
    FROM portfolio_details JOIN loads ON TS = INGESTION_TS
),
starts AS (
    SELECT *, coalesce(N - lag(N) OVER w > 1, true) AS IS_NEW FROM carried
    WINDOW w AS (PARTITION BY PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND ORDER BY N)
),
runs AS (
    SELECT *, sum(CAST(IS_NEW AS INT)) OVER (PARTITION BY PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND ORDER BY N) AS RUN
    FROM starts
)
SELECT PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND, min(TS) AS VALID_FROM, arg_max(coalesce(NEXT, TIMESTAMPTZ '9999-01-01'), N) AS VALID_TO
FROM runs GROUP BY PORTFOLIO_CODE, TAM_SEGMENT, LEGAL_ID, SUBFUND, RUN"""
PORTFOLIO_DETAIL_VALIDITY = f"""
SELECT * REPLACE (CASE WHEN VALID_TO < TIMESTAMPTZ '9999-01-01' THEN VALID_TO END AS VALID_TO) FROM ({PORTFOLIO_DETAIL_VALIDITY})"""

SQL = {
    "portfolio_detail_validity": PORTFOLIO_DETAIL_VALIDITY,
    "latest_scenario_pnl": LATEST_SCENARIO_PNL,
    "scenario_pairs": SCENARIO_PAIRS,
    "portfolio_segments": PORTFOLIO_SEGMENTS,
    "asset_impact_by_segment": ASSET_IMPACT_BY_SEGMENT,
    "fx_impact_top_portfolios": FX_IMPACT_TOP_PORTFOLIOS,
    "unpaired_portfolios": UNPAIRED_PORTFOLIOS,
    "portfolio_detail_conflicts": PORTFOLIO_DETAIL_CONFLICTS,
    "streaming_scenario_pairs": STREAMING_SCENARIO_PAIRS,
    "asset_impact_history": ASSET_IMPACT_HISTORY,
}
