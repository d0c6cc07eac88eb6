"""Reference SQL (DuckDB dialect) stating what the calendar and input-check reports return.

Constants are named for the report they state and run over the source tables
registered as views under their own names. The tests compare every report with
its statement; the library never runs this SQL.
"""

from riskframe.queries.impact_sql import _NO_FX, _WITH_FX

_TODAY = 20270111

DATE_CONTEXT = f"""WITH
cal AS (
    SELECT * FROM date_calendar
    WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM date_calendar) AND DATE_KEY = {_TODAY}
),
fc AS (
    SELECT * FROM forecast_calendar
    WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM forecast_calendar)
      AND FORECAST_DATE = (SELECT max(FORECAST_DATE) FROM forecast_calendar WHERE FORECAST_DATE_KEY <= {_TODAY})
)
SELECT cal.*, fc.FORECAST_DATE_KEY, fc.FORECAST_DATE, fc.FORECAST_SEQ FROM cal CROSS JOIN fc"""

FORECAST_AS_OF = """WITH
days AS (
    SELECT DISTINCT DATE_KEY FROM date_calendar WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM date_calendar)
),
fc AS (
    SELECT DISTINCT FORECAST_DATE_KEY, FORECAST_DATE, FORECAST_SEQ FROM forecast_calendar
    WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM forecast_calendar)
),
in_force AS (
    SELECT d.DATE_KEY, max(f.FORECAST_DATE) AS FORECAST_DATE FROM days d
    LEFT JOIN fc f ON f.FORECAST_DATE_KEY <= d.DATE_KEY GROUP BY 1
),
picked AS (
    SELECT i.DATE_KEY, f.FORECAST_DATE_KEY, i.FORECAST_DATE, f.FORECAST_SEQ,
        row_number() OVER (PARTITION BY i.DATE_KEY ORDER BY f.FORECAST_DATE_KEY, f.FORECAST_SEQ) AS RN
    FROM in_force i LEFT JOIN fc f ON f.FORECAST_DATE = i.FORECAST_DATE
)
SELECT DATE_KEY, FORECAST_DATE_KEY, FORECAST_DATE, FORECAST_SEQ FROM picked WHERE RN = 1"""

EMPTY_INPUT_CHECK = f"""WITH
cur_all AS (
    SELECT * FROM factor_propagation
    WHERE CAST(ANALYSIS_DT AS DATE) = DATE '2026-12-31' AND CURRENT_VERSION = 'Y'
),
pnl_kept AS (
    SELECT * FROM scenario_pnl WHERE SCENARIO_NAME IN ({_WITH_FX}, {_NO_FX}) AND RISK_MODEL = 'RM.L1'
)
SELECT 'positions' AS INPUT, NOT EXISTS (SELECT 1 FROM dv01_raw) AS IS_EMPTY
UNION ALL SELECT 'mapping', NOT EXISTS (SELECT 1 FROM llp_mapping)
UNION ALL SELECT 'tax', NOT EXISTS (SELECT 1 FROM tax_hierarchy)
UNION ALL SELECT 'fx', NOT EXISTS (SELECT 1 FROM fx_rates_raw)
UNION ALL SELECT 'propagation', NOT EXISTS (SELECT 1 FROM cur_all)
UNION ALL SELECT 'countries', NOT EXISTS (SELECT 1 FROM country_currency)
UNION ALL SELECT 'market', NOT EXISTS (SELECT 1 FROM market_scenarios)
UNION ALL SELECT 'factor', NOT EXISTS (SELECT 1 FROM factor_scenarios)
UNION ALL SELECT 'details', NOT EXISTS (SELECT 1 FROM portfolio_details)
UNION ALL SELECT 'pnl', NOT EXISTS (SELECT 1 FROM pnl_kept)"""

SQL = {
}
