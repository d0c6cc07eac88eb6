"""Reference SQL (DuckDB dialect) stating what the partial DV01 reports return.

Each constant is named for the report it states and runs over the source tables
registered as views under their own names. The tests compare every report with
its statement; the library never runs this SQL.
"""

# Newest position load, cleaned and unpivoted: one row per position row and tenor bucket.
_LONG_TEMPLATE = r"""
pos AS (
    SELECT * FROM dv01_raw {pos_filter}
),
cells AS (
    SELECT * FROM pos UNPIVOT INCLUDE NULLS (CELL FOR BUCKET IN (COLUMNS('^DV01_[0-9]+M$')))
),
long AS (
    SELECT
        {load}FEED,
        ASSET_TYPE,
        CAST(coalesce(try_strptime(INCEPTION_DATE, '%Y-%m-%d'), try_strptime(INCEPTION_DATE, '%m/%d/%Y')) AS DATE)
            AS INCEPTION_DATE,
        upper(trim(PROGRAM_CODE)) AS PROGRAM_CODE,
        CAST(trim(LEGAL_ID) AS INTEGER) AS LEGAL_ID,
        upper(trim(SECURITY_CURRENCY)) AS SECURITY_CURRENCY,
        SOURCE,
        regexp_extract(BUCKET, '^DV01_([0-9]+M)$', 1) AS TENOR_LABEL,
        CAST(regexp_extract(BUCKET, '^DV01_([0-9]+)M$', 1) AS INTEGER) / 12.0 AS TENOR_CD,
        coalesce(CAST(CELL AS DOUBLE), 0.0) AS DV01_VALUE,
        CELL IS NOT NULL AS HAS_CELL
    FROM cells
)"""
_NEWEST_POSITIONS = "WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM dv01_raw)"
_LONG = _LONG_TEMPLATE.format(pos_filter=_NEWEST_POSITIONS, load="")

# Lookups of the flagship job: distinct mapping, newest tax rate per name key, restated FX.
_LOOKUPS_TEMPLATE = r"""
mapping AS (
    SELECT DISTINCT CAST(PROGRAM_CODE AS VARCHAR) AS PROGRAM_CODE, CAST(LEGAL_ID AS INTEGER) AS LEGAL_ID,
        CAST(SECURITY_CURRENCY AS VARCHAR) AS SECURITY_CURRENCY,
        CAST(LOWEST_LEVEL_PORTFOLIO_NAME AS VARCHAR) AS LOWEST_LEVEL_PORTFOLIO_NAME
    FROM llp_mapping
),
tax_newest AS (
    SELECT upper(trim(regexp_replace(LOWEST_LEVEL_PORTFOLIO_NAME, '\s+', ' ', 'g'))) AS NAME_KEY,
        CAST(REPORTING_DATE_KEY AS INTEGER) AS REPORTING_DATE_KEY, CAST(TAX_RATE AS DOUBLE) AS TAX_RATE
    FROM tax_hierarchy WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM tax_hierarchy)
),
tax_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY NAME_KEY
        ORDER BY REPORTING_DATE_KEY DESC NULLS LAST, TAX_RATE DESC NULLS LAST) AS RN
    FROM tax_newest
),
tax AS (SELECT NAME_KEY, REPORTING_DATE_KEY, TAX_RATE FROM tax_ranked WHERE RN = 1),
fx_clean AS (
    SELECT upper(trim(CODE)) AS FX_CURRENCY, CAST(try_strptime(DATE, '%d-%b-%y') AS DATE) AS FX_DATE,
        CAST(BS_RATE AS DOUBLE) AS FX_RATE, INGESTION_TS
    FROM fx_rates_raw {fx_filter}
),
fx_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY FX_CURRENCY, FX_DATE
        ORDER BY INGESTION_TS DESC NULLS LAST, FX_RATE DESC NULLS LAST) AS RN
    FROM fx_clean WHERE FX_DATE IS NOT NULL
),
fx AS (SELECT FX_CURRENCY, FX_DATE, FX_RATE FROM fx_ranked WHERE RN = 1)"""
_LOOKUPS = _LOOKUPS_TEMPLATE.format(fx_filter="")

_TOTALS_TEMPLATE = r"""
totals AS (
    SELECT {load}last_day(INCEPTION_DATE - INTERVAL 1 MONTH) AS REPORT_DATE, PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY,
        TENOR_CD, sum(DV01_VALUE) AS TOTAL_DV01
    FROM long GROUP BY ALL
)"""
_TOTALS = _TOTALS_TEMPLATE.format(load="")

# Totals with the three lookups, before the FX default.
_JOINED_TEMPLATE = r"""
joined AS (
    SELECT t.*, m.LOWEST_LEVEL_PORTFOLIO_NAME, x.TAX_RATE, f.FX_RATE AS FX_MATCHED
    FROM totals t
    LEFT JOIN mapping m USING (PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY)
    LEFT JOIN tax x ON x.NAME_KEY = upper(trim(regexp_replace(m.LOWEST_LEVEL_PORTFOLIO_NAME, '\s+', ' ', 'g')))
    LEFT JOIN fx f ON f.FX_CURRENCY = t.SECURITY_CURRENCY AND f.FX_DATE = t.REPORT_DATE
),
partial AS (
    SELECT {load}REPORT_DATE, SECURITY_CURRENCY,
        CASE WHEN PROGRAM_CODE IN ('GH_14', 'GH_09', 'GH_02') THEN 'Bond'
             WHEN PROGRAM_CODE = 'GH_01' THEN 'Liability'
             WHEN PROGRAM_CODE = 'MB_01' THEN 'Bank' END AS ASSET_HOLDING,
        TENOR_CD, PROGRAM_CODE, LOWEST_LEVEL_PORTFOLIO_NAME, LEGAL_ID, TOTAL_DV01,
        coalesce(FX_MATCHED, CASE WHEN SECURITY_CURRENCY = 'CAD' THEN 1.0 END) AS FX_RATE, TAX_RATE,
        FX_MATCHED
    FROM joined
),
result AS (
    SELECT {load}REPORT_DATE, SECURITY_CURRENCY, ASSET_HOLDING, TENOR_CD, PROGRAM_CODE, LOWEST_LEVEL_PORTFOLIO_NAME,
        LEGAL_ID, TOTAL_DV01, FX_RATE, TAX_RATE, TOTAL_DV01 * FX_RATE * (1.0 - TAX_RATE) AS SUM_PARTIAL_DV01
    FROM partial
)"""
_JOINED = _JOINED_TEMPLATE.format(load="")

_PARTIAL = f"WITH {_LONG}, {_LOOKUPS}, {_TOTALS}, {_JOINED}"

LONG_DV01 = f"""WITH {_LONG}
SELECT ASSET_TYPE, INCEPTION_DATE, PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY, SOURCE, TENOR_CD, DV01_VALUE FROM long"""

LONG_DV01_LABELS = f"""WITH {_LONG}
SELECT ASSET_TYPE, INCEPTION_DATE, PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY, SOURCE,
    TENOR_LABEL AS TENOR_CD, TENOR_CD AS TERM_YEARS, DV01_VALUE
FROM long"""

TOTAL_DV01 = f"""WITH {_LONG}, {_TOTALS}
SELECT REPORT_DATE, PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY, TENOR_CD, TOTAL_DV01 FROM totals"""

LATEST_SNAPSHOT_POSITIONS = """
SELECT * FROM dv01_raw WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM dv01_raw)"""

PORTFOLIO_MAPPING_DISTINCT = f"WITH {_LOOKUPS} SELECT * FROM mapping"

LATEST_TAX_RATES = f"WITH {_LOOKUPS} SELECT * FROM tax"

RESTATED_FX_RATES = f"WITH {_LOOKUPS} SELECT * FROM fx"

# Each load's rate per key (greatest on repeats), then the next load carrying the key.
FX_RESTATEMENT_LOG = f"""WITH {_LOOKUPS},
per_load AS (
    SELECT FX_CURRENCY, FX_DATE, INGESTION_TS, max(FX_RATE) AS FX_RATE, CAST(count(*) AS BIGINT) AS LOAD_ROWS
    FROM fx_clean WHERE FX_DATE IS NOT NULL GROUP BY ALL
),
logged AS (
    SELECT *,
        lead(INGESTION_TS) OVER w AS REPLACED_BY_TS,
        lead(FX_RATE) OVER w AS REPLACED_BY_RATE,
        lead(1) OVER w AS HAS_NEXT
    FROM per_load
    WINDOW w AS (PARTITION BY FX_CURRENCY, FX_DATE ORDER BY INGESTION_TS ASC NULLS FIRST)
)
SELECT FX_CURRENCY, FX_DATE, INGESTION_TS, FX_RATE, LOAD_ROWS, REPLACED_BY_TS, REPLACED_BY_RATE,
    HAS_NEXT IS NOT NULL AND FX_RATE IS DISTINCT FROM REPLACED_BY_RATE AS RESTATED
FROM logged"""

LATEST_FX_RATES = r"""
WITH clean AS (
    SELECT upper(trim(CODE)) AS FX_CURRENCY, CAST(try_strptime(DATE, '%d-%b-%y') AS DATE) AS FX_DATE,
        CAST(BS_RATE AS DOUBLE) AS FX_RATE
    FROM fx_rates_raw WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM fx_rates_raw)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY FX_CURRENCY ORDER BY FX_DATE DESC, FX_RATE DESC NULLS LAST) AS RN
    FROM clean WHERE FX_DATE IS NOT NULL
)
SELECT FX_CURRENCY, FX_DATE, FX_RATE FROM ranked WHERE RN = 1"""

FX_RATE_GAPS = f"""WITH {_LOOKUPS},
span AS (SELECT FX_CURRENCY, min(FX_DATE) AS LO, max(FX_DATE) AS HI FROM fx GROUP BY 1),
months AS (
    SELECT FX_CURRENCY, LO, HI,
        CAST(unnest(generate_series(date_trunc('month', LO), date_trunc('month', HI), INTERVAL 1 MONTH)) AS DATE) AS M
    FROM span
),
candidates AS (
    SELECT FX_CURRENCY, last_day(M) AS MISSING_DATE FROM months WHERE last_day(M) BETWEEN LO AND HI
)
SELECT c.FX_CURRENCY, c.MISSING_DATE FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM fx WHERE fx.FX_CURRENCY = c.FX_CURRENCY AND fx.FX_DATE = c.MISSING_DATE)"""

UNPARSED_FX_DATES = r"""
SELECT CAST(count(*) AS BIGINT) AS UNPARSED_ROWS FROM fx_rates_raw WHERE try_strptime(DATE, '%d-%b-%y') IS NULL"""

PARTIAL_DV01 = f"{_PARTIAL} SELECT * FROM result"

DEFAULTED_FX_RATES = f"""{_PARTIAL}
SELECT SECURITY_CURRENCY, CAST(count(*) AS BIGINT) AS ROWS FROM partial
WHERE FX_MATCHED IS NULL AND SECURITY_CURRENCY = 'CAD' GROUP BY 1"""

UNMATCHED_PORTFOLIO_KEYS = f"""{_PARTIAL}
SELECT DISTINCT PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY FROM result WHERE LOWEST_LEVEL_PORTFOLIO_NAME IS NULL"""

UNMATCHED_TAX_PORTFOLIOS = f"""{_PARTIAL}
SELECT DISTINCT LOWEST_LEVEL_PORTFOLIO_NAME FROM result WHERE TAX_RATE IS NULL"""

UNMATCHED_FX_KEYS = f"""{_PARTIAL}
SELECT DISTINCT SECURITY_CURRENCY, REPORT_DATE FROM result WHERE FX_RATE IS NULL"""

UNKNOWN_HOLDING_PROGRAMS = f"""{_PARTIAL}
SELECT DISTINCT PROGRAM_CODE FROM result WHERE ASSET_HOLDING IS NULL"""

MAPPING_GRAIN_CONFLICTS = f"""WITH {_LOOKUPS}
SELECT PROGRAM_CODE, LEGAL_ID, SECURITY_CURRENCY, CAST(count(*) AS BIGINT) AS PORTFOLIOS
FROM mapping GROUP BY ALL HAVING count(*) >= 2"""

INCOMPLETE_PARTIAL_DV01 = f"""{_PARTIAL}
SELECT CAST(count(*) FILTER (WHERE SUM_PARTIAL_DV01 IS NULL) AS BIGINT) AS NULL_ROWS,
    CAST(count(*) AS BIGINT) AS TOTAL_ROWS
FROM result"""

REPORT_DATES = f"{_PARTIAL} SELECT DISTINCT REPORT_DATE FROM result"

DV01_TENOR_MATRIX = f"""{_PARTIAL}
SELECT TENOR_CD AS TERM,
    sum(TOTAL_DV01) FILTER (WHERE SECURITY_CURRENCY = 'CAD') AS CAD,
    sum(TOTAL_DV01) FILTER (WHERE SECURITY_CURRENCY = 'USD') AS USD,
    sum(TOTAL_DV01) FILTER (WHERE SECURITY_CURRENCY = 'EUR') AS EUR,
    sum(TOTAL_DV01) FILTER (WHERE SECURITY_CURRENCY = 'GBP') AS GBP,
    sum(TOTAL_DV01) FILTER (WHERE SECURITY_CURRENCY = 'JPY') AS JPY
FROM result WHERE TENOR_CD IS NOT NULL GROUP BY 1"""

DV01_BY_PORTFOLIO_TENOR = f"""{_PARTIAL}
SELECT REPORT_DATE, LOWEST_LEVEL_PORTFOLIO_NAME, TENOR_CD, sum(SUM_PARTIAL_DV01) AS SUM_PARTIAL_DV01,
    CAST(count(*) AS BIGINT) AS ROWS, CAST(count(*) FILTER (WHERE SUM_PARTIAL_DV01 IS NULL) AS BIGINT) AS NULL_ROWS
FROM result GROUP BY ALL"""

# Every position load computed as its own run, keyed by its stamp.
_EVERY_LOAD = (
    "WITH "
    + _LONG_TEMPLATE.format(pos_filter="", load="INGESTION_TS AS LOAD_TS, ")
    + f", {_LOOKUPS}, "
    + _TOTALS_TEMPLATE.format(load="LOAD_TS, ")
    + ", "
    + _JOINED_TEMPLATE.format(load="LOAD_TS, ")
)
PARTIAL_DV01_BACKFILL = _EVERY_LOAD + " SELECT * FROM result"

# A key missing on one of two consecutive report dates counts as zero there.
# Each date comes from the newest load of the month after it.
DV01_MONTH_OVER_MONTH = f"""{_EVERY_LOAD},
own AS (SELECT REPORT_DATE AS d, max(LOAD_TS) AS ts FROM result
    WHERE last_day(CAST(LOAD_TS AS DATE) - INTERVAL 1 MONTH) = REPORT_DATE GROUP BY 1),
full_months AS (SELECT r.* FROM result r JOIN own ON r.REPORT_DATE = own.d AND r.LOAD_TS = own.ts),
key_totals AS (SELECT REPORT_DATE, LOWEST_LEVEL_PORTFOLIO_NAME AS P, TENOR_CD AS T, sum(SUM_PARTIAL_DV01) AS DV01
    FROM full_months GROUP BY ALL),
steps AS (SELECT d AS REPORT_DATE, (SELECT max(REPORT_DATE) FROM key_totals WHERE REPORT_DATE < d) AS PREV
    FROM (SELECT DISTINCT REPORT_DATE AS d FROM key_totals)),
later AS (SELECT t.*, s.PREV FROM key_totals t JOIN steps s USING (REPORT_DATE) WHERE s.PREV IS NOT NULL),
earlier AS (SELECT t.*, s.REPORT_DATE AS NEXT FROM key_totals t JOIN steps s ON t.REPORT_DATE = s.PREV)
SELECT coalesce(l.REPORT_DATE, e.NEXT) AS REPORT_DATE, coalesce(l.PREV, e.REPORT_DATE) AS PREV_REPORT_DATE,
    coalesce(l.P, e.P) AS LOWEST_LEVEL_PORTFOLIO_NAME, coalesce(l.T, e.T) AS TENOR_CD,
    CASE WHEN l.REPORT_DATE IS NULL THEN 0.0 ELSE l.DV01 END AS DV01,
    CASE WHEN e.REPORT_DATE IS NULL THEN 0.0 ELSE e.DV01 END AS PREV_DV01,
    (CASE WHEN l.REPORT_DATE IS NULL THEN 0.0 ELSE l.DV01 END) - (CASE WHEN e.REPORT_DATE IS NULL THEN 0.0 ELSE e.DV01 END)
        AS DV01_CHANGE,
    CASE WHEN l.REPORT_DATE IS NOT NULL AND e.REPORT_DATE IS NOT NULL THEN 'held'
         WHEN l.REPORT_DATE IS NOT NULL THEN 'new' ELSE 'gone' END AS CHANGE_KIND
FROM later l FULL OUTER JOIN earlier e
    ON l.REPORT_DATE = e.NEXT AND l.P IS NOT DISTINCT FROM e.P AND l.T IS NOT DISTINCT FROM e.T"""

# The rate known at a load is the newest one fetched up to then.
FX_RESTATEMENT_IMPACT = f"""{_EVERY_LOAD},
held AS (
    SELECT LOAD_TS, REPORT_DATE, SECURITY_CURRENCY, max(FX_RATE) AS RATE_NOW, sum(SUM_PARTIAL_DV01) AS DV01_NOW,
        sum(TOTAL_DV01 * (1.0 - TAX_RATE)) AS AFTER_TAX
    FROM result GROUP BY ALL
),
fetched AS (
    SELECT h.*, f.FX_RATE, row_number() OVER (PARTITION BY h.LOAD_TS, h.REPORT_DATE, h.SECURITY_CURRENCY
        ORDER BY f.INGESTION_TS DESC NULLS LAST, f.FX_RATE DESC NULLS LAST) AS RN
    FROM held h LEFT JOIN fx_clean f
        ON f.FX_CURRENCY = h.SECURITY_CURRENCY AND f.FX_DATE = h.REPORT_DATE AND f.INGESTION_TS <= h.LOAD_TS
),
known AS (
    SELECT *, coalesce(FX_RATE, CASE WHEN SECURITY_CURRENCY = 'CAD' THEN 1.0 END) AS RATE_THEN FROM fetched WHERE RN = 1
)
SELECT LOAD_TS, REPORT_DATE, SECURITY_CURRENCY, RATE_THEN, RATE_NOW, AFTER_TAX * RATE_THEN AS DV01_THEN, DV01_NOW,
    DV01_NOW - AFTER_TAX * RATE_THEN AS CHANGE
FROM known WHERE RATE_THEN IS DISTINCT FROM RATE_NOW"""

DV01_BY_HOLDING = f"""{_PARTIAL}
SELECT REPORT_DATE, ASSET_HOLDING, SECURITY_CURRENCY, sum(TOTAL_DV01) AS TOTAL_DV01,
    sum(SUM_PARTIAL_DV01) AS SUM_PARTIAL_DV01
FROM result GROUP BY ALL"""

DV01_BY_FEED = f"""WITH {_LONG}
SELECT FEED, last_day(INCEPTION_DATE - INTERVAL 1 MONTH) AS REPORT_DATE, SECURITY_CURRENCY, TENOR_CD,
    sum(DV01_VALUE) AS DV01, CAST(count(*) FILTER (WHERE HAS_CELL) AS BIGINT) AS CELLS,
    CAST(count(*) AS BIGINT) AS POSITIONS
FROM long GROUP BY ALL"""

PARTIAL_DV01_NEWEST_FX_LOAD = (
    f"WITH {_LONG}, "
    + _LOOKUPS_TEMPLATE.format(fx_filter="WHERE INGESTION_TS = (SELECT max(INGESTION_TS) FROM fx_rates_raw)")
    + f", {_TOTALS}, {_JOINED} SELECT * FROM result"
)

# Copies of each row in the two newest loads, for the feeds that both have.
POSITION_RELOAD_DIFFERENCES = """
WITH two AS (SELECT DISTINCT INGESTION_TS AS TS FROM dv01_raw ORDER BY TS DESC LIMIT 2),
ends AS (SELECT max(TS) AS NEW_TS, CASE WHEN count(*) = 2 THEN min(TS) END AS OLD_TS FROM two),
two_loads AS (SELECT r.*, INGESTION_TS = NEW_TS AS IS_NEW FROM dv01_raw r, ends WHERE INGESTION_TS IN (NEW_TS, OLD_TS)),
feeds AS (SELECT FEED FROM two_loads GROUP BY FEED HAVING bool_or(IS_NEW) AND bool_or(NOT IS_NEW))
SELECT * EXCLUDE (INGESTION_TS, IS_NEW), count(*) FILTER (WHERE NOT IS_NEW) AS OLD_COPIES, count(*) FILTER (WHERE IS_NEW) AS NEW_COPIES
FROM two_loads WHERE FEED IN (SELECT FEED FROM feeds) GROUP BY ALL
HAVING count(*) FILTER (WHERE NOT IS_NEW) <> count(*) FILTER (WHERE IS_NEW)"""

TAX_NAME_SUGGESTIONS = f"""{_PARTIAL},
names AS (
    SELECT DISTINCT LOWEST_LEVEL_PORTFOLIO_NAME AS NAME, upper(trim(regexp_replace(LOWEST_LEVEL_PORTFOLIO_NAME, '\\s+', ' ', 'g'))) AS K
    FROM result WHERE TAX_RATE IS NULL AND LOWEST_LEVEL_PORTFOLIO_NAME IS NOT NULL
),
missing AS (SELECT * FROM names WHERE K NOT IN (SELECT NAME_KEY FROM tax WHERE NAME_KEY IS NOT NULL)),
pieces AS (
    SELECT K, list_distinct([substring(K, CAST(i AS BIGINT), 3) FOR i IN range(1, greatest(length(K) - 2, 1) + 1)]) AS P
    FROM (SELECT K FROM missing UNION SELECT NAME_KEY FROM tax WHERE NAME_KEY IS NOT NULL)
),
scored AS (
    SELECT NAME, t.NAME_KEY, t.TAX_RATE, len(list_intersect(a.P, b.P)) AS SHARED,
        len(list_intersect(a.P, b.P)) / len(list_distinct(list_concat(a.P, b.P))) AS SIMILARITY
    FROM missing m JOIN pieces a ON a.K = m.K, tax t JOIN pieces b ON b.K = t.NAME_KEY
),
best AS (SELECT * FROM scored WHERE SHARED > 0 QUALIFY SIMILARITY = max(SIMILARITY) OVER (PARTITION BY NAME))
SELECT NAME AS LOWEST_LEVEL_PORTFOLIO_NAME, NAME_KEY AS SUGGESTED_NAME, coalesce(SIMILARITY, 0.0) AS SIMILARITY, TAX_RATE
FROM missing LEFT JOIN best USING (NAME)"""

# Figures of a report date: the newest load of the month after it.
DV01_BRIDGE = f"""{_EVERY_LOAD},
own AS (SELECT * FROM result WHERE last_day(CAST(LOAD_TS AS DATE) - INTERVAL 1 MONTH) = REPORT_DATE),
positions AS (
    SELECT REPORT_DATE AS D, LOWEST_LEVEL_PORTFOLIO_NAME AS P, PROGRAM_CODE AS A, LEGAL_ID AS B, SECURITY_CURRENCY AS C,
        sum(TOTAL_DV01) * (1 - any_value(TAX_RATE)) AS L, any_value(FX_RATE) AS F
    FROM (SELECT * FROM own QUALIFY LOAD_TS = max(LOAD_TS) OVER (PARTITION BY REPORT_DATE)) GROUP BY 1, 2, 3, 4, 5
),
days AS (SELECT DISTINCT D FROM positions),
steps AS (SELECT b.D, a.D AS D0 FROM days a JOIN days b ON a.D = last_day(b.D - INTERVAL 1 MONTH)),
later AS (SELECT p.* FROM positions p JOIN steps USING (D)),
earlier AS (SELECT s.D, p.* EXCLUDE (D) FROM positions p JOIN steps s ON s.D0 = p.D),
pairs AS (
    SELECT coalesce(y.D, x.D) AS D, CASE WHEN y.D IS NULL THEN x.P ELSE y.P END AS P, x.D IS NOT NULL AS H0, y.D IS NOT NULL AS H1,
        x.L AS L0, x.F AS F0, y.L AS L1, y.F AS F1, x.L * x.F AS V0, y.L * y.F AS V1
    FROM earlier x FULL JOIN later y ON x.D = y.D AND x.P IS NOT DISTINCT FROM y.P AND x.A IS NOT DISTINCT FROM y.A
        AND x.B IS NOT DISTINCT FROM y.B AND x.C IS NOT DISTINCT FROM y.C
)
SELECT D AS REPORT_DATE, P AS LOWEST_LEVEL_PORTFOLIO_NAME, round(coalesce(sum(V0), 0), 4) AS START_DV01,
    round(coalesce(sum(V1) FILTER (WHERE NOT H0), 0), 4) AS NEW_DV01, round(coalesce(sum(-V0) FILTER (WHERE NOT H1), 0), 4) AS CLOSED_DV01,
    round(coalesce(sum((L1 - L0) * F0) FILTER (WHERE V0 + V1 IS NOT NULL), 0), 4) AS CHANGED_DV01,
    round(coalesce(sum(L1 * (F1 - F0)) FILTER (WHERE V0 + V1 IS NOT NULL), 0), 4) AS FX_EFFECT,
    round(coalesce(sum(coalesce(V1, -V0)) FILTER (WHERE H0 AND H1 AND V0 + V1 IS NULL), 0), 4) AS RATE_GAPS,
    round(coalesce(sum(V1), 0), 4) AS END_DV01
FROM pairs GROUP BY 1, 2"""

STREAMING_FX_RESTATEMENTS = RESTATED_FX_RATES
STREAMING_POSITION_TOTALS = TOTAL_DV01

# Feeds that a load lacks although an older one has them.
STREAMING_MISSING_FEEDS = """
WITH loads AS (SELECT INGESTION_TS AS LOAD_TS, CAST(count(*) AS BIGINT) AS ROWS FROM dv01_raw GROUP BY 1)
SELECT l.LOAD_TS, r.FEED, max(r.INGESTION_TS) AS LAST_SEEN_TS, any_value(l.ROWS) AS ROWS
FROM loads l JOIN dv01_raw r ON r.INGESTION_TS < l.LOAD_TS
WHERE NOT EXISTS (SELECT 1 FROM dv01_raw x WHERE x.INGESTION_TS = l.LOAD_TS AND x.FEED = r.FEED)
GROUP BY 1, 2"""

SQL = {
    "streaming_missing_feeds": STREAMING_MISSING_FEEDS,
    "position_reload_differences": POSITION_RELOAD_DIFFERENCES,
    "tax_name_suggestions": TAX_NAME_SUGGESTIONS,
    "dv01_bridge": DV01_BRIDGE,
    "long_dv01_labels": LONG_DV01_LABELS,
    "total_dv01": TOTAL_DV01,
    "latest_snapshot_positions": LATEST_SNAPSHOT_POSITIONS,
    "portfolio_mapping_distinct": PORTFOLIO_MAPPING_DISTINCT,
    "latest_tax_rates": LATEST_TAX_RATES,
    "restated_fx_rates": RESTATED_FX_RATES,
    "latest_fx_rates": LATEST_FX_RATES,
    "fx_rate_gaps": FX_RATE_GAPS,
    "unparsed_fx_dates": UNPARSED_FX_DATES,
    "partial_dv01_backfill": PARTIAL_DV01_BACKFILL,
    "defaulted_fx_rates": DEFAULTED_FX_RATES,
    "unmatched_portfolio_keys": UNMATCHED_PORTFOLIO_KEYS,
    "unmatched_tax_portfolios": UNMATCHED_TAX_PORTFOLIOS,
    "unmatched_fx_keys": UNMATCHED_FX_KEYS,
    "unknown_holding_programs": UNKNOWN_HOLDING_PROGRAMS,
    "mapping_grain_conflicts": MAPPING_GRAIN_CONFLICTS,
    "incomplete_partial_dv01": INCOMPLETE_PARTIAL_DV01,
    "report_dates": REPORT_DATES,
    "dv01_tenor_matrix": DV01_TENOR_MATRIX,
    "dv01_by_portfolio_tenor": DV01_BY_PORTFOLIO_TENOR,
    "dv01_month_over_month": DV01_MONTH_OVER_MONTH,
    "fx_restatement_log": FX_RESTATEMENT_LOG,
    "fx_restatement_impact": FX_RESTATEMENT_IMPACT,
    "dv01_by_holding": DV01_BY_HOLDING,
    "dv01_by_feed": DV01_BY_FEED,
    "streaming_fx_restatements": STREAMING_FX_RESTATEMENTS,
    "streaming_position_totals": STREAMING_POSITION_TOTALS,
}
