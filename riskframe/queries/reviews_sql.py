"""Reference SQL (DuckDB dialect) stating what the review reports return; the library never runs it."""

SECRET_LABELS = """
WITH latest AS (
    SELECT *, lower(trim(VERDICT)) AS V, row_number() OVER (
        PARTITION BY DOC_ID, START_POS, END_POS, REVIEWER ORDER BY REVIEWED_TS DESC, REVIEW_ID DESC) AS RN
    FROM secret_reviews
),
votes AS (
    SELECT DOC_ID, START_POS, END_POS, count(*) FILTER (WHERE V = 'secret') AS SECRET_VOTES,
        count(*) FILTER (WHERE V = 'not secret') AS OTHER_VOTES
    FROM latest WHERE RN = 1 GROUP BY 1, 2, 3
)
SELECT DOC_ID, START_POS, END_POS,
    CASE WHEN START_POS >= 0 AND START_POS < END_POS AND END_POS <= length(TEXT)
        THEN substring(TEXT, START_POS + 1, END_POS - START_POS) END AS FINDING,
    SECRET_VOTES, OTHER_VOTES,
    CASE WHEN SECRET_VOTES > OTHER_VOTES THEN true WHEN OTHER_VOTES > SECRET_VOTES THEN false END AS IS_SECRET
FROM votes LEFT JOIN review_documents USING (DOC_ID)"""

SQL = {"secret_labels": SECRET_LABELS}
