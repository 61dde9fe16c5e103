WITH coded AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN split_part(error, ':', 1) END AS code,
           count(*) OVER (PARTITION BY os, browser, code) AS times
    FROM clickstream
)
SELECT os, browser, count(*) AS events, count(error) AS errors, count(error) / count(*) * 100 AS error_pct,
       count(DISTINCT session_id) FILTER (error IS NOT NULL) AS affected_sessions,
       first(code ORDER BY times DESC, code) FILTER (error IS NOT NULL) AS top_code
FROM coded
GROUP BY os, browser
