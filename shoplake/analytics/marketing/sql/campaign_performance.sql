WITH tagged AS (
    SELECT nullif(lower(trim(campaign, ' ')), '') AS campaign, session_id, action,
           regexp_replace(regexp_replace(lower(trim(referrer, ' ')), '^https?://', ''), '^www\.', '') AS address,
           nullif(regexp_replace(address, '(?s)[/?#:].*', ''), '') AS referrer_host
    FROM clickstream
)
SELECT campaign, referrer_host,
       count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (action = 'purchase') AS buying_sessions,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'purchase') AS purchases,
       purchases / nullif(views, 0) * 100 AS conversion_rate
FROM tagged
GROUP BY campaign, referrer_host
