SELECT * EXCLUDE (arrived_at) REPLACE (
    nullif(action, '') AS action, nullif(session_id, '') AS session_id, nullif(ip, '') AS ip,
    nullif(device, '') AS device, nullif(os, '') AS os, nullif(browser, '') AS browser,
    nullif(region, '') AS region, nullif(referrer, '') AS referrer, nullif(res, '') AS res,
    nullif(url, '') AS url, nullif(campaign, '') AS campaign, nullif(error, '') AS error
)
FROM clickstream
