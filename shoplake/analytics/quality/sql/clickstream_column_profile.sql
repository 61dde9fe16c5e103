WITH as_text AS (
    SELECT date_trunc('month', arrived_at)::DATE AS arrival_month,
           COLUMNS(* EXCLUDE (arrived_at, lat, long))::VARCHAR,
           CASE WHEN lat = 0 THEN '0' ELSE lat::VARCHAR END AS lat,
           CASE WHEN long = 0 THEN '0' ELSE long::VARCHAR END AS long
    FROM clickstream
)
SELECT arrival_month, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (column_name NOT IN (
           'timestamp', 'user_id', 'product_id', 'channel_id', 'stay_duration', 'is_login', 'lat', 'long'
       )))::INT AS max_length
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (arrival_month))))
GROUP BY arrival_month, column_name
