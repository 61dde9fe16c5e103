WITH split AS (
    SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM landing_lines
), headers AS (
    SELECT file_path, [
        CASE name WHEN 'ip_address' THEN 'ip' WHEN 'device_type' THEN 'device' WHEN 'referrer_url' THEN 'referrer'
                  WHEN 'is_logged_in' THEN 'is_login' WHEN 'screen_res' THEN 'res' WHEN 'error_msg' THEN 'error'
                  ELSE name END
        FOR name IN f
    ] AS names
    FROM split
    WHERE line_no = 1
)
SELECT file_path,
       try_cast(regexp_extract(f[list_position(names, 'timestamp')],
                               '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?)$') AS TIMESTAMP) AS timestamp,
       try_cast(regexp_extract(f[list_position(names, 'user_id')], '^([+-]?\d+)$') AS BIGINT) AS user_id,
       try_cast(regexp_extract(f[list_position(names, 'product_id')], '^([+-]?\d+)$') AS BIGINT) AS product_id,
       nullif(f[list_position(names, 'action')], '') AS action,
       try_cast(regexp_extract(f[list_position(names, 'channel_id')], '^([+-]?\d+)$') AS BIGINT) AS channel_id,
       nullif(f[list_position(names, 'session_id')], '') AS session_id,
       nullif(f[list_position(names, 'ip')], '') AS ip,
       nullif(f[list_position(names, 'device')], '') AS device,
       nullif(f[list_position(names, 'os')], '') AS os,
       nullif(f[list_position(names, 'browser')], '') AS browser,
       nullif(f[list_position(names, 'region')], '') AS region,
       nullif(f[list_position(names, 'referrer')], '') AS referrer,
       try_cast(regexp_extract(f[list_position(names, 'stay_duration')], '^([+-]?\d+)$') AS INT) AS stay_duration,
       try_cast(regexp_extract(f[list_position(names, 'is_login')], '^((?i)true|false)$') AS BOOLEAN) AS is_login,
       nullif(f[list_position(names, 'res')], '') AS res,
       nullif(f[list_position(names, 'url')], '') AS url,
       nullif(f[list_position(names, 'campaign')], '') AS campaign,
       try_cast(regexp_extract(f[list_position(names, 'lat')], '^([-+.eE\d]+)$') AS FLOAT) AS lat,
       try_cast(regexp_extract(f[list_position(names, 'long')], '^([-+.eE\d]+)$') AS FLOAT) AS long,
       nullif(f[list_position(names, 'error')], '') AS error
FROM split LEFT JOIN headers USING (file_path)
WHERE line_no > 1 AND trim(line_text, ' ') <> ''
