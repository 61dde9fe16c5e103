WITH split AS (
    SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM landing_lines
    WHERE starts_with(file_path, 'input/')
), headers AS (
    SELECT file_path, line_text AS header, len(f) AS width FROM split WHERE line_no = 1
)
SELECT file_path, line_no,
       CASE WHEN line_text = header THEN 'header'
            WHEN len(f) <> coalesce(width, 20) THEN 'field_count'
            WHEN f[1] <> ''
                AND try_cast(regexp_extract(f[1], '^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?)$') AS TIMESTAMP) IS NULL
                THEN 'timestamp'
            WHEN f[2] <> '' AND try_cast(regexp_extract(f[2], '^([+-]?\d+)$') AS BIGINT) IS NULL
                THEN 'user_id'
            WHEN f[3] <> '' AND try_cast(regexp_extract(f[3], '^([+-]?\d+)$') AS BIGINT) IS NULL
                THEN 'product_id'
            WHEN f[5] <> '' AND try_cast(regexp_extract(f[5], '^([+-]?\d+)$') AS BIGINT) IS NULL
                THEN 'channel_id'
            WHEN f[13] <> '' AND try_cast(regexp_extract(f[13], '^([+-]?\d+)$') AS INT) IS NULL
                THEN 'stay_duration'
            WHEN f[14] <> '' AND try_cast(regexp_extract(f[14], '^((?i)true|false)$') AS BOOLEAN) IS NULL
                THEN 'is_login'
            WHEN f[18] <> '' AND try_cast(regexp_extract(f[18], '^([-+.eE\d]+)$') AS FLOAT) IS NULL
                THEN 'lat'
            WHEN f[19] <> '' AND try_cast(regexp_extract(f[19], '^([-+.eE\d]+)$') AS FLOAT) IS NULL
                THEN 'long'
       END AS reason,
       line_text
FROM split LEFT JOIN headers USING (file_path)
WHERE line_no > 1 AND trim(line_text, ' ') <> '' AND reason IS NOT NULL
