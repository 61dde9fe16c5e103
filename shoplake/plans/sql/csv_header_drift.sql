WITH headers AS (
    SELECT file_path, string_split(line_text, ',') AS found,
           ['timestamp', 'user_id', 'product_id', 'action', 'channel_id', 'session_id', 'ip', 'device', 'os',
            'browser', 'region', 'referrer', 'stay_duration', 'is_login', 'res', 'url', 'campaign', 'lat', 'long',
            'error'] AS expected
    FROM landing_lines
    WHERE line_no = 1
)
SELECT file_path, n::INT AS field_no, expected[n] AS expected_name, found[n] AS found_name,
       CASE WHEN found_name IS NULL THEN 'missing'
            WHEN expected_name IS NULL THEN 'extra'
            WHEN list_contains(expected, found_name) THEN 'moved'
            ELSE 'renamed' END AS drift
FROM headers, generate_series(1, greatest(len(found), len(expected))) positions(n)
WHERE expected_name IS DISTINCT FROM found_name
