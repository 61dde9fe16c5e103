WITH traced AS (
    SELECT file_path, first_value(file_path) OVER (PARTITION BY line_text ORDER BY arrived_at, file_path) AS origin
    FROM landing_lines ANTI JOIN (FROM landing_lines WHERE line_no = 1) USING (file_path, line_text)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT file_path, count(*) AS records, count(*) FILTER (origin <> file_path) AS resent,
       resent / records * 100 AS resent_pct
FROM traced
GROUP BY file_path
HAVING resent > 0
