WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
months AS (SELECT DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month FROM incident_lines),
seen AS (SELECT m.month, l.* FROM months m JOIN incident_lines l ON (l.landed_at AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH),
chosen AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY month, file_name, line_no ORDER BY landed_at DESC, value DESC) = 1),
stripped AS (SELECT c.*, trim(c.value, ws.w) AS text FROM chosen c, ws),
split AS (SELECT *, CASE WHEN text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fields FROM stripped),
classified AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quotes' WHEN fields[1] = 'ID' THEN 'header'
                              WHEN len(fields) < 21 THEN 'short' END AS status FROM split),
kept AS (SELECT month, fields FROM classified WHERE status IS NULL AND fields[1] <> ''
         QUALIFY row_number() OVER (PARTITION BY month, fields[1] ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1),
keys AS (SELECT month, 'type' AS report, ltrim(lower(fields[6]), ws.w) AS key FROM kept, ws
         UNION ALL SELECT month, 'location', ltrim(lower(fields[8]), ws.w) FROM kept, ws
         UNION ALL SELECT month, 'year', ltrim(string_split(string_split(lower(fields[3]), ' ')[1], '/')[3], ws.w) FROM kept, ws
         UNION ALL SELECT month, 'arrest', CASE WHEN lower(fields[9]) = 'true' THEN 'Arrested' ELSE 'Not Arrested' END FROM kept)
SELECT month, report, key, count(*)::BIGINT AS total FROM keys WHERE key <> '' AND NOT contains(key, chr(9)) GROUP BY 1, 2, 3
