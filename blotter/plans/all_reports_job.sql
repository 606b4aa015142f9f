WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
stripped AS (SELECT l.*, trim(l.value, ws.w) AS text, ws.w AS w FROM incident_lines l, ws),
split AS (SELECT *, CASE WHEN text <> '' THEN string_split(text, ',') END AS fields FROM stripped),
o AS (SELECT 'type' AS report, CASE WHEN text = '' THEN 'blank' WHEN len(fields) < 6 THEN 'short' WHEN NOT (ltrim(lower(fields[6]), w) <> '' AND strpos(ltrim(lower(fields[6]), w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(lower(fields[6]), w) AS key FROM split
UNION ALL
SELECT 'location' AS report, CASE WHEN text = '' THEN 'blank' WHEN len(fields) < 8 THEN 'short' WHEN NOT (ltrim(lower(fields[8]), w) <> '' AND strpos(ltrim(lower(fields[8]), w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(lower(fields[8]), w) AS key FROM split
UNION ALL
SELECT 'year' AS report, CASE WHEN text = '' THEN 'blank' WHEN len(fields) < 3 THEN 'short' WHEN fields[1] = 'ID' THEN 'header' WHEN NOT (len(string_split(split_part(lower(fields[3]), ' ', 1), '/')) >= 3) THEN 'bad_date' WHEN NOT (ltrim(string_split(split_part(lower(fields[3]), ' ', 1), '/')[3], w) <> '' AND strpos(ltrim(string_split(split_part(lower(fields[3]), ' ', 1), '/')[3], w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(string_split(split_part(lower(fields[3]), ' ', 1), '/')[3], w) AS key FROM split
UNION ALL
SELECT 'arrest' AS report, CASE WHEN text = '' THEN 'blank' WHEN len(fields) < 9 THEN 'short' ELSE 'counted' END AS status, CASE WHEN lower(fields[9]) = 'true' THEN 'Arrested' ELSE 'Not Arrested' END AS key FROM split)
SELECT report, key, count(*)::BIGINT AS total FROM o WHERE status = 'counted' GROUP BY report, key
