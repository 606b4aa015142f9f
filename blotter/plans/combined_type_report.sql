WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
stripped AS (SELECT l.*, trim(l.value, ws.w) AS text, ws.w AS w FROM incident_lines l, ws),
split AS (SELECT *, CASE WHEN text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fields FROM stripped),
proper AS (SELECT * FROM split WHERE fields IS NOT NULL AND fields[1] IS DISTINCT FROM 'ID'),
from_lines AS (SELECT ltrim(lower(fields[6]), w) AS key FROM proper WHERE len(fields) >= 6),
from_records AS (SELECT ltrim(lower(primary_type), w) AS key FROM incident_records, ws WHERE primary_type IS NOT NULL),
tagged AS (SELECT key, 'lines' AS src FROM from_lines WHERE (key <> '' AND strpos(key, chr(9)) = 0)
           UNION ALL SELECT key, 'records' FROM from_records WHERE (key <> '' AND strpos(key, chr(9)) = 0))
SELECT key, count(*) FILTER (WHERE src = 'records')::BIGINT AS from_records,
       count(*) FILTER (WHERE src = 'lines')::BIGINT AS from_lines, count(*)::BIGINT AS total
FROM tagged GROUP BY key
