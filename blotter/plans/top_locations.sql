WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT i.*, ws.w AS w FROM incident_records i, ws),
k AS (SELECT ltrim(lower(location_description), w) AS key FROM r WHERE location_description IS NOT NULL),
c AS (SELECT key, count(*)::BIGINT AS total FROM k WHERE (key <> '' AND strpos(key, chr(9)) = 0) GROUP BY key)
SELECT (row_number() OVER (ORDER BY total DESC, key))::INTEGER AS rank, key, total FROM c ORDER BY rank LIMIT 10
