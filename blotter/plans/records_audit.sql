WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT i.*, ws.w AS w FROM incident_records i, ws),
o AS (SELECT 'type' AS report, CASE WHEN primary_type IS NULL THEN 'missing_field' WHEN NOT (ltrim(lower(primary_type), w) <> '' AND strpos(ltrim(lower(primary_type), w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(lower(primary_type), w) AS key FROM r
UNION ALL
SELECT 'location' AS report, CASE WHEN location_description IS NULL THEN 'missing_field' WHEN NOT (ltrim(lower(location_description), w) <> '' AND strpos(ltrim(lower(location_description), w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(lower(location_description), w) AS key FROM r
UNION ALL
SELECT 'year' AS report, CASE WHEN id = 'ID' THEN 'header' WHEN date IS NULL THEN 'missing_field' WHEN NOT (len(string_split(split_part(lower(date), ' ', 1), '/')) >= 3) THEN 'bad_date' WHEN NOT (ltrim(string_split(split_part(lower(date), ' ', 1), '/')[3], w) <> '' AND strpos(ltrim(string_split(split_part(lower(date), ' ', 1), '/')[3], w), chr(9)) = 0) THEN 'blank_key' ELSE 'counted' END AS status, ltrim(string_split(split_part(lower(date), ' ', 1), '/')[3], w) AS key FROM r
UNION ALL
SELECT 'arrest' AS report, CASE WHEN arrest IS NULL THEN 'missing_field' ELSE 'counted' END AS status, CASE WHEN lower(arrest) = 'true' THEN 'Arrested' ELSE 'Not Arrested' END AS key FROM r)
SELECT report, count(*)::BIGINT AS rows_read,
  count(*) FILTER (WHERE status = 'header')::BIGINT AS header_rows,
  count(*) FILTER (WHERE status = 'missing_field')::BIGINT AS missing_field,
  count(*) FILTER (WHERE status = 'bad_date')::BIGINT AS bad_dates,
  count(*) FILTER (WHERE status = 'blank_key')::BIGINT AS blank_keys,
  count(*) FILTER (WHERE status = 'counted')::BIGINT AS counted,
  count(DISTINCT key) FILTER (WHERE status = 'counted')::BIGINT AS groups
FROM o GROUP BY report
