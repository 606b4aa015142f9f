WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
chosen AS (SELECT * FROM incident_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1),
stripped AS (SELECT c.*, trim(c.value, ws.w) AS text FROM chosen c, ws),
split AS (SELECT *, CASE WHEN text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fields FROM stripped),
classified AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quotes' WHEN fields[1] = 'ID' THEN 'header'
                              WHEN len(fields) < 21 THEN 'short' END AS status FROM split),
raw AS (SELECT file_name, count(DISTINCT landed_at)::BIGINT AS landings, count(*)::BIGINT AS rows, min(landed_at) AS first_landed_at
        FROM incident_lines GROUP BY file_name),
pos AS (SELECT file_name, count(*)::BIGINT AS positions,
          count(*) FILTER (WHERE status = 'blank')::BIGINT AS blank,
          count(*) FILTER (WHERE status = 'bad_quotes')::BIGINT AS bad_quotes,
          count(*) FILTER (WHERE status = 'header')::BIGINT AS header,
          count(*) FILTER (WHERE status = 'short')::BIGINT AS short,
          count(*) FILTER (WHERE status IS NULL)::BIGINT AS loaded,
          coalesce(bool_or(line_no = 1 AND status = 'header'), false) AS has_header
        FROM classified GROUP BY file_name)
SELECT raw.file_name, landings, rows, positions, first_landed_at, blank, bad_quotes, header, short, loaded, has_header
FROM raw JOIN pos USING (file_name)
