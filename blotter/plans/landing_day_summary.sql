WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
chosen AS (SELECT * FROM incident_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1),
stripped AS (SELECT c.*, trim(c.value, ws.w) AS text FROM chosen c, ws),
split AS (SELECT *, CASE WHEN text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') THEN list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS fields FROM stripped),
classified AS (SELECT *, CASE WHEN text = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quotes' WHEN fields[1] = 'ID' THEN 'header'
                              WHEN len(fields) < 21 THEN 'short' END AS status FROM split),
days AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, file_name, line_no FROM incident_lines)
SELECT d.day, count(DISTINCT d.file_name)::BIGINT AS files, count(*)::BIGINT AS rows,
  count(DISTINCT (d.file_name, d.line_no))::BIGINT AS positions,
  (count(*) - count(DISTINCT (d.file_name, d.line_no)))::BIGINT AS repeated_rows,
  count(DISTINCT CASE WHEN c.status IS NULL THEN (d.file_name, d.line_no) END)::BIGINT AS loaded
FROM days d JOIN classified c USING (file_name, line_no) GROUP BY d.day
