WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
stripped AS (SELECT l.file_name, trim(l.value, ws.w) AS text FROM incident_lines l, ws),
ok AS (SELECT file_name, string_split(text, ',') AS legacy, list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda x: CASE WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS csv FROM stripped
       WHERE text <> '' AND regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*'))
SELECT file_name, count(*)::BIGINT AS considered,
  count(*) FILTER (WHERE legacy[6] IS DISTINCT FROM csv[6] OR legacy[8] IS DISTINCT FROM csv[8] OR legacy[9] IS DISTINCT FROM csv[9])::BIGINT AS shifted
FROM ok GROUP BY file_name
