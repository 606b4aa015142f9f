WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
stripped AS (SELECT l.*, trim(l.value, ws.w) AS text, ws.w AS w FROM incident_lines l, ws),
split AS (SELECT *, CASE WHEN text <> '' THEN string_split(text, ',') END AS fields FROM stripped),
chosen AS (SELECT * FROM split QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1),
bad AS (SELECT file_name, line_no, fields[3] AS date_text FROM chosen
        WHERE text <> '' AND len(fields) >= 3 AND fields[1] <> 'ID' AND NOT (len(string_split(split_part(lower(fields[3]), ' ', 1), '/')) >= 3)),
firsts AS (SELECT * FROM bad QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1)
SELECT f.file_name, b.file_name IS NULL AS passed, b.line_no, b.date_text
FROM (SELECT DISTINCT file_name FROM incident_lines) f LEFT JOIN firsts b ON b.file_name = f.file_name
