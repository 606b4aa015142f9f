WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
chosen AS (SELECT * FROM incident_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC, value DESC) = 1),
stripped AS (SELECT c.*, trim(c.value, ws.w) AS text FROM chosen c, ws)
SELECT file_name, line_no, split_part(text, ',', 1) = 'ID' AS exact, line_no = 1 AS first_line
FROM stripped WHERE starts_with(lower(text), 'id,case number,')
