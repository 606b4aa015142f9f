WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
stripped AS (SELECT l.*, trim(l.value, ws.w) AS text, ws.w AS w FROM incident_lines l, ws),
split AS (SELECT *, CASE WHEN text <> '' THEN string_split(text, ',') END AS fields FROM stripped)
SELECT file_name, line_no, fields[1] AS id, fields[2] AS case_number, fields[3] AS date, fields[4] AS block, fields[5] AS offense_code, fields[6] AS primary_type, fields[7] AS description, fields[8] AS location_description, fields[9] AS arrest, fields[10] AS domestic, fields[11] AS beat, fields[12] AS district
FROM split WHERE len(fields) >= 12
