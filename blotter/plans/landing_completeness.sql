WITH logged AS (SELECT file_name, arg_max(lines, (sent_at, lines)) AS expected FROM landing_log WHERE lines IS NOT NULL GROUP BY 1),
landed AS (SELECT file_name, count(DISTINCT line_no)::BIGINT AS landed FROM incident_lines GROUP BY 1),
files AS (SELECT file_name FROM landing_log UNION SELECT file_name FROM incident_lines)
SELECT file_name, expected, coalesce(landed, 0) AS landed,
       CASE WHEN expected IS NULL THEN 'unknown' WHEN coalesce(landed, 0) = expected THEN 'complete' WHEN coalesce(landed, 0) = 0 THEN 'missing'
            WHEN landed < expected THEN 'truncated' ELSE 'longer' END AS status
FROM files LEFT JOIN logged USING (file_name) LEFT JOIN landed USING (file_name)
