SELECT arrest, count(*)::BIGINT AS rows,
  CASE WHEN arrest IS NULL THEN NULL WHEN lower(arrest) = 'true' THEN 'Arrested' ELSE 'Not Arrested' END AS label
FROM incident_records GROUP BY arrest
