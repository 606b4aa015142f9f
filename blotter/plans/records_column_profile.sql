WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT i.*, ws.w AS w FROM incident_records i, ws),
long AS (SELECT 'id' AS "column", id AS v, w FROM r
UNION ALL
SELECT 'case_number' AS "column", case_number AS v, w FROM r
UNION ALL
SELECT 'date' AS "column", date AS v, w FROM r
UNION ALL
SELECT 'block' AS "column", block AS v, w FROM r
UNION ALL
SELECT 'offense_code' AS "column", offense_code AS v, w FROM r
UNION ALL
SELECT 'primary_type' AS "column", primary_type AS v, w FROM r
UNION ALL
SELECT 'description' AS "column", description AS v, w FROM r
UNION ALL
SELECT 'location_description' AS "column", location_description AS v, w FROM r
UNION ALL
SELECT 'arrest' AS "column", arrest AS v, w FROM r
UNION ALL
SELECT 'domestic' AS "column", domestic AS v, w FROM r
UNION ALL
SELECT 'beat' AS "column", beat AS v, w FROM r
UNION ALL
SELECT 'district' AS "column", district AS v, w FROM r
UNION ALL
SELECT 'ward' AS "column", ward AS v, w FROM r
UNION ALL
SELECT 'community_area' AS "column", community_area AS v, w FROM r
UNION ALL
SELECT 'fbi_code' AS "column", fbi_code AS v, w FROM r
UNION ALL
SELECT 'x_coordinate' AS "column", x_coordinate AS v, w FROM r
UNION ALL
SELECT 'y_coordinate' AS "column", y_coordinate AS v, w FROM r
UNION ALL
SELECT 'updated_on' AS "column", updated_on AS v, w FROM r
UNION ALL
SELECT 'latitude' AS "column", latitude AS v, w FROM r
UNION ALL
SELECT 'longitude' AS "column", longitude AS v, w FROM r
UNION ALL
SELECT 'location' AS "column", location AS v, w FROM r)
SELECT "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v, w) = '')::BIGINT AS blank,
  count(*) FILTER (WHERE v IS NOT NULL AND trim(v, w) <> '' AND trim(v, w) <> v)::BIGINT AS padded,
  count(DISTINCT v)::BIGINT AS distinct_values
FROM long GROUP BY "column"
