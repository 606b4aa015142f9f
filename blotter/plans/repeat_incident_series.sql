WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
current_rows AS (SELECT id, case_number, date, block, offense_code, primary_type, description, location_description, arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, updated_on, latitude, longitude, location, loaded_at FROM incident_records WHERE id IS DISTINCT FROM 'ID'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, id DESC NULLS LAST, case_number DESC NULLS LAST, date DESC NULLS LAST, block DESC NULLS LAST, offense_code DESC NULLS LAST, primary_type DESC NULLS LAST, description DESC NULLS LAST, location_description DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST, beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST, community_area DESC NULLS LAST, fbi_code DESC NULLS LAST, x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST, updated_on DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, location DESC NULLS LAST, loaded_at DESC NULLS LAST) = 1),
texts AS (SELECT trim(block, w) AS block, lower(trim(primary_type, w)) AS type, regexp_extract(trim(date, w), '^[^ T]*') AS day FROM current_rows, ws),
days AS (SELECT block, type, try_cast(CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                           THEN string_split(day, '/')[3] || '-' || string_split(day, '/')[1] || '-' || string_split(day, '/')[2]
                                           WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN day END AS DATE) AS day
         FROM texts WHERE block <> '' AND type <> ''),
marked AS (SELECT *, coalesce(day - lag(day) OVER o > 14, true)::INT AS new FROM days WHERE day IS NOT NULL WINDOW o AS (PARTITION BY block, type ORDER BY day)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY block, type ORDER BY day ROWS UNBOUNDED PRECEDING) AS series FROM marked)
SELECT block, type, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS incidents
FROM numbered GROUP BY block, type, series HAVING count(*) > 1
