WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
areas AS (SELECT DISTINCT area_id, border FROM patrol_areas
          WHERE len(border) >= 3 AND len(list_filter(border, lambda c: c IS NOT NULL AND c.x IS NOT NULL AND c.y IS NOT NULL)) = len(border)),
numbered AS (SELECT row_number() OVER () AS a, area_id, border FROM areas),
sides AS (SELECT a, area_id, border[i] AS p, border[i % len(border) + 1] AS q FROM numbered, range(1, 1000) r(i) WHERE i <= len(border)),
entries AS (SELECT row_number() OVER () AS e, x, y, ltrim(lower(primary_type), w) AS type FROM incident_entries, ws WHERE x IS NOT NULL AND y IS NOT NULL),
met AS (SELECT a, area_id, e, type,
               count(*) FILTER ((p.y <= y) <> (q.y <= y) AND p.x + (y - p.y)::DOUBLE * (q.x - p.x) / (q.y - p.y) > x) AS crossings,
               bool_or((q.x - p.x) * (y - p.y) = (q.y - p.y) * (x - p.x) AND x BETWEEN least(p.x, q.x) AND greatest(p.x, q.x)
                       AND y BETWEEN least(p.y, q.y) AND greatest(p.y, q.y)) AS on_border
        FROM sides, entries WHERE type <> '' AND strpos(type, chr(9)) = 0 GROUP BY a, area_id, e, type)
SELECT area_id, type, count(*)::BIGINT AS total FROM met WHERE on_border OR crossings % 2 = 1 GROUP BY area_id, type
