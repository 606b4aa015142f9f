WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
entries AS (SELECT lower(trim(primary_type, w)) AS type, x, y, (occurred_at AT TIME ZONE 'UTC')::DATE AS day, row_number() OVER () AS i
             FROM incident_entries, ws WHERE x IS NOT NULL AND y IS NOT NULL AND occurred_at IS NOT NULL AND lower(trim(primary_type, w)) <> ''),
pairs AS (SELECT a.type, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS d2, abs(a.day - b.day) AS gap FROM entries a JOIN entries b ON a.type = b.type AND a.i < b.i),
banded AS (SELECT type, CASE WHEN d2 <= 10000 THEN 100 WHEN d2 <= 40000 THEN 200 WHEN d2 <= 160000 THEN 400 END AS metres,
                  CASE WHEN gap BETWEEN 1 AND 7 THEN 7 WHEN gap BETWEEN 8 AND 14 THEN 14 WHEN gap BETWEEN 15 AND 28 THEN 28 END AS days, count(*) AS n FROM pairs GROUP BY 1, 2, 3),
bands AS (SELECT t.type, m.metres, d.days, t.n AS all_pairs FROM (SELECT type, sum(n) AS n FROM banded GROUP BY 1) t, (VALUES (100), (200), (400)) m(metres), (VALUES (7), (14), (28)) d(days)),
counted AS (SELECT b.type, b.metres, b.days, b.all_pairs, coalesce(sum(n) FILTER (p.metres = b.metres AND p.days = b.days), 0) AS observed,
                   coalesce(sum(n) FILTER (p.metres = b.metres), 0) AS in_metres, coalesce(sum(n) FILTER (p.days = b.days), 0) AS in_days
            FROM bands b JOIN banded p ON p.type = b.type GROUP BY 1, 2, 3, 4)
SELECT type, metres, days, observed::BIGINT AS observed, in_metres::DOUBLE * in_days / all_pairs AS expected,
       CASE WHEN in_metres * in_days > 0 THEN observed / (in_metres::DOUBLE * in_days / all_pairs) END AS ratio FROM counted
