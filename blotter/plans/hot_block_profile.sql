WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT i.*, ws.w AS w FROM incident_records i, ws),
k AS (SELECT trim(district, w) AS district, trim(block, w) AS block,
        CASE WHEN primary_type IS NOT NULL AND (ltrim(lower(primary_type), w) <> '' AND strpos(ltrim(lower(primary_type), w), chr(9)) = 0) THEN ltrim(lower(primary_type), w) END AS type
      FROM r WHERE id IS DISTINCT FROM 'ID' AND block IS NOT NULL AND district IS NOT NULL),
kk AS (SELECT * FROM k WHERE district <> '' AND block <> ''),
busiest AS (SELECT district, block FROM (SELECT district, block, count(*) AS n FROM kk GROUP BY district, block)
            QUALIFY row_number() OVER (PARTITION BY district ORDER BY n DESC, block) = 1)
SELECT kk.district, kk.block, kk.type, count(*)::BIGINT AS total
FROM kk JOIN busiest USING (district, block) WHERE kk.type IS NOT NULL GROUP BY kk.district, kk.block, kk.type
