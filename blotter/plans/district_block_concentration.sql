WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS w),
r AS (SELECT i.*, ws.w AS w FROM incident_records i, ws),
k AS (SELECT trim(district, w) AS district, trim(block, w) AS block FROM r
      WHERE id IS DISTINCT FROM 'ID' AND block IS NOT NULL AND district IS NOT NULL),
b AS (SELECT district, block, count(*) AS n FROM k WHERE district <> '' AND block <> '' GROUP BY district, block),
d AS (SELECT district, sum(n)::BIGINT AS rows, count(*)::BIGINT AS blocks, sum(n * n)::DOUBLE AS sq,
        arg_min(block, (-n, block)) AS top_block, max(n) AS top_n FROM b GROUP BY district)
SELECT district, rows, blocks, top_block, top_n::DOUBLE / rows AS top_share, sq / (rows::DOUBLE * rows) AS hhi FROM d
