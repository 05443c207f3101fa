-- voter_info_audit: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT CASE
           WHEN e.infoeleitor IS NULL THEN 'null'
           WHEN split_part(e.infoeleitor, ',', 2) = '' THEN 'no_region'
           WHEN split_part(e.infoeleitor, ',', 2) IN (SELECT uf FROM uf) THEN 'ok'
           WHEN upper(regexp_replace(split_part(e.infoeleitor, ',', 2), '^\s+|\s+$', '', 'g')) IN (SELECT uf FROM uf) THEN 'fixable'
           ELSE 'unlisted' END AS problem
  FROM eleitor e
),
k AS (SELECT unnest(['null', 'no_region', 'ok', 'fixable', 'unlisted']) AS problem)
SELECT k.problem, count(x.problem)::BIGINT AS voters
FROM k LEFT JOIN x ON x.problem = k.problem
GROUP BY k.problem
