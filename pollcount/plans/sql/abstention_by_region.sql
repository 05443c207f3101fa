-- abstention_by_region: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT u.uf, count(e.id)::BIGINT AS eligible, count(CASE WHEN e.votou THEN 1 END)::BIGINT AS voted
  FROM uf u
  LEFT JOIN eleitor e ON split_part(e.infoeleitor, ',', 2) = u.uf AND e.temimpedimento = false
  GROUP BY u.uf
)
SELECT uf, eligible, voted, (eligible - voted)::BIGINT AS abstained,
       CASE WHEN eligible = 0 THEN 0.0 ELSE (eligible - voted)::DOUBLE / eligible::DOUBLE * 100 END AS abstention_rate
FROM x
