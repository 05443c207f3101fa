-- blank_void_rates_by_region: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT u.uf, count(a.id)::BIGINT AS counted,
         count(CASE WHEN substring(a.voto, 1, 6) = '000000' THEN 1 END)::BIGINT AS branco,
         count(CASE WHEN a.voto IS NOT NULL AND substring(a.voto, 1, 6) NOT IN ('000000', '000001', '000002') THEN 1 END)::BIGINT AS nulo
  FROM uf u
  LEFT JOIN votoapurado a ON split_part(a.infoeleitor, ',', 2) = u.uf
  GROUP BY u.uf
)
SELECT uf, counted, branco, nulo,
       CASE WHEN counted = 0 THEN 0.0 ELSE branco::DOUBLE / counted::DOUBLE * 100 END AS blank_rate,
       CASE WHEN counted = 0 THEN 0.0 ELSE nulo::DOUBLE / counted::DOUBLE * 100 END AS void_rate
FROM x
