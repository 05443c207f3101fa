-- regional_winner_map: reference SQL (DuckDB) over the election tables registered as views.
WITH v AS (
  SELECT split_part(a.infoeleitor, ',', 2) AS region, s.idchapa, c.diretorio, c.numero, s.id
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
),
k AS (
  SELECT u.uf, v.diretorio, v.idchapa, count(v.id)::BIGINT AS votes
  FROM v JOIN uf u ON u.uf = v.region
  WHERE v.numero IS NOT NULL AND v.numero NOT IN (0, 99)
  GROUP BY u.uf, v.diretorio, v.idchapa
  HAVING count(v.id) > 0
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY uf, diretorio ORDER BY votes DESC, idchapa) AS rn,
         sum(votes) OVER (PARTITION BY uf, diretorio) AS allv
  FROM k
)
SELECT uf, diretorio, idchapa, votes, votes::DOUBLE / allv::DOUBLE * 100 AS share
FROM r WHERE rn = 1
