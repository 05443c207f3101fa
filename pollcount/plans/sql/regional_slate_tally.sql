-- regional_slate_tally: reference SQL (DuckDB) over the election tables registered as views.
WITH v AS (
  SELECT split_part(a.infoeleitor, ',', 2) AS region, s.idchapa, c.diretorio, c.numero, s.id
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
)
SELECT region, idchapa, diretorio, count(id)::BIGINT AS votes
FROM v GROUP BY region, idchapa, diretorio
HAVING count(id) > 0
