-- regional_constituency_shares: reference SQL (DuckDB) over the election tables registered as views.
WITH k AS (
  SELECT u.uf, a.eleicao, s.idchapa, count(s.id)::BIGINT AS votes
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  JOIN uf u ON u.uf = split_part(a.infoeleitor, ',', 2)
  WHERE c.diretorio = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY u.uf, a.eleicao, s.idchapa
  HAVING count(s.id) > 0
)
SELECT uf, eleicao, idchapa, votes,
       votes::DOUBLE / (sum(votes) OVER (PARTITION BY uf, eleicao))::DOUBLE * 100 AS share
FROM k
