-- tally_crosstab: reference SQL (DuckDB) over the election tables registered as views.
WITH s AS (
  SELECT s.id, s.idchapa, c.nome, a.eleicao
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
)
SELECT idchapa, nome,
       (count(id) FILTER (WHERE eleicao = 0))::BIGINT AS assistido,
       (count(id) FILTER (WHERE eleicao = 1))::BIGINT AS participante,
       count(id)::BIGINT AS total
FROM s
GROUP BY idchapa, nome
