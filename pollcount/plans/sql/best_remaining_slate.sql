-- best_remaining_slate: reference SQL (DuckDB) over the election tables registered as views.
SELECT x.idchapa, x.nome, x.total
  FROM (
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
) x
  WHERE x.idchapa <> (SELECT idchapa FROM (
  SELECT eleicao, idchapa, nome, total FROM (
    SELECT *, row_number() OVER (PARTITION BY eleicao ORDER BY total DESC, idchapa) AS rn
    FROM (
WITH s AS (
  SELECT s.id, s.idchapa, c.nome, a.eleicao
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
)
SELECT idchapa, nome, eleicao,
       (count(id) FILTER (WHERE eleicao = 0))::BIGINT AS assistido,
       (count(id) FILTER (WHERE eleicao = 1))::BIGINT AS participante,
       count(id)::BIGINT AS total
FROM s
GROUP BY idchapa, nome, eleicao
) t
    WHERE eleicao IN (0, 1)
  ) WHERE rn = 1
) w WHERE eleicao = 0)
    AND x.idchapa <> (SELECT idchapa FROM (
  SELECT eleicao, idchapa, nome, total FROM (
    SELECT *, row_number() OVER (PARTITION BY eleicao ORDER BY total DESC, idchapa) AS rn
    FROM (
WITH s AS (
  SELECT s.id, s.idchapa, c.nome, a.eleicao
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
)
SELECT idchapa, nome, eleicao,
       (count(id) FILTER (WHERE eleicao = 0))::BIGINT AS assistido,
       (count(id) FILTER (WHERE eleicao = 1))::BIGINT AS participante,
       count(id)::BIGINT AS total
FROM s
GROUP BY idchapa, nome, eleicao
) t
    WHERE eleicao IN (0, 1)
  ) WHERE rn = 1
) w WHERE eleicao = 1)
  ORDER BY x.total DESC, x.idchapa
  LIMIT 1
