-- council_winners: reference SQL (DuckDB) over the election tables registered as views.
WITH a AS (
  SELECT s.idchapa, count(s.id)::BIGINT AS total
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 0 AND a.eleicao = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY s.idchapa
  ORDER BY total DESC, s.idchapa
  LIMIT 1
), b AS (
  SELECT s.idchapa, count(s.id)::BIGINT AS total
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 1 AND a.eleicao = 1 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY s.idchapa
  ORDER BY total DESC, s.idchapa
  LIMIT 1
)
SELECT ca.nome AS ativos_chapa_nome, json_extract_string(ca.participantes, '$[0].nome') AS ativos_titular_nome,
       json_extract_string(ca.participantes, '$[0].cargo') AS ativos_titular_cargo,
       json_extract_string(ca.participantes, '$[1].nome') AS ativos_suplente_nome,
       json_extract_string(ca.participantes, '$[1].cargo') AS ativos_suplente_cargo, a.total AS ativos_total,
       cb.nome AS assistidos_chapa_nome, json_extract_string(cb.participantes, '$[0].nome') AS assistidos_titular_nome,
       json_extract_string(cb.participantes, '$[0].cargo') AS assistidos_titular_cargo,
       json_extract_string(cb.participantes, '$[1].nome') AS assistidos_suplente_nome,
       json_extract_string(cb.participantes, '$[1].cargo') AS assistidos_suplente_cargo, b.total AS assistidos_total
FROM a JOIN chapa ca ON ca.id = a.idchapa, b JOIN chapa cb ON cb.id = b.idchapa
