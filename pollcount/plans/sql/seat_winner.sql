-- seat_winner: reference SQL (DuckDB) over the election tables registered as views.
WITH w AS (
  SELECT s.idchapa, count(s.id)::BIGINT AS total
  FROM votoapuradoporchapa s
  JOIN chapa c ON c.id = s.idchapa
  JOIN votoapurado a ON a.id = s.idvoto
  WHERE c.diretorio = 0 AND a.eleicao = 0 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY s.idchapa
  ORDER BY total DESC, s.idchapa
  LIMIT 1
)
SELECT w.idchapa, c.nome, json_extract_string(c.participantes, '$[0].nome') AS titular_nome,
       json_extract_string(c.participantes, '$[0].cargo') AS titular_cargo,
       json_extract_string(c.participantes, '$[1].nome') AS suplente_nome,
       json_extract_string(c.participantes, '$[1].cargo') AS suplente_cargo, w.total
FROM w JOIN chapa c ON c.id = w.idchapa
