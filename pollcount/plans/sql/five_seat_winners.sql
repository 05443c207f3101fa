-- five_seat_winners: reference SQL (DuckDB) over the election tables registered as views.
WITH cw AS (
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
),
p AS (SELECT idchapa, total FROM cw WHERE eleicao = 1),
a AS (SELECT idchapa, total FROM cw WHERE eleicao = 0),
d AS (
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
),
sg AS (
  SELECT s.idchapa, count(s.id)::BIGINT AS total
  FROM votoapuradoporchapa s JOIN chapa c ON c.id = s.idchapa
  WHERE c.diretorio = 2 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY s.idchapa
  ORDER BY total DESC, s.idchapa
  LIMIT 1
),
ov AS (
  SELECT s.idchapa, count(s.id)::BIGINT AS total
  FROM votoapuradoporchapa s JOIN chapa c ON c.id = s.idchapa
  WHERE c.diretorio = 1 AND c.numero IS NOT NULL AND c.numero NOT IN (0, 99)
  GROUP BY s.idchapa
  ORDER BY total DESC, s.idchapa
  LIMIT 1
)
SELECT p.idchapa AS participante_idchapa, c_participante.nome AS participante_chapa, json_extract_string(c_participante.participantes, '$[0].nome') AS participante_titular_nome,
       json_extract_string(c_participante.participantes, '$[0].cargo') AS participante_titular_cargo,
       json_extract_string(c_participante.participantes, '$[1].nome') AS participante_suplente_nome,
       json_extract_string(c_participante.participantes, '$[1].cargo') AS participante_suplente_cargo, p.total AS participante_quantidade,
       a.idchapa AS assistido_idchapa, c_assistido.nome AS assistido_chapa, json_extract_string(c_assistido.participantes, '$[0].nome') AS assistido_titular_nome,
       json_extract_string(c_assistido.participantes, '$[0].cargo') AS assistido_titular_cargo,
       json_extract_string(c_assistido.participantes, '$[1].nome') AS assistido_suplente_nome,
       json_extract_string(c_assistido.participantes, '$[1].cargo') AS assistido_suplente_cargo, a.total AS assistido_quantidade,
       d.idchapa AS dupla_idchapa, c_dupla.nome AS dupla_chapa, json_extract_string(c_dupla.participantes, '$[0].nome') AS dupla_titular_nome,
       json_extract_string(c_dupla.participantes, '$[0].cargo') AS dupla_titular_cargo,
       json_extract_string(c_dupla.participantes, '$[1].nome') AS dupla_suplente_nome,
       json_extract_string(c_dupla.participantes, '$[1].cargo') AS dupla_suplente_cargo, d.total AS dupla_quantidade,
       sg.idchapa AS seguridade_idchapa, c_seguridade.nome AS seguridade_chapa, json_extract_string(c_seguridade.participantes, '$[0].nome') AS seguridade_titular_nome,
       json_extract_string(c_seguridade.participantes, '$[0].cargo') AS seguridade_titular_cargo, sg.total AS seguridade_quantidade,
       ov.idchapa AS ouvidoria_idchapa, c_ouvidoria.nome AS ouvidoria_chapa, json_extract_string(c_ouvidoria.participantes, '$[0].nome') AS ouvidoria_titular_nome,
       json_extract_string(c_ouvidoria.participantes, '$[0].cargo') AS ouvidoria_titular_cargo, ov.total AS ouvidoria_quantidade
FROM p JOIN chapa c_participante ON c_participante.id = p.idchapa,
     a JOIN chapa c_assistido ON c_assistido.id = a.idchapa,
     d JOIN chapa c_dupla ON c_dupla.id = d.idchapa,
     sg JOIN chapa c_seguridade ON c_seguridade.id = sg.idchapa,
     ov JOIN chapa c_ouvidoria ON c_ouvidoria.id = ov.idchapa
