-- candidate_roster: reference SQL (DuckDB) over the election tables registered as views.
WITH x AS (
  SELECT DISTINCT i1.id AS rid, i2.nome, i2.cargo_nome, i2.cargo_ordem,
         json_extract_string(i2.documentos, '$[0].url') AS foto,
         json_extract_string(i2.documentos, '$[2].url') AS curriculo,
         json_extract_string(i1.regional, '$.name') AS diretorio
  FROM inscricao i1 JOIN inscrito i2 ON i1.id = i2.inscricaoid
)
SELECT diretorio, upper(nome) AS candidato, cargo_nome, cargo_ordem, foto, curriculo
FROM x ORDER BY rid, cargo_ordem NULLS LAST
