-- slate_table_load: reference SQL (DuckDB) over the election tables registered as views.
WITH g AS (
  SELECT codigo, nome_da_chapa,
         to_json(list({'nome': nome_do_candidato, 'cargo': cargo} ORDER BY ordem NULLS LAST, nome_do_candidato NULLS FIRST, cargo NULLS FIRST))::VARCHAR AS participantes
  FROM conferir GROUP BY codigo, nome_da_chapa
),
p AS (
  SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY nome_da_chapa NULLS FIRST)::INTEGER AS numero FROM g
),
upd AS (
  SELECT c.id, c.nome, c.diretorio,
         CASE WHEN p.nome_da_chapa IS NOT NULL THEN p.numero ELSE c.numero END AS numero,
         CASE WHEN p.nome_da_chapa IS NOT NULL THEN p.participantes ELSE c.participantes END AS participantes
  FROM chapa c LEFT JOIN p ON p.codigo = c.diretorio AND p.nome_da_chapa = c.nome
),
new AS (
  SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM chapa c WHERE c.diretorio = p.codigo AND c.nome = p.nome_da_chapa)
)
SELECT * FROM upd
UNION ALL
SELECT ((SELECT coalesce(max(id), 0) FROM chapa)
        + row_number() OVER (ORDER BY codigo NULLS FIRST, nome_da_chapa NULLS FIRST))::BIGINT AS id,
       nome_da_chapa AS nome, codigo AS diretorio, numero, participantes
FROM new
