-- slate_import: reference SQL (DuckDB) over the election tables registered as views.
WITH g AS (
  SELECT codigo, nome_da_chapa,
         to_json(list({'index': ordem, 'nome': nome_do_candidato, 'cargo': cargo, 'foto': '$photo'}
                      ORDER BY ordem NULLS LAST, nome_do_candidato NULLS FIRST, cargo NULLS FIRST))::VARCHAR AS participantes
  FROM conferir GROUP BY codigo, nome_da_chapa
)
SELECT codigo AS diretorio, nome_da_chapa, participantes,
       row_number() OVER (PARTITION BY codigo ORDER BY nome_da_chapa NULLS FIRST) AS ordem,
       row_number() OVER (PARTITION BY codigo ORDER BY nome_da_chapa NULLS FIRST) AS numero
FROM g
