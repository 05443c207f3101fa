-- slate_import_diff: reference SQL (DuckDB) over the election tables registered as views.
WITH i AS (SELECT diretorio AS d, nome AS s, participantes, unnest(range(json_array_length(participantes)::BIGINT)) AS pos FROM chapa_anterior WHERE participantes IS NOT NULL),
j AS (SELECT d, s, json_extract_string(participantes, '$[' || pos || '].nome') AS m, pos FROM i),
o AS (SELECT d, s, m, min(pos) AS place FROM j WHERE m IS NOT NULL GROUP BY d, s, m),
n AS (SELECT codigo AS d, nome_da_chapa AS s, nome_do_candidato AS m, min(ordem) AS place FROM conferir WHERE nome_do_candidato IS NOT NULL GROUP BY ALL),
op AS (SELECT d, s, m, rank() OVER (PARTITION BY d, s ORDER BY place NULLS LAST)::INTEGER AS p FROM o),
np AS (SELECT d, s, m, rank() OVER (PARTITION BY d, s ORDER BY place NULLS LAST)::INTEGER AS p FROM n),
u AS (SELECT d, s, m, max(old) AS old, max(new) AS new FROM (SELECT d, s, m, p AS old, NULL AS new FROM op UNION ALL SELECT d, s, m, NULL, p FROM np) GROUP BY ALL)
SELECT d AS diretorio, s AS nome_da_chapa, m AS nome,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'moved' END AS change, old AS old_position, new AS new_position,
       NOT EXISTS (SELECT 1 FROM chapa_anterior c WHERE c.diretorio IS NOT DISTINCT FROM u.d AND c.nome IS NOT DISTINCT FROM u.s) AS new_slate
FROM u WHERE old IS DISTINCT FROM new
  AND EXISTS (SELECT 1 FROM conferir c WHERE c.codigo IS NOT DISTINCT FROM u.d AND c.nome_da_chapa IS NOT DISTINCT FROM u.s)
