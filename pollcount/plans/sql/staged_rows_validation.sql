-- staged_rows_validation: reference SQL (DuckDB) over the election tables registered as views.
WITH r AS (
  SELECT c.*,
    (SELECT count(*) FROM conferir d
      WHERE d.codigo IS NOT DISTINCT FROM c.codigo AND d.nome_da_chapa IS NOT DISTINCT FROM c.nome_da_chapa
        AND d.ordem IS NOT DISTINCT FROM c.ordem AND d.nome_do_candidato IS NOT DISTINCT FROM c.nome_do_candidato
        AND d.cargo IS NOT DISTINCT FROM c.cargo) AS copies,
    (SELECT count(*) FROM conferir d
      WHERE c.ordem IS NOT NULL AND d.codigo IS NOT DISTINCT FROM c.codigo
        AND d.nome_da_chapa IS NOT DISTINCT FROM c.nome_da_chapa AND d.ordem = c.ordem
        AND d.nome_do_candidato IS DISTINCT FROM c.nome_do_candidato) AS clashes
  FROM conferir c
),
p AS (
  SELECT codigo, nome_da_chapa, ordem, nome_do_candidato, cargo,
    list_sort(list_filter([
      CASE WHEN codigo IS NULL THEN 'no_contest' END,
      CASE WHEN nome_da_chapa IS NULL OR regexp_replace(nome_da_chapa, '\s', '', 'g') = '' THEN 'no_slate' END,
      CASE WHEN ordem IS NULL THEN 'no_position' END,
      CASE WHEN nome_do_candidato IS NULL OR regexp_replace(nome_do_candidato, '\s', '', 'g') = '' THEN 'no_candidate' END,
      CASE WHEN cargo IS NULL THEN 'no_role' END,
      CASE WHEN copies > 1 THEN 'repeated' END,
      CASE WHEN clashes > 0 THEN 'position_clash' END], lambda x: x IS NOT NULL)) AS problems
  FROM r
)
SELECT * FROM p WHERE len(problems) > 0
