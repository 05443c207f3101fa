-- staged_slate_checks: reference SQL (DuckDB) over the election tables registered as views.
WITH p AS (
  SELECT codigo, nome_da_chapa, ordem, count(*) AS n FROM conferir GROUP BY ALL
)
SELECT c.codigo, c.nome_da_chapa, count(*)::BIGINT AS members,
       count(DISTINCT c.nome_do_candidato)::BIGINT AS candidates,
       count(CASE WHEN c.cargo = 'Titular' THEN 1 END)::BIGINT AS holders,
       count(CASE WHEN c.cargo = 'Suplente' THEN 1 END)::BIGINT AS alternates,
       count(CASE WHEN c.cargo IS NULL THEN 1 END)::BIGINT AS no_role,
       (SELECT count(*) FROM p WHERE p.codigo IS NOT DISTINCT FROM c.codigo
          AND p.nome_da_chapa IS NOT DISTINCT FROM c.nome_da_chapa
          AND p.ordem IS NOT NULL AND p.n >= 2)::BIGINT AS repeated_positions
FROM conferir c
GROUP BY c.codigo, c.nome_da_chapa
