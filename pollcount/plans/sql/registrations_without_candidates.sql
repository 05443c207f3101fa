-- registrations_without_candidates: reference SQL (DuckDB) over the election tables registered as views.
SELECT i.id, i.nome, i.regional FROM inscricao i
WHERE NOT EXISTS (SELECT 1 FROM inscrito c WHERE c.inscricaoid = i.id)
