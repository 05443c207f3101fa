-- orphan_candidates: reference SQL (DuckDB) over the election tables registered as views.
SELECT c.id, c.inscricaoid, c.nome, c.cargo_nome FROM inscrito c
WHERE c.inscricaoid IS NULL OR c.inscricaoid NOT IN (SELECT id FROM inscricao)
