-- orphan_selections: reference SQL (DuckDB) over the election tables registered as views.
SELECT 'no_id' AS problem, count(CASE WHEN id IS NULL THEN 1 END)::BIGINT AS selections FROM votoapuradoporchapa
UNION ALL
SELECT 'no_ballot', count(CASE WHEN idvoto IS NULL OR idvoto NOT IN (SELECT id FROM votoapurado) THEN 1 END)::BIGINT FROM votoapuradoporchapa
UNION ALL
SELECT 'no_slate', count(CASE WHEN idchapa IS NULL OR idchapa NOT IN (SELECT id FROM chapa) THEN 1 END)::BIGINT FROM votoapuradoporchapa
