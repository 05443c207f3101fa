-- overvoted_ballots: reference SQL (DuckDB) over the election tables registered as views.
SELECT s.idvoto, c.diretorio, count(DISTINCT s.idchapa)::BIGINT AS slates
FROM votoapuradoporchapa s
JOIN chapa c ON c.id = s.idchapa
WHERE s.idvoto IN (SELECT id FROM votoapurado)
GROUP BY s.idvoto, c.diretorio
HAVING count(DISTINCT s.idchapa) > 1
