-- recount_comparison: reference SQL (DuckDB) over the election tables registered as views.
WITH a AS (SELECT DISTINCT idvoto, idchapa, 1 AS f FROM votoapuradoporchapa WHERE id IS NOT NULL),
b AS (SELECT DISTINCT idvoto, idchapa, 1 AS r FROM recontagem WHERE id IS NOT NULL),
p AS (SELECT idvoto, idchapa, coalesce(f, 0) AS f, coalesce(r, 0) AS r FROM a FULL JOIN b USING (idvoto, idchapa))
SELECT split_part(v.infoeleitor, ',', 2) AS region, p.idchapa, c.diretorio, sum(f)::BIGINT AS first_count, sum(r)::BIGINT AS recount,
       count(*) FILTER (WHERE f > r) AS lost, count(*) FILTER (WHERE r > f) AS gained
FROM p JOIN votoapurado v ON v.id = p.idvoto JOIN chapa c ON c.id = p.idchapa
GROUP BY ALL
