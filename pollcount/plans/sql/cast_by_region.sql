-- cast_by_region: reference SQL (DuckDB) over the election tables registered as views.
SELECT u.uf, count(v.id)::BIGINT AS "cast"
FROM uf u
LEFT JOIN voto v ON split_part(v.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
