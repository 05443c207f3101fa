-- eligible_by_region: reference SQL (DuckDB) over the election tables registered as views.
SELECT u.uf, count(e.id)::BIGINT AS aptos
FROM uf u
LEFT JOIN eleitor e ON split_part(e.infoeleitor, ',', 2) = u.uf AND e.temimpedimento = false
GROUP BY u.uf
