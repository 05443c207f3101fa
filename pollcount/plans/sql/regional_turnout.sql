-- regional_turnout: reference SQL (DuckDB) over the election tables registered as views.
WITH a AS (
SELECT u.uf, count(e.id)::BIGINT AS aptos
FROM uf u
LEFT JOIN eleitor e ON split_part(e.infoeleitor, ',', 2) = u.uf AND e.temimpedimento = false
GROUP BY u.uf
),
c AS (
SELECT u.uf, count(v.id)::BIGINT AS "cast"
FROM uf u
LEFT JOIN voto v ON split_part(v.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
)
SELECT a.uf, a.aptos, c."cast", CASE WHEN c."cast" = 0 THEN 0.0 WHEN a.aptos = 0 THEN error('percentage of a zero total') ELSE c."cast"::DOUBLE / a.aptos::DOUBLE * 100 END AS percentage
FROM a JOIN c USING (uf)
