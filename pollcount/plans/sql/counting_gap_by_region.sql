-- counting_gap_by_region: reference SQL (DuckDB) over the election tables registered as views.
WITH c AS (
SELECT u.uf, count(v.id)::BIGINT AS "cast"
FROM uf u
LEFT JOIN voto v ON split_part(v.infoeleitor, ',', 2) = u.uf
GROUP BY u.uf
),
k AS (
  SELECT u.uf, count(a.id)::BIGINT AS counted
  FROM uf u LEFT JOIN votoapurado a ON split_part(a.infoeleitor, ',', 2) = u.uf
  GROUP BY u.uf
)
SELECT c.uf, c."cast", k.counted, (c."cast" - k.counted)::BIGINT AS gap
FROM c JOIN k USING (uf)
