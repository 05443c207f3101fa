-- repeated_selection_rows: reference SQL (DuckDB) over the election tables registered as views.
WITH g AS (
  SELECT id, idchapa, idvoto, count(*) AS n FROM votoapuradoporchapa WHERE id IS NOT NULL
  GROUP BY id, idchapa, idvoto
)
SELECT id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS variants
FROM g GROUP BY id HAVING sum(n) >= 2
